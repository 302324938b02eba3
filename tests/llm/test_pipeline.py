"""Every stage of the corpus pipeline on odd rows. All texts are invented."""

import random

import pytest

import corpus_pipeline as pipeline
from tabular_learn.llm.storage import stored

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, nth string, kept_id int, shard string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(900)]
    return lambda n: " ".join(rng.choice(words) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "k", "n", 1, "s") for i, t, s in rows], SCHEMA)


def ids(df):
    return sorted((r.doc_id is not None, r.doc_id or 0) for r in df.collect())


def test_quality_rules(spark, texts):
    rows = [(i, texts(80), None if i % 4 == 0 else "a") for i in range(30)] + [(50, None, "a"), (51, "", "a"), (52, "word " * 200, "a"), (None, texts(80), None)]
    found = pipeline.quality_rules(spark, table(spark, rows), "")
    assert found.columns == SCHEMA.replace(",", "").split()[::2]
    assert ids(found) == [(False, 0)] + [(True, i) for i in range(30)]


def test_one_of_each_group(spark, texts):
    a, b, c = texts(150), texts(150), texts(150)
    rows = [(1, a, "x"), (2, a + " end", "x"), (3, b, "x"), (3, c, None), (4, b, None), (5, None, "x"), (5, None, "x"), (None, a, "x"), (6, "", "x")]
    found = pipeline.one_of_each_group(spark, stored(table(spark, rows), "test-rows"), "")
    kept = [(r.doc_id, r.text) for r in found.collect()]
    assert len(kept) == len(set(kept)) and {t for _, t in kept if t} in ({a, b, c}, {a, a + " end", b, c})
    assert (3, c) in kept and (None, a) in kept and (5, None) in kept and (6, "") in kept
    assert len([1 for i, t in kept if t == b]) == 1 and len([1 for i, t in kept if i in (1, 2)]) == 1


def test_without_benchmark(spark, texts, tmp_path):
    item, short, tiny = texts(40), texts(7), "common words"
    spark.createDataFrame([("i1", item), ("i2", short), ("i3", tiny), ("i4", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    part = " ".join(item.split()[5:15])
    rows = [(1, texts(50)), (2, texts(30) + " " + part + " " + texts(9)), (3, "so " + short + " it is"), (4, "these common words"), (5, None), (None, texts(20))]
    rows.append((6, " and ".join(item.split()[k] for k in range(0, 40, 2))))  # words of the item, but no passage
    found = pipeline.without_benchmark(spark, table(spark, [(*r, "x") for r in rows]), str(tmp_path))
    assert ids(found) == [(False, 0), (True, 1), (True, 4), (True, 5), (True, 6)]


def test_target_mix_and_shards(spark, texts):
    rows = [(i, texts(1 + i % 60), ["a", "b", None][i % 3]) for i in range(600)] + [(None, None, "a")]
    mixed = pipeline.target_mix(spark, table(spark, rows), "")
    words = {}
    for r in mixed.collect():
        words[r.source] = words.get(r.source, 0) + len((r.text or "").split())
    total = sum(1 + i % 60 for i in range(600))
    assert words == pytest.approx({"a": total / 6, "b": total / 3, None: total / 2}, rel=0.03)
    found = pipeline.shards(spark, mixed, "")
    assert found.count() == mixed.count() and {r.shard for r in found.select("shard").distinct().collect()} <= set(range(16))


def test_whole_run_and_empty_table(spark, texts, tmp_path):
    spark.createDataFrame([("i1", texts(40))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = table(spark, [(i, texts(90), "a") for i in range(40)])
    for stage in (f for _, f in pipeline.STAGES):
        assert stage(spark, rows.limit(0), str(tmp_path)).count() == 0
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 40
