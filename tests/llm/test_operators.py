"""Corpus operators against brute force on small, odd texts, most of them invented here."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_learn.llm import repeated_passages
from tabular_learn.llm.decontamination import benchmark_overlap
from tabular_learn.llm.language import languages, letters
from tabular_learn.llm.licences import file_licences, licence_texts
from tabular_learn.llm.mixing import mixed_documents
from tabular_learn.llm.near_duplicates import near_duplicates
from tabular_learn.llm.quality import judged_documents
from tabular_learn.llm.repeated_passages import without_repeats
from tabular_learn.llm.sharding import plan_slots, planned_shards, shard_documents
from tabular_learn.llm.token_counts import Tokenizer, read_vocabulary, token_counts
from tabular_learn.llm.toxicity import Lexicon, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, bytes string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7))) for _ in range(200)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    long = text(6000)
    passage = text(80)
    texts = [None, "", " \n\t", "one", "one", "ONE two", "a b " * 200, long, long, long + " end", text(40) + "\n" + passage, passage + text(50)]
    texts += [text(rng.randrange(1, 300)) for _ in range(30)]
    base = text(120).split()
    for k in range(12):  # near copies
        copy = list(base)
        copy[rng.randrange(120)] = f"new{k}"
        texts.append(" ".join(copy))
    out = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", i, "x", "y") for i, t in enumerate(texts)]
    return out + [out[7]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates(docs, empty, rows):
    sets = {}
    for i, text, *_ in rows:
        own = words(text)
        sets[i] = {tuple(own[k : k + 2]) for k in range(max(1, len(own) - 1))} if own else set()
    sets[5] = {("one", "two")}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(docs, width=2).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates(empty).count() == 0


def test_band_shared_by_one_documents_rows_only(spark):
    base = [f"w{k}" for k in range(200)]
    rows = [(1, " ".join(base)), (1, " ".join(base[:-1] + ["other"])), (2, "something else entirely")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [(1, 1, True), (1, 1, True), (2, 2, True)]


def test_benchmark_overlap(spark, docs, empty, rows):
    passage = " ".join(words(rows[11][1])[:25])
    items = spark.createDataFrame([(1, passage), (2, re.sub("[a-z]", lambda m: m[0].upper(), passage)), (3, "one"), (4, None), (5, "...")], "item_id bigint, text string")
    found = {r.doc_id: r for r in benchmark_overlap(docs, items, keep=("lang", "text")).collect()}
    assert found[11].n_hit == 25 and found[11]["items"] == ["1", "2"]
    assert found[10].n_hit >= 24 and found[3]["items"] == ["3"] and found[5].n_hit == 1
    assert found[0].n_words == 0 and found[0].text is None and found[7].n_hit == 0
    assert benchmark_overlap(empty, items).count() == 0
    assert benchmark_overlap(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_quality(docs, empty, rows):
    found = {r.doc.doc_id: r for r in judged_documents(docs).collect()}
    for i, text, *_ in rows:
        own = words(text)
        windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        often = Counter(windows)
        hit = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        assert (found[i].rules.n_words, found[i].rules.n_repeat_words) == (len(own), len(hit))
        assert found[i].base_failed == (len(own) < 20 or 100 * len(hit) > 30 * len(own))
    assert judged_documents(empty).count() == 0


def test_sharding(docs, empty, rows):
    found = shard_documents(docs, 4)
    assert found.columns == docs.columns + ["shard"] and found.count() == len(rows)
    assert shard_documents(empty).count() == 0
    loads = {s: (s * 37) % 101 + 1 for s in range(400)}
    first = plan_slots(loads, 8)
    more = plan_slots(loads, 9, first)
    total = lambda plan: Counter({k: sum(loads[s] for s in loads if plan[s] == k) for k in set(plan.values())})
    assert max(total(first).values()) - min(total(first).values()) <= 101
    assert max(total(more).values()) < 1.05 * sum(loads.values()) / 9
    assert sum(first[s] != more[s] for s in loads) < 80


def test_sharding_by_an_edited_map(spark, docs):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    first = planned_shards(many, 8)
    assert first.count() == 4096 and {r.version for r in first.collect()} == {1}
    later = many.withColumn("doc_id", F.col("doc_id") + 1_000_000)  # rows the first map never saw
    assert shard_documents(later, plan=first).count() == 5000
    second = planned_shards(many, 9, previous=first)
    old, new = ({r.doc_id: r.shard for r in shard_documents(many, plan=plan).collect()} for plan in (first, second))
    moved = {i for i in old if old[i] != new[i]}
    assert {r.version for r in second.collect()} == {2} and set(new.values()) == set(range(9)) and len(moved) < 1000
    sizes = Counter()
    for r in many.collect():
        sizes[new[r.doc_id]] += len(r.text) + 1
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_mixing(docs, empty, rows):
    found = mixed_documents(docs).collect()
    assert len(found) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        sizes[r.doc.source] += r.size
        taken[r.doc.source] += r.size * r.copies
        target[r.doc.source] = r.target
        assert 0 <= r.copies <= 3 and r.size == len(words(r.doc.text))
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6 * sum(sizes.values())
    assert all(target[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    assert mixed_documents(empty).count() == 0


def test_mixing_tilts_rates_by_what_documents_weigh(spark):
    """Sources of many texts meet their targets, with the rates that entropy balancing gives."""
    rng = random.Random(3)
    made = [(i, "word " * rng.choice([0, 3, 30, 300, 3000]), source) for i, source in enumerate("aaaaabbbc" * 300)]
    found = mixed_documents(spark.createDataFrame(made, "doc_id bigint, text string, source string")).collect()
    for source in "abc":
        own = [r for r in found if r.doc.source == source]
        target, taken, total = own[0].target, sum(r.size * r.copies for r in own), own[0].source_size
        assert total == sum(r.size for r in own) and abs(taken - target) <= 3
        assert abs(sum(r.size * r.rate for r in own) - target) <= 1e-5 * target
        exponents = {round(math.log(r.rate) * (r.size + 100) / r.size, 3) for r in own if r.size and r.rate < 3}
        assert len(exponents) <= 1 and all(r.rate == 1 for r in own if not r.size)
        assert all(abs(r.copies - r.rate) < 2 for r in own)


def without_strings(texts):
    """Id, size, removed bytes, removed runs and digest of the rest, by counting all 200-byte strings."""
    often = Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    expected = set()
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if often[t[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        rest = bytes(c for c, g in zip(t, gone) if not g)
        expected.add((i, len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(rest).hexdigest()))
    return expected


def test_repeated_passages(docs, empty, rows):
    found = without_repeats(docs).withColumn("rest", F.sha2("rest", 256)).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == without_strings([(i, (t or "").encode()) for i, t, *_ in rows])
    assert without_repeats(empty).count() == 0


def test_passage_shared_by_many_texts(spark, monkeypatch):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    footer = letters(230)
    texts = [(i, letters(rng.randrange(300)) + footer + letters(rng.randrange(300))) for i in range(400)] + [(400, "ab" * 900), (401, letters(900))]
    compare, sizes = repeated_passages._compare, []

    def measured(stretches, length):
        sizes.append(stretches.groupBy("anchor").agg(F.sum(F.octet_length("bytes")).alias("size")).agg(F.max("size")).first()[0] or 0)
        return compare(stretches, length)

    monkeypatch.setattr(repeated_passages, "HOT_BYTES", 1500)
    monkeypatch.setattr(repeated_passages, "_compare", measured)
    found = without_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")).withColumn("rest", F.sha2("rest", 256)).collect()
    assert {tuple(r) for r in found} == without_strings([(i, t.encode()) for i, t in texts])
    assert max(sizes) <= 1500  # what one task holds at once


def test_line_repeated_in_one_text(spark):
    rng = random.Random(4)
    texts = [(n, ("".join(rng.choice("abcdefgh ") for _ in range(n)) + "\n") * 6) for n in (99, 135, 136, 137, 150)]
    found = without_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")).withColumn("rest", F.sha2("rest", 256)).collect()
    assert {tuple(r) for r in found} == without_strings([(i, t.encode()) for i, t in texts])


def test_only_stretches_that_may_repeat_are_searched(spark, monkeypatch):
    """However many anchors the sieve lets pass, texts without a repeat don't reach the search."""
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    texts = [(i, letters(700)) for i in range(40)] + [(40, (letters(120) + "\n") * 5), (41, None), (42, "")]
    compare, searched = repeated_passages._compare, []

    def counted(stretches, length):
        searched.append({bytes(r[0]) for r in stretches.select("bytes").collect()})
        return compare(stretches, length)

    monkeypatch.setattr(repeated_passages, "_marked", lambda marks, anchor: np.arange(len(anchor)))
    monkeypatch.setattr(repeated_passages, "_compare", counted)
    found = without_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")).withColumn("rest", F.sha2("rest", 256)).collect()
    assert {tuple(r) for r in found} == without_strings([(i, (t or "").encode()) for i, t in texts])
    assert searched[0] and all(s in texts[40][1].encode() for s in searched[0])


@pytest.mark.parametrize("symbols", [1, 2, 5, 256])
def test_common_prefixes(symbols):
    rng = np.random.default_rng(symbols)
    for size, length in ((1, 5), (3, 8), (90, 1), (90, 20), (400, 60)):
        text = np.append(rng.integers(1, symbols + 1, size), 0).astype(np.uint16)
        ring = [tuple(np.roll(text, -k)[:length]) for k in range(len(text))]
        order, shared = repeated_passages.common_prefixes(text, length)
        assert sorted(order) == list(range(len(text))) and [ring[k] for k in order] == sorted(ring)
        for i, (a, b) in enumerate(zip(order, order[1:]), 1):
            assert shared[i] == next((k for k, (x, y) in enumerate(zip(ring[a], ring[b])) if x != y), length)


def test_token_counts(docs, empty, rows):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("no vocabulary file")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert {(r.doc_id, r.n_tokens) for r in token_counts(docs, path).collect()} == {(i, len(model.encode(t or ""))) for i, t, *_ in rows}
    tokenizer, rng = Tokenizer(read_vocabulary(path)), random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choice("   \n\t▁aabceehinost.,<s>/01éß中😀") for _ in range(rng.randrange(50)))
        assert tokenizer.count(text) == tokenizer.count(text, size=rng.randrange(1, 9)) == len(model.encode(text))
    assert token_counts(empty, path).count() == 0


def test_languages(docs, empty):
    samples = {"aa": b"ab ba aba bab " * 400, "ee": "eé éde ede dée ".encode() * 400}
    found = {r.doc_id: r for r in languages(docs, samples).collect()}
    assert {found[i].lang_pred for i in (0, 1, 2)} == {"und"} and found[6].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert letters("½ ² Ⅷ 12") == "" and letters("½ a") == "½ a"
    assert languages(empty, samples).count() == 0 and languages(docs, {}).where("lang_pred != 'und'").count() == 0


def test_toxicity(spark, docs, empty):
    lexicon = Lexicon(["blockhead"], ["nincom"])  # mild words stand in for abuse in this test
    assert [lexicon.found[w] for w in ("blockhead", "blokhead", "nincompoop", "block", "head")] == [1, 2, 1, 0, 0]
    short = Lexicon(["dolt", "blockhead"], [])
    assert [short.found[w] for w in ("dolt", "colt", "blockhead", "plockhead", "bl0ckhead", "lockhead", "stockhead", "rockhard")] == [1, 0, 1, 2, 2, 2, 2, 0]
    assert short.features("a bl0ckhead")[1] > 0
    assert lexicon.features('he said "you blockhead" today')[2] > 0 and lexicon.features(None)[0] == 0
    texts = [(i, "such a fine day " * (i % 5) + ("you nincompoop" if i % 4 == 0 else "dear friend"), i % 4 == 0) for i in range(200)]
    table = spark.createDataFrame([(i, t, int(x)) for i, t, x in texts], "doc_id bigint, text string, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity(table.drop("toxic"), table.drop("text")).collect()}
    assert found == {i: int(x) for i, _, x in texts}
    assert toxicity(empty, table).count() == 0 and toxicity(docs, table.limit(0)).where("score > 0").count() == 0


def test_licences(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("y.py", "code"), (None, "x"), ("a/z", None)]
    files += [("a/b/own.py", "Licensed under the Apache License, Version 2.0.\n" + "code " * 20)]
    found = {r.path: (r.licence, r.inherited_from) for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", None), "a/b/c/x.py": ("MIT", "a"), "y.py": (None, None), None: (None, None), "a/z": ("MIT", "a"), "a/b/own.py": ("Apache-2.0", None),
    }


def test_time_of_a_licence_scan_follows_the_length_of_texts(spark):
    def seconds(n):
        table = spark.createDataFrame([("a/b", "some license word " * n)], "path string, text string")
        start = time.monotonic()
        assert file_licences(table).count() == 1
        return time.monotonic() - start

    short = min(seconds(500), seconds(500))
    assert seconds(30_000) < 10 * short + 10


def test_licence_texts_and_headers(spark):
    gpl = "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.\nimport os\n"
    texts = licence_texts()
    files = {f"{name}/LICENSE": (text, name) for name, (text,) in texts.items()}
    body = texts["MIT"][0][texts["MIT"][0].index("Permission") :]
    files |= {
        "1/LICENSE": ("MIT License", "MIT"),
        "2/LICENSE": ("Apache License", "Apache-2.0"),
        "3/LICENSE": ("GNU GENERAL PUBLIC LICENSE", "GPL-1.0-or-later"),
        "4/a.c": ("// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;", "MIT OR Apache-2.0"),
        "5/a.c": ("Copyright (c) 2020 Example Inc. All rights reserved.", "proprietary"),  # made up for this test
        "6/COPYING": (body, "MIT"),
        "7/a.py": (gpl + "x = 1\n" * 200, "GPL-2.0"),
        "8/a.py": ("".join(f"# {line}\n" for line in texts["BSD-2-Clause"][0].split("\n")) + "x = 1\n" * 200, "BSD-2-Clause"),
        "9/a.txt": ("A driving license is free of charge for the old.", None),
    }
    table = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    assert {r.path: r.licence for r in file_licences(table).collect()} == {path: name for path, (_, name) in files.items()}
