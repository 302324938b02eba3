"""The distributed manifest against one tree built in plain Python. All rows are invented."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabular_learn.llm.merkle_manifest import document_manifest, merkle_manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, n string, tree string, digest string"


def H(*inputs):
    return hashlib.sha256("".join(inputs).encode()).hexdigest()


def leaf(row):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The top, and each node's (before, after) level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            s = p // 16 * 16
            ways[i].append((nodes[s:p], nodes[p + 1 : s + 16]))
            at[i] = p // 16
        nodes = [H(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def lowered(text):
    return text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(r) for r in sorted(groups[s], key=lambda r: r[0])]) for s in names}
    root, outer = climb([trees[s][0] for s in names])
    out = set()
    for s, above in zip(names, outer):
        for row, way in zip(sorted(groups[s], key=lambda r: r[0]), trees[s][1]):
            changed = zlib.crc32(str(row[0]).encode()) % 5 == 0
            digest = leaf(row[:4] + (lowered(row[4]),)) if changed else leaf(row)
            for before, after in way + above:
                digest = H(*before, digest, *after)
            proof = H(*(d for before, after in way + above for d in before + after))
            out.add((row[0], leaf(row), trees[s][0], root, proof, digest, digest == root))
    return out


def made_rows(n, sources):
    rng = random.Random(n)
    texts = [None, "", "ABC é", "all lower", "Ünder X\n"]
    ids = rng.sample(range(-50, 10 * n), n)
    return [(i, rng.choice(sources), rng.choice(["en", None]), rng.choice([None, 3]), rng.choice(texts)) for i in ids]


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


def test_all_documents(spark, tmp_path):
    rows = made_rows(300, [None, "", "=", "é", "z", "Z"] + ["hot"] * 6 + [f"s{k}" for k in range(30)])
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_manifest(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {tuple(r) for r in found.collect()} == expected(rows)


@pytest.mark.parametrize("levels, n", [(1, 300), (3, 9000)])
def test_trees_of_several_blocks(spark, levels, n):
    rows = made_rows(n, [None] + ["hot"] * 9)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", "ABCX", "abcx")).otherwise(F.col("text"))
    found = merkle_manifest(table(spark, rows), COLUMNS, received={"text": changed}, levels=levels)
    assert {tuple(r) for r in found.collect()} == expected(rows)


def test_one_repeated_and_no_rows(spark):
    one = spark.createDataFrame([(None, None, None, None, None)], "doc_id bigint, source string, lang string, n_chars bigint, text string")
    (row,) = merkle_manifest(one, COLUMNS).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == H("-----") and row.proof_sha256 == H("") and row.verified
    twice = merkle_manifest(one.union(one), COLUMNS).collect()
    assert len(twice) == 2 and all(r.verified and r.root == H(row.leaf, row.leaf) for r in twice)
    assert merkle_manifest(one.where(F.lit(False)), COLUMNS).count() == 0
