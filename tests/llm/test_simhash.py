"""Fingerprints and their links against brute force. All texts are invented."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabular_learn.llm import simhash
from tabular_learn.llm.simhash import close_pairs, fingerprint, shingles, similar_documents, similar_fingerprints


def plain_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[k : k + width] for k in range(len(words) - width + 1)] or ([words] if words else [])
    hashes = [xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def odd_texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéÉZ") for _ in range(rng.randrange(1, 6))) for _ in range(300)]
    text = lambda n: rng.choice(" \n").join(rng.choice(words) for _ in range(n))
    texts = [None, "", " \t\v", " ", "one", "ONE", "one two", "one  two\n", "a b c", "a b c d", "x y " * 3000]
    for _ in range(12):
        base = text(rng.choice([5, 60, 400])).split()
        for _ in range(8):  # near copies
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + [text(rng.randrange(1, 80)) for _ in range(60)]


def components(codes, most=2):
    """Smallest id reachable from each of the (id, code) pairs."""
    group = list(range(len(codes)))
    for i, (_, a) in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j][1]).bit_count() <= most:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (i, _), g in zip(codes, group):
        least[g] = min(i, least.get(g, i))
    return [least[g] for g in group]


@pytest.mark.parametrize("chunk", [1 << 20, 7])
def test_fingerprints(monkeypatch, chunk):
    monkeypatch.setattr(simhash, "_CHUNK", chunk)
    for text in odd_texts()[:80]:
        if chunk > 7 or len(text or "") < 2000:
            assert fingerprint((text or "").encode()) == plain_fingerprint(text)
    assert list(shingles(b"A b", 1)) == [b"a", b"b"] and list(shingles(b"a b", 5)) == [b"a b"]


@pytest.mark.parametrize("n", [1, 15, 17, 700])
def test_index_finds_all_close_pairs(n):
    rng = random.Random(n)
    centres = [rng.getrandbits(64) for _ in range(5)]
    codes = {rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(n)}
    groups = {c: c >> 60 & 3 for c in codes}  # only codes of one group are compared
    ordered = sorted(codes, key=lambda c: (groups[c], simhash_rank(c)))
    found = {(i, j) for a, b in close_pairs(np.array(ordered, dtype=np.uint64), np.array([groups[c] for c in ordered]), 2) for i, j in zip(a.tolist(), b.tolist())}
    near = lambda a, b: groups[a] == groups[b] and (a ^ b).bit_count() <= 2
    assert found == {(i, j) for j, b in enumerate(ordered) for i, a in enumerate(ordered[:j]) if near(a, b)}


def simhash_rank(code):
    for shift in (1, 2, 4, 8, 16, 32):
        code ^= code >> shift
    return code


@pytest.mark.parametrize("meeting", [1 << 15, 8])
def test_whole_table(spark, tmp_path, monkeypatch, meeting):
    monkeypatch.setattr(simhash, "MEETING", meeting)  # with 8, values that gather more are split further
    texts = odd_texts()
    docs = spark.createDataFrame([(i + 100, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string, rank int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    codes = [(i + 100, plain_fingerprint(t)) for i, t in enumerate(texts)]
    expected = {(i, f"{c:016x}", g) for (i, c), g in zip(codes, components(codes))}
    found = similar_documents(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(texts)
    assert len({g for _, _, g in expected}) < len({c for _, c in codes})  # some different codes are linked


def test_rows_without_id_repeats_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (None, "other words")], "doc_id bigint, text string")
    assert sorted((str(r.doc_id), r.component_id) for r in similar_fingerprints(docs).where("component_id is not null").collect()) == [("3", 3), ("3", 3), ("None", 3)]
    assert similar_fingerprints(docs).count() == 4 and similar_fingerprints(docs.where(F.lit(False))).count() == 0
