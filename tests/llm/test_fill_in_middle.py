"""Fill-in-the-middle texts against plain slicing, and their exact way back. All texts are invented."""

import hashlib
import random

from pyspark.sql import functions as F

from tabular_learn.llm.fill_in_middle import document_fill_in_middle, fill_in_middle, rearranged, restored, rotate


def expected(i, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return i, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return i, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return i, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_rows():
    rng = random.Random(1)
    texts = [None, "", " ", "a", "é", "<P", "x<S>y", "P><S", "<<M", "中文😀" * 50_000, "\0\r\n"]
    texts += ["".join(rng.choice("ab<>PSM é😀\n") for _ in range(rng.randrange(60))) for _ in range(500)]
    return [(i, t, "x", "y") for i, t in enumerate(texts)]


def test_rotation_trades_neighbouring_blocks():
    for size in (0, 1, 2, 5, 200_001):
        for border in {0, size // 3, size}:
            data = bytearray(random.Random(size).randbytes(size + 4))
            wanted = data[:2] + data[2 + border : 2 + size] + data[2 : 2 + border] + data[2 + size :]
            rotate(data, 2, 2 + border, 2 + size)
            assert data == wanted


def test_every_form_leads_back():
    for i, text, *_ in odd_rows():
        made = rearranged((text or "").encode(), str(i))
        assert restored(made[4], made[1]) == (text or "").encode()


def test_whole_table(spark, tmp_path):
    rows = odd_rows()
    rows += [rows[9], rows[20]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string, key string").repartition(3)
    assert sorted(map(tuple, fill_in_middle(docs).collect()), key=lambda r: r[0]) == sorted((expected(i, t) for i, t, *_ in rows), key=lambda r: r[0])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_fill_in_middle(spark, str(tmp_path)).collect()}
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert {i: (found[i].output_sha256, found[i].restored_sha256) for i in found} == {i: (sha(expected(i, t)[5]), sha(t)) for i, t, *_ in rows}


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "some words"), (None, None)], "doc_id bigint, text string")
    assert {r.n for r in fill_in_middle(docs).collect()} == {10, 0}
    assert fill_in_middle(docs.where(F.lit(False))).count() == 0
