"""The tab-separated file model on hand-made files, one case per dialect rule."""

import pytest
from pyspark.sql import functions as F

from tabular_learn.sources import tsv
from tests.helpers import lines_df

CASES = {
    "repeated header": ("1\t2\ny\ta\n0\t3", [[1.0, 2.0], [0.0, 3.0]]),
    "trailing tab": ("1\t2\t", [[1.0, 2.0]]),
    "crlf": ("1\t2\r\n0\t3", [[1.0, 2.0], [0.0, 3.0]]),
    "number forms": (" 1 \t1e3\n0\t2d\n.5\t0x1p3\n+1.5f\t-inf", [[1.0, 1000.0], [0.0, 2.0], [0.5, 8.0], [1.5, float("-inf")]]),
    "header only": ("", []),
    "blank line": ("1\t2\n\n0\t3", "blank"),
    "empty cell": ("\t2", "cell"),
    "missing-value token": ("1\tNA", "cell"),
    "quoted number": ('"1"\t2', "cell"),
    "short row": ("1", "width"),
    "long row": ("1\t2\t3", "width"),
    "tabs only": ("\t\t", "blank"),
}


def _file(body: str) -> str:
    return "y\ta" + ("\n" + body if body else "")


@pytest.mark.parametrize("name", list(CASES))
def test_dialect(spark, name):
    body, expected = CASES[name]
    text = _file(body)
    if name == "crlf":
        text = "y\ta\r\n" + body
    lines = lines_df(spark, {7: text})
    classified = tsv.classify_lines(lines)
    reasons = [r["reason"] for r in classified.where(F.col("reason").isNotNull()).collect()]
    if isinstance(expected, str):
        assert reasons and reasons[0] == expected
        assert tsv.parsed_rows(classified).count() == 0
    else:
        assert reasons == []
        rows = sorted(tsv.parsed_rows(classified).collect(), key=lambda r: r["line_no"])
        assert [list(r["values"]) for r in rows] == expected


def test_header_repeat_ignores_trailing_tabs_and_cr(spark):
    lines = lines_df(spark, {1: "y\ta\n1\t2\ny\ta\t\t\r\n0\t3"})
    c = tsv.classify_lines(lines)
    assert c.where("is_header_repeat").count() == 1
    assert c.where("reason is not null").count() == 0


def test_nan_words_and_signs(spark):
    lines = lines_df(spark, {1: "y\ta\nNaN\tnan\nInfinity\t-Infinity\n-nan\tinf"})
    rows = sorted(tsv.parsed_rows(tsv.classify_lines(lines)).collect(), key=lambda r: r["line_no"])
    vals = [list(r["values"]) for r in rows]
    assert all(v != v for v in vals[0])
    assert vals[1] == [float("inf"), float("-inf")]
    assert vals[2][0] != vals[2][0] and vals[2][1] == float("inf")


def test_read_tsv_folder_fails_even_when_counting(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part-00000.txt").write_text("y\ta\n1\t2\n")
    (path / "part-00001.txt").write_text("y\ta\n1\tx\n")
    with pytest.raises(Exception):
        tsv.read_tsv(spark, str(path)).count()


def test_read_tsv_folder_reads_parts_and_drops_repeated_headers(spark, tmp_path):
    path = tmp_path / "good"
    path.mkdir()
    (path / "part-00000.txt").write_text("y\ta\n1\t2\n")
    (path / "part-00001.txt").write_text("y\ta\n0\t3\r\n")
    got = sorted(tuple(r["values"]) for r in tsv.read_tsv(spark, str(path)).collect())
    assert got == [(0.0, 3.0), (1.0, 2.0)]


def test_scan_fails_on_count(spark, tmp_path):
    from tabular_learn.plans.files import tsv_scan
    from tests.helpers import write_tables

    base = write_tables(spark, {"tsv_lines": lines_df(spark, {5: "y\ta\n1\t2\n1\tbad"})})
    with pytest.raises(Exception):
        tsv_scan(spark, base, file_id=5).count()
