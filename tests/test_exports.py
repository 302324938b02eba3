"""Exports read back to the values they were made from; label selection by any column."""

import re

from tests.compare import assert_same
from tabular_learn.plans import sites


def test_select_label_any_column(spark, sf001):
    assert_same(sites.select_label(spark, sf001, "phylop"), sf001, sites.select_label_sql("phylop"))
    assert_same(sites.select_label(spark, sf001, "depth"), sf001, sites.select_label_sql("depth"))


def test_labeled_point_text_reads_back(spark, sf001):
    text = {r["site_id"]: r["text"] for r in sites.write_labeled_points(spark, sf001).collect()}
    rows = {r["site_id"]: r for r in sites.training_rows_view(spark, sf001).collect()}
    assert set(text) == set(rows)
    pattern = re.compile(r"^\((.+),\[(.+)\]\)$")
    for site_id, line in text.items():
        m = pattern.match(line)
        assert m, line
        assert float(m.group(1)) == rows[site_id]["label"]
        assert [float(x) for x in m.group(2).split(",")] == list(rows[site_id]["features"])
        assert "E+" not in line and "e" not in line.replace("E", "")
