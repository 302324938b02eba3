"""Checks of test files against their training files, on small made-up files."""

from pyspark.sql import functions as F

from tabular_learn.plans.file_studies import holdout_file_check
from tests.helpers import lines_df, write_tables

FILES = {
    1: "a\tb\tclass\n1\t0.0\t0\n1\t0\t1\n2\t0\t0\n4\tNaN\t1",
    2: "a\tb\tclass\n2.0\t-0.0\t1\n3\t0\t0",
    3: "a\tb\n4.0\tnan\n1e0\t0\n1\t0\n2\t0",  # the training rows without labels, in another order and spelling
    4: "a\tb\tclass",
}


def test_repeated_rows_and_distances(spark):
    requests = [(10, 1, 2, True), (11, 1, 2, None), (12, 1, 3, False), (13, 1, 4, True), (14, 1, 1, True), (15, 1, None, None), (16, 1, 9, True)]
    experiments = spark.createDataFrame(requests, "experiment_id bigint, train_file_id bigint, test_file_id bigint, test_labeled boolean").withColumns({
        "label_name": F.lit("class"), "algorithm": F.lit("Random Forest for Classification"), "submitted_at": F.lit("2026-01-01").cast("timestamp"),
        "params": F.from_json(F.lit("[]"), "array<struct<name string, value string>>"),
    })
    catalogue = spark.createDataFrame([(i, f"/{i}") for i in FILES], "file_id bigint, path string")
    base = write_tables(spark, {"experiments": experiments, "tsv_files": catalogue, "tsv_lines": lines_df(spark, FILES)})
    found = {r.experiment_id: tuple(r)[1:] for r in holdout_file_check(spark, base).collect()}
    assert found == {
        10: (4, 2, 1, [0.5, 0.25]),
        11: (4, 2, 1, [0.5, 0.25]),
        12: (4, 4, 4, [0.0, 0.0]),
        13: (4, 0, 0, None),
        14: (4, 4, 4, [0.0, 0.0]),
    }
