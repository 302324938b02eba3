"""A labelled test file with fewer columns than its training file rejects its request and stops no other."""

import pytest

from tabular_learn.plans import experiments, file_studies
from tabular_learn.streaming.requests import experiment_request_stream
from tests.helpers import lines_df, write_tables

# Each job and the values of its first column: request ids, or the lines of the test file.
JOBS = [
    (experiments.experiment_validation, {1, 2, 3, 4, 5}),
    (experiments.experiment_batch, {1, 2, 3, 4, 5}),
    (experiments.experiment_failures, {5}),
    (experiments.experiment_confusion_cells, {1, 2}),
    (experiments.experiment_label_balance, {1, 2, 4, 5}),
    (experiments.experiment_report, {1, 2}),
    (experiment_request_stream, {1, 2, 3, 4, 5}),
    (experiments.experiment_test_rows, {2, 4}),
    (experiments.experiment_training_rows, {1, 2, 4, 5}),
    (experiments.holdout_experiment, {2}),
    (file_studies.holdout_file_check, {2, 4}),
    (experiments.relabel_test_file, set(range(2, 42))),
    (experiments.score_unlabeled_file, {4}),
    (experiments.split_experiment, {1}),
    (experiments.train_test_split_random, {1, 5}),
]


@pytest.fixture(scope="module")
def base(spark):
    rows = [(i % 7, i % 3, i % 2) for i in range(40)]
    full = "\n".join(["a\tb\ty", *(f"{a}\t{b}\t{y}" for a, b, y in rows)])
    narrow = "\n".join(["a\tb", *(f"{a}\t{b}" for a, b, _ in rows)])
    forest = "Random Forest for Classification"
    requests = [
        (1, 1, None, "y", forest, [], None), (2, 1, 2, "y", forest, [], True), (3, 1, 3, "y", forest, [], True),
        (4, 1, 4, "y", forest, [], False), (5, 1, None, "y", forest, [("maxBins", "0")], None),
    ]
    schema = (
        "experiment_id bigint, train_file_id bigint, test_file_id bigint, label_name string, algorithm string, "
        "params array<struct<name string, value string>>, test_labeled boolean"
    )
    return write_tables(spark, {
        "tsv_lines": lines_df(spark, {1: full, 2: full, 3: narrow, 4: narrow}),
        "tsv_files": spark.createDataFrame([(i, f"/x/{i}.tsv") for i in range(1, 5)], "file_id bigint, path string"),
        "experiments": spark.createDataFrame(requests, schema),
    })


def test_the_narrow_file_is_the_reason(spark, base):
    reasons = {r.experiment_id: r.reason for r in experiments.experiment_validation(spark, base).collect()}
    assert reasons == {1: None, 2: None, 3: "width_mismatch", 4: None, 5: None}


@pytest.mark.parametrize("job, found", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_other_requests_go_on(spark, base, job, found):
    assert {r[0] for r in job(spark, base).collect()} == found
