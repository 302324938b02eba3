"""Streams fed in several arrivals, late bad lines, and restarts that must not lose or repeat."""

import os
import tempfile

from pyspark.sql import functions as F

from tabular_learn.plans import experiments
from tabular_learn.plans.files import tsv_scan_all
from tabular_learn.streaming.files import tsv_stream_ingest
from tabular_learn.streaming.predictions import prediction_stream_metrics
from tabular_learn.plans.runs import confusion_cells_by_run
from tests.helpers import lines_df


def _arrive(df, folder, parts):
    """Append ``df`` to the stream folder as one more Parquet file per part."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(folder)


def test_tsv_stream_withdraws_a_file_when_a_late_line_is_bad(spark):
    base = tempfile.mkdtemp(prefix="tl-stream-")
    src = f"{base}/tsv_lines.parquet"
    lines = lines_df(spark, {1: "a\tb\n1\t2\n3\t4", 2: "c\n5\n6"})
    # first arrival: data lines before their headers; second: headers; third: a bad line for file 1
    _arrive(lines, src, [lines.where("line_no > 1"), lines.where("line_no = 1")])
    state = tempfile.mkdtemp(prefix="tl-state-")
    first = {(r["file_id"], r["line_no"]) for r in tsv_stream_ingest(spark, base, state_dir=state).collect()}
    assert first == {(1, 2), (1, 3), (2, 2), (2, 3)}
    late = spark.createDataFrame([(1, 4, "x\ty")], "file_id bigint, line_no bigint, line string")
    late.coalesce(1).write.mode("append").parquet(src)
    again = {(r["file_id"], r["line_no"]) for r in tsv_stream_ingest(spark, base, state_dir=state).collect()}
    assert again == {(2, 2), (2, 3)}
    # a restart with nothing new changes nothing
    assert {(r["file_id"], r["line_no"]) for r in tsv_stream_ingest(spark, base, state_dir=state).collect()} == again
    batch = {(r["file_id"], r["line_no"]) for r in tsv_scan_all(spark, base).collect()}
    assert batch == again


def test_prediction_stream_counts_repeats_once_across_arrivals(spark, sf0001):
    preds = spark.read.parquet(os.path.join(sf0001, "predictions.parquet"))
    runs = spark.read.parquet(os.path.join(sf0001, "model_runs.parquet"))
    base = tempfile.mkdtemp(prefix="tl-stream-")
    runs.write.parquet(f"{base}/model_runs.parquet")
    src = f"{base}/predictions.parquet"
    # the same rows arrive twice, far apart, split differently each time
    _arrive(preds, src, [preds.where("site_id % 2 = 0"), preds.where("site_id % 2 = 1")])
    state = tempfile.mkdtemp(prefix="tl-state-")
    prediction_stream_metrics(spark, base, state_dir=state)
    _arrive(preds, src, [preds.where("site_id % 3 = 0"), preds.where("site_id % 3 <> 0")])
    got = sorted(tuple(r) for r in prediction_stream_metrics(spark, base, state_dir=state).collect())
    want = sorted(tuple(r) for r in confusion_cells_by_run(spark, sf0001).collect())
    assert got == want


def test_experiment_batch_restart_repeats_nothing(spark, sf0001):
    state = tempfile.mkdtemp(prefix="tl-batch-")
    first = sorted(tuple(r) for r in experiments.experiment_batch(spark, sf0001, state_dir=state).collect())
    n_files = sum(len(fs) for _, _, fs in os.walk(f"{state}/results"))
    second = sorted(tuple(r) for r in experiments.experiment_batch(spark, sf0001, state_dir=state).collect())
    assert first == second
    assert sum(len(fs) for _, _, fs in os.walk(f"{state}/results")) == n_files
    v = {r["experiment_id"]: (r["status"], r["reason"]) for r in experiments.experiment_validation(spark, sf0001).collect()}
    assert {r[0]: (r[1], r[2]) for r in first} == v
    rejected = [r for r in first if r[1] == "rejected"]
    assert all(x is None for r in rejected for x in r[3:])


def test_experiment_batch_takes_new_requests_and_retries(spark, monkeypatch):
    base, state = tempfile.mkdtemp(prefix="tl-base-"), tempfile.mkdtemp(prefix="tl-batch-")
    body = "a\tb\ty\n" + "\n".join(f"{i % 7}\t{i % 3}\t{i % 2}" for i in range(60))
    negative = "a\ty\n" + "\n".join(f"{-i}\t{i % 2}" for i in range(20))
    lines_df(spark, {1: body, 2: negative}).write.parquet(f"{base}/tsv_lines.parquet")
    spark.createDataFrame([(1, "/x/1.tsv"), (2, "/x/2.tsv"), (3, "/x/3.tsv")], "file_id bigint, path string").write.parquet(f"{base}/tsv_files.parquet")
    schema = (
        "experiment_id bigint, train_file_id bigint, test_file_id bigint, label_name string, algorithm string, "
        "params array<struct<name string, value string>>, test_labeled boolean, submitted_at timestamp"
    )
    forest, bayes = "Random Forest for Classification", "Naive Bayes for Classification"

    def submit(*requests):
        rows = [(i, f, t, "y", a, p, labelled, None) for i, f, t, a, p, labelled in requests]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{base}/experiments.parquet")

    def run():
        rows = experiments.experiment_batch(spark, base, state_dir=state).collect()
        assert len({r.experiment_id for r in rows}) == len(rows)
        return {r.experiment_id: r for r in rows}

    submit((1, 1, None, forest, [], None), (2, 2, None, bayes, [], None), (3, 1, None, forest, [("maxBins", "0")], None))
    real, calls = experiments.fit, []

    def lost_worker(*args, **kw):
        calls.append(1)
        if len(calls) <= 2:
            raise RuntimeError("worker lost")
        return real(*args, **kw)

    monkeypatch.setattr(experiments, "fit", lost_worker)
    first = run()  # experiment 1 fails twice and stays open, with its counts
    assert first[1].test_error is None and first[1].n_train + first[1].n_test == 60
    assert first[2].n_train + first[2].n_test == 20 and first[2].status == "ok" and first[2].test_error is None
    lines_df(spark, {3: body}).write.mode("append").parquet(f"{base}/tsv_lines.parquet")
    submit((4, 3, 1, forest, [], True), (5, 9, None, forest, [], None), (1, 1, None, forest, [], None))
    second = run()
    assert set(second) == {1, 2, 3, 4, 5} and second[5].reason == "missing_file"
    assert second[1].test_error is not None and (second[4].n_train, second[4].n_test) == (60, 60) and len(calls) == 4
    failures = {r.experiment_id: r.reason for r in experiments.experiment_failures(spark, base).collect()}
    assert failures == {2: "bad_feature", 3: "bad_setting"}
    report = {r.experiment_id: r for r in experiments.experiment_report(spark, base, state).collect()}
    assert set(report) == {1, 4} and len(calls) == 4
    for r in report.values():
        assert sum(map(sum, r.confusion)) == r.n_test and len(r.confusion) == len(r.classes)
        assert abs(sum(row[i] for i, row in enumerate(r.confusion)) / r.n_test - r.precision) < 1e-12
    # the file that request 5 lacked arrives
    lines_df(spark, {9: body}).write.mode("append").parquet(f"{base}/tsv_lines.parquet")
    spark.createDataFrame([(9, "/x/9.tsv")], "file_id bigint, path string").write.mode("append").parquet(f"{base}/tsv_files.parquet")
    third = run()
    assert third[5].status == "ok" and third[5].test_error is not None and len(calls) == 5
    assert {i: third[i] for i in (1, 2, 3, 4)} == {i: second[i] for i in (1, 2, 3, 4)}
    assert set(r.experiment_id for r in experiments.experiment_report(spark, base, state).collect()) == {1, 4, 5}


def test_site_stream_keeps_newest_when_older_versions_arrive_late(spark, sf0001):
    from tabular_learn.plans.sites import site_latest_version
    from tabular_learn.streaming.sites import site_stream_ingest

    rows = spark.read.parquet(os.path.join(sf0001, "site_features.parquet"))
    base = tempfile.mkdtemp(prefix="tl-stream-")
    src = f"{base}/site_features.parquet"
    median = rows.approxQuantile("site_id", [0.5], 0.0)[0]
    newest_first = rows.orderBy(F.desc("loaded_at"))
    # newest deliveries of half the sites first, then everything (older versions late, repeats included)
    _arrive(rows, src, [newest_first.where(F.col("site_id") < median), rows])
    state = tempfile.mkdtemp(prefix="tl-state-")
    got = sorted(tuple(r) for r in site_stream_ingest(spark, base, state_dir=state).collect())
    want = sorted(tuple(r) for r in site_latest_version(spark, sf0001).collect())
    assert len(got) == len(want)
    assert [g[0] for g in got] == [w[0] for w in want]
    assert [g[-1] for g in got] == [w[-1] for w in want]


def test_request_stream_ignores_a_late_resubmission(spark, sf0001):
    from tabular_learn.streaming.requests import experiment_request_stream

    base = tempfile.mkdtemp(prefix="tl-stream-")
    for t in ("tsv_files", "tsv_lines"):
        spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).write.parquet(f"{base}/{t}.parquet")
    exps = spark.read.parquet(os.path.join(sf0001, "experiments.parquet"))
    src = f"{base}/experiments.parquet"
    state = tempfile.mkdtemp(prefix="tl-state-")
    _arrive(exps, src, [exps])
    first = sorted(tuple(r) for r in experiment_request_stream(spark, base, state_dir=state).collect())
    _arrive(exps, src, [exps.limit(3)])  # the same requests submitted again, later
    second = sorted(tuple(r) for r in experiment_request_stream(spark, base, state_dir=state).collect())
    assert first == second
    want = sorted(tuple(r) for r in experiments.experiment_validation(spark, sf0001).collect())
    assert second == want


def test_predictions_follow_corrections(spark, sf0001):
    from tabular_learn.operators.features import SITE_FEATURES, all_usable
    from tabular_learn.plans.site_models import rf_classifier_sites
    from tabular_learn.plans.sites import site_latest_version
    from tabular_learn.streaming.sites import site_scoring_stream

    rows = spark.read.parquet(os.path.join(sf0001, "site_features.parquet"))
    base, state = tempfile.mkdtemp(prefix="tl-stream-"), tempfile.mkdtemp(prefix="tl-state-")
    src = f"{base}/site_features.parquet"
    _arrive(rows, src, [rows])
    first = {r.site_id: (r.loaded_at, r.prediction) for r in site_scoring_stream(spark, base, state).collect()}
    usable = {r.site_id: r.loaded_at for r in site_latest_version(spark, sf0001).where(all_usable(SITE_FEATURES)).collect()}
    assert {i: at for i, (at, _) in first.items()} == usable
    assert all(first[r.site_id][1] == r.prediction for r in rf_classifier_sites(spark, sf0001).collect())
    # one site loses a feature, then an older complete version of it arrives late; another one is repeated
    lost, kept = sorted(first)[:2]
    newer = rows.where(F.col("site_id") == lost).limit(1).withColumns({"depth": F.lit(None).cast("double"), "loaded_at": F.lit("2027-01-01").cast("timestamp")})
    _arrive(rows, src, [newer])
    second = {r.site_id for r in site_scoring_stream(spark, base, state).collect()}
    assert second == set(first) - {lost}
    _arrive(rows, src, [rows.where(F.col("site_id").isin(lost, kept))])
    third = {r.site_id: (r.loaded_at, r.prediction) for r in site_scoring_stream(spark, base, state).collect()}
    assert third == {i: first[i] for i in second} and len(os.listdir(f"{state}/models")) == 2  # the forest is fitted once
