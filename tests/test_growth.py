"""Streams, merges and fits whose work must grow with the data, not with the number of files, merges or settings."""

import datetime as dt
import os
from threading import Event

import pytest
from pyspark.sql import functions as F

from tabular_learn.operators.features import SITE_NUMERIC
from tabular_learn.operators.learners import Settings, fit
from tabular_learn.plans import experiments, site_models, sites
from tabular_learn.sources.bucketed import FAN, BucketedTable
from tabular_learn.streaming.files import tsv_stream_ingest
from tabular_learn.streaming.predictions import prediction_stream_metrics
from tabular_learn.streaming.sites import site_scoring_stream, site_stream_ingest
from tests.helpers import lines_df, write_tables

T0 = dt.datetime(2026, 1, 1)
STREAMS = [
    (prediction_stream_metrics, "predictions"),
    (site_stream_ingest, "site_features"),
    (site_scoring_stream, "site_features"),
    (tsv_stream_ingest, "tsv_lines"),
]


@pytest.mark.parametrize("job, table", STREAMS)
def test_small_files_share_a_micro_batch(spark, sf0001, tmp_path, job, table):
    for name in {table, "model_runs"}:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(6).write.parquet(f"{tmp_path}/in/{name}.parquet")
    job(spark, f"{tmp_path}/in", state_dir=f"{tmp_path}/state")
    commits = [c for c in os.listdir(f"{tmp_path}/state/checkpoint/commits") if c.isdigit()]
    assert len(commits) == 1


def test_many_merges_seldom_rewrite_a_row(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), buckets=2)
    n = FAN + 2
    for i in range(n):
        new = spark.range(i * 100, (i + 1) * 100).select(F.col("id").alias("site_id"), F.lit(T0).alias("loaded_at"), F.lit(i).alias("v"))
        late = spark.createDataFrame([(0, T0 + dt.timedelta(days=(i * 3) % n), i)], "site_id bigint, loaded_at timestamp, v int")
        table.merge(new.where("site_id > 0").union(late))
    assert table.read().count() == n * 100 and table.read(3).count() == 300
    assert table.read().where("site_id = 0").first().v == max(range(n), key=lambda i: (i * 3) % n)
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/t/data").count() < 2 * n * 100


def test_monthly_merges_write_each_row_once(spark, sf0001, tmp_path):
    rows = sites.sites(spark, sf0001)
    merged = sites.site_merge_upsert(spark, sf0001, table_dir=f"{tmp_path}/t")
    assert merged.count() == rows.select("site_id").distinct().count()
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/t/data").count() <= rows.count()


def test_profile_deals_out_values_apart_from_other_aggregates(spark):
    depths = [None, float("nan"), 0.0, -0.0, float("inf"), 2.0, 2.0]
    rows = [(i, T0, d) for i, d in enumerate(depths)] + [(6, T0, 2.0), (5, T0 - dt.timedelta(days=1), 9.0)]
    others = [F.lit(None).cast("double").alias(c) for c in SITE_NUMERIC if c != "depth"]
    table = spark.createDataFrame(rows, "site_id bigint, loaded_at timestamp, depth double").select("*", *others)
    profile = sites.site_feature_profile(spark, write_tables(spark, {"site_features": table}))
    found = {r["column"]: (r.n, r.n_null, r.n_nan, r.min, r.max, r.n_distinct) for r in profile.collect()}
    assert found == {c: (7, 7, 0, None, None, 0) for c in SITE_NUMERIC} | {"depth": (7, 1, 1, 0.0, float("inf"), 3)}
    plan = profile._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not any("count(distinct " in step and "stddev_samp(" in step for step in plan)
    assert sites.site_feature_profile(spark, write_tables(spark, {"site_features": table.limit(0)})).isEmpty()


def test_forests_of_a_grid_share_one_layout(spark, sf0001, monkeypatch):
    owner = next(c for c in type(spark.range(1)).__mro__ if "repartition" in vars(c))
    real, calls = owner.repartition, []
    monkeypatch.setattr(owner, "repartition", lambda self, *a: calls.append(a) or real(self, *a))
    split = site_models.classification_split(spark, sf0001)
    grid = site_models.forest_param_grid(spark, sf0001, num_trees=(3, 5), max_depths=(2, 4)).collect()
    assert len(calls) == 1
    settings = site_models.FOREST.with_defaults(num_trees=5, max_depth=4)
    scored = site_models.fit_and_score(split, settings)[1]
    alone = scored.agg(F.avg((F.col("prediction") != F.col("label")).cast("double"))).first()[0]
    assert abs(next(r.test_error for r in grid if (r.num_trees, r.max_depth) == (5, 4)) - alone) < 1e-12


def test_learners_compared_share_one_layout(spark, sf0001, monkeypatch):
    owner = next(c for c in type(spark.range(1)).__mro__ if "repartition" in vars(c))
    real, calls = owner.repartition, []
    monkeypatch.setattr(owner, "repartition", lambda self, *a: calls.append(a) or real(self, *a))
    monkeypatch.setattr(site_models, "COMPARED", (site_models.FOREST, site_models.BOOSTED.with_defaults(max_iter=2)))
    found = site_models.algorithm_comparison_sites(spark, sf0001).collect()
    assert len(calls) == 1 and len(found) == 2 and all(r.error_message is None for r in found)


def test_a_slow_experiment_holds_up_no_other():
    last, n = Event(), 100
    seen = []

    def run(request):
        if request == 0:
            assert last.wait(30)  # ends only after all others
        seen.append(request)
        if len(seen) == n - 1:
            last.set()

    experiments._run_all(run, iter(range(n)), 2)
    assert sorted(seen) == list(range(n)) and seen[-1] == 0


@pytest.mark.parametrize("algorithm, trees", [
    ("Random Forest for Classification", 7), ("Random Forest for Regression", 7),
    ("Gradient Boosted Trees for Classification", 2), ("Gradient Boosted Trees for Regression", 2),
])
def test_a_fit_makes_no_object_per_tree(spark, algorithm, trees):
    rows = spark.range(60).select("id", (F.col("id") % 2).cast("double").alias("label"), F.array(F.col("id").cast("double")).alias("features"))
    model = fit(rows, Settings(algorithm, num_trees=7, max_iter=2), key_col="id")
    assert "trees" not in vars(model)
    assert len(model.trees) == model.getNumTrees == trees


def test_results_of_many_experiments_are_written_together(spark, tmp_path, monkeypatch):
    n, base, state = 4, str(tmp_path / "in"), str(tmp_path / "state")
    lines_df(spark, {1: "a\ty\n" + "\n".join(f"{i % 7}\t{i % 2}" for i in range(60))}).write.parquet(f"{base}/tsv_lines.parquet")
    spark.createDataFrame([(1, "/x/1.tsv")], "file_id bigint, path string").write.parquet(f"{base}/tsv_files.parquet")
    algorithms = ["Random Forest for Classification", "Linear model for Regression"]
    spark.createDataFrame(
        [(i, 1, None, "y", algorithms[i % 2], [], None) for i in range(n)],
        "experiment_id bigint, train_file_id bigint, test_file_id bigint, label_name string, algorithm string, "
        "params array<struct<name string, value string>>, test_labeled boolean",
    ).write.parquet(f"{base}/experiments.parquet")

    with monkeypatch.context() as stopped:
        stopped.setattr(experiments, "_record", lambda *a: 1 / 0)
        rows = experiments.experiment_batch(spark, base, state).collect()
        assert len(rows) == n and all(r.n_test and r.test_error is None and r.mse is None for r in rows)
    monkeypatch.setattr(experiments, "fit", None)  # what was scored before the stop isn't trained again
    rows = experiments.experiment_batch(spark, base, state).collect()
    assert sorted((r.experiment_id, r.test_error is None, r.mse is None) for r in rows) == [(i, i % 2 == 1, i % 2 == 0) for i in range(n)]
    assert len(os.listdir(f"{state}/results")) == 1
