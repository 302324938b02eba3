"""Run studies on made-up runs whose answers are known, and against plain resampling."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_learn.operators.curves import place_among
from tabular_learn.operators.features import SITE_FEATURES
from tabular_learn.plans import run_studies
from tests.compare import assert_same
from tests.helpers import write_tables

RUNS = "run_id bigint, task string, num_classes int"
SCORED = "run_id bigint, site_id bigint, label double, prediction double, score double, scored_at timestamp"


def tables(spark, runs, rows, **more):
    named = spark.createDataFrame(runs, RUNS).withColumn("algorithm", F.lit("any"))
    return write_tables(spark, {"model_runs": named, "predictions": spark.createDataFrame(rows, SCORED), **more})


def test_place_among(spark):
    values = [float("-inf"), 0.5, 1.0, 1.5, 7.0, 9.0]
    df = spark.createDataFrame([([1.0, 2.0, 7.0], v) for v in values] + [([], 1.0)], "starts array<double>, v double")
    assert [r[0] for r in df.select(place_among(F.col("starts"), F.col("v"))).collect()] == [0, 0, 1, 1, 3, 3, 0]


def test_pair_of_runs(spark):
    right = {1: [1] * 7 + [0] * 3, 2: [1] * 4 + [0] * 3 + [1, 0, 0]}  # 4 both, 3 only in 1, 1 only in 2, 2 in neither
    rows = [(run, s, 1.0, float(hit), None, None) for run in right for s, hit in enumerate(right[run])]
    rows += [(3, 0, 1.0, 1.0, None, None), rows[0]]  # three classes, and a repeated delivery
    base = tables(spark, [(1, "classification", 2), (2, "classification", 2), (3, "classification", 3)], rows)
    assert [tuple(r) for r in run_studies.run_pair_comparison(spark, base).collect()] == [(1, 2, 10, 4, 3, 1, 2, 1.0)]


def test_undone_corrections_are_not_stale(spark):
    day = lambda n: datetime(2026, 1, n)
    features = [1.0, None, float("nan")] + [0.0] * 6
    other = [2.0] + features[1:]
    versions = [(1, day(1), *features), (1, day(3), *other), (1, day(5), *features), (2, day(1), *features), (2, day(3), *other), (3, day(9), *features)]
    sites = spark.createDataFrame(versions, "site_id bigint, loaded_at timestamp, " + ", ".join(f"{c} double" for c in SITE_FEATURES))
    rows = [(7, s, None, 0.0, None, day(at)) for s, at in ((1, 2), (2, 1), (3, 2))] + [(8, 1, None, 0.0, None, day(3)), (8, 2, None, 0.0, None, day(3))]
    found = run_studies.stale_predictions(spark, tables(spark, [(7, "classification", 2)], rows, site_features=sites)).collect()
    assert {(r.run_id, r.site_id, r.used_loaded_at.day, r.latest_loaded_at.day, *r.changed) for r in found} == {(7, 2, 1, 3, "depth"), (8, 1, 3, 5, "depth")}


@pytest.mark.parametrize("stretch", [200_000, 3])
def test_calibrated_scores(spark, sf0001, odd_dir, monkeypatch, stretch):
    monkeypatch.setattr(run_studies, "SCORES_PER_TASK", stretch)
    rows = [(1, i, label, 0.0, s, None) for i, (s, label) in enumerate([(0.2, 0.0), (0.4, 1.0), (0.6, 0.0), (0.8, 1.0), (0.7, None), (0.1, None)])]
    base = tables(spark, [(1, "classification", 2), (2, "classification", 2)], rows + [(2, 1, None, 0.0, 0.5, None)])
    found = {(r.run_id, r.score): r.calibrated for r in run_studies.calibrated_scores(spark, base).collect()}
    assert found == {(1, 0.1): 0.0, (1, 0.2): 0.0, (1, 0.4): 0.5, (1, 0.6): 0.5, (1, 0.7): 0.5, (1, 0.8): 1.0, (2, 0.5): None}
    for data in (sf0001, odd_dir):
        assert_same(run_studies.calibrated_scores(spark, data), data, run_studies.CALIBRATED_SCORES_SQL)


def test_confidence_intervals(spark):
    rng = np.random.default_rng(1)
    label = (rng.random(3000) < 0.3).astype(float)
    score = np.clip(rng.normal(0.4 + 0.2 * label, 0.2), 0, 1)
    rows = [(1, i, float(y), float(s > 0.5), float(s), None) for i, (y, s) in enumerate(zip(label, score))]
    rows += rows[:50] + [(3, i, 1.0, 1.0, 0.5, None) for i in range(5)]
    base = tables(spark, [(1, "classification", 2), (2, "classification", 3), (3, "classification", 2), (4, "regression", None)], rows)
    found = {r.run_id: r for r in run_studies.run_confidence_intervals(spark, base).collect()}
    assert set(found) == {1, 2, 3} and tuple(found[2])[1:] == (0, *[None] * 6)
    assert tuple(found[3])[1:] == (5, 0.0, 0.0, 0.0, None, None, None)
    wrong, areas, errors = (score > 0.5) != label, [], []
    for _ in range(2000):
        drawn = rng.integers(0, 3000, 3000)
        order = np.argsort(score[drawn])
        y = label[drawn][order]
        areas.append((y * np.cumsum(1 - y)).sum() / (y.sum() * (1 - y).sum()))
        errors.append(wrong[drawn].mean())
    row = found[1]
    for draws, metric, low, high in ((errors, row.error, row.error_low, row.error_high), (areas, row.auc, row.auc_low, row.auc_high)):
        a, b = np.quantile(draws, [0.025, 0.975])
        assert low <= metric <= high and max(abs(low - a), abs(high - b)) < 0.15 * (b - a)
