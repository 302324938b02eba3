"""Metric operators on hand-sized cases with known answers."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabular_learn.operators import classification as cls
from tabular_learn.operators import curves
from tabular_learn.operators.running import running_totals


def scored(spark, pairs):
    rows = [(1, float(p), float(l)) for p, l in pairs]
    return spark.createDataFrame(rows, "g int, prediction double, label double")


M1 = [(0, 0)] * 5 + [(1, 0)] + [(0, 1)] * 2 + [(1, 1)] * 2
M2 = [(0, 0), (2, 0), (1, 1), (0, 1)]
M3 = [(0, 0)] * 2 + [(1, 0), (1, 1), (0, 1), (2, 2), (1, 2)]
M4 = [(0, 0)] * 19 + [(0, 1)]
M5 = [(0, 0), (1, 0)]


@pytest.mark.parametrize(
    "pairs,matrix,precision,auc",
    [
        (M1, [[5, 1], [2, 2]], 0.7, 2 / 3),
        (M2, [[1, 0, 1], [1, 1, 0], [0, 0, 0]], 0.5, 0.375),
        (M3, [[2, 1, 0], [1, 1, 0], [0, 1, 1]], 4 / 7, 0.75),
        (M4, [[19, 0], [1, 0]], 0.95, 0.5),
        (M5, [[1, 1], [0, 0]], 0.5, None),
    ],
)
def test_confusion_precision_auc(spark, pairs, matrix, precision, auc):
    cells = cls.confusion_cells(scored(spark, pairs), ["g"])
    table = sorted(cls.confusion_table(cells, ["g"]).collect(), key=lambda r: r["actual"])
    assert [list(r["counts"]) for r in table] == matrix
    e = cls.error_counts_from_cells(cells, ["g"]).first()
    assert math.isclose(1 - e["n_wrong"] / e["n"], precision)
    got = cls.class_score_auc(cells, ["g"]).first()["auc"]
    assert (got is None and auc is None) or math.isclose(got, auc)


def test_weighted_precision_differs_from_accuracy(spark):
    cells = cls.confusion_cells(scored(spark, M1), ["g"])
    w = cls.weighted_metrics(cls.per_class_metrics(cells, ["g"]), ["g"]).first()
    assert math.isclose(w["weighted_precision"], 0.695238, rel_tol=1e-6)
    assert math.isclose(w["weighted_recall"], 0.7)


def test_per_class_never_predicted_has_precision_zero(spark):
    cells = cls.confusion_cells(scored(spark, M4), ["g"])
    pc = {r["class"]: r for r in cls.per_class_metrics(cells, ["g"]).collect()}
    assert pc[1.0]["precision"] == 0.0 and pc[1.0]["recall"] == 0.0 and pc[1.0]["f1"] == 0.0


def test_tied_scores_auc(spark):
    rows = [(1, 0.9, True), (1, 0.8, False), (1, 0.8, True), (1, 0.4, True), (1, 0.3, False), (1, 0.1, False)]
    df = spark.createDataFrame(rows, "g int, score double, positive boolean")
    counts = curves.score_counts(df, ["g"])
    assert math.isclose(curves.roc_auc(counts, ["g"]).first()["auc"], 5 / 6)
    assert math.isclose(curves.binned_auc(df, ["g"]).first()["auc"], 5 / 6)
    roc = sorted(curves.roc_curve(counts, ["g"]).collect(), key=lambda r: r["point"])
    assert [(r["fpr"], r["tpr"]) for r in roc][0] == (0.0, 0.0)
    assert [(r["fpr"], r["tpr"]) for r in roc][-1] == (1.0, 1.0)
    assert len(roc) == 5 + 2


def test_running_totals_equal_a_plain_window(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 1000).cast("double").alias("s"), F.lit(1).alias("v")
    ).groupBy("g", "s").agg(F.sum("v").alias("v"))
    got = running_totals(df, ["g"], "s", ["v"], descending=True, num_partitions=7)
    w = Window.partitionBy("g").orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("v_cum", F.sum("v").over(w))
    a = sorted(tuple(r) for r in got.select("g", "s", "v_cum").collect())
    b = sorted(tuple(r) for r in want.select("g", "s", "v_cum").collect())
    assert a == b


def test_binned_auc_close_with_many_scores(spark):
    df = spark.range(0, 20000).select(
        F.lit(1).alias("g"), F.rand(7).alias("score"), (F.rand(11) < 0.3).alias("positive")
    ).withColumn("score", F.when(F.col("positive"), F.col("score") * 0.8 + 0.2).otherwise(F.col("score")))
    exact = curves.roc_auc(curves.score_counts(df, ["g"]), ["g"]).first()["auc"]
    approx = curves.binned_auc(df, ["g"]).first()["auc"]
    assert abs(exact - approx) < 0.005
