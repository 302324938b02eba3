"""Binding by name or position, sinks, and train-and-evaluate on made-up files."""

import math

import pytest
from pyspark.sql import functions as F

from tabular_learn import api
from tabular_learn.functions.text import labeled_point_text


def _write(tmp_path, name, text):
    p = tmp_path / name
    p.write_text(text)
    return str(p)


def test_header_and_label_binding(spark, tmp_path):
    path = _write(tmp_path, "one.tsv", "p\tq\tr\n7\t1\t0.0001\n")
    assert api.header_names(spark, path) == ["p", "q", "r"]
    df = api.read_named(spark, path)
    for label, feats in (("p", [1.0, 0.0001]), ("q", [7.0, 0.0001]), ("r", [7.0, 1.0])):
        row = api.bind(df, label).first()
        assert list(row["features"]) == feats
    q = api.bind(df, "q").select(labeled_point_text(F.col("label"), F.col("features"))).first()[0]
    assert q == "(1.0,[7.0,1.0E-4])"


def test_bad_inputs_are_rejected(spark, tmp_path):
    dup = _write(tmp_path, "dup.tsv", "a\ta\n1\t2\n")
    with pytest.raises(ValueError):
        api.read_named(spark, dup)
    df = api.read_named(spark, _write(tmp_path, "ok.tsv", "a\tb\n1\t2\n"))
    with pytest.raises(ValueError):
        api.bind(df, "nope")


def test_train_evaluate_and_score_unlabelled_in_training_order(spark, tmp_path):
    # planted rule: class is 1 exactly when x > 5
    lines = ["x\tnoise\tclass"] + [f"{i % 10}\t{(i * 7) % 3}\t{1 if i % 10 > 5 else 0}" for i in range(400)]
    train = api.read_named(spark, _write(tmp_path, "train.tsv", "\n".join(lines) + "\n"))
    result = api.train_and_evaluate(train, "class", num_trees=5)
    m = result.metrics.first()
    assert m["test_error"] == 0.0 and math.isclose(m["precision"], 1.0) and m["auc"] == 1.0
    cells = result.confusion.agg(F.sum("n")).first()[0]
    assert cells == m["n_test"]
    unlabelled = spark.createDataFrame([(2.0, 9.0), (0.0, 1.0)], "noise double, x double")  # other column order
    preds = {r["x"]: r["prediction"] for r in api.score(result, unlabelled).collect()}
    assert preds == {9.0: 1.0, 1.0: 0.0}


def test_regression_recovers_a_line(spark):
    df = spark.range(0, 300).select(F.col("id").cast("double").alias("x"), (F.col("id") * 2 + 3).cast("double").alias("y"))
    result = api.train_and_evaluate(df, "y", algorithm="linear model for regression", key="x")
    r = result.metrics.first()
    assert r["mse"] < 1e-12 and math.isclose(r["r2"], 1.0)


def test_holdout_binds_test_by_position_and_checks_width(spark):
    train = spark.createDataFrame([(float(i % 2), float(i % 2) * 10 + (i % 3)) for i in range(200)], "y double, x double")
    test = spark.createDataFrame([(1.0, 11.0), (0.0, 1.0)], "Y double, X double")  # other names, same layout
    result = api.train_and_evaluate(train, "y", test=test, num_trees=3)
    m = result.metrics.first()
    assert m["n_test"] == 2 and m["test_error"] == 0.0
    wide = spark.createDataFrame([(1.0, 11.0, 5.0)], "a double, b double, c double")
    with pytest.raises(ValueError):
        api.train_and_evaluate(train, "y", test=wide)


def test_relabel_and_square_confusion_table(spark, tmp_path):
    rows = [(i, float(i % 10), float(i % 10 > 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "k bigint, x double, y double")
    result = api.train_and_evaluate(df, "y", features=["x"], key="k")
    table = {r.actual: list(r.counts) for r in result.confusion_table.collect()}
    n = result.metrics.first().n_test
    assert set(table) == {0.0, 1.0} and table[0.0][1] == table[1.0][0] == 0 and sum(map(sum, table.values())) == n
    text = {r.value for r in api.relabel(result, df.withColumn("y", F.lit(7.0)), str(tmp_path / "out")).collect()}
    assert text == {f"({float(x > 5)},[{float(x)}])" for x in range(10)}


def test_columns_named_like_the_added_ones(spark):
    rows = [(float(i), float(i % 7), float(i % 3), float(i % 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "label double, features double, prediction double, target double")
    row = api.bind(df, "target").first()
    assert row["features"] == [0.0, 0.0, 0.0] and row["label"] == 0.0
    last = api.bind(df, "target").where("label = 1").first()
    assert last["features"] == [1.0, 1.0, 1.0]  # three features, and the target is none of them
    for algorithm in ("random forest for classification", "linear model for classification"):
        result = api.train_and_evaluate(df, "target", algorithm=algorithm, key="label")
        assert result.feature_names == ["label", "features", "prediction"]
        assert result.metrics.first()["test_error"] > 0.2  # the target can't be told from the others
        assert api.score(result, df).where("prediction in (0, 1)").count() == 200
