"""Labelled-point text, one vote per tree, and the naive Bayes rule."""

import random

import pyarrow as pa
import pytest
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.sql import functions as F

from tabular_learn.functions.text import java_double_text, labeled_point_text, number_texts
from tabular_learn.operators.features import with_vector
from tabular_learn.operators.learners import naive_bayes_prediction
from tabular_learn.operators.voting import hard_vote, vote_counts, winner


@pytest.mark.parametrize(
    "x,text",
    [(1.0, "1.0"), (1e-4, "1.0E-4"), (0.001, "0.001"), (1e7, "1.0E7"), (9999999.0, "9999999.0"),
     (12345678.0, "1.2345678E7"), (2455.0, "2455.0"), (-0.0, "-0.0"), (1e23, "1.0E23"),
     (0.1 + 0.2, "0.30000000000000004"), (float("nan"), "NaN"), (float("-inf"), "-Infinity")],
)
def test_java_double_text(x, text):
    assert java_double_text(x) == text


def test_labeled_point_text(spark):
    df = spark.createDataFrame([(1.0, [7.0, 1e-4])], "label double, features array<double>")
    assert df.select(labeled_point_text(F.col("label"), F.col("features"))).first()[0] == "(1.0,[7.0,1.0E-4])"


def test_number_texts_equal_one_by_one():
    rng = random.Random(1)
    values = [rng.choice([1, -1]) * rng.random() * 10 ** rng.randrange(-9, 12) for _ in range(5000)]
    values += [None, float("nan"), float("inf"), 0.0, -0.0, 5e-324, 1e-3, 0.001 - 1e-18, 1e7, 1e22, 1.0, 100.0]
    assert number_texts(pa.array(values, pa.float64())).to_pylist() == [java_double_text(v) for v in values]


def test_labeled_point_text_of_nulls(spark):
    df = spark.createDataFrame([(None, [1.5, None]), (0.0, None), (2.0, [])], "label double, features array<double>").coalesce(1)
    assert [r[0] for r in df.select(labeled_point_text(F.col("label"), F.col("features"))).collect()] == ["(NaN,[1.5,NaN])", None, "(2.0,[])"]


def test_plan_does_not_grow_with_the_forest(spark):
    rows = [(float((i * 13) % 3), [float(i % 7), float((i * 5) % 11), float((i * 3) % 13)]) for i in range(900)]
    df = with_vector(spark.createDataFrame(rows, "label double, features array<double>"))
    nodes = []
    for trees, depth in ((2, 1), (40, 6)):
        model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featuresCol="features_vec").fit(df)
        nodes.append(hard_vote(model, df)._jdf.queryExecution().analyzed().toString().count("array("))
    assert nodes[0] == nodes[1]


def test_vote_ties_go_to_the_lowest_class(spark):
    df = spark.createDataFrame([(1.0, 0.0, 1.0, 0.0), (2.0, 2.0, 1.0, 1.0), (0.0, 1.0, 2.0, 2.0)], "a double, b double, c double, d double")
    out = df.select(winner(vote_counts(["a", "b", "c", "d"], 3)).alias("p")).collect()
    assert [r["p"] for r in out] == [0.0, 1.0, 2.0]


def test_hard_vote_counts_every_tree(spark):
    rows = [(float(i % 2), [float(i % 7), float(i % 5), float((i * 3) % 11)]) for i in range(300)]
    df = with_vector(spark.createDataFrame(rows, "label double, features array<double>"))
    model = RandomForestClassifier(numTrees=7, maxDepth=3, seed=1, featuresCol="features_vec").fit(df)
    out = hard_vote(model, df, votes_col="votes").select("prediction", "votes").collect()
    for r in out:
        assert sum(r["votes"]) == 7
        assert r["prediction"] == max(range(len(r["votes"])), key=lambda k: (r["votes"][k], -k))


def test_leaf_votes_equal_per_tree_predictions(spark):
    rows = [(float((i * 13) % 3), [float(i % 7), float((i * 5) % 11), float((i * 3) % 13)]) for i in range(900)]
    df = with_vector(spark.createDataFrame(rows, "label double, features array<double>")).withColumn("rid", F.monotonically_increasing_id())
    model = RandomForestClassifier(numTrees=9, maxDepth=4, seed=5, featuresCol="features_vec").fit(df)
    cur = df
    names = []
    for i, tree in enumerate(model.trees):
        tree.setFeaturesCol("features_vec")
        tree.setPredictionCol(f"t{i}")
        tree.setRawPredictionCol("")
        tree.setProbabilityCol("")
        cur = tree.transform(cur)
        names.append(f"t{i}")
    per_tree = {r["rid"]: [r[n] for n in names] for r in cur.select("rid", *names).collect()}
    voted = hard_vote(model, df, votes_col="votes").select("rid", "votes", "prediction").collect()
    for r in voted:
        preds = per_tree[r["rid"]]
        assert list(r["votes"]) == [preds.count(float(k)) for k in range(3)]


def test_naive_bayes_expression_matches_spark(spark):
    rows = [(float(i % 3), [float(i % 4), float((i * 7) % 5), float(i % 2)]) for i in range(200)]
    df = with_vector(spark.createDataFrame(rows, "label double, features array<double>"))
    model = NaiveBayes(featuresCol="features_vec").fit(df)
    ours = df.withColumn("ours", naive_bayes_prediction(model, F.col("features")))
    theirs = model.transform(ours).collect()
    assert all(r["ours"] == r["prediction"] for r in theirs)
