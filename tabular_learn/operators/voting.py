"""Forest scoring by one vote per tree.

Spark ML's forest classifier sums the trees' class probabilities ("soft" vote).
The product's rule is a hard vote: every tree predicts a class, the class with
most votes wins, ties go to the lowest class.

Scoring makes one JVM model call per row that returns every tree's leaf index
(Spark ML's ``leafCol``), then looks up each leaf's class in a small table read
from the fitted model (leaves numbered in pre-order, as Spark numbers them) and
counts votes with array folds. It runs no Python and needs no shuffle; the table
grows with the number of trees and leaves.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vote_counts_of(votes: Column, num_classes: int) -> Column:
    """Per-class counts of an array of class votes, in one pass over the array."""
    zeros = F.array_repeat(F.lit(0), num_classes)
    return F.aggregate(
        votes,
        zeros,
        lambda acc, v: F.transform(acc, lambda x, i: x + F.when(i.cast("double") == v, 1).otherwise(0)),
    )


def vote_counts(vote_cols: list[str], num_classes: int) -> Column:
    """Per-class vote counts from one column per tree."""
    return vote_counts_of(F.array(*[F.col(c) for c in vote_cols]), num_classes)


def winner(counts: Column) -> Column:
    """Index of the largest count; the first (lowest class) among equal counts.

    A single fold over the counts, so the counts expression appears once in the plan.
    """
    start = F.struct(F.lit(0).alias("i"), F.lit(0).alias("best_i"), F.lit(-1).alias("best"))
    folded = F.aggregate(
        counts,
        start,
        lambda acc, x: F.struct(
            (acc["i"] + 1).alias("i"),
            F.when(x > acc["best"], acc["i"]).otherwise(acc["best_i"]).alias("best_i"),
            F.greatest(x, acc["best"]).alias("best"),
        ),
    )
    return folded["best_i"].cast("double")


def argmax_first(values: Column) -> Column:
    """Index of the largest double, the first among equals; NaN never wins, all-NaN gives 0."""
    start = F.struct(
        F.lit(0).alias("i"), F.lit(0).alias("best_i"), F.lit(float("-inf")).alias("best")
    )
    folded = F.aggregate(
        values,
        start,
        lambda acc, x: F.struct(
            (acc["i"] + 1).alias("i"),
            F.when(x > acc["best"], acc["i"]).otherwise(acc["best_i"]).alias("best_i"),
            F.when(x > acc["best"], x).otherwise(acc["best"]).alias("best"),
        ),
    )
    return folded["best_i"].cast("double")


def leaf_classes(model: RandomForestClassificationModel) -> list[list[float]]:
    """Per tree, the predicted class of each leaf in pre-order (Spark's leaf numbering).

    The model's text form prints every tree depth first, left branch before
    right, one ``Predict: <class>`` line per leaf, so the leaf lines of each tree
    are its leaves in pre-order. A few calls to the JVM, however many trees there are;
    checked against the forest's tree and node counts.
    """
    tables: list[list[float]] = []
    for line in model.toDebugString.splitlines():
        text = line.strip()
        if text.startswith("Tree "):
            tables.append([])
        elif text.startswith("Predict:"):
            tables[-1].append(float(text.split(":", 1)[1]))
    if len(tables) != model.getNumTrees or sum(2 * len(t) - 1 for t in tables) != model.totalNumNodes:
        raise ValueError("could not read the leaves of the forest")
    return tables


def _constant_table(tables: list[list[float]]) -> Column:
    """The table as one constant, so that the plan has the same size for any forest."""
    return F.from_json(F.lit(json.dumps(tables)), "array<array<double>>")


def hard_vote(
    model: RandomForestClassificationModel,
    df: DataFrame,
    features_col: str = "features_vec",
    num_classes: int | None = None,
    prediction_col: str = "prediction",
    votes_col: str | None = None,
) -> DataFrame:
    """Add ``prediction_col`` by one vote per tree (and the per-class counts if asked)."""
    k = int(num_classes or model.numClasses)
    table = _constant_table(leaf_classes(model))
    m = model.copy()
    m.setFeaturesCol(features_col)
    m.setLeafCol("_leaves")
    m.setPredictionCol("")
    m.setRawPredictionCol("")
    m.setProbabilityCol("")
    out = m.transform(df)
    votes = F.transform(
        vector_to_array(F.col("_leaves")),
        lambda leaf, i: F.element_at(F.element_at(table, i + 1), leaf.cast("int") + 1),
    )
    out = out.withColumn("_vote_counts", vote_counts_of(votes, k)).drop("_leaves")
    out = out.withColumn(prediction_col, winner(F.col("_vote_counts")))
    if votes_col:
        return out.withColumnRenamed("_vote_counts", votes_col)
    return out.drop("_vote_counts")


def soft_vote(
    model: RandomForestClassificationModel,
    df: DataFrame,
    features_col: str = "features_vec",
    prediction_col: str = "soft_prediction",
) -> DataFrame:
    """Spark ML's own rule: the class with the largest summed tree probability."""
    m = model.copy()
    m.setFeaturesCol(features_col)
    m.setPredictionCol(prediction_col)
    m.setRawPredictionCol("")
    m.setProbabilityCol("")
    return m.transform(df)
