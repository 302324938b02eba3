"""How far the default forest can be trusted: on chromosomes it never saw, and by what it relies on."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.functions.hashing import keyed_bucket
from tabular_learn.operators.features import SITE_FEATURES
from tabular_learn.operators.learners import fit, predict
from tabular_learn.plans.site_models import FOREST, classification_split
from tabular_learn.plans.sites import training_rows_view
from tabular_learn.sources import fs

FOLDS = 5
FIGURES = "n_train bigint, n_test bigint, test_error double, majority_error double, auc double"


def chromosome_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training view with a ``fold`` that keeps each chromosome whole, written once, by fold."""
    path = fs.fresh_dir(spark, "chromosome_folds")
    fold = keyed_bucket(F.col("chrom")) % FOLDS
    training_rows_view(spark, base_dir).withColumn("fold", fold).write.partitionBy("fold").parquet(path)
    return spark.read.schema("site_id bigint, chrom string, label double, features array<double>, fold int").parquet(path)


def trained_and_tested(train: DataFrame, test: DataFrame, n_train: dict[float, int], n_test: dict[float, int]) -> tuple:
    """``FIGURES`` of the default forest fitted on ``train``, given both sides' rows by label.

    ``majority_error`` is that of always predicting the commonest training label, the lower of two
    equal ones; ``auc`` takes the predicted class as the score and needs both labels.
    """
    trained, tested = sum(n_train.values()), sum(n_test.values())
    if not trained:
        return trained, tested, None, None, None
    commonest = max(sorted(n_train), key=n_train.get)
    scored = predict(fit(train, FOREST, key_col="site_id", n_rows=trained), test, FOREST)
    right = {r["label"]: r["right"] for r in scored.groupBy("label").agg(F.expr("count_if(prediction = label)").alias("right")).collect()}
    auc = sum(n / n_test[label] for label, n in right.items()) / 2 if len(right) == 2 else None
    return trained, tested, 1 - sum(right.values()) / tested, 1 - n_test.get(commonest, 0) / tested, auc


def chromosome_cross_validation(spark: SparkSession, base_dir: str, parallelism: int = 3) -> DataFrame:
    """Test the default forest on each fold's chromosomes after training on all others.

    Neighbouring sites resemble each other, so a random split flatters a model; here no chromosome
    is on both sides.
    """
    rows = chromosome_folds(spark, base_dir)
    counts = {(r["fold"], r["label"]): r["count"] for r in rows.groupBy("fold", "label").count().collect()}  # a few cells
    labels = {label for _, label in counts}

    def held_out(fold: int) -> tuple:
        n_test = {label: n for (f, label), n in counts.items() if f == fold}
        n_train = {label: sum(n for (f, l), n in counts.items() if f != fold and l == label) for label in labels}
        return fold, *trained_and_tested(rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold), n_train, n_test)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = list(pool.map(held_out, sorted({fold for fold, _ in counts})))
    return spark.createDataFrame(found, f"fold int, {FIGURES}")


def site_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine annotations by how much of the default forest's gain in purity their splits bring.

    Each tree's gains are scaled to sum to 1 before they are added up, so no tree outweighs another.
    """
    train = classification_split(spark, base_dir).where("side = 'train'")
    gains = [0.0] * len(SITE_FEATURES)
    if not train.isEmpty():
        gains = fit(train, FOREST, key_col="site_id").featureImportances.toArray().tolist()
    order = sorted(range(len(gains)), key=lambda i: -gains[i])  # equal ones keep the columns' order
    found = [(SITE_FEATURES[i], gains[i], rank) for rank, i in enumerate(order, start=1)]
    return spark.createDataFrame(found, "feature string, importance double, rank int")
