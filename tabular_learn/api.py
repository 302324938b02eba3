"""Train and evaluate on any DataFrame or tab-separated file, by target column name.

    from tabular_learn import api
    train = api.read_named(spark, "hdfs:///data/train.tsv")
    result = api.train_and_evaluate(train, label="class")          # 70/30 split
    result.metrics.show(); result.confusion.show()
    api.score(result, api.read_named(spark, "hdfs:///data/new.tsv")).show()

The label is any one column; the features are the other numeric columns in
order (or the ones named). Forest classifiers vote one vote per tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.functions.hashing import DEFAULT_SEED, keyed_bucket, side_of
from tabular_learn.functions.numbers import strip_line
from tabular_learn.functions.text import labeled_point_text
from tabular_learn.operators import classification as cls
from tabular_learn.operators.features import feature_array
from tabular_learn.operators.learners import Settings, canonical_menu_name, fit, predict
from tabular_learn.operators.regression import regression_metrics
from tabular_learn.sources import fs, tsv


def header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names from line 1 of a tab-separated file (or the first file of a folder)."""
    first = tsv._first_file(spark, path)
    row = spark.read.text(first).select(strip_line(F.col("value"))).first()
    if row is None:
        raise ValueError(f"{path} is empty")
    return row[0].split("\t")


def read_named(spark: SparkSession, path: str) -> DataFrame:
    """A headed tab-separated file as one double column per header name.

    Repeated header names are rejected, because a column could not be named
    unambiguously; any bad line fails the job.
    """
    names = header_names(spark, path)
    dup = sorted({n for n in names if names.count(n) > 1})
    if dup:
        raise ValueError(f"repeated header names: {dup}")
    values = tsv.read_tsv(spark, path)
    return values.select(*[F.col("values")[i].alias(n) for i, n in enumerate(names)])


def bind(df: DataFrame, label: str | None, features: Sequence[str] | None = None) -> DataFrame:
    """Add ``label`` (double) and ``features`` (array<double>, in column order), keeping the
    other columns so predictions can be joined back. ``label=None`` binds features only.

    Columns that already have the name of an added one, or of the later ``prediction``, count as
    features like any other, and then give way to it.
    """
    cols = list(df.columns)
    if label is not None and label not in cols:
        raise ValueError(f"unknown label column {label!r}; columns are {cols}")
    feats = list(features) if features is not None else [c for c in cols if c != label]
    if label is not None and label in feats:
        raise ValueError("the label cannot also be a feature")
    missing = [c for c in feats if c not in cols]
    if missing:
        raise ValueError(f"unknown feature columns {missing}")
    added = [feature_array(feats).alias("features")]
    if label is not None:
        added.append(F.col(f"`{label}`").cast("double").alias("label"))
    replaced = {"features", "features_vec", "prediction"} | ({"label"} if label is not None else set())
    return df.select(*(F.col(f"`{c}`") for c in cols if c not in replaced), *added)


@dataclass
class Evaluation:
    settings: Settings
    model: object
    feature_names: list
    predictions: DataFrame
    metrics: DataFrame
    confusion: DataFrame | None
    params: DataFrame
    confusion_table: DataFrame | None = None


def _settings(algorithm: str, params: dict) -> Settings:
    name = canonical_menu_name(algorithm) or algorithm
    return Settings(algorithm=name).with_defaults(**params)


def train_and_evaluate(
    train: DataFrame,
    label: str,
    algorithm: str = "Random Forest for Classification",
    test: DataFrame | None = None,
    features: Sequence[str] | None = None,
    key: str | None = None,
    seed: int = DEFAULT_SEED,
    **params,
) -> Evaluation:
    """Fit on ``train`` and evaluate on ``test``, or on a 70/30 split of ``train``.

    With ``key`` the split is the md5 bucket of that column, which no partitioning
    or rerun changes; without it Spark's seeded ``randomSplit`` is used. A test
    DataFrame is bound to the training features by name when it has them, else
    by position. ``confusion`` has the pairs of classes that occur, and ``confusion_table``
    the square table with a row of ``counts`` for each actual class.
    """
    s = _settings(algorithm, params)
    feats = list(features) if features is not None else [c for c in train.columns if c != label]
    row_key = [] if key is None else ["_key"]
    bound = bind(train if key is None else train.withColumn("_key", F.col(f"`{key}`")), label, feats)
    if test is None:
        if key is not None:
            sided = bound.withColumn("_side", side_of(keyed_bucket(F.col("_key"), seed)))
            tr, te = sided.where("_side = 'train'").drop("_side"), sided.where("_side = 'test'").drop("_side")
        else:
            tr, te = bound.randomSplit([0.7, 0.3], seed)
    else:
        tr = bound
        if all(c in test.columns for c in feats) and label in test.columns:
            te = bind(test, label, feats)
        else:
            if len(test.columns) != len(train.columns):
                raise ValueError("test width differs from training width")
            te = bind(test.toDF(*train.columns), label, feats)
    model = fit(tr.select("label", "features", *row_key), s, key_col="_key" if row_key else None)
    scored = predict(model, te.drop("_key"), s)
    usable = cls.usable_pairs(scored).withColumn("_g", F.lit(0))
    if s.task == "classification":
        cells = cls.confusion_cells(usable, ["_g"])
        err = cls.error_counts_from_cells(cells, ["_g"])
        auc = cls.class_score_auc(cells, ["_g"]).select("_g", "auc")
        error = cls.ratio(F.col("n_wrong"), F.col("n"))
        metrics = err.join(auc, "_g", "left").select(
            F.col("n").cast("bigint").alias("n_test"), error.alias("test_error"), (1 - error).alias("precision"), "auc"
        )
        confusion, table = cells.drop("_g"), cls.confusion_table(cells, ["_g"]).drop("_g")
    else:
        metrics = regression_metrics(usable, ["_g"]).drop("_g").withColumnRenamed("n", "n_test")
        confusion = table = None
    spark = train.sparkSession
    params_df = spark.createDataFrame(
        [(s.algorithm, s.num_trees, s.num_classes, s.max_depth, s.max_bins, s.impurity, s.feature_subset_strategy, int(s.seed))],
        "algorithm string, num_trees int, num_classes int, max_depth int, max_bins int, impurity string, "
        "feature_subset_strategy string, seed bigint",
    )
    return Evaluation(s, model, feats, scored.drop("features"), metrics, confusion, params_df, table)


def score(result: Evaluation, df: DataFrame) -> DataFrame:
    """Predictions for rows without a label column, features taken by the training names."""
    missing = [c for c in result.feature_names if c not in df.columns]
    if missing:
        raise ValueError(f"columns missing for scoring: {missing}")
    return predict(result.model, bind(df, None, result.feature_names), result.settings).drop("features")


def relabel(result: Evaluation, df: DataFrame, out_dir: str) -> DataFrame:
    """Give every row the predicted label and save the rows as labelled-point text in a new folder.

    A label column in ``df`` is ignored. Returns the saved text, one row per line.
    """
    scored = predict(result.model, bind(df, None, result.feature_names), result.settings)
    work = fs.fresh_dir(df.sparkSession, "relabel")
    scored.select("prediction", "features").write.parquet(work)
    text = labeled_point_text(F.col("prediction"), F.col("features")).alias("value")
    df.sparkSession.read.parquet(work).select(text).write.text(out_dir)
    return df.sparkSession.read.text(out_dir)
