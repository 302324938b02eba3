"""The seven learners of the product's menu, as Spark ML estimators.

``Settings`` holds typed training parameters with the product's defaults (10
trees, depth 5, 32 bins, Gini, ``auto`` feature subsets, seed 12345, 2 classes).
``fit`` trains on a DataFrame with ``label`` and an array<double> ``features``
column; ``predict`` adds ``prediction`` (forest classifiers vote one vote per
tree). Trees' training input is hash-partitioned on a row key and sorted inside
each partition first: Spark's bagging and bin sampling draw per partition, so this
makes the same data, parameters and seed give the same model on any cluster.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_learn.operators.features import nominal_label, with_vector
from tabular_learn.operators.voting import argmax_first, hard_vote

# The product's menu: display name -> (learner key, task).
MENU = {
    "Random Forest for Classification": ("random_forest", "classification"),
    "Random Forest for Regression": ("random_forest", "regression"),
    "Gradient Boosted Trees for Classification": ("boosted_trees", "classification"),
    "Gradient Boosted Trees for Regression": ("boosted_trees", "regression"),
    "Linear model for Classification": ("linear", "classification"),
    "Linear model for Regression": ("linear", "regression"),
    "Naive Bayes for Classification": ("naive_bayes", "classification"),
}
SVM = "Support Vector Machine for Classification"


def canonical_menu_name(text: str | None) -> str | None:
    """Menu name equal to ``text`` once trimmed, inner white space collapsed and case ignored."""
    if text is None:
        return None
    key = re.sub(r"\s+", " ", text.strip()).lower()
    for name in MENU:
        if name.lower() == key:
            return name
    return None


@dataclass(frozen=True)
class Settings:
    algorithm: str = "Random Forest for Classification"
    num_trees: int = 10
    num_classes: int = 2
    max_depth: int = 5
    max_bins: int = 32
    impurity: str | None = None
    feature_subset_strategy: str = "auto"
    seed: int = 12345
    max_iter: int | None = None
    step_size: float = 0.1
    reg_param: float = 0.0
    extra: dict = field(default_factory=dict)

    @property
    def task(self) -> str:
        if self.algorithm == SVM:
            return "classification"
        return MENU[self.algorithm][1]

    @property
    def learner(self) -> str:
        if self.algorithm == SVM:
            return "svm"
        return MENU[self.algorithm][0]

    def with_defaults(self, **kw) -> "Settings":
        return replace(self, **{k: v for k, v in kw.items() if v is not None})


class TreesOnDemand:
    """A tree ensemble whose trees become Python objects only when they are asked for.

    PySpark's own models make one for each tree as soon as they are fitted. With hundreds of trees
    that takes seconds, in which other fits of the same program get no turn.
    """

    @property
    def trees(self):
        return super().trees


def _on_demand(estimator, model_class):
    """The estimator, fitting models of ``model_class`` with ``TreesOnDemand``."""
    estimator._create_model = type(model_class.__name__, (TreesOnDemand, model_class), {})
    return estimator


def build_estimator(s: Settings, features_col: str = "features_vec", label_col: str = "label"):
    common = dict(featuresCol=features_col, labelCol=label_col, predictionCol="prediction")
    if s.learner == "random_forest":
        if s.task == "classification":
            return _on_demand(RandomForestClassifier(
                numTrees=s.num_trees, maxDepth=s.max_depth, maxBins=s.max_bins,
                impurity=s.impurity or "gini", featureSubsetStrategy=s.feature_subset_strategy,
                seed=s.seed, **common,
            ), RandomForestClassificationModel)
        return _on_demand(RandomForestRegressor(
            numTrees=s.num_trees, maxDepth=s.max_depth, maxBins=s.max_bins,
            impurity=s.impurity or "variance", featureSubsetStrategy=s.feature_subset_strategy,
            seed=s.seed, **common,
        ), RandomForestRegressionModel)
    if s.learner == "boosted_trees":
        classifier = s.task == "classification"
        return _on_demand((GBTClassifier if classifier else GBTRegressor)(
            maxIter=s.max_iter or 20, stepSize=s.step_size, maxDepth=s.max_depth,
            maxBins=s.max_bins, seed=s.seed, **common,
        ), GBTClassificationModel if classifier else GBTRegressionModel)
    if s.learner == "linear":
        if s.task == "classification":
            return LogisticRegression(
                maxIter=s.max_iter or 100, regParam=s.reg_param, fitIntercept=True,
                standardization=True, threshold=0.5, **common,
            )
        return LinearRegression(
            maxIter=s.max_iter or 100, regParam=s.reg_param, fitIntercept=True,
            solver="normal", **common,
        )
    if s.learner == "naive_bayes":
        return NaiveBayes(smoothing=1.0, modelType="multinomial", **common)
    if s.learner == "svm":
        return LinearSVC(
            maxIter=s.max_iter or 100, regParam=s.reg_param, fitIntercept=True,
            standardization=True, **common,
        )
    raise ValueError(f"unknown learner {s.algorithm!r}")


ROWS_PER_PARTITION = 200_000
TREE_LEARNERS = ("random_forest", "boosted_trees")
_MAX = 1.7976931348623157e308  # the largest finite double


def tree_safe(features: Column) -> Column:
    """Features for tree learners, which refuse NaN and infinities: NaN never satisfies
    ``x <= threshold`` and so always goes right, like +infinity; both become the largest
    finite double, and -infinity the most negative, which routes every row the same way."""
    return F.transform(
        features,
        lambda x: F.when(F.isnan(x) | (x == F.lit(float("inf"))), F.lit(_MAX))
        .when(x == F.lit(float("-inf")), F.lit(-_MAX))
        .otherwise(x),
    )


def partitions_for(n_rows: int) -> int:
    """Partition count for training trees, by ``ROWS_PER_PARTITION``: from the data, not the session,
    so the same data gives the same model whatever the cluster's settings."""
    return max(1, -(-int(n_rows) // ROWS_PER_PARTITION))


def training_partitions(df: DataFrame) -> int:
    return partitions_for(df.count())


def tree_layout(df: DataFrame, key_col: str, partitions: int) -> DataFrame:
    """Rows in the order in which trees sample them, whatever order they come in."""
    return df.repartition(partitions, key_col).sortWithinPartitions(key_col)


def prepare(df: DataFrame, s: Settings, key_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Label with class-count metadata for classifiers, dense feature vector, and a
    deterministic layout for trees, which sample: hash-partitioned on ``key_col`` into a data-sized
    number of partitions and sorted inside them."""
    if s.learner in TREE_LEARNERS:
        df = df.withColumn("features", tree_safe(F.col("features")))
    out = with_vector(df)
    if s.task == "classification" and s.learner in ("random_forest", "naive_bayes", "linear"):
        out = out.withColumn("label", nominal_label(F.col("label"), s.num_classes))
    else:
        out = out.withColumn("label", F.col("label").cast("double"))
    if key_col and s.learner in TREE_LEARNERS:
        out = tree_layout(out, key_col, partitions or training_partitions(df))
    return out


def fit(train: DataFrame, s: Settings, key_col: str | None = None, n_rows: int | None = None):
    """Fit the learner of ``s`` on rows with ``label`` and array ``features``
    (``n_rows``, when known, saves counting the rows again)."""
    parts = partitions_for(n_rows) if n_rows is not None else None
    model = build_estimator(s).fit(prepare(train, s, key_col, partitions=parts))
    if s.learner == "naive_bayes":
        # The fitted table has a row for each class that occurs, in this order.
        model.classes = sorted(r[0] for r in train.select(F.col("label").cast("double")).distinct().collect())
    return model


def predict(
    model, df: DataFrame, s: Settings, votes_col: str | None = None, prediction_col: str = "prediction"
) -> DataFrame:
    """Add ``prediction_col``; forest classifiers vote one vote per tree, ties to the lowest class."""
    if isinstance(model, NaiveBayesModel):
        return df.withColumn(prediction_col, naive_bayes_prediction(model, F.col("features")))
    given = "features_vec" in df.columns
    if given:
        scored_in = df
    else:
        feats = tree_safe(F.col("features")) if s.learner in TREE_LEARNERS else F.col("features")
        scored_in = df.withColumn("features_vec", array_to_vector(feats))
    if isinstance(model, RandomForestClassificationModel):
        out = hard_vote(
            model, scored_in, num_classes=s.num_classes, votes_col=votes_col, prediction_col=prediction_col
        )
    else:
        m = model.copy()
        m.setFeaturesCol("features_vec")
        m.setPredictionCol(prediction_col)
        for setter in ("setRawPredictionCol", "setProbabilityCol"):
            if hasattr(m, setter):
                getattr(m, setter)("")
        out = m.transform(scored_in)
    return out if given else out.drop("features_vec")


def naive_bayes_prediction(model: NaiveBayesModel, features: Column) -> Column:
    """argmax over classes of log prior + sum_j x_j * log theta_cj, ties to the lower class.

    Written out as a column expression from the fitted (classes x features)
    parameters, so rows with NaN or negative values get a class instead of
    failing the job; a NaN score never wins. ``model.classes``, set by ``fit``, names the classes;
    a model without it has the classes 0, 1, 2 and so on.
    """
    pi = model.pi.toArray().tolist()
    theta = model.theta.toArray().tolist()
    scores = []
    for c, prior in enumerate(pi):
        total = F.lit(float(prior))
        for j, w in enumerate(theta[c]):
            total = total + F.element_at(features, j + 1) * F.lit(float(w))
        scores.append(total)
    best = argmax_first(F.array(*scores))
    classes = getattr(model, "classes", None)
    return best if classes is None else F.element_at(F.array(*map(F.lit, classes)), best.cast("int") + 1)
