"""Learners trained on the site table to predict conservation or the conservation score.

Classification rows are the training view (latest labelled versions with all
nine features usable); regression rows are latest versions with ``phylop`` and
all nine features usable. Both are split 70/30 by the md5 bucket of site_id, so
every learner sees the same held-out sites whatever the partitioning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.operators import classification as cls
from tabular_learn.operators.features import SITE_FEATURES, all_usable, feature_array
from tabular_learn.operators.learners import SVM, TREE_LEARNERS, Settings, fit, predict, training_partitions, tree_layout
from tabular_learn.operators.versions import latest_versions
from tabular_learn.operators.voting import soft_vote
from tabular_learn.operators.features import with_vector
from tabular_learn.plans.sites import TRAINING_ROWS_SQL, sites, training_rows_view, with_side
from tabular_learn.sources import fs

FOREST = Settings("Random Forest for Classification")
FOREST_REGRESSOR = Settings("Random Forest for Regression", feature_subset_strategy="onethird")
BOOSTED = Settings("Gradient Boosted Trees for Classification", max_iter=20)
BOOSTED_REGRESSOR = Settings("Gradient Boosted Trees for Regression", max_iter=20)
LOGISTIC = Settings("Linear model for Classification", max_iter=100)
LINEAR = Settings("Linear model for Regression")
NAIVE_BAYES = Settings("Naive Bayes for Classification")
SUPPORT_VECTOR = Settings(SVM, max_iter=100)


def _written(split: DataFrame) -> DataFrame:
    """Learners pass over their input many times; this works it out once."""
    path = fs.fresh_dir(split.sparkSession, "learner_input")
    split.write.parquet(path)
    return split.sparkSession.read.parquet(path)


def classification_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training view with ``side`` from the keyed split, written once."""
    return _written(with_side(training_rows_view(spark, base_dir)))


def regression_split(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["phylop", *SITE_FEATURES]
    latest = latest_versions(sites(spark, base_dir).select("site_id", "chrom", "loaded_at", *cols))
    rows = latest.where(all_usable(cols)).select(
        "site_id", "chrom", F.col("phylop").alias("label"), feature_array(SITE_FEATURES).alias("features")
    )
    return _written(with_side(rows))


def fit_and_score(split: DataFrame, s: Settings, votes_col: str | None = None):
    """Fit on the 'train' side and score every 'test' row: (model, scored test rows)."""
    model = fit(split.where(F.col("side") == "train"), s, key_col="site_id")
    scored = predict(model, split.where(F.col("side") == "test"), s, votes_col=votes_col)
    return model, scored


def _held_out(spark: SparkSession, base_dir: str, s: Settings, regression: bool = False) -> DataFrame:
    split = regression_split(spark, base_dir) if regression else classification_split(spark, base_dir)
    _, scored = fit_and_score(split, s)
    return scored.select("site_id", "label", "prediction")


def rf_classifier_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product's default forest (10 trees, depth 5, 32 bins, Gini, 3 of 9 features per
    split, seed 12345), one vote per tree, scoring held-out sites."""
    return _held_out(spark, base_dir, FOREST)


def rf_regressor_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return _held_out(spark, base_dir, FOREST_REGRESSOR, regression=True)


def gbt_classifier_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return _held_out(spark, base_dir, BOOSTED)


def gbt_regressor_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return _held_out(spark, base_dir, BOOSTED_REGRESSOR, regression=True)


def svm_classifier_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return _held_out(spark, base_dir, SUPPORT_VECTOR)


def logistic_classifier_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return _held_out(spark, base_dir, LOGISTIC)


def naive_bayes_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return _held_out(spark, base_dir, NAIVE_BAYES)


def linear_regression_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return _held_out(spark, base_dir, LINEAR, regression=True)


_KEYED_TRAIN_SQL = f"""
SELECT * FROM ({TRAINING_ROWS_SQL})
WHERE (('0x' || substr(md5('12345:' || site_id::VARCHAR), 1, 8))::BIGINT % 10000) < 7000
"""
NAIVE_BAYES_FIT_SQL = f"""
WITH t AS ({_KEYED_TRAIN_SQL}),
k AS (SELECT count(DISTINCT label) AS k, count(*) AS n FROM t),
e AS (SELECT label, unnest(features) AS v, generate_subscripts(features, 1) AS j FROM t),
cj AS (SELECT label, j, sum(v) AS s FROM e GROUP BY label, j),
c AS (SELECT label, list(s ORDER BY j) AS s FROM cj GROUP BY label),
nc AS (SELECT label, count(*) AS nc FROM t GROUP BY label)
SELECT c.label AS class, ln((nc.nc + 1.0) / (k.n + k.k)) AS log_prior,
       [ln((x + 1.0) / (list_sum(c.s) + 9.0)) FOR x IN c.s] AS log_theta
FROM c JOIN nc USING (label), k
"""


def naive_bayes_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class log priors ln((n_c+1)/(N+K)) and feature log weights ln((S_cj+1)/(S_c+9)).

    The fit is one aggregate over the training side (Spark ML's naive Bayes);
    its K x 9 parameters are returned as rows.
    """
    split = classification_split(spark, base_dir)
    model = fit(split.where(F.col("side") == "train"), NAIVE_BAYES, key_col="site_id")
    pi = model.pi.toArray().tolist()
    theta = model.theta.toArray().tolist()
    rows = [(c, float(p), [float(x) for x in t]) for c, p, t in zip(model.classes, pi, theta)]
    return spark.createDataFrame(rows, "class double, log_prior double, log_theta array<double>")


def linear_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares intercept and nine coefficients (normal equations, no regularisation)."""
    split = regression_split(spark, base_dir)
    model = fit(split.where(F.col("side") == "train"), LINEAR, key_col="site_id")
    n = int(model.summary.numInstances)
    coef = [float(x) for x in model.coefficients.toArray()]
    return spark.createDataFrame(
        [(float(model.intercept), coef, n)], "intercept double, coefficients array<double>, n_train bigint"
    )


def hard_vote_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out sites scored by the default forest with one vote per tree, with the
    per-class vote counts behind each prediction."""
    split = classification_split(spark, base_dir)
    _, scored = fit_and_score(split, FOREST, votes_col="votes")
    return scored.select("site_id", "label", "prediction", "votes")


def soft_vs_hard_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often one vote per tree and summed tree probabilities disagree on one forest.

    One row: n_test, n_disagree, disagree_rate, n_tied_votes, error_hard, error_soft.
    """
    split = classification_split(spark, base_dir)
    model, scored = fit_and_score(split, FOREST, votes_col="votes")
    both = soft_vote(model, with_vector(scored)).drop("features_vec")
    tied = F.size(F.filter("votes", lambda v: v == F.array_max("votes"))) > 1
    return both.agg(
        F.count("*").alias("n_test"),
        F.count_if(F.col("prediction") != F.col("soft_prediction")).alias("n_disagree"),
        cls.ratio(F.count_if(F.col("prediction") != F.col("soft_prediction")), F.count("*")).alias("disagree_rate"),
        F.count_if(tied).alias("n_tied_votes"),
        cls.ratio(F.count_if(F.col("prediction") != F.col("label")), F.count("*")).alias("error_hard"),
        cls.ratio(F.count_if(F.col("soft_prediction") != F.col("label")), F.count("*")).alias("error_soft"),
    )


def score_many(test: DataFrame, fitted: list[tuple[str, Settings, object]]) -> DataFrame:
    """Score the test rows with several models in one pass and return confusion cells
    (model, label, prediction, n): each model adds its own prediction column, the
    columns are stacked long and counted in one aggregate."""
    scored = with_vector(test)
    names = []
    for i, (name, s, model) in enumerate(fitted):
        col = f"_pred_{i}"
        scored = predict(model, scored, s, prediction_col=col)
        names.append((name, col))
    stacked = scored.select(
        "label",
        F.explode(F.array(*[F.struct(F.lit(n).alias("model"), F.col(c).alias("prediction")) for n, c in names])).alias("m"),
    ).select("m.model", "label", "m.prediction")
    return cls.confusion_cells(cls.usable_pairs(stacked), ["model"])


def summarise_cells(cells: DataFrame) -> dict:
    """model -> {n_test, test_error, precision, auc} from per-model confusion cells."""
    err = cls.error_counts_from_cells(cells, ["model"])
    auc = cls.class_score_auc(cells, ["model"]).select("model", "auc")
    out = {}
    for row in err.join(auc, "model", "left").collect():  # one row per model
        error = row["n_wrong"] / row["n"] if row["n"] else None
        out[row["model"]] = {
            "n_test": int(row["n"]), "test_error": error,
            "precision": None if error is None else 1 - error, "auc": row["auc"],
        }
    return out


EMPTY = {"n_test": 0, "test_error": None, "precision": None, "auc": None}


def _fit_all(train: DataFrame, settings: list[tuple[str, Settings]], parallelism: int):
    """Fit several learners as concurrent Spark jobs; failures are returned, not raised.

    Tree learners share one layout of the rows, which is kept until all are fitted.
    """
    laid_out = tree_layout(train, "site_id", training_partitions(train)).select("label", "features").persist()

    def run(item):
        name, s = item
        try:
            model = fit(laid_out, s) if s.learner in TREE_LEARNERS else fit(train, s, key_col="site_id")
            return name, s, model, None
        except Exception as exc:  # a learner that rejects the data is reported, not fatal
            return name, s, None, str(exc)

    try:
        laid_out.count()  # fills the cache before several learners ask for it at once
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            return list(pool.map(run, settings))
    finally:
        laid_out.unpersist()


def forest_param_grid(
    spark: SparkSession,
    base_dir: str,
    num_trees=(5, 10, 20),
    max_depths=(3, 5, 8),
    parallelism: int = 3,
) -> DataFrame:
    """Held-out error of forests over a grid of tree counts and depths.

    The split rows are written once to a work table; fits run as concurrent
    Spark jobs and all models score the test side in a single pass.
    """
    split = classification_split(spark, base_dir)
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test")
    settings = [(f"{t}x{d}", FOREST.with_defaults(num_trees=t, max_depth=d)) for t in num_trees for d in max_depths]
    fitted = _fit_all(train, settings, parallelism)
    ok = [(n, s, m) for n, s, m, e in fitted if m is not None]
    results = summarise_cells(score_many(test, ok)) if ok else {}
    n_train = train.count()
    majority = cls.majority_label(
        cls.confusion_cells(train.withColumn("prediction", F.col("label")).withColumn("_g", F.lit(0)), ["_g"]), ["_g"]
    ).first()
    base_err = None
    if majority is not None:
        base_err = test.agg(
            cls.ratio(F.count_if(F.col("label") != F.lit(majority["majority_label"])), F.count("*"))
        ).first()[0]
    rows = []
    for name, s, _, _ in fitted:
        r = results.get(name, EMPTY)
        rows.append((s.num_trees, s.max_depth, n_train, r["n_test"], r["test_error"], base_err))
    return spark.createDataFrame(
        rows,
        "num_trees int, max_depth int, n_train bigint, n_test bigint, test_error double, baseline_error double",
    )


COMPARED = (FOREST, BOOSTED, SUPPORT_VECTOR, LOGISTIC, NAIVE_BAYES)


def algorithm_comparison_sites(spark: SparkSession, base_dir: str, parallelism: int = 3) -> DataFrame:
    """Every advertised classifier on the same keyed split: held-out error, precision and AUC."""
    split = classification_split(spark, base_dir)
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test")
    fitted = _fit_all(train, [(s.algorithm, s) for s in COMPARED], parallelism)
    ok = [(n, s, m) for n, s, m, e in fitted if m is not None]
    results = summarise_cells(score_many(test, ok)) if ok else {}
    n_train = train.count()
    rows = []
    for name, _, _, err in fitted:
        r = results.get(name, EMPTY)
        rows.append((name, n_train, r["n_test"], r["test_error"], r["precision"], r["auc"], err))
    return spark.createDataFrame(
        rows,
        "algorithm string, n_train bigint, n_test bigint, test_error double, precision double, auc double, error_message string",
    )


def score_unlabeled_sites(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conservation predicted for current unlabelled sites by a forest trained on all labelled
    sites; the predictions are written as a table and read back."""
    out_dir = out_dir or fs.fresh_dir(spark, "score_unlabeled_sites")
    latest = latest_versions(
        sites(spark, base_dir).select("site_id", "chrom", "conserved", "loaded_at", *SITE_FEATURES)
    )
    train = latest.where(F.col("conserved").isNotNull() & all_usable(SITE_FEATURES)).select(
        "site_id", F.col("conserved").alias("label"), feature_array(SITE_FEATURES).alias("features")
    )
    targets = latest.where(F.col("conserved").isNull() & all_usable(SITE_FEATURES)).select(
        "site_id", "chrom", feature_array(SITE_FEATURES).alias("features")
    )
    model = fit(train, FOREST, key_col="site_id")
    predict(model, targets, FOREST).select("site_id", "chrom", "prediction").write.mode(
        "overwrite"
    ).parquet(out_dir)
    return spark.read.parquet(out_dir)


def incomplete_site_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conservation predicted for current sites that lack annotations, labelled or not.

    The forest learns from complete sites. A missing annotation takes that column's median among
    them; known ones are used as they are. Without any complete labelled site, predictions are null.
    """
    latest = latest_versions(sites(spark, base_dir).select("site_id", "conserved", "loaded_at", *SITE_FEATURES))
    known = [F.when(~F.isnan(c), F.col(c)) for c in SITE_FEATURES]
    missing = F.array_compact(F.array(*[F.when(value.isNull(), F.lit(c)) for c, value in zip(SITE_FEATURES, known)]))
    rows = _written(latest.select("site_id", F.col("conserved").alias("label"), F.array(*known).alias("features"), missing.alias("missing")))
    train, incomplete = rows.where("label is not null and size(missing) = 0"), rows.where("size(missing) > 0").drop("label")
    medians = train.agg(*[F.percentile_approx(F.col("features")[i], 0.5) for i in range(len(SITE_FEATURES))]).first()
    if medians[0] is None:
        return incomplete.select("site_id", "missing", F.lit(None).cast("double").alias("prediction"))
    filled = F.array(*[F.coalesce(F.col("features")[i], F.lit(median)) for i, median in enumerate(medians)])
    model = fit(train, FOREST, key_col="site_id")
    return predict(model, incomplete.withColumn("features", filled), FOREST).select("site_id", "missing", "prediction")


def site_forest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product's end-to-end run on the site table, as one report row.

    Training view -> keyed 70/30 split -> default forest -> one vote per tree ->
    n_train, n_test, test_error, precision (overall, i.e. accuracy) and AUC with
    the predicted class as score. Scored rows are written once and every figure
    is derived from that table.
    """
    split = classification_split(spark, base_dir)
    model, scored = fit_and_score(split, FOREST)
    out = fs.fresh_dir(spark, "site_forest_report")
    scored.select("site_id", "label", "prediction").write.parquet(out)
    cells = score_many_cells(spark.read.parquet(out))
    n_train = split.where(F.col("side") == "train").count()
    err = cls.error_counts_from_cells(cells, ["model"])
    auc = cls.class_score_auc(cells, ["model"]).select("model", "auc")
    error = cls.ratio(F.col("n_wrong"), F.col("n"))
    return err.join(auc, "model", "left").select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n").cast("bigint").alias("n_test"),
        error.alias("test_error"),
        (1 - error).alias("precision"),
        "auc",
    )


def score_many_cells(scored: DataFrame) -> DataFrame:
    """Confusion cells of already-scored rows under a single model key."""
    return cls.confusion_cells(cls.usable_pairs(scored).withColumn("model", F.lit("forest")), ["model"])
