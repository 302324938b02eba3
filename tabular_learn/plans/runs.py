"""Evaluation jobs over stored model runs: ``predictions`` joined with ``model_runs``.

Counted rows of a run are its distinct ``predictions`` rows (copies count once)
with label and prediction neither null nor NaN. Rows equal in (run_id, site_id)
are copies, so de-duplication is one aggregate keyed on that pair; every
metric below is then an aggregate per run whose partial (map-side) phase
absorbs the run that holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.operators import classification as cls
from tabular_learn.operators import curves
from tabular_learn.operators.regression import regression_metrics
from tabular_learn.operators.versions import latest_versions
from tabular_learn.operators.features import SITE_FEATURES, feature_array
from tabular_learn.sources import fs
from tabular_learn.sources.tables import read_table

# "+ 0 * random()" leaves values unchanged but keeps DuckDB from pruning Parquet row
# groups by NaN statistics, which wrongly drops NaN rows when tables are views.
COUNTED_ROWS_SQL = """
SELECT DISTINCT ON (run_id, site_id) run_id, site_id, label, prediction, score, scored_at
FROM predictions
WHERE label IS NOT NULL AND prediction IS NOT NULL
  AND NOT isnan(label + 0 * random()) AND NOT isnan(prediction + 0 * random())
"""


def counted_predictions(predictions: DataFrame) -> DataFrame:
    """Distinct scored rows with usable label and prediction."""
    return cls.usable_pairs(predictions).dropDuplicates(["run_id", "site_id"])


def runs_of_task(model_runs: DataFrame, task: str) -> DataFrame:
    return model_runs.where(F.col("task") == task).select("run_id", "algorithm", "num_classes")


def binary_runs(model_runs: DataFrame) -> DataFrame:
    return model_runs.where(
        (F.col("task") == "classification") & (F.col("num_classes") == 2)
    ).select("run_id")


def _load(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "predictions"), read_table(spark, base_dir, "model_runs")


def classification_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    predictions, model_runs = _load(spark, base_dir)
    runs = runs_of_task(model_runs, "classification").select("run_id")
    return counted_predictions(predictions).join(runs, "run_id", "left_semi")


def classification_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return cls.confusion_cells(classification_rows(spark, base_dir), ["run_id"])


# --- misclassified rows --------------------------------------------------------------

MISCLASSIFIED_ROWS_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL})
SELECT c.run_id, c.site_id, c.label, c.prediction, c.scored_at
FROM counted c JOIN model_runs r ON r.run_id = c.run_id AND r.task = 'classification'
WHERE c.prediction <> c.label
"""


def misclassified_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted rows of classification runs whose prediction differs from the label."""
    return classification_rows(spark, base_dir).where(
        F.col("prediction") != F.col("label")
    ).select("run_id", "site_id", "label", "prediction", "scored_at")


# --- error and accuracy ---------------------------------------------------------------

CLASSIFICATION_ERROR_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL}),
agg AS (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE prediction <> label) AS n_wrong
        FROM counted GROUP BY run_id)
SELECT r.run_id, coalesce(a.n, 0)::BIGINT AS n, coalesce(a.n_wrong, 0)::BIGINT AS n_wrong,
       CASE WHEN coalesce(a.n, 0) > 0 THEN a.n_wrong::DOUBLE / a.n END AS error
FROM model_runs r LEFT JOIN agg a ON a.run_id = r.run_id
WHERE r.task = 'classification'
"""


def _error_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    _, model_runs = _load(spark, base_dir)
    runs = runs_of_task(model_runs, "classification").select("run_id")
    counts = cls.error_counts(classification_rows(spark, base_dir), ["run_id"])
    return runs.join(counts, "run_id", "left").select(
        "run_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("n_wrong", F.lit(0)).cast("bigint").alias("n_wrong"),
    )


def classification_error_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Misclassified over counted rows for every classification run; null when none."""
    e = _error_by_run(spark, base_dir)
    return e.select("run_id", "n", "n_wrong", cls.ratio(F.col("n_wrong"), F.col("n")).alias("error"))


ACCURACY_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL}),
agg AS (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS n_right
        FROM counted GROUP BY run_id)
SELECT r.run_id, coalesce(a.n, 0)::BIGINT AS n, coalesce(a.n_right, 0)::BIGINT AS n_right,
       CASE WHEN coalesce(a.n, 0) > 0 THEN a.n_right::DOUBLE / a.n END AS precision
FROM model_runs r LEFT JOIN agg a ON a.run_id = r.run_id
WHERE r.task = 'classification'
"""


def accuracy_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reported 'precision': micro-averaged precision, which is accuracy."""
    e = _error_by_run(spark, base_dir)
    right = (F.col("n") - F.col("n_wrong")).cast("bigint")
    return e.select("run_id", "n", right.alias("n_right"), cls.ratio(right, F.col("n")).alias("precision"))


# --- AUC with the predicted class as score ---------------------------------------------

AUC_PREDICTED_CLASS_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL}),
cr AS (SELECT c.* FROM counted c JOIN model_runs r ON r.run_id = c.run_id AND r.task = 'classification'),
s AS (SELECT run_id, prediction AS score,
             count(*) FILTER (WHERE label > 0.5) AS p, count(*) FILTER (WHERE NOT label > 0.5) AS q
      FROM cr GROUP BY run_id, prediction),
t AS (SELECT run_id, p, q,
             coalesce(sum(q) OVER (PARTITION BY run_id ORDER BY score
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM s),
a AS (SELECT run_id, sum(p) AS n_pos, sum(q) AS n_neg, sum(p * (below + q / 2.0)) AS area
      FROM t GROUP BY run_id)
SELECT r.run_id, coalesce(n_pos, 0)::BIGINT AS n_pos, coalesce(n_neg, 0)::BIGINT AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN area / (n_pos * n_neg) END AS auc
FROM model_runs r LEFT JOIN a ON a.run_id = r.run_id
WHERE r.task = 'classification'
"""


def auc_predicted_class_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reported AUC: ROC area using the predicted class as the score."""
    _, model_runs = _load(spark, base_dir)
    areas = cls.class_score_auc(classification_cells(spark, base_dir), ["run_id"])
    return _with_uncounted(runs_of_task(model_runs, "classification"), areas)


def _with_uncounted(runs: DataFrame, areas: DataFrame) -> DataFrame:
    """ROC areas of all given runs: zero counts and no area where no row counts."""
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return runs.select("run_id").join(areas, "run_id", "left").select("run_id", count("n_pos"), count("n_neg"), "auc")


# --- confusion --------------------------------------------------------------------------

CONFUSION_CELLS_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL})
SELECT c.run_id, c.label, c.prediction, count(*)::BIGINT AS n
FROM counted c JOIN model_runs r ON r.run_id = c.run_id AND r.task = 'classification'
GROUP BY c.run_id, c.label, c.prediction
"""


def confusion_cells_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return classification_cells(spark, base_dir).select(
        "run_id", "label", "prediction", F.col("n").cast("bigint")
    )


CONFUSION_TABLE_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL}),
cr AS (SELECT c.* FROM counted c JOIN model_runs r ON r.run_id = c.run_id AND r.task = 'classification'),
cells AS (SELECT run_id, label, prediction, count(*) AS n FROM cr GROUP BY ALL),
cl AS (SELECT run_id, v FROM (SELECT run_id, label AS v FROM cells UNION SELECT run_id, prediction FROM cells)),
classes AS (SELECT run_id, list(v ORDER BY v) AS classes FROM cl GROUP BY run_id),
grid AS (SELECT c.run_id, a.v AS actual, c.classes, b.v AS pred, b.i
         FROM classes c
         JOIN (SELECT run_id, v FROM cl) a ON a.run_id = c.run_id
         JOIN (SELECT run_id, v, row_number() OVER (PARTITION BY run_id ORDER BY v) AS i FROM cl) b
           ON b.run_id = c.run_id)
SELECT g.run_id, g.actual, any_value(g.classes) AS classes,
       list(coalesce(x.n, 0)::BIGINT ORDER BY g.i) AS counts
FROM grid g LEFT JOIN cells x ON x.run_id = g.run_id AND x.label = g.actual AND x.prediction = g.pred
GROUP BY g.run_id, g.actual
"""


def confusion_table_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return cls.confusion_table(classification_cells(spark, base_dir), ["run_id"])


PER_CLASS_METRICS_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL}),
cr AS (SELECT c.* FROM counted c JOIN model_runs r ON r.run_id = c.run_id AND r.task = 'classification'),
cl AS (SELECT run_id, label AS class FROM cr UNION SELECT run_id, prediction FROM cr),
tot AS (SELECT run_id, count(*) AS total FROM cr GROUP BY run_id),
m AS (SELECT cl.run_id, cl.class,
        (SELECT count(*) FROM cr WHERE cr.run_id = cl.run_id AND cr.label = cl.class AND cr.prediction = cl.class) AS tp,
        (SELECT count(*) FROM cr WHERE cr.run_id = cl.run_id AND cr.prediction = cl.class AND cr.label <> cl.class) AS fp,
        (SELECT count(*) FROM cr WHERE cr.run_id = cl.run_id AND cr.label = cl.class AND cr.prediction <> cl.class) AS fn,
        (SELECT count(*) FROM cr WHERE cr.run_id = cl.run_id AND cr.label = cl.class) AS label_n
      FROM cl),
v AS (SELECT m.*, t.total,
        CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
        CASE WHEN label_n > 0 THEN tp::DOUBLE / label_n END AS recall,
        CASE WHEN t.total - label_n > 0 THEN fp::DOUBLE / (t.total - label_n) END AS fpr
      FROM m JOIN tot t USING (run_id))
SELECT run_id, class, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, precision, recall, fpr,
       CASE WHEN recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM v
"""


def per_class_metrics_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return cls.per_class_metrics(classification_cells(spark, base_dir), ["run_id"]).select(
        "run_id", "class", "tp", "fp", "fn", "precision", "recall", "fpr", "f1"
    )


WEIGHTED_METRICS_SQL = f"""
WITH pc AS ({PER_CLASS_METRICS_SQL}),
w AS (SELECT pc.*, (tp + fn)::DOUBLE AS label_n, sum(tp + fn) OVER (PARTITION BY run_id) AS total FROM pc)
SELECT run_id,
       sum(label_n / total * precision) AS weighted_precision,
       sum(label_n / total * recall) AS weighted_recall,
       sum(label_n / total * coalesce(fpr, 0.0)) AS weighted_fpr,
       sum(label_n / total * f1) AS weighted_f1
FROM w WHERE label_n > 0 GROUP BY run_id
"""


def weighted_metrics_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    per_class = cls.per_class_metrics(classification_cells(spark, base_dir), ["run_id"])
    return cls.weighted_metrics(per_class, ["run_id"])


MAJORITY_BASELINE_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL}),
cr AS (SELECT c.* FROM counted c JOIN model_runs r ON r.run_id = c.run_id AND r.task = 'classification'),
bl AS (SELECT run_id, label, count(*) AS ln FROM cr GROUP BY run_id, label),
mj AS (SELECT run_id, arg_max(label, (ln, -label)) AS majority_label, max(ln) AS mn, sum(ln) AS total
       FROM bl GROUP BY run_id),
er AS (SELECT run_id, count(*) FILTER (WHERE prediction <> label)::DOUBLE / count(*) AS error
       FROM cr GROUP BY run_id)
SELECT mj.run_id, mj.majority_label, 1 - mj.mn::DOUBLE / mj.total AS baseline_error, er.error,
       er.error < 1 - mj.mn::DOUBLE / mj.total AS beats_baseline
FROM mj JOIN er USING (run_id)
"""


def majority_baseline_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's error against always predicting its most frequent true label."""
    cells = classification_cells(spark, base_dir)
    maj = cls.majority_label(cells, ["run_id"])
    err = cls.error_counts_from_cells(cells, ["run_id"])
    baseline = 1 - F.col("majority_n") / F.col("total")
    error = F.col("n_wrong") / F.col("n")
    return maj.join(err, "run_id").select(
        "run_id",
        "majority_label",
        baseline.alias("baseline_error"),
        error.alias("error"),
        (error < baseline).alias("beats_baseline"),
    )


# --- the end-of-run report ---------------------------------------------------------------

RUN_REPORT_SQL = f"""
WITH e AS ({CLASSIFICATION_ERROR_SQL}),
a AS ({AUC_PREDICTED_CLASS_SQL}),
counted AS ({COUNTED_ROWS_SQL}),
cl AS (SELECT run_id, count(*) AS n_classes FROM
       (SELECT run_id, label AS v FROM counted UNION SELECT run_id, prediction FROM counted) GROUP BY run_id)
SELECT r.run_id, r.algorithm, e.n, coalesce(cl.n_classes, 0)::INTEGER AS n_classes, e.error,
       CASE WHEN e.n > 0 THEN 1 - e.error END AS precision, a.auc
FROM model_runs r JOIN e USING (run_id) LEFT JOIN a USING (run_id) LEFT JOIN cl USING (run_id)
WHERE r.task = 'classification'
"""


def run_report(spark: SparkSession, base_dir: str, cells_dir: str | None = None) -> DataFrame:
    """Row count, error, precision, AUC and class count per classification run.

    The confusion cells are written as a table beside the report (under the
    session's checkpoint folder unless ``cells_dir`` is given) and every figure is
    derived from that written table, so the scored rows are read once.
    """
    _, model_runs = _load(spark, base_dir)
    runs = runs_of_task(model_runs, "classification").select("run_id", "algorithm")
    cells_dir = cells_dir or fs.fresh_dir(spark, "run_report") + "/confusion_cells"
    classification_cells(spark, base_dir).write.mode("overwrite").parquet(cells_dir)
    cells = spark.read.parquet(cells_dir)
    err = cls.error_counts_from_cells(cells, ["run_id"])
    auc = cls.class_score_auc(cells, ["run_id"]).select("run_id", "auc")
    n_classes = cls.class_lists(cells, ["run_id"]).select("run_id", F.size("classes").alias("n_classes"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    error = cls.ratio(F.col("n_wrong"), F.col("n"))
    return (
        runs.join(err, "run_id", "left")
        .join(auc, "run_id", "left")
        .join(n_classes, "run_id", "left")
        .select(
            "run_id",
            "algorithm",
            n.alias("n"),
            F.coalesce("n_classes", F.lit(0)).cast("int").alias("n_classes"),
            error.alias("error"),
            (1 - error).alias("precision"),
            "auc",
        )
    )


# --- binary runs with stored scores ---------------------------------------------------------

BINARY_SCORED_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL})
SELECT c.run_id, c.score, c.label = 1 AS positive
FROM counted c JOIN model_runs r ON r.run_id = c.run_id AND r.task = 'classification' AND r.num_classes = 2
WHERE c.score IS NOT NULL AND NOT isnan(c.score + 0 * random())
"""


def binary_scored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """(run_id, score, positive) for counted rows of binary runs with a usable score."""
    predictions, model_runs = _load(spark, base_dir)
    rows = counted_predictions(predictions).join(binary_runs(model_runs), "run_id", "left_semi")
    return rows.where(F.col("score").isNotNull() & ~F.isnan("score")).select(
        "run_id", "score", (F.col("label") == 1).alias("positive")
    )


def _binary_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.score_counts(binary_scored_rows(spark, base_dir), ["run_id"])


AUC_SCORE_SQL = f"""
WITH b AS ({BINARY_SCORED_SQL}),
s AS (SELECT run_id, score, count(*) FILTER (WHERE positive) AS p, count(*) FILTER (WHERE NOT positive) AS q
      FROM b GROUP BY run_id, score),
t AS (SELECT run_id, p, q, coalesce(sum(q) OVER (PARTITION BY run_id ORDER BY score
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s),
a AS (SELECT run_id, sum(p) AS n_pos, sum(q) AS n_neg, sum(p * (below + q / 2.0)) AS area FROM t GROUP BY run_id)
SELECT r.run_id, coalesce(n_pos, 0)::BIGINT AS n_pos, coalesce(n_neg, 0)::BIGINT AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN area / (n_pos * n_neg) END AS auc
FROM model_runs r LEFT JOIN a ON a.run_id = r.run_id
WHERE r.task = 'classification' AND r.num_classes = 2
"""


def auc_score_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC area per binary run with the stored probability or vote share as score."""
    _, model_runs = _load(spark, base_dir)
    binary = runs_of_task(model_runs, "classification").where("num_classes = 2")
    return _with_uncounted(binary, curves.roc_auc(_binary_counts(spark, base_dir), ["run_id"]))


def auc_binned_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC area from at most 1,000 equal-count score bins per run; exact for few scores."""
    return curves.binned_auc(binary_scored_rows(spark, base_dir), ["run_id"])


ROC_CURVE_SQL = f"""
WITH b AS ({BINARY_SCORED_SQL}),
s AS (SELECT run_id, score, count(*) FILTER (WHERE positive) AS p, count(*) FILTER (WHERE NOT positive) AS q
      FROM b GROUP BY run_id, score),
t AS (SELECT run_id, sum(p) AS P, sum(q) AS N, count(*) AS k FROM s GROUP BY run_id HAVING sum(p) > 0 AND sum(q) > 0),
c AS (SELECT s.run_id, score,
             row_number() OVER (PARTITION BY s.run_id ORDER BY score DESC) AS point,
             sum(p) OVER (PARTITION BY s.run_id ORDER BY score DESC) AS tp,
             sum(q) OVER (PARTITION BY s.run_id ORDER BY score DESC) AS fp
      FROM s)
SELECT run_id, 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM t
UNION ALL
SELECT c.run_id, c.point::INTEGER, c.score, c.fp / t.N, c.tp / t.P FROM c JOIN t USING (run_id)
UNION ALL
SELECT run_id, (k + 1)::INTEGER, NULL::DOUBLE, 1.0, 1.0 FROM t
"""


def roc_curve_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.roc_curve(_binary_counts(spark, base_dir), ["run_id"])


PR_CURVE_SQL = f"""
WITH b AS ({BINARY_SCORED_SQL}),
s AS (SELECT run_id, score, count(*) FILTER (WHERE positive) AS p, count(*) FILTER (WHERE NOT positive) AS q
      FROM b GROUP BY run_id, score),
t AS (SELECT run_id, sum(p) AS P FROM s GROUP BY run_id HAVING sum(p) > 0),
c AS (SELECT s.run_id, score,
             row_number() OVER (PARTITION BY s.run_id ORDER BY score DESC) AS point,
             sum(p) OVER (PARTITION BY s.run_id ORDER BY score DESC) AS tp,
             sum(q) OVER (PARTITION BY s.run_id ORDER BY score DESC) AS fp
      FROM s),
pts AS (SELECT c.run_id, c.point::INTEGER AS point, c.score AS threshold, c.tp / t.P AS recall,
               c.tp::DOUBLE / (c.tp + c.fp) AS precision FROM c JOIN t USING (run_id))
SELECT run_id, 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS recall, precision FROM pts WHERE point = 1
UNION ALL
SELECT * FROM pts
"""


def pr_curve_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.pr_curve(_binary_counts(spark, base_dir), ["run_id"])


PR_AUC_SQL = f"""
WITH pc AS ({PR_CURVE_SQL}),
o AS (SELECT run_id, recall, precision,
             lag(recall) OVER (PARTITION BY run_id ORDER BY point) AS r0,
             lag(precision) OVER (PARTITION BY run_id ORDER BY point) AS p0
      FROM pc)
SELECT run_id, sum(coalesce((recall - r0) * (precision + p0) / 2, 0)) AS pr_auc FROM o GROUP BY run_id
"""


def pr_auc_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.pr_auc(_binary_counts(spark, base_dir), ["run_id"])


THRESHOLD_METRICS_SQL = f"""
WITH b AS ({BINARY_SCORED_SQL}),
s AS (SELECT run_id, score, count(*) FILTER (WHERE positive) AS p, count(*) FILTER (WHERE NOT positive) AS q
      FROM b GROUP BY run_id, score),
c AS (SELECT run_id, score,
             sum(p) OVER (PARTITION BY run_id ORDER BY score DESC) AS tp,
             sum(q) OVER (PARTITION BY run_id ORDER BY score DESC) AS fp,
             sum(p) OVER (PARTITION BY run_id) AS P
      FROM s),
m AS (SELECT run_id, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
             tp::DOUBLE / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp::DOUBLE / P END AS recall FROM c)
SELECT *, CASE WHEN recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
               ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""


def threshold_metrics_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.threshold_metrics(_binary_counts(spark, base_dir), ["run_id"])


# --- regression runs ----------------------------------------------------------------------

REGRESSION_METRICS_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL}),
a AS (SELECT run_id, count(*) AS n, avg((label - prediction) ^ 2) AS mse, avg(abs(label - prediction)) AS mae,
             sum((label - prediction) ^ 2) AS sse, var_pop(label) * count(*) AS sst
      FROM counted GROUP BY run_id)
SELECT r.run_id, coalesce(a.n, 0)::BIGINT AS n, a.mse, sqrt(a.mse) AS rmse, a.mae,
       CASE WHEN a.sst > 0 THEN 1 - a.sse / a.sst END AS r2
FROM model_runs r LEFT JOIN a ON a.run_id = r.run_id
WHERE r.task = 'regression'
"""


def regression_metrics_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    predictions, model_runs = _load(spark, base_dir)
    runs = runs_of_task(model_runs, "regression").select("run_id")
    rows = counted_predictions(predictions).join(runs, "run_id", "left_semi")
    metrics = regression_metrics(rows, ["run_id"])
    return runs.join(metrics, "run_id", "left").select(
        "run_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mse", "rmse", "mae", "r2"
    )


# --- broken down by chromosome of the scored site --------------------------------------------

LATEST_CHROM_SQL = """
SELECT DISTINCT ON (site_id) site_id, chrom FROM site_features ORDER BY site_id, loaded_at DESC
"""


def latest_site_columns(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    sites = read_table(spark, base_dir, "site_features").select("site_id", "loaded_at", *cols)
    return latest_versions(sites).drop("loaded_at")


METRICS_BY_RUN_CHROM_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL}), lc AS ({LATEST_CHROM_SQL})
SELECT c.run_id, lc.chrom, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE c.prediction <> c.label)::BIGINT AS n_wrong,
       count(*) FILTER (WHERE c.prediction <> c.label)::DOUBLE / count(*) AS error
FROM counted c JOIN model_runs r ON r.run_id = c.run_id AND r.task = 'classification'
LEFT JOIN lc ON lc.site_id = c.site_id
GROUP BY c.run_id, lc.chrom
"""


def metrics_by_run_chrom(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = classification_rows(spark, base_dir).join(
        latest_site_columns(spark, base_dir, ["chrom"]), "site_id", "left"
    )
    return cls.error_counts(rows, ["run_id", "chrom"]).select(
        "run_id", "chrom", F.col("n").cast("bigint"), F.col("n_wrong").cast("bigint"),
        (F.col("n_wrong") / F.col("n")).alias("error"),
    )


REGRESSION_METRICS_BY_CHROM_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL}), lc AS ({LATEST_CHROM_SQL})
SELECT c.run_id, lc.chrom, count(*)::BIGINT AS n, avg((c.label - c.prediction) ^ 2) AS mse,
       avg(abs(c.label - c.prediction)) AS mae
FROM counted c JOIN model_runs r ON r.run_id = c.run_id AND r.task = 'regression'
LEFT JOIN lc ON lc.site_id = c.site_id
GROUP BY c.run_id, lc.chrom
"""


def regression_metrics_by_chrom(spark: SparkSession, base_dir: str) -> DataFrame:
    predictions, model_runs = _load(spark, base_dir)
    runs = runs_of_task(model_runs, "regression").select("run_id")
    rows = counted_predictions(predictions).join(runs, "run_id", "left_semi").join(
        latest_site_columns(spark, base_dir, ["chrom"]), "site_id", "left"
    )
    return regression_metrics(rows, ["run_id", "chrom"]).select(
        "run_id", "chrom", F.col("n").cast("bigint"), "mse", "mae"
    )


# --- leaderboard and vote checks -------------------------------------------------------------

ALGORITHM_LEADERBOARD_SQL = f"""
WITH e AS ({CLASSIFICATION_ERROR_SQL}),
j AS (SELECT r.algorithm, e.* FROM e JOIN model_runs r USING (run_id) WHERE e.n > 0)
SELECT algorithm, count(*)::BIGINT AS n_runs, sum(n)::BIGINT AS n, sum(n_wrong)::DOUBLE / sum(n) AS pooled_error,
       arg_min(run_id, (error, run_id)) AS best_run_id, min(error) AS best_error
FROM j GROUP BY algorithm
"""


def algorithm_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Algorithms ranked by pooled test error over their classification runs."""
    _, model_runs = _load(spark, base_dir)
    per_run = classification_error_by_run(spark, base_dir).where(F.col("n") > 0).join(
        model_runs.select("run_id", "algorithm"), "run_id"
    )
    return per_run.groupBy("algorithm").agg(
        F.count("*").cast("bigint").alias("n_runs"),
        F.sum("n").cast("bigint").alias("n"),
        (F.sum("n_wrong") / F.sum("n")).alias("pooled_error"),
        F.min_by("run_id", F.struct("error", "run_id")).alias("best_run_id"),
        F.min("error").alias("best_error"),
    )


FOREST_MENU_NAME = "Random Forest for Classification"

VOTE_TIE_CHECK_SQL = f"""
WITH d AS (SELECT DISTINCT ON (run_id, site_id) * FROM predictions
           WHERE score IS NOT NULL AND prediction IS NOT NULL
             AND NOT isnan(score + 0 * random()) AND NOT isnan(prediction + 0 * random())),
fr AS (SELECT run_id FROM model_runs WHERE algorithm = '{FOREST_MENU_NAME}' AND num_classes = 2)
SELECT fr.run_id, count(d.run_id)::BIGINT AS n,
       count(*) FILTER (WHERE d.score = 0.5)::BIGINT AS n_tie,
       count(*) FILTER (WHERE d.score = 0.5 AND d.prediction = 1)::BIGINT AS n_tie_predicted_1,
       count(*) FILTER (WHERE d.prediction <> CASE WHEN d.score > 0.5 THEN 1 ELSE 0 END)::BIGINT AS n_rule_breaks
FROM fr LEFT JOIN d ON d.run_id = fr.run_id
GROUP BY fr.run_id
"""


def vote_tie_check_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored forest predictions against one vote per tree with ties to the lower class."""
    predictions, model_runs = _load(spark, base_dir)
    forests = model_runs.where(
        (F.col("algorithm") == FOREST_MENU_NAME) & (F.col("num_classes") == 2)
    ).select("run_id")
    rows = (
        predictions.where(
            F.col("score").isNotNull() & F.col("prediction").isNotNull()
            & ~F.isnan("score") & ~F.isnan("prediction")
        )
        .join(forests, "run_id", "left_semi")
        .dropDuplicates(["run_id", "site_id"])
    )
    rule = F.when(F.col("score") > 0.5, 1.0).otherwise(0.0)
    agg = rows.groupBy("run_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("score") == 0.5).alias("n_tie"),
        F.count_if((F.col("score") == 0.5) & (F.col("prediction") == 1)).alias("n_tie_predicted_1"),
        F.count_if(F.col("prediction") != rule).alias("n_rule_breaks"),
    )
    return forests.join(agg, "run_id", "left").select(
        "run_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                    for c in ("n", "n_tie", "n_tie_predicted_1", "n_rule_breaks")]
    )


# --- joined with the current site annotations ---------------------------------------------------

MISCLASSIFIED_SITES_SQL = f"""
WITH counted AS ({COUNTED_ROWS_SQL}),
ls AS (SELECT DISTINCT ON (site_id) * FROM site_features ORDER BY site_id, loaded_at DESC)
SELECT c.run_id, c.site_id, c.label, c.prediction, ls.chrom, ls.pos,
       [ls.depth, ls.maf, ls.gc_content, ls.dist_to_gene, ls.coding, ls.recomb_rate, ls.mapq, ls.te_overlap, ls.het_rate] AS features
FROM counted c JOIN model_runs r ON r.run_id = c.run_id AND r.task = 'classification'
JOIN ls ON ls.site_id = c.site_id
WHERE c.prediction <> c.label
"""


def misclassified_sites_with_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """A run's misclassified sites with position and current annotations."""
    sites = latest_site_columns(spark, base_dir, ["chrom", "pos", *SITE_FEATURES]).select(
        "site_id", "chrom", "pos", feature_array(SITE_FEATURES).alias("features")
    )
    wrong = misclassified_rows(spark, base_dir).drop("scored_at")
    return wrong.join(sites, "site_id", "inner").select(
        "run_id", "site_id", "label", "prediction", "chrom", "pos", "features"
    )
