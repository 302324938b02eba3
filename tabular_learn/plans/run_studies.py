"""What stored runs can tell beyond single figures: which of two models is better, how sure a
figure is, what a score means, and which predictions are out of date."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabular_learn.operators import curves
from tabular_learn.operators.classification import ratio
from tabular_learn.operators.features import SITE_FEATURES
from tabular_learn.operators.timelines import with_versions
from tabular_learn.plans.runs import (
    BINARY_SCORED_SQL,
    COUNTED_ROWS_SQL,
    binary_runs,
    binary_scored_rows,
    classification_error_by_run,
    counted_predictions,
)
from tabular_learn.sources import fs
from tabular_learn.sources.tables import read_table

# --- predictions made from data that has changed since ----------------------------------------

_CHANGED_SQL = ", ".join(f"CASE WHEN u.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in SITE_FEATURES)
STALE_PREDICTIONS_SQL = f"""
WITH p AS (SELECT DISTINCT run_id, site_id, scored_at FROM predictions),
v AS (SELECT DISTINCT ON (site_id, loaded_at) * FROM site_features),
u AS (SELECT DISTINCT ON (p.run_id, p.site_id) p.run_id, p.scored_at, v.* FROM p JOIN v USING (site_id)
      WHERE v.loaded_at <= p.scored_at ORDER BY p.run_id, p.site_id, v.loaded_at DESC),
l AS (SELECT DISTINCT ON (site_id) * FROM v ORDER BY site_id, loaded_at DESC),
c AS (SELECT u.run_id, u.site_id, u.scored_at, u.loaded_at AS used_loaded_at, l.loaded_at AS latest_loaded_at,
             list_filter([{_CHANGED_SQL}], lambda x: x IS NOT NULL) AS changed
      FROM u JOIN l USING (site_id))
SELECT * FROM c WHERE len(changed) > 0
"""


def stale_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored rows whose site was corrected after scoring, with the features that differ now.

    Compares the version that was current when the row was scored with today's; corrections that
    were undone since don't count.
    """
    scored = read_table(spark, base_dir, "predictions").select("run_id", "site_id", "scored_at").dropDuplicates(["run_id", "site_id"])
    versions = read_table(spark, base_dir, "site_features").select("site_id", "loaded_at", *SITE_FEATURES)
    names = [F.when(~F.col(f"used.{c}").eqNullSafe(F.col(f"latest.{c}")), F.lit(c)) for c in SITE_FEATURES]
    found = with_versions(scored, versions, "site_id", at="scored_at", since="loaded_at").where("used is not null")
    return found.select(
        "run_id", "site_id", "scored_at", F.col("used.loaded_at").alias("used_loaded_at"),
        F.col("latest.loaded_at").alias("latest_loaded_at"), F.array_compact(F.array(*names)).alias("changed"),
    ).where(F.size("changed") > 0)


# --- two runs on the same sites -----------------------------------------------------------------

RUN_PAIR_COMPARISON_SQL = f"""
WITH c AS (SELECT k.run_id, k.site_id, k.label, k.prediction = k.label AS hit, r.num_classes
           FROM ({COUNTED_ROWS_SQL}) k JOIN model_runs r ON r.run_id = k.run_id AND r.task = 'classification')
SELECT *, CASE WHEN only_a_right + only_b_right > 0
               THEN (only_a_right - only_b_right) ^ 2 / (only_a_right + only_b_right)::DOUBLE END AS mcnemar
FROM (SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n, count(*) FILTER (a.hit AND b.hit) AS both_right,
             count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right, count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right,
             count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
      FROM c a JOIN c b ON a.site_id = b.site_id AND a.run_id < b.run_id AND a.label = b.label AND a.num_classes = b.num_classes
      GROUP BY ALL)
"""


def run_pair_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two classification runs with equally many classes, on the sites both scored.

    ``mcnemar`` tests whether one is better: above 3.84 chance alone explains the difference in less
    than one case of twenty. Each site's runs are gathered into one short list and compared within
    it, so scored rows are never joined with each other.
    """
    runs = read_table(spark, base_dir, "model_runs").where("task = 'classification' and num_classes is not null")
    rows = counted_predictions(read_table(spark, base_dir, "predictions")).join(runs.select("run_id", "num_classes"), "run_id")
    own = F.struct("run_id", "num_classes", "label", (F.col("prediction") == F.col("label")).alias("hit"))
    sites = rows.groupBy("site_id").agg(F.sort_array(F.collect_list(own)).alias("runs")).where(F.size("runs") > 1)

    def partners(a: Column, i: Column) -> Column:
        later = F.slice("runs", i + 2, F.size("runs"))
        same = F.filter(later, lambda b: (b["label"] == a["label"]) & (b["num_classes"] == a["num_classes"]))
        return F.transform(same, lambda b: F.struct(a["run_id"].alias("run_a"), b["run_id"].alias("run_b"), a["hit"].alias("a"), b["hit"].alias("b")))

    pairs = sites.select(F.explode(F.flatten(F.transform("runs", partners))).alias("pair")).select("pair.*")
    counted = pairs.groupBy("run_a", "run_b").agg(
        F.count("*").alias("n"),
        F.expr("count_if(a and b)").alias("both_right"),
        F.expr("count_if(a and not b)").alias("only_a_right"),
        F.expr("count_if(b and not a)").alias("only_b_right"),
        F.expr("count_if(not a and not b)").alias("both_wrong"),
    )
    apart = F.col("only_a_right") - F.col("only_b_right")
    return counted.withColumn("mcnemar", ratio(apart * apart, F.col("only_a_right") + F.col("only_b_right")))


# --- how sure a figure is -------------------------------------------------------------------------

DRAWS, BINS, SEED = 2000, 1000, 12345


def _ends(draws: np.ndarray, metric: float) -> tuple[float, float]:
    low, high = np.nanquantile(draws, [0.025, 0.975]) if np.isfinite(draws).any() else (metric, metric)
    return min(low, metric), max(high, metric)


@F.pandas_udf(StructType().add("low", "double").add("high", "double"))
def error_interval(n_wrong: pd.Series, n: pd.Series) -> pd.DataFrame:
    """The middle 95% of the error when a run's rows are drawn anew, with replacement."""
    ends = []
    for wrong, total in zip(n_wrong, n):
        draws = np.random.default_rng(SEED).binomial(total, wrong / total, 20 * DRAWS) / total if total else None
        ends.append((None, None) if draws is None else _ends(draws, wrong / total))
    return pd.DataFrame(ends, columns=["low", "high"], dtype="float64")


def _auc_interval(cells: pd.DataFrame) -> pd.DataFrame:
    """The same for the ROC area of one run, from its rows of either class in each score bin."""
    cells = cells.sort_values("bin", ascending=False)  # lowest scores first
    counts = np.concatenate([cells["p"], cells["q"]]).astype(np.int64)
    drawn = np.random.default_rng(SEED).multinomial(counts.sum(), counts / counts.sum(), size=DRAWS)
    p, q = np.split(drawn, 2, axis=1)
    below = np.cumsum(q, axis=1) - q / 2
    possible = p.sum(axis=1, dtype=float) * q.sum(axis=1)
    areas = np.divide((p * below).sum(axis=1), possible, out=np.full(DRAWS, np.nan), where=possible > 0)
    low, high = _ends(areas, cells["auc"].iloc[0])
    return pd.DataFrame({"run_id": [cells["run_id"].iloc[0]], "auc": [cells["auc"].iloc[0]], "auc_low": [low], "auc_high": [high]})


def run_confidence_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test error and AUC of each classification run with 95% confidence intervals.

    The intervals come from drawing a run's rows anew many times. That needs only how many rows of
    each kind there are, so the rows themselves are counted once: by outcome for the error, and by
    class in up to 1,000 equally filled score bins for the AUC.
    """
    counts = curves.score_counts(binary_scored_rows(spark, base_dir), ["run_id"])
    path = fs.fresh_dir(spark, "score-counts")
    curves.cumulative_from_top(counts, ["run_id"]).write.parquet(path)
    steps = spark.read.parquet(path)
    total = steps.groupBy("run_id").agg(F.sum("p").alias("all_p"), F.sum("q").alias("all_q")).where("all_p > 0 and all_q > 0")
    binned = F.floor((F.col("tp") + F.col("fp") - 1) * BINS / (F.col("all_p") + F.col("all_q")))
    area = F.col("p") * (F.col("all_q") - F.col("fp") + F.col("q") / 2)
    bins = steps.join(total, "run_id").groupBy("run_id", binned.alias("bin")).agg(F.sum("p").alias("p"), F.sum("q").alias("q"), F.sum(area).alias("area"))
    pairs = F.sum("p").cast("double") * F.sum("q")
    areas = bins.join(bins.groupBy("run_id").agg((F.sum("area") / pairs).alias("auc")), "run_id")
    auc = areas.groupBy("run_id").applyInPandas(_auc_interval, "run_id bigint, auc double, auc_low double, auc_high double")
    errors = classification_error_by_run(spark, base_dir).withColumn("ends", error_interval("n_wrong", "n"))
    return errors.join(auc, "run_id", "left").select(
        "run_id", "n", "error", F.col("ends.low").alias("error_low"), F.col("ends.high").alias("error_high"), "auc", "auc_low", "auc_high"
    )


# --- what a score means ---------------------------------------------------------------------------

CALIBRATED_SCORES_SQL = f"""
WITH b AS ({BINARY_SCORED_SQL}),
s AS (SELECT run_id, score, count(*) AS n, count(*) FILTER (positive) AS p FROM b GROUP BY ALL),
c AS (SELECT *, sum(n) OVER w AS cn, sum(p) OVER w AS cp FROM s WINDOW w AS (PARTITION BY run_id ORDER BY score)),
share AS (SELECT a.run_id, a.score AS a, b.score AS b, (b.cp - a.cp + a.p)::DOUBLE / (b.cn - a.cn + a.n) AS share
          FROM c a JOIN c b ON a.run_id = b.run_id AND a.score <= b.score),
low AS (SELECT x.run_id, x.score, y.a, min(y.share) AS m FROM s x JOIN share y ON x.run_id = y.run_id AND y.a <= x.score AND y.b >= x.score GROUP BY ALL),
fit AS (SELECT run_id, score, max(m) AS calibrated FROM low GROUP BY ALL),
r AS (SELECT DISTINCT p.run_id, p.site_id, p.score FROM predictions p
      JOIN model_runs m ON m.run_id = p.run_id AND m.task = 'classification' AND m.num_classes = 2
      WHERE p.score IS NOT NULL AND NOT isnan(p.score + 0 * random()))
SELECT r.run_id, r.site_id, r.score,
       coalesce((SELECT max(calibrated) FROM fit WHERE fit.run_id = r.run_id AND fit.score <= r.score),
                (SELECT min(calibrated) FROM fit WHERE fit.run_id = r.run_id)) AS calibrated
FROM r
"""
SCORES_PER_TASK = 200_000


def _pooled(cells: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbouring scores until the share of positives rises from each to the next."""
    cells = cells.sort_values("score")
    stack: list[list] = []
    for score, p, n in zip(cells["score"], cells["p"].tolist(), cells["n"].tolist()):
        while stack and stack[-1][1] * n >= p * stack[-1][2]:
            _, before_p, before_n = last = stack.pop()
            score, p, n = last[0], p + before_p, n + before_n
        stack.append([score, p, n])
    merged = pd.DataFrame(stack, columns=["score", "p", "n"])
    return merged.assign(run_id=cells["run_id"].iloc[0])[["run_id", "score", "p", "n"]]


def calibrated_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored score of a binary run as the probability of label 1.

    Within a run the probability never falls as the score rises, and otherwise keeps as close to the
    shares found as it can. Neighbouring scores whose shares fall are merged, first inside stretches
    of a run's scores, then what is left of the whole run; the order of merging doesn't matter.
    """
    runs = binary_runs(read_table(spark, base_dir, "model_runs"))
    scored = read_table(spark, base_dir, "predictions").where(F.col("score").isNotNull() & ~F.isnan("score"))
    rows = scored.dropDuplicates(["run_id", "site_id"]).join(runs, "run_id", "left_semi").select("run_id", "site_id", "score")
    steps = curves.cumulative_from_top(curves.score_counts(binary_scored_rows(spark, base_dir), ["run_id"]), ["run_id"])
    counts = steps.select("run_id", "score", "p", (F.col("p") + F.col("q")).alias("n"), F.expr(f"point div {SCORES_PER_TASK}").alias("stretch"))
    schema = "run_id bigint, score double, p bigint, n bigint"
    pools = counts.groupBy("run_id", "stretch").applyInPandas(_pooled, schema).groupBy("run_id").applyInPandas(_pooled, schema)
    levels = pools.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("score", (F.col("p") / F.col("n")).alias("share")))).alias("levels"))
    at = F.greatest(curves.place_among(F.col("levels.score"), F.col("score")), F.lit(1))
    return rows.join(levels, "run_id", "left").select("run_id", "site_id", "score", F.element_at("levels", at)["share"].alias("calibrated"))
