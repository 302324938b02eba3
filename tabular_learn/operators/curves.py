"""Score-threshold curves and areas for binary scorers.

Input rows are ``(group..., score, positive)``. Rows are first reduced to one
row per (group, distinct score) with positive and negative counts; cumulative
counts from the highest score down come from ``running_totals``, which keeps a
group with millions of distinct scores spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_learn.operators.classification import ratio
from tabular_learn.operators.running import running_totals

BINNED_AUC_MAX_BINS = 1000


def score_counts(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., score, p, q): positives and negatives at each distinct score."""
    return rows.groupBy(*group_cols, "score").agg(
        F.count_if(F.col("positive")).alias("p"),
        F.count_if(~F.col("positive")).alias("q"),
    )


def cumulative_from_top(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Adds tp, fp (rows scored at least this score) and point (1 for the highest score)."""
    cum = running_totals(
        counts.withColumn("one", F.lit(1)), group_cols, "score", ["p", "q", "one"], descending=True
    )
    return cum.select(
        *group_cols,
        "score",
        "p",
        "q",
        F.col("p_cum").alias("tp"),
        F.col("q_cum").alias("fp"),
        F.col("one_cum").cast("int").alias("point"),
    )


def group_totals(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return counts.groupBy(*group_cols).agg(
        F.sum("p").alias("pos_total"), F.sum("q").alias("neg_total"), F.count("*").alias("n_scores")
    )


def roc_auc(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Exact ROC area with tied scores counted half: (group..., n_pos, n_neg, auc)."""
    cum = cumulative_from_top(counts, group_cols)
    totals = group_totals(counts, group_cols)
    # Negatives scored strictly below s are N minus those scored at least s.
    terms = cum.join(totals, on=list(group_cols)).select(
        *group_cols, (F.col("p") * (F.col("neg_total") - F.col("fp") + F.col("q") / 2.0)).alias("t")
    )
    area = terms.groupBy(*group_cols).agg(F.sum("t").alias("_area"))
    return totals.join(area, on=list(group_cols), how="left").select(
        *group_cols,
        F.col("pos_total").alias("n_pos"),
        F.col("neg_total").alias("n_neg"),
        ratio(F.col("_area"), F.col("pos_total") * F.col("neg_total")).alias("auc"),
    )


def roc_curve(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Point 0 at (0, 0), one point per distinct score in descending order, last point (1, 1)."""
    totals = group_totals(counts, group_cols).where((F.col("pos_total") > 0) & (F.col("neg_total") > 0))
    cum = cumulative_from_top(counts, group_cols).join(totals, on=list(group_cols))
    inner = cum.select(
        *group_cols,
        F.col("point"),
        F.col("score").alias("threshold"),
        (F.col("fp") / F.col("neg_total")).alias("fpr"),
        (F.col("tp") / F.col("pos_total")).alias("tpr"),
    )
    first = totals.select(
        *group_cols, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    last = totals.select(
        *group_cols, (F.col("n_scores") + 1).cast("int").alias("point"),
        F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"),
    )
    return first.unionByName(inner).unionByName(last)


def _precision(tp: Column, fp: Column) -> Column:
    return ratio(tp, tp + fp)


def pr_points(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per distinct score: recall and precision, plus those of the previous point."""
    totals = group_totals(counts, group_cols).where(F.col("pos_total") > 0)
    cum = cumulative_from_top(counts, group_cols).join(totals, on=list(group_cols))
    prev_tp = F.col("tp") - F.col("p")
    prev_fp = F.col("fp") - F.col("q")
    precision = _precision(F.col("tp"), F.col("fp"))
    return cum.select(
        *group_cols,
        "point",
        F.col("score").alias("threshold"),
        (F.col("tp") / F.col("pos_total")).alias("recall"),
        precision.alias("precision"),
        (prev_tp / F.col("pos_total")).alias("prev_recall"),
        F.when(F.col("point") == 1, precision).otherwise(_precision(prev_tp, prev_fp)).alias(
            "prev_precision"
        ),
    )


def pr_curve(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Point 0 has recall 0 and the precision of point 1; then one point per distinct score."""
    pts = pr_points(counts, group_cols)
    first = pts.where(F.col("point") == 1).select(
        *group_cols, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"), "precision",
    )
    return first.unionByName(pts.select(*group_cols, "point", "threshold", "recall", "precision"))


def pr_auc(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Trapezoid area under the precision-recall curve, point 0 included."""
    pts = pr_points(counts, group_cols)
    area = (F.col("recall") - F.col("prev_recall")) * (F.col("precision") + F.col("prev_precision")) / 2.0
    return pts.groupBy(*group_cols).agg(F.sum(area).alias("pr_auc"))


def threshold_metrics(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Precision, recall and F1 when predicting positive at or above each distinct score."""
    totals = group_totals(counts, group_cols)
    cum = cumulative_from_top(counts, group_cols).join(totals, on=list(group_cols))
    out = cum.select(
        *group_cols,
        F.col("score").alias("threshold"),
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        _precision(F.col("tp"), F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("pos_total")).alias("recall"),
    )
    f1 = (
        F.when(F.col("recall").isNull() | F.col("precision").isNull(), F.lit(None).cast("double"))
        .when(F.col("precision") + F.col("recall") == 0, F.lit(0.0))
        .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    )
    return out.withColumn("f1", f1)


def _bin_index(edges: Column, score: Column, size: int) -> Column:
    """Number of edges strictly below ``score`` in a sorted array, by binary search
    written as a fixed loop over halving steps (no per-row scan of all edges)."""
    steps = []
    step = 1
    while step * 2 <= size:
        step *= 2
    while step >= 1:
        steps.append(step)
        step //= 2

    def advance(lo: Column, st: Column) -> Column:
        candidate = lo + st
        return F.when(
            (candidate <= F.size(edges)) & (F.element_at(edges, candidate) < score), candidate
        ).otherwise(lo)

    return F.aggregate(F.array(*[F.lit(x) for x in steps]), F.lit(0), advance)


def place_among(starts: Column, value: Column) -> Column:
    """How many of the ascending ``starts`` are not above ``value``, by binary search."""
    bits = F.array(*[F.lit(1 << k) for k in reversed(range(31))])

    def advance(found: Column, step: Column) -> Column:
        inside = found <= F.size(starts) - step
        return F.when(inside & (F.try_element_at(starts, F.when(inside, found + step).otherwise(1)) <= value), found + step).otherwise(found)

    return F.aggregate(bits, F.lit(0), advance)


def binned_auc(
    rows: DataFrame, group_cols: Sequence[str], max_bins: int = BINNED_AUC_MAX_BINS,
    accuracy: int = 100000,
) -> DataFrame:
    """Approximate ROC area per group from at most ``max_bins`` equal-count score groups.

    Groups with few distinct scores (by a HyperLogLog estimate with a safety margin)
    keep every score as its own bin and are exact. Others take bin edges from
    ``percentile_approx`` and place each row by binary search, so no step sorts a
    whole group. One pass builds the edges, one pass counts rows per bin.
    """
    probs = [k / max_bins for k in range(1, max_bins)]
    stats = rows.groupBy(*group_cols).agg(
        F.approx_count_distinct("score", 0.01).alias("_ndv"),
        F.percentile_approx("score", probs, accuracy).alias("_q"),
    ).select(
        *group_cols,
        (F.col("_ndv") <= int(max_bins * 1.1)).alias("_exact"),
        F.array_sort(F.array_distinct("_q")).alias("_edges"),
    )
    placed = rows.join(stats, on=list(group_cols)).select(
        *group_cols,
        "positive",
        F.when(F.col("_exact"), F.col("score"))
        .otherwise(_bin_index(F.col("_edges"), F.col("score"), max_bins).cast("double"))
        .alias("score"),
    )
    counts = score_counts(placed, group_cols)
    # At most max_bins (or about 1.1 x max_bins exact scores) rows per group: a plain window.
    w = Window.partitionBy(*group_cols).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    terms = counts.withColumn("neg_below", F.coalesce(F.sum("q").over(w), F.lit(0)))
    return terms.groupBy(*group_cols).agg(
        F.sum("p").alias("n_pos"),
        F.sum("q").alias("n_neg"),
        F.sum(F.col("p") * (F.col("neg_below") + F.col("q") / 2.0)).alias("_area"),
    ).where((F.col("n_pos") > 0) & (F.col("n_neg") > 0)).select(
        *group_cols, (F.col("_area") / (F.col("n_pos") * F.col("n_neg"))).alias("auc")
    )
