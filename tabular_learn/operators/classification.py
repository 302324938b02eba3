"""Classification metrics over scored rows ``(group..., label, prediction)``.

Everything derives from the confusion cells -- one row per (group, label,
prediction) with a count -- so the scored rows are read once and every metric
after that works on a table whose size is bounded by groups x classes^2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_pairs(df: DataFrame) -> DataFrame:
    """Rows whose label and prediction are both neither null nor NaN."""
    return df.where(
        F.col("label").isNotNull()
        & F.col("prediction").isNotNull()
        & ~F.isnan("label")
        & ~F.isnan("prediction")
    )


def confusion_cells(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., label, prediction, n) for every pair that occurs."""
    return scored.groupBy(*group_cols, "label", "prediction").agg(F.count("*").alias("n"))


def error_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., n, n_wrong) straight from scored rows."""
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("prediction") != F.col("label")).alias("n_wrong"),
    )


def error_counts_from_cells(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return cells.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("prediction") != F.col("label"), F.col("n")).otherwise(0)).alias(
            "n_wrong"
        ),
    )


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def class_score_auc(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """ROC area with the predicted class itself as the score; labels above 0.5 are positive.

    (group..., n_pos, n_neg, auc); auc is null without both positives and negatives.
    The window runs over at most one row per distinct predicted class of a group.
    """
    per_score = cells.groupBy(*group_cols, F.col("prediction").alias("score")).agg(
        F.sum(F.when(F.col("label") > 0.5, F.col("n")).otherwise(0)).alias("p"),
        F.sum(F.when(F.col("label") > 0.5, 0).otherwise(F.col("n"))).alias("q"),
    )
    w = Window.partitionBy(*group_cols).orderBy("score").rowsBetween(
        Window.unboundedPreceding, -1
    )
    terms = per_score.withColumn("neg_below", F.coalesce(F.sum("q").over(w), F.lit(0)))
    return terms.groupBy(*group_cols).agg(
        F.sum("p").alias("n_pos"),
        F.sum("q").alias("n_neg"),
        F.sum(F.col("p") * (F.col("neg_below") + F.col("q") / 2.0)).alias("_area"),
    ).select(
        *group_cols,
        "n_pos",
        "n_neg",
        ratio(F.col("_area"), F.col("n_pos") * F.col("n_neg")).alias("auc"),
    )


def class_lists(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., classes): distinct labels and predictions, ascending."""
    return cells.groupBy(*group_cols).agg(
        F.array_sort(
            F.array_union(F.collect_set("label"), F.collect_set("prediction"))
        ).alias("classes")
    )


def confusion_table(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Square zero-filled matrix: one row per (group, actual class) with ``counts`` over
    ``classes``; rows are actual, columns predicted, predicted-only classes kept."""
    classes = class_lists(cells, group_cols)
    rows = cells.groupBy(*group_cols, F.col("label").alias("actual")).agg(
        F.map_from_entries(F.collect_list(F.struct("prediction", "n"))).alias("_row")
    )
    grid = classes.select(*group_cols, "classes", F.explode("classes").alias("actual"))
    return grid.join(rows, on=[*group_cols, "actual"], how="left").select(
        *group_cols,
        "actual",
        "classes",
        F.transform(
            "classes", lambda c: F.coalesce(F.element_at(F.col("_row"), c), F.lit(0)).cast("bigint")
        ).alias("counts"),
    )


def per_class_metrics(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., class, tp, fp, fn, precision, recall, fpr, f1, label_n, total)."""
    by_pred = cells.groupBy(*group_cols, F.col("prediction").alias("class")).agg(
        F.sum("n").alias("pred_n"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"),
    )
    by_label = cells.groupBy(*group_cols, F.col("label").alias("class")).agg(
        F.sum("n").alias("label_n")
    )
    totals = cells.groupBy(*group_cols).agg(F.sum("n").alias("total"))
    joined = by_pred.join(by_label, on=[*group_cols, "class"], how="full_outer").join(
        totals, on=list(group_cols), how="inner"
    )
    tp = F.coalesce(F.col("tp"), F.lit(0))
    pred_n = F.coalesce(F.col("pred_n"), F.lit(0))
    label_n = F.coalesce(F.col("label_n"), F.lit(0))
    out = joined.select(
        *group_cols,
        "class",
        tp.cast("bigint").alias("tp"),
        (pred_n - tp).cast("bigint").alias("fp"),
        (label_n - tp).cast("bigint").alias("fn"),
        label_n.cast("bigint").alias("label_n"),
        F.col("total").cast("bigint").alias("total"),
    )
    precision = F.coalesce(ratio(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    recall = ratio(F.col("tp"), F.col("label_n"))
    fpr = ratio(F.col("fp"), F.col("total") - F.col("label_n"))
    out = out.select("*", precision.alias("precision"), recall.alias("recall"), fpr.alias("fpr"))
    f1 = (
        F.when(F.col("recall").isNull(), F.lit(None).cast("double"))
        .when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0))
        .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    )
    return out.withColumn("f1", f1)


def weighted_metrics(per_class: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Support-weighted precision, recall, FPR and F1 over classes that occur as labels."""
    w = F.col("label_n") / F.col("total")
    occurs = per_class.where(F.col("label_n") > 0)
    return occurs.groupBy(*group_cols).agg(
        F.sum(w * F.col("precision")).alias("weighted_precision"),
        F.sum(w * F.col("recall")).alias("weighted_recall"),
        F.sum(w * F.coalesce(F.col("fpr"), F.lit(0.0))).alias("weighted_fpr"),
        F.sum(w * F.col("f1")).alias("weighted_f1"),
    )


def majority_label(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., majority_label, majority_n, total): the most frequent label, ties to the lowest."""
    by_label = cells.groupBy(*group_cols, "label").agg(F.sum("n").alias("ln"))
    return by_label.groupBy(*group_cols).agg(
        F.max_by("label", F.struct(F.col("ln"), -F.col("label"))).alias("majority_label"),
        F.max("ln").alias("majority_n"),
        F.sum("ln").alias("total"),
    )
