"""Running totals within groups, distributed across tasks.

A running sum over ``Window.partitionBy(group).orderBy(x)`` sends every row of a
group to one task. When one group holds a large share of all rows (one model run
holds a tenth of the scored rows here) that task becomes the whole job. This
operator range-partitions on (group, order) instead, takes running sums inside
each range partition, and adds an offset per (range partition, group) taken from
a small table of per-partition totals. Range bounds come from a sample, so the
partitioned rows are written once with their partition's number and both halves
read that table: planned twice, they could be cut at different bounds. Rows with equal (group, order) always land
in the same range partition, so callers should first aggregate to one row per
(group, order) value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabular_learn.sources import fs


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = False,
    num_partitions: int | None = None,
    suffix: str = "_cum",
) -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows of the same group up to and
    including this row, in ``order_col`` order (descending when asked)."""
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    keys = [F.col(c) for c in group_cols]
    ranged = (
        df.repartitionByRange(num_partitions, *keys, order)
        if num_partitions
        else df.repartitionByRange(*keys, order)
    ).withColumn("_part", F.spark_partition_id())
    path = fs.fresh_dir(df.sparkSession, "running-totals")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)

    local_w = (
        Window.partitionBy("_part", *group_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged
    for v in value_cols:
        local = local.withColumn(f"_{v}_local", F.sum(v).over(local_w))

    block = ranged.groupBy("_part", *group_cols).agg(
        *[F.sum(v).alias(f"_{v}_block") for v in value_cols]
    )
    before_w = (
        Window.partitionBy(*group_cols)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = block.select(
        "_part",
        *group_cols,
        *[F.coalesce(F.sum(f"_{v}_block").over(before_w), F.lit(0)).alias(f"_{v}_off") for v in value_cols],
    )
    joined = local.join(offsets, on=["_part", *group_cols], how="inner")
    for v in value_cols:
        joined = joined.withColumn(f"{v}{suffix}", F.col(f"_{v}_local") + F.col(f"_{v}_off"))
    drop = ["_part"] + [f"_{v}_local" for v in value_cols] + [f"_{v}_off" for v in value_cols]
    return joined.drop(*drop)
