"""Reduce delivered rows, corrections and repeats to the current version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | list[str] = "site_id", order: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, all columns unchanged.

    Rows that tie on (key, order) must be copies of each other, so which of them
    wins does not matter. ``max_by`` over a struct is one hash-partitioned
    aggregate on the key with map-side combining; no sort of the whole table and
    no join back to it.
    """
    cols = df.columns
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_latest"))
        .select("_latest.*")
    )
