"""As-of joins: which version of a thing was in force at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_versions(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """Add ``used`` and ``latest`` to each row: the version of its ``key`` with the greatest
    ``since`` not after the row's ``at``, and the one with the greatest of all. Null if there is none.

    Rows and versions are laid on one time line per key, so that one shuffle and sort answer both
    questions, and no row meets more than its own key's versions.
    """
    kind, version = rows.select(F.struct(*rows.columns)).schema[0].dataType, F.struct(*versions.columns)
    events = versions.select(
        key, F.col(since).alias("_at"), F.lit(False).alias("_is_row"), version.alias("_version"), F.lit(None).cast(kind).alias("_row")
    ).unionByName(
        rows.select(key, F.col(at).alias("_at"), F.lit(True).alias("_is_row"), F.struct(*rows.columns).alias("_row")), allowMissingColumns=True
    )
    line = Window.partitionBy(key).orderBy("_at", "_is_row")
    newest = F.last("_version", ignorenulls=True)
    placed = events.select(
        "_is_row",
        "_row",
        newest.over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("used"),
        newest.over(line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("latest"),
    )
    return placed.where("_is_row").select("_row.*", "used", "latest")
