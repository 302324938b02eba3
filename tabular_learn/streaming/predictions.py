"""Running confusion counts per classification run while scored rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.operators.classification import usable_pairs
from tabular_learn.sources import fs
from tabular_learn.sources.tables import read_table
from tabular_learn.sources.versioned import SnapshotTable
from tabular_learn.streaming.common import run_available, source

KEYS = ["run_id", "label", "prediction"]


def prediction_stream_metrics(
    spark: SparkSession, base_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Confusion cells per classification run, updated per micro-batch.

    Repeated deliveries count once however far apart they arrive: the stream is
    de-duplicated on (run_id, site_id) in Spark's state store, with no watermark,
    because late rows must still count. Counts are kept by a streaming aggregate
    in update mode; each micro-batch's changed totals replace the old ones in a
    snapshot table, so a replayed micro-batch writes the same totals again.
    """
    state = state_dir or fs.stable_dir(spark, "prediction_stream_metrics", base_dir)
    table = SnapshotTable(spark, f"{state}/counts")
    runs = read_table(spark, base_dir, "model_runs").where(F.col("task") == "classification").select("run_id")
    stream = source(spark, base_dir, "predictions", max_files_per_trigger)
    counted = (
        usable_pairs(stream)
        .join(runs, "run_id", "left_semi")
        .dropDuplicates(["run_id", "site_id"])
        .groupBy(*KEYS)
        .agg(F.count("*").alias("n"))
    )

    def handle(batch: DataFrame, _batch_id: int) -> None:
        if batch.isEmpty():
            return
        current = table.read()
        merged = batch if current is None else current.join(batch.select(*KEYS), KEYS, "left_anti").unionByName(batch)
        table.commit(merged)

    run_available(counted, f"{state}/checkpoint", handle, output_mode="update")
    current = table.read()
    if current is None:
        return spark.createDataFrame([], "run_id bigint, label double, prediction double, n bigint")
    return current.select("run_id", "label", "prediction", F.col("n").cast("bigint"))
