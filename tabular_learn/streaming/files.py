"""Streaming ingest of file lines into an up-to-date table of parsed rows from clean files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.sources import fs, tsv
from tabular_learn.sources.versioned import SnapshotTable
from tabular_learn.streaming.common import run_available, source


def tsv_stream_ingest(
    spark: SparkSession, base_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parsed rows of every clean file, kept current while lines arrive in any order.

    A file's status can change with every line that arrives (its header may come
    last, a bad line may come late), so each micro-batch recomputes only the files
    it touched, from all of their lines received so far, and swaps those files'
    rows in the output snapshot: rows published early for a file later found bad
    are withdrawn. Received lines are kept in an append-only log read with one row
    per (file_id, line_no), which makes a replayed micro-batch harmless. Bad lines
    of bad files are kept in a quarantine snapshot.
    """
    state = state_dir or fs.stable_dir(spark, "tsv_stream_ingest", base_dir)
    log_dir = f"{state}/lines"
    rows_table = SnapshotTable(spark, f"{state}/rows")
    bad_table = SnapshotTable(spark, f"{state}/quarantine")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.select("file_id", "line_no", "line").write.mode("append").parquet(log_dir)
        touched = batch.select("file_id").distinct()
        lines = (
            spark.read.parquet(log_dir).join(touched, "file_id", "left_semi").dropDuplicates(["file_id", "line_no"])
        )
        classified = tsv.classify_lines(lines)
        fresh_rows = tsv.parsed_rows(classified)
        fresh_bad = classified.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason")
        for table, fresh in ((rows_table, fresh_rows), (bad_table, fresh_bad)):
            current = table.read()
            kept = fresh if current is None else current.join(touched, "file_id", "left_anti").unionByName(fresh)
            table.commit(kept)

    run_available(source(spark, base_dir, "tsv_lines", max_files_per_trigger), f"{state}/checkpoint", handle)
    current = rows_table.read()
    if current is None:
        return spark.createDataFrame([], "file_id bigint, line_no bigint, values array<double>")
    return current
