"""Shared plumbing for the streaming jobs: sources, checkpoints and run-to-completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabular_learn.sources.tables import read_table_stream


def source(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of arriving Parquet files, many small ones in one micro-batch."""
    return read_table_stream(spark, base_dir, name, max_files_per_trigger)


def run_available(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process everything that has arrived, micro-batch by micro-batch, then stop.

    Progress is kept in ``checkpoint``; starting again with the same checkpoint
    continues after the last committed micro-batch. Each handler must tolerate a
    micro-batch being replayed after a failure.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
