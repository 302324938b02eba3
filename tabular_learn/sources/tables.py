"""Locating and reading the project tables.

A table lives at ``<base_dir>/<name>.parquet``, which may be a single Parquet
file or a folder of part files. Batch reads go through ``spark.read.parquet`` so
that Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 1 << 30


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_table_stream(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a stream of newly arriving Parquet files.

    A micro-batch takes up to ``BATCH_BYTES`` of files, however many, or ``max_files_per_trigger``.
    A folder is watched as a whole. A single file is watched through its parent
    folder with a file-name filter, because the file stream source needs a folder.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    from tabular_learn.sources import fs

    if fs.is_dir(spark, path):
        return reader.parquet(path)
    parent, _, leaf = path.rpartition("/")
    return reader.option("pathGlobFilter", leaf).parquet(parent)
