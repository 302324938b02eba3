"""Intermediate tables in the shared work folder (``spark.checkpoint.dir``).

Writing a step and reading it back cuts its lineage: a lost executor costs the tasks it ran, not
the steps before them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabular_learn.sources import fs


def stored(df: DataFrame, step: str) -> DataFrame:
    """Compute ``df`` once into a new folder and read it from there."""
    path = fs.fresh_dir(df.sparkSession, f"llm/{step}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Hand texts to Python in batches of about ``size`` bytes while the block runs.

    Spark's default of 64 MB is held several times over, in the JVM and in each Python worker.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
