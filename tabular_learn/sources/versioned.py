"""A Parquet table kept as numbered snapshots, for merges that must be all-or-nothing.

Each commit writes a complete new snapshot folder ``v=<n>``; Spark's job commit
writes ``_SUCCESS`` last, and readers only ever take the highest snapshot that
has it. A merge that dies half way leaves a folder without ``_SUCCESS``, which
is ignored, so the table never shows a partial merge. Older snapshots stay in
place as history.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tabular_learn.sources import fs

_VERSION = re.compile(r"^v=(\d+)$")


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _all_numbers(self) -> list[int]:
        nums = []
        for name in fs.list_dirs(self.spark, self.root):
            m = _VERSION.match(name)
            if m:
                nums.append(int(m.group(1)))
        return sorted(nums)

    def committed(self) -> list[int]:
        return [
            n for n in self._all_numbers()
            if fs.exists(self.spark, f"{self.root}/v={n:06d}/_SUCCESS")
        ]

    def current_version(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.current_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v={v:06d}")

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next snapshot and return its number."""
        nums = self._all_numbers()
        nxt = (nums[-1] + 1) if nums else 1
        df.write.mode("errorifexists").parquet(f"{self.root}/v={nxt:06d}")
        return nxt
