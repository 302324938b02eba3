"""A keyed Parquet table that keeps the newest row per key and seldom rewrites what it has.

Rows lie in hash buckets of their key. A merge adds a folder of its own rows to each bucket that they
fall into, and reading takes the newest row per key from a bucket's folders. Once ``FAN`` folders of a
bucket have been merged equally often, they become one, so a row is rewritten only as often as the
number of merges has digits to the base ``FAN``. Then a small log entry names the current folders of
every bucket. The log entry is the commit: without its ``_SUCCESS`` a merge never happened. Every past
state stays readable by its number.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.operators.versions import latest_versions
from tabular_learn.sources import fs
from tabular_learn.sources.versioned import SnapshotTable

FAN = 8


class BucketedTable:
    """``key`` identifies a row and the greatest ``order`` wins. ``buckets`` must stay the same for a
    table; more of them let small merges rewrite less, at the price of more files."""

    def __init__(self, spark: SparkSession, root: str, key: str = "site_id", order: str = "loaded_at", buckets: int = 16):
        self.spark, self.root, self.key, self.order, self.buckets = spark, root.rstrip("/"), key, order, buckets
        self.log = SnapshotTable(spark, f"{self.root}/log")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _folders(self, version: int | None = None) -> dict[int, list[tuple[int, str]]]:
        """The folders of each bucket that has rows, each with how often its rows were rewritten."""
        entries = self.log.read(version)
        found: dict[int, list[tuple[int, str]]] = {}
        for r in [] if entries is None else sorted(entries.collect()):
            found.setdefault(r["bucket"], []).append((r["level"] if "level" in r else 0, r["folder"]))
        return found

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.root}/data/{folder}" for folder in sorted(folders)))

    def read(self, version: int | None = None) -> DataFrame | None:
        """All rows as of a merge, the last one by default; null before the first."""
        folders = self._folders(version).values()
        if not folders:
            return None
        rows = self._rows([folder for own in folders for _, folder in own])
        return rows if all(len(own) == 1 for own in folders) else latest_versions(rows, self.key, self.order)

    def _write(self, rows: DataFrame) -> dict[int, str]:
        """Write the newest row per key; returns the new folder of each bucket that has any."""
        name = fs.fresh_dir(self.spark, "merge").rsplit("/", 1)[1]
        newest = latest_versions(rows, self.key, self.order).withColumn("_bucket", self._bucket())
        newest.write.partitionBy("_bucket").parquet(f"{self.root}/data/{name}")
        written = [d for d in fs.list_dirs(self.spark, f"{self.root}/data/{name}") if d.startswith("_bucket=")]
        return {int(d.removeprefix("_bucket=")): f"{name}/{d}" for d in written}

    def merge(self, batch: DataFrame) -> int | None:
        """Take in rows in any order, repeats and outdated ones included; returns the merge's number.

        Merging the same rows again changes no content. An empty batch commits nothing.
        """
        added, level = self._write(batch), 0
        if not added:
            return None
        folders = self._folders()
        while added:
            for b, folder in added.items():
                folders.setdefault(b, []).append((level, folder))
            full = [b for b in added if Counter(at for at, _ in folders[b])[level] >= FAN]
            old = [folder for b in full for at, folder in folders[b] if at == level]
            folders |= {b: [own for own in folders[b] if own[0] != level] for b in full}
            added, level = self._write(self._rows(old)) if old else {}, level + 1
        entries = [(b, at, folder) for b, own in sorted(folders.items()) for at, folder in own]
        return self.log.commit(self.spark.createDataFrame(entries, "bucket int, level int, folder string").coalesce(1))
