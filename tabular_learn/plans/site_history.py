"""The site table through time: daily loads with a log, past states, and a forest retrained monthly."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_learn.operators.features import SITE_FEATURES, all_usable, feature_array
from tabular_learn.operators.versions import latest_versions
from tabular_learn.plans.site_studies import FIGURES, trained_and_tested
from tabular_learn.plans.sites import USABLE_SQL, sites
from tabular_learn.sources import fs
from tabular_learn.sources.versioned import SnapshotTable

MICROS_PER_DAY = 86_400_000_000
LOG_COLUMNS = ("load_day", "n_rows", "n_new", "n_corrected", "n_sites", "n_usable")


def utc_day(moment: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(moment) / MICROS_PER_DAY).cast("int")
    return F.date_add(F.lit(date(1970, 1, 1)), days)


def trainable() -> Column:
    return F.col("conserved").isNotNull() & all_usable(SITE_FEATURES)


class SiteHistory:
    """Every site's newest version as of the end of any day, under ``root``.

    A day's load adds a folder with one row for each site delivered that day and leaves earlier
    folders alone. The log, written last, names the folders that count: a load that stops half way
    changes nothing and can be run again. Few sites are ever corrected, so picking the newest of a
    site's rows when reading costs little more than reading them once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = SnapshotTable(spark, f"{self.root}/log")

    def _rows(self, folders: list[str]) -> DataFrame:
        paths = [f"{self.root}/data/folder={folder}" for folder in folders]
        return self.spark.read.option("basePath", f"{self.root}/data").parquet(*paths)

    def _loaded(self) -> tuple[list[str], date | None]:
        """The folders that count, one for each call that loaded something, and the last day in them."""
        log = self.log.read()
        if log is None:
            return [], None
        found = log.groupBy("folder").agg(F.max("load_day").alias("last")).collect()
        return [r["folder"] for r in found], max(r["last"] for r in found)

    def load(self, deliveries: DataFrame) -> DataFrame | None:
        """Take in all days after the last one loaded, and return the log; null if nothing was ever loaded.

        A day is loaded once, so it must be over and its rows complete. Days that wait together are
        written and counted in one go, with the same result as one after another.
        """
        folders, last = self._loaded()
        if last is not None:
            next_day = ((last - date(1970, 1, 1)).days + 1) * MICROS_PER_DAY
            deliveries = deliveries.where(F.col("loaded_at") >= F.timestamp_micros(F.lit(next_day)))
        newest = F.max_by(F.struct(*deliveries.columns), "loaded_at").alias("newest")
        days = deliveries.groupBy("site_id", utc_day("loaded_at").alias("load_day")).agg(newest, F.count("*").alias("n_delivered"))
        folder = fs.fresh_dir(self.spark, "load").rsplit("/", 1)[1]
        rows = days.select("newest.*", "n_delivered", "load_day").hint("rebalance", "load_day")
        rows.write.partitionBy("load_day").parquet(f"{self.root}/data/folder={folder}")
        if fs.list_dirs(self.spark, f"{self.root}/data/folder={folder}"):
            self.log.commit(self._counted([*folders, folder]).coalesce(1))
        return self.log.read()

    def _counted(self, folders: list[str]) -> DataFrame:
        """What each load changed, from its sites' keys and flags alone."""
        before = F.lag("usable").over(Window.partitionBy("site_id").orderBy("load_day"))
        steps = self._rows(folders).withColumn("usable", trainable().cast("int")).withColumn("before", before)
        loads = steps.groupBy("load_day", "folder").agg(
            F.sum("n_delivered").alias("n_rows"),
            F.count_if(F.col("before").isNull()).alias("n_new"),
            F.count("before").alias("n_corrected"),
            F.sum(F.col("usable") - F.coalesce("before", F.lit(0))).alias("more_usable"),
        )
        so_far = Window.orderBy("load_day")  # one row a day
        return loads.select(
            "load_day", "n_rows", "n_new", "n_corrected", F.sum("n_new").over(so_far).alias("n_sites"),
            F.sum("more_usable").over(so_far).alias("n_usable"), "folder",
        )

    def read(self, day: date | None = None) -> DataFrame | None:
        """Each site once, as of the end of ``day`` or of the last load; null if nothing was ever loaded."""
        folders, _ = self._loaded()
        if not folders:
            return None
        rows = self._rows(folders)
        if day is not None:
            rows = rows.where(F.col("load_day") <= F.lit(day))
        return latest_versions(rows.drop("n_delivered", "load_day", "folder"))


SITE_DAILY_LOADS_SQL = f"""
WITH d AS (SELECT *, (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day FROM site_features),
days AS (SELECT load_day, count(*) AS n_rows, count(DISTINCT site_id) AS n_delivered FROM d GROUP BY load_day),
first AS (SELECT load_day, count(*) AS n_new FROM (SELECT min(load_day) AS load_day FROM d GROUP BY site_id) GROUP BY load_day),
state AS (SELECT DISTINCT ON (x.load_day, d.site_id) x.load_day AS as_of, d.*
          FROM days x JOIN d ON d.load_day <= x.load_day ORDER BY x.load_day, d.site_id, d.loaded_at DESC),
held AS (SELECT as_of AS load_day, count(*) AS n_sites, count(*) FILTER (conserved IS NOT NULL AND {USABLE_SQL}) AS n_usable
         FROM state GROUP BY as_of)
SELECT load_day, n_rows, coalesce(n_new, 0) AS n_new, n_delivered - coalesce(n_new, 0) AS n_corrected, n_sites, n_usable
FROM days LEFT JOIN first USING (load_day) JOIN held USING (load_day)
"""


def site_daily_loads(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load site rows day by day into a table that stays readable as of any past day, and return the log.

    One row per day: rows delivered, sites new to the table, sites corrected, and how many the table
    then holds and could train on. With a ``table_dir`` of its own, each call loads only new days.
    """
    history = SiteHistory(spark, table_dir or fs.fresh_dir(spark, "site_daily_loads"))
    log = history.load(sites(spark, base_dir))
    if log is None:
        return spark.createDataFrame([], "load_day date, n_rows bigint, n_new bigint, n_corrected bigint, n_sites bigint, n_usable bigint")
    return log.select(*LOG_COLUMNS)


def monthly_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable site versions that were current at the end of a month, written once: from ``month`` on,
    until one of the month ``replaced`` took over. ``is_new`` marks a site's first month."""
    rows = sites(spark, base_dir).select("site_id", "conserved", "loaded_at", *SITE_FEATURES)
    newest = latest_versions(rows.withColumn("month", F.trunc(utc_day("loaded_at"), "month").cast("date")), ["site_id", "month"])
    line = Window.partitionBy("site_id").orderBy("month")
    placed = newest.withColumns({"replaced": F.lead("month").over(line), "is_new": F.row_number().over(line) == 1})
    path = fs.fresh_dir(spark, "monthly_versions")
    placed.where(trainable()).select(
        "site_id", F.col("conserved").alias("label"), feature_array(SITE_FEATURES).alias("features"), "month", "replaced", "is_new"
    ).write.parquet(path)
    return spark.read.parquet(path)


def monthly_retraining(spark: SparkSession, base_dir: str, parallelism: int = 3) -> DataFrame:
    """Retrain the default forest at the start of each month on the sites known by then, and test it
    on those that first arrive in that month, as a service in use would meet them.

    Later rows change nothing in earlier months. ``auc`` takes the predicted class as the score.
    """
    rows = monthly_versions(spark, base_dir)
    cells = rows.groupBy("month", "replaced", "is_new", "label").count().collect()  # months only, no sites

    def known_at(month: date) -> Column:
        return (F.col("month") < F.lit(month)) & (F.col("replaced").isNull() | (F.col("replaced") >= F.lit(month)))

    def by_label(chosen: list) -> dict[float, int]:
        return {label: sum(r["count"] for r in chosen if r["label"] == label) for label in {r["label"] for r in chosen}}

    def tested(month: date) -> tuple:
        n_train = by_label([r for r in cells if r["month"] < month and (r["replaced"] is None or r["replaced"] >= month)])
        n_test = by_label([r for r in cells if r["month"] == month and r["is_new"]])
        arrived = rows.where((F.col("month") == F.lit(month)) & F.col("is_new"))
        return month, *trained_and_tested(rows.where(known_at(month)), arrived, n_train, n_test)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = list(pool.map(tested, sorted({r["month"] for r in cells if r["is_new"]})))
    return spark.createDataFrame(found, f"month date, {FIGURES}")
