"""Jobs over the genomic site table: current versions, training views, profiles, exports.

``site_features`` holds one row per delivered version of a site. Every job here
starts from the latest version per ``site_id`` (one keyed aggregate) and works
on whole tables; chromosome skew (one chromosome and the scaffolds hold large
shares) only meets partial aggregation, never a single-key task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.functions.hashing import keyed_bucket, side_of
from tabular_learn.functions.text import labeled_point_text
from tabular_learn.operators.features import (
    SITE_FEATURES,
    SITE_NUMERIC,
    all_usable,
    feature_array,
    first_unusable_reason,
)
from tabular_learn.operators.versions import latest_versions
from tabular_learn.sources import fs
from tabular_learn.sources.bucketed import BucketedTable
from tabular_learn.sources.tables import read_table
from tabular_learn.sources.tsv import read_tsv

FEATURE_LIST_SQL = ", ".join(SITE_FEATURES)
LATEST_SQL = "SELECT DISTINCT ON (site_id) * FROM site_features ORDER BY site_id, loaded_at DESC"
# "+ 0 * random()" keeps DuckDB from pruning Parquet row groups by NaN statistics.
USABLE_SQL = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c} + 0 * random())" for c in SITE_FEATURES)
TRAINING_ROWS_SQL = f"""
SELECT site_id, chrom, conserved AS label, [{FEATURE_LIST_SQL}] AS features
FROM ({LATEST_SQL}) WHERE conserved IS NOT NULL AND {USABLE_SQL}
"""


def sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "site_features")


def site_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's current version: its row with the greatest loaded_at, unchanged."""
    return latest_versions(sites(spark, base_dir))


def training_view(latest: DataFrame) -> DataFrame:
    """Labelled latest versions with all nine features usable."""
    ok = latest.where(F.col("conserved").isNotNull() & all_usable(SITE_FEATURES))
    return ok.select(
        "site_id", "chrom", F.col("conserved").alias("label"), feature_array(SITE_FEATURES).alias("features")
    )


def rejection_view(latest: DataFrame) -> DataFrame:
    """(site_id, reason) for latest versions that cannot be used for training."""
    reason = F.when(F.col("conserved").isNull(), F.lit("unlabeled")).otherwise(
        first_unusable_reason(SITE_FEATURES)
    )
    return latest.select("site_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def training_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean labelled training view; rejected sites are written to a quarantine table.

    Both outputs come from one pass: the latest versions are written once,
    partitioned by status, and the training rows are read back from the
    'train' partition.
    """
    out_dir = out_dir or fs.fresh_dir(spark, "training_rows")
    latest = latest_versions(
        sites(spark, base_dir).select("site_id", "chrom", "conserved", "loaded_at", *SITE_FEATURES)
    )
    reason = F.when(F.col("conserved").isNull(), F.lit("unlabeled")).otherwise(
        first_unusable_reason(SITE_FEATURES)
    )
    staged = latest.select(
        "site_id", "chrom", F.col("conserved").alias("label"),
        feature_array(SITE_FEATURES).alias("features"), reason.alias("reason"),
        F.when(reason.isNull(), F.lit("train")).otherwise(F.lit("rejected")).alias("status"),
    )
    staged.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    return spark.read.parquet(out_dir).where(F.col("status") == "train").select(
        "site_id", "chrom", "label", "features"
    )


def training_rows_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows as a lazy view, for jobs that consume them further."""
    latest = latest_versions(
        sites(spark, base_dir).select("site_id", "chrom", "conserved", "loaded_at", *SITE_FEATURES)
    )
    return training_view(latest)


TRAINING_ROWS_REJECTED_SQL = f"""
SELECT site_id,
       CASE WHEN conserved IS NULL THEN 'unlabeled'
            WHEN {' OR '.join(f'{c} IS NULL' for c in SITE_FEATURES)} THEN 'missing_feature'
            ELSE 'nan_feature' END AS reason
FROM ({LATEST_SQL}) WHERE NOT (conserved IS NOT NULL AND {USABLE_SQL})
"""


def training_rows_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = latest_versions(
        sites(spark, base_dir).select("site_id", "conserved", "loaded_at", *SITE_FEATURES)
    )
    return rejection_view(latest)


ASSEMBLE_FEATURES_SQL = f"""
SELECT DISTINCT site_id, loaded_at, [{FEATURE_LIST_SQL}] AS features FROM site_features
"""


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ordered nine-value feature array per distinct (site_id, loaded_at)."""
    return (
        sites(spark, base_dir)
        .select("site_id", "loaded_at", *SITE_FEATURES)
        .dropDuplicates(["site_id", "loaded_at"])
        .select("site_id", "loaded_at", feature_array(SITE_FEATURES).alias("features"))
    )


def select_label_sql(label: str = "conserved") -> str:
    others = [c for c in SITE_NUMERIC if c != label]
    return f"""
SELECT site_id, {label} AS label, [{', '.join(others)}] AS features
FROM ({LATEST_SQL}) WHERE {label} IS NOT NULL AND NOT isnan({label} + 0 * random())
"""


SELECT_LABEL_SQL = select_label_sql("conserved")


def select_label(spark: SparkSession, base_dir: str, label: str = "conserved") -> DataFrame:
    """Any numeric site column as the label, the other ten numeric columns as features."""
    if label not in SITE_NUMERIC:
        raise ValueError(f"{label!r} is not a numeric site column")
    others = [c for c in SITE_NUMERIC if c != label]
    latest = latest_versions(sites(spark, base_dir).select("site_id", "loaded_at", *SITE_NUMERIC))
    return latest.where(all_usable([label])).select(
        "site_id", F.col(label).alias("label"), feature_array(others).alias("features")
    )


TRAIN_TEST_SPLIT_KEYED_SQL = """
SELECT site_id, bucket, CASE WHEN bucket < 7000 THEN 'train' ELSE 'test' END AS side FROM (
  SELECT DISTINCT site_id,
         (('0x' || substr(md5('12345:' || site_id::VARCHAR), 1, 8))::BIGINT % 10000)::INTEGER AS bucket
  FROM site_features)
"""


def with_side(df: DataFrame, key: str = "site_id") -> DataFrame:
    bucket = keyed_bucket(F.col(key))
    return df.withColumn("bucket", bucket).withColumn("side", side_of(F.col("bucket")))


def train_test_split_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """70/30 by md5 of '12345:<site_id>': stable under any partitioning or run."""
    ids = sites(spark, base_dir).select("site_id").distinct()
    return with_side(ids).select("site_id", "bucket", "side")


_PROFILE_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS v FROM latest" for c in SITE_NUMERIC
)
SITE_FEATURE_PROFILE_SQL = f"""
WITH latest AS ({LATEST_SQL}), u AS ({_PROFILE_UNION}),
x AS (SELECT "column", v, CASE WHEN v IS NOT NULL AND NOT isnan(v) THEN v END AS ok FROM u)
SELECT "column", count(*)::BIGINT AS n, count(*) FILTER (WHERE v IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan(v))::BIGINT AS n_nan, min(ok) AS min, max(ok) AS max,
       avg(ok) AS mean, stddev_samp(ok) AS stddev, count(DISTINCT ok)::BIGINT AS n_distinct
FROM x GROUP BY "column"
"""


def site_feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage, NaN, range, mean, spread and distinct count of each numeric column."""
    latest = latest_versions(sites(spark, base_dir).select("site_id", "loaded_at", *SITE_NUMERIC))
    # A column goes by its position: its name would travel with every value.
    long = latest.select(F.posexplode(F.array(*SITE_NUMERIC)).alias("i", "v"))
    ok = F.when(F.col("v").isNotNull() & ~F.isnan("v"), F.col("v"))
    # Counted apart: beside the other aggregates, every distinct value would travel with their buffers.
    distinct = long.groupBy("i").agg(F.count_distinct(ok).alias("n_distinct"))
    profile = long.groupBy("i").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("v").isNull()).alias("n_null"),
        F.count_if(F.isnan("v")).alias("n_nan"),
        F.min(ok).alias("min"),
        F.max(ok).alias("max"),
        F.avg(ok).alias("mean"),
        F.stddev_samp(ok).alias("stddev"),
    ).join(distinct, "i")
    name = F.element_at(F.array(*[F.lit(c) for c in SITE_NUMERIC]), F.col("i") + 1)
    return profile.select(name.alias("column"), *profile.columns[1:])


CLASS_BALANCE_BY_CHROM_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_SQL}) WHERE conserved IS NOT NULL)
SELECT chrom, count(*)::BIGINT AS n, count(*) FILTER (WHERE conserved = 1)::BIGINT AS n_conserved,
       count(*) FILTER (WHERE conserved = 1)::DOUBLE / count(*) AS conserved_rate
FROM l GROUP BY ROLLUP (chrom)
"""


def class_balance_by_chrom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled current sites and conserved share per chromosome, plus an all-chromosome row."""
    latest = latest_versions(sites(spark, base_dir).select("site_id", "chrom", "conserved", "loaded_at"))
    labelled = latest.where(F.col("conserved").isNotNull())
    return labelled.rollup("chrom").agg(
        F.count("*").alias("n"), F.count_if(F.col("conserved") == 1).alias("n_conserved")
    ).withColumn("conserved_rate", F.col("n_conserved") / F.col("n"))


def feature_bin_edges(
    spark: SparkSession, base_dir: str, max_bins: int = 32, accuracy: int = 10000
) -> DataFrame:
    """Candidate split points per feature, as 32-bin tree training finds them.

    A feature with at most ``max_bins`` distinct values gets the exact midpoints
    of consecutive values; others get the k/32 quantiles (k = 1..31) from
    ``percentile_approx``, duplicates removed. One aggregate pass estimates the
    distinct count and the quantiles for all features; only features that look
    small (HyperLogLog with a margin) get their exact distinct values collected,
    which bounds what any one task holds.
    """
    rows = training_rows_view(spark, base_dir)
    long = rows.select(
        F.posexplode(F.col("features")).alias("i", "value")
    ).withColumn("feature", F.element_at(F.array(*[F.lit(c) for c in SITE_FEATURES]), F.col("i") + 1))
    probs = [k / max_bins for k in range(1, max_bins)]
    stats = long.groupBy("feature").agg(
        F.approx_count_distinct("value", 0.01).alias("ndv"),
        F.percentile_approx("value", probs, accuracy).alias("q"),
    )
    small_names = stats.where(F.col("ndv") <= max_bins * 2).select("feature")
    exact = long.join(small_names, "feature", "left_semi").groupBy("feature").agg(
        F.array_sort(F.collect_set("value")).alias("vals")
    )
    mids = F.transform(
        F.slice(F.col("vals"), 2, 1_000_000),
        lambda v, i: (F.element_at(F.col("vals"), i + 1) + v) / 2.0,
    )
    joined = stats.join(exact, "feature", "left").select(
        "feature",
        F.when(F.col("vals").isNotNull() & (F.size("vals") <= max_bins), mids)
        .otherwise(F.array_sort(F.array_distinct("q")))
        .alias("edges"),
    )
    return joined.select("feature", F.posexplode("edges").alias("pos", "edge")).select(
        "feature", (F.col("pos") + 1).cast("int").alias("edge_no"), "edge"
    )


def write_labeled_points(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training rows as ``(label,[f1,...,f9])`` text lines, written as a folder of part files.

    The text is made once into a Parquet work table (site_id, text); the text
    folder and the returned rows both read from it.
    """
    out_dir = out_dir or fs.fresh_dir(spark, "write_labeled_points")
    rows = training_rows_view(spark, base_dir)
    staged = rows.select("site_id", labeled_point_text(F.col("label"), F.col("features")).alias("text"))
    staged.write.mode("overwrite").parquet(f"{out_dir}/rows")
    table = spark.read.parquet(f"{out_dir}/rows")
    table.select("text").write.mode("overwrite").text(f"{out_dir}/text")
    return table


WRITE_TSV_READBACK_SQL = f"SELECT [label] || features AS \"values\" FROM ({TRAINING_ROWS_SQL})"


def write_tsv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training rows as a headed tab-separated folder, read back by the scan rules.

    The header is its own first partition of a union, so it is written once, to
    the first part file, without a global sort or a single writer task. Numbers
    are written with the JVM's double-to-text conversion, which reads back exactly.
    """
    out_dir = out_dir or fs.fresh_dir(spark, "write_tsv")
    path = f"{out_dir}/tsv"
    rows = training_rows_view(spark, base_dir)
    header = spark.createDataFrame([("\t".join(("conserved",) + SITE_FEATURES),)], "value string")
    body = rows.select(
        F.array_join(
            F.transform(F.concat(F.array(F.col("label")), F.col("features")), lambda x: x.cast("string")),
            "\t",
        ).alias("value")
    )
    header.coalesce(1).union(body).write.mode("overwrite").text(path)
    return read_tsv(spark, path)


def site_merge_upsert(
    spark: SparkSession, base_dir: str, table_dir: str | None = None, batches: DataFrame | None = None
) -> DataFrame:
    """Merge site deliveries into a curated table keyed by site_id, newest version winning.

    Deliveries are taken one calendar month of ``loaded_at`` at a time. Each merge rewrites only the
    buckets that its sites fall into, re-running a batch changes nothing, and a failed batch leaves
    the table as it was. The final table is returned.
    """
    table = BucketedTable(spark, table_dir or fs.fresh_dir(spark, "site_merge_upsert"))
    src = batches if batches is not None else sites(spark, base_dir)
    month = F.date_trunc("month", F.col("loaded_at"))
    # Month starts only (a handful of rows); each batch is then a loaded_at range that
    # reaches the Parquet scan as a pushed filter.
    starts = [r[0] for r in src.select(month.alias("m")).distinct().orderBy("m").collect()]
    for start in starts:
        end = F.add_months(F.lit(start), 1).cast("timestamp")
        table.merge(src.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < end)))
    return table.read() if starts else src


RELABEL_SITES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (run_id, site_id) * FROM predictions
           WHERE prediction IS NOT NULL AND NOT isnan(prediction + 0 * random())),
ls AS ({LATEST_SQL}),
r AS (SELECT min(run_id) AS run_id FROM model_runs WHERE task = 'classification' AND run_id IN (SELECT run_id FROM d))
SELECT d.site_id, d.prediction AS label, [{', '.join('ls.' + c for c in SITE_FEATURES)}] AS features
FROM d JOIN r USING (run_id) JOIN ls ON ls.site_id = d.site_id
"""


def default_run(spark: SparkSession, base_dir: str) -> int:
    """The lowest classification run_id that has stored predictions."""
    preds = read_table(spark, base_dir, "predictions").select("run_id").distinct()
    runs = read_table(spark, base_dir, "model_runs").where(F.col("task") == "classification")
    row = runs.join(preds, "run_id", "left_semi").agg(F.min("run_id")).first()
    if row is None or row[0] is None:
        raise ValueError("no classification run has predictions")
    return int(row[0])


def relabel_sites(
    spark: SparkSession, base_dir: str, run_id: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """A run's scored sites as labelled points, the prediction replacing the true label."""
    run_id = default_run(spark, base_dir) if run_id is None else run_id
    out_dir = out_dir or fs.fresh_dir(spark, "relabel_sites")
    preds = (
        read_table(spark, base_dir, "predictions")
        .where((F.col("run_id") == F.lit(run_id)) & F.col("prediction").isNotNull() & ~F.isnan("prediction"))
        .dropDuplicates(["run_id", "site_id"])
        .select("site_id", F.col("prediction").alias("label"))
    )
    latest = latest_versions(sites(spark, base_dir).select("site_id", "loaded_at", *SITE_FEATURES)).select(
        "site_id", feature_array(SITE_FEATURES).alias("features")
    )
    rows = preds.join(latest, "site_id", "inner")
    staged = rows.withColumn("text", labeled_point_text(F.col("label"), F.col("features")))
    staged.write.mode("overwrite").parquet(f"{out_dir}/rows")
    table = spark.read.parquet(f"{out_dir}/rows")
    table.select("text").write.mode("overwrite").text(f"{out_dir}/text")
    return table.select("site_id", "label", "features")
