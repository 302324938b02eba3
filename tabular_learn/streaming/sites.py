"""Streaming ingest of site deliveries: a current-version table, and predictions that keep up with it."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.operators.features import SITE_FEATURES, all_usable
from tabular_learn.operators.learners import fit, predict
from tabular_learn.operators.versions import latest_versions
from tabular_learn.plans.site_models import FOREST, classification_split
from tabular_learn.sources import fs
from tabular_learn.sources.bucketed import BucketedTable
from tabular_learn.sources.versioned import SnapshotTable
from tabular_learn.streaming.common import run_available, source


def site_stream_ingest(
    spark: SparkSession, base_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the latest version of every site while deliveries stream in, in any order.

    Each micro-batch is merged into a table (newest ``loaded_at`` wins), so a late, older version
    never replaces a newer one and a replayed batch changes nothing. The table itself is the state:
    no unbounded state store. Only the buckets that a micro-batch touches are rewritten.
    """
    state = state_dir or fs.stable_dir(spark, "site_stream_ingest", base_dir)
    table = BucketedTable(spark, f"{state}/table")
    run_available(
        source(spark, base_dir, "site_features", max_files_per_trigger), f"{state}/checkpoint", lambda batch, _batch_id: table.merge(batch)
    )
    current = table.read()
    if current is None:
        return spark.read.parquet(f"{base_dir.rstrip('/')}/site_features.parquet").limit(0)
    return current


def saved_forest(spark: SparkSession, base_dir: str, models_dir: str) -> RandomForestClassificationModel:
    """The default forest, fitted on the training sites and saved the first time, then loaded.

    The table under ``models_dir`` names the model in use; a model counts once it is saved in full.
    """
    current = SnapshotTable(spark, f"{models_dir}/current")
    if current.current_version() is None:
        path = f"{models_dir}/{fs.fresh_dir(spark, 'model').rsplit('/', 1)[1]}"
        fit(classification_split(spark, base_dir).where("side = 'train'"), FOREST, key_col="site_id").save(path)
        current.commit(spark.createDataFrame([(path,)], "path string").coalesce(1))
    return RandomForestClassificationModel.load(current.read().first()["path"])


def site_scoring_stream(
    spark: SparkSession, base_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep every site's predicted conservation current while site rows stream in, in any order.

    A saved forest scores each arrival's rows only. A correction replaces its site's prediction, or
    withdraws it if a feature is missing now: such sites keep a row without a prediction in the
    table, so that an older version which arrives late can't bring one back.
    """
    state = state_dir or fs.stable_dir(spark, "site_scoring_stream", base_dir)
    model = saved_forest(spark, base_dir, f"{state}/models")
    table = BucketedTable(spark, f"{state}/predictions")
    filled = F.array(*(F.coalesce(c, F.lit(0.0)) for c in SITE_FEATURES))  # rows with nulls lose their prediction below

    def handle(batch: DataFrame, _batch_id: int) -> None:
        newest = latest_versions(batch.select("site_id", "loaded_at", *SITE_FEATURES))
        rows = newest.select("site_id", "loaded_at", all_usable(SITE_FEATURES).alias("complete"), filled.alias("features"))
        scored = predict(model, rows, FOREST)
        table.merge(scored.select("site_id", "loaded_at", F.when(F.col("complete"), F.col("prediction")).alias("prediction")))

    run_available(source(spark, base_dir, "site_features", max_files_per_trigger), f"{state}/checkpoint", handle)
    current = table.read()
    if current is None:
        return spark.createDataFrame([], "site_id bigint, loaded_at timestamp, prediction double")
    return current.where("prediction is not null")
