"""Validating experiment requests as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabular_learn.plans.experiments import ExperimentData
from tabular_learn.sources import fs
from tabular_learn.streaming.common import run_available, source


def experiment_request_stream(
    spark: SparkSession, base_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Route each streamed request to the training queue or the rejection log.

    Resubmissions are dropped by streaming de-duplication on experiment_id. Each
    micro-batch is validated against the file catalogue and file lines, which are
    fixed for the run, with the same rules as the batch validation. Decisions and
    queue have a folder for each micro-batch, and a replayed micro-batch leaves
    what is complete as it is, so nothing is decided or queued twice.
    """
    state = state_dir or fs.stable_dir(spark, "experiment_request_stream", base_dir)
    stream = source(spark, base_dir, "experiments", max_files_per_trigger).dropDuplicates(["experiment_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        decisions, queue = (f"{state}/{table}/batch={batch_id}" for table in ("decisions", "queue"))
        if not fs.exists(spark, f"{decisions}/_SUCCESS"):
            v = ExperimentData(spark, base_dir, requests=batch).validation()
            v.select("experiment_id", "status", "reason").write.mode("append").parquet(decisions)
        if not fs.exists(spark, f"{queue}/_SUCCESS"):
            ok = spark.read.parquet(decisions).where("status = 'ok'").select("experiment_id")
            batch.join(ok, "experiment_id", "left_semi").write.mode("append").parquet(queue)

    run_available(stream, f"{state}/checkpoint", handle)
    if not fs.exists(spark, f"{state}/decisions"):
        return spark.createDataFrame([], "experiment_id bigint, status string, reason string")
    return spark.read.parquet(f"{state}/decisions").drop("batch").dropDuplicates(["experiment_id"])
