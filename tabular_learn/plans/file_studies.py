"""Whether a separate test file can judge a model, told before any training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_learn.operators.classification import ratio
from tabular_learn.operators.running import running_totals
from tabular_learn.plans.experiments import EXPERIMENT_TEST_ROWS_SQL, EXPERIMENT_TRAINING_ROWS_SQL, ExperimentData
from tabular_learn.sources import fs

HOLDOUT_FILE_CHECK_SQL = f"""
WITH t AS (SELECT * FROM ({EXPERIMENT_TRAINING_ROWS_SQL})
           WHERE experiment_id IN (SELECT experiment_id FROM experiments WHERE test_file_id IS NOT NULL)),
s AS ({EXPERIMENT_TEST_ROWS_SQL}),
v AS (SELECT experiment_id, unnest(features) AS x, generate_subscripts(features, 1) AS j, 1 AS a, 0 AS b FROM t
      UNION ALL SELECT experiment_id, unnest(features), generate_subscripts(features, 1), 0, 1 FROM s),
c AS (SELECT experiment_id, j, x, sum(a) AS a, sum(b) AS b FROM v GROUP BY ALL),
g AS (SELECT experiment_id, j, abs(sum(a) OVER upto / sum(a) OVER whole - sum(b) OVER upto / sum(b) OVER whole) AS gap FROM c
      WINDOW upto AS (PARTITION BY experiment_id, j ORDER BY x), whole AS (PARTITION BY experiment_id, j)),
d AS (SELECT experiment_id, list(gap ORDER BY j) AS distance FROM (SELECT experiment_id, j, max(gap) AS gap FROM g GROUP BY ALL) GROUP BY ALL),
n AS (SELECT experiment_id, count(*) AS n_train FROM t GROUP BY ALL),
m AS (SELECT experiment_id, count(*) AS n_test, count(*) FILTER (EXISTS (
        SELECT 1 FROM t WHERE t.experiment_id = s.experiment_id AND t.features = s.features)) AS n_repeated FROM s GROUP BY ALL)
SELECT experiment_id, n_train, coalesce(n_test, 0) AS n_test, coalesce(n_repeated, 0) AS n_repeated,
       CASE WHEN n_test > 0 THEN distance END AS distance
FROM n LEFT JOIN m USING (experiment_id) LEFT JOIN d USING (experiment_id)
"""


def holdout_file_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each valid experiment with a test file: the test rows whose features some training row
    repeats, and how far apart each feature's values lie in the two files.

    A distance is the greatest gap between the shares of training and of test rows at or below any
    value: 0 for equal distributions, 1 for separate ones. Values compare as numbers. Experiments
    that bind the same two files alike are worked out once. Equal rows are counted before anything
    else, and cumulative shares are summed across tasks, so a large file is no single task's work.
    """
    data = ExperimentData(spark, base_dir)
    alike = Window.partitionBy("train_file_id", "test_file_id", "label_pos", "test_is_labelled")
    tested = data.ok().where("test_file_id is not null").withColumn("first_id", F.min("experiment_id").over(alike))
    firsts = tested.where("experiment_id = first_id")
    train = data.training_rows(firsts).select("experiment_id", "features", F.lit(1).alias("train"), F.lit(0).alias("test"))
    test = data.test_rows(firsts).select("experiment_id", "features", F.lit(0).alias("train"), F.lit(1).alias("test"))
    counts = [F.sum("train").alias("train"), F.sum("test").alias("test")]
    path = fs.fresh_dir(spark, "holdout_file_check")
    train.union(test).groupBy("experiment_id", "features").agg(*counts).write.parquet(path)
    rows = spark.read.parquet(path)

    sizes = rows.groupBy("experiment_id").agg(
        F.sum("train").alias("n_train"), F.sum("test").alias("n_test"), F.sum(F.when(F.col("train") > 0, F.col("test")).otherwise(0)).alias("n_repeated")
    )
    values = rows.select("experiment_id", F.posexplode("features").alias("place", "value"), "train", "test")
    shares = running_totals(values.groupBy("experiment_id", "place", "value").agg(*counts), ["experiment_id", "place"], "value", ["train", "test"])
    gap = F.abs(ratio(F.col("train_cum"), F.col("n_train")) - ratio(F.col("test_cum"), F.col("n_test")))
    gaps = shares.join(sizes, "experiment_id").groupBy("experiment_id", "place").agg(F.max(gap).alias("gap")).where("gap is not null")
    distance = F.array_sort(F.collect_list(F.struct("place", "gap")))["gap"].alias("distance")
    found = sizes.join(gaps.groupBy("experiment_id").agg(distance), "experiment_id", "left").withColumnRenamed("experiment_id", "first_id")
    return tested.select("experiment_id", "first_id").join(found, "first_id").select("experiment_id", "n_train", "n_test", "n_repeated", "distance")
