"""Running totals against a plain window, over many more values than one range partition holds."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabular_learn.functions.numbers import is_number
from tabular_learn.operators import curves


def test_auc_equals_plain_window_on_many_scores(spark):
    rows = spark.range(1_000_000, numPartitions=8).select(
        (F.col("id") % 2).alias("run"), F.xxhash64("id").cast("double").alias("score"), (F.col("id") % 3 == 0).cast("bigint").alias("p")
    )
    counts = rows.withColumn("q", 1 - F.col("p"))
    below = F.sum("q").over(Window.partitionBy("run").orderBy("score")) - F.col("q") / 2
    plain = counts.withColumn("t", F.col("p") * below).groupBy("run").agg((F.sum("t") / (F.sum("p") * F.sum("q"))).alias("auc"))
    expected = {r.run: r.auc for r in plain.collect()}
    before = spark.conf.get("spark.sql.exchange.reuse", "true")
    try:
        spark.conf.set("spark.sql.exchange.reuse", "false")
        found = {r.run: r.auc for r in curves.roc_auc(counts, ["run"]).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert found.keys() == expected.keys()
    assert all(abs(found[r] - expected[r]) < 1e-9 for r in expected)


def test_carriage_return_is_no_part_of_a_number(spark):
    row = spark.range(1).select(is_number(F.lit("1\r")).alias("a"), is_number(F.lit(" 1 ")).alias("b")).first()
    assert not row.a and row.b
