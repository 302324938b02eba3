"""Prepare a document table for training, stage by stage.

Every stage takes what the stage before it kept. ``run`` writes each stage's result to the shared
work folder and reads it back, so a lost executor costs one stage's tasks at most. All stages but
the last return the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_learn.llm.decontamination import benchmark_overlap
from tabular_learn.llm.mixing import mixed_documents
from tabular_learn.llm.near_duplicates import near_duplicates
from tabular_learn.llm.quality import judged_documents
from tabular_learn.llm.sharding import shard_documents
from tabular_learn.llm.storage import documents, stored
from tabular_learn.llm.text_columns import words

SHORTEST_ITEM = 5


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the rules, and those of rejected hosts."""
    return judged_documents(docs).where("kept").select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows that share an id but not their text are documents of their own; rows equal in both stay
    once. Documents without an id can't be linked and stay.
    """
    repeated = docs.groupBy(F.col("doc_id").alias("repeated")).count().where("count > 1").select("repeated")
    repeated = stored(repeated, "repeated-ids")  # rarely any: with a known size, the join below needn't shuffle texts
    key = F.when(F.col("repeated").isNull(), F.col("doc.doc_id")).otherwise(F.xxhash64("doc.doc_id", "doc.text"))
    rows = docs.select(F.struct("*").alias("doc")).join(repeated, F.col("doc.doc_id") == F.col("repeated"), "left")
    rows = rows.select(key.alias("key"), "doc")
    kept = near_duplicates(rows.select("key", "doc.text"), id_column="key").where("kept").select("key").distinct()
    nth = F.row_number().over(Window.partitionBy("key").orderBy("doc.n_chars"))
    found = rows.join(kept, "key", "left_semi").withColumn("nth", nth).where("nth = 1")
    return found.select("doc.*").union(docs.where("doc_id is null"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage: ten words in a row, or a whole shorter item.

    Items of fewer than ``SHORTEST_ITEM`` words occur by chance and don't count.
    """
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    told = benchmark.where(F.size(words(F.col("text"))) >= SHORTEST_ITEM)
    return benchmark_overlap(docs, told, keep=tuple(docs.columns)).where("n_hit = 0").select(docs.columns)


def target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return mixed_documents(docs).select("doc", copies.alias("copy")).select("doc.*")


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of every document."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mix", target_mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
