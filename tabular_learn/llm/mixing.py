"""Copies per document that bring every source to its target weight, by entropy balancing.

Among all ways to repeat or thin out documents that meet the token targets, entropy balancing takes
the one closest to the corpus as it is. A document counts by its words plus ``STEADY_WORDS``: short
texts hardly change a total, so they stay near one copy, and long ones of a source get nearly equal
rates. The solution gives each document the rate ``exp(x * pull)``, where ``pull`` is the share of
its words in what it counts, and ``x`` solves a convex problem with one unknown per source. Newton
steps find it from sums over the source's documents. Rates are then rounded to whole copies, size
class by size class, so that what large documents miss is made up for by smaller ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_learn.llm.storage import documents, stored
from tabular_learn.llm.text_columns import words

MAX_COPIES = 3
NEWTON_STEPS = 64
STEADY_WORDS = 100
_EXACT_SIZES = 1024


def cyclic_weights(sources: DataFrame, weights: int = 3) -> DataFrame:
    """Add ``weight`` 1, 2, .. ``weights``, repeating, in code-point order of ``source``, null last."""
    ordered = sources.orderBy(F.col("source").asc_nulls_last())
    ordered = stored(ordered.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    parts = ordered.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("part").orderBy("at")) + F.col("before")
    return ordered.join(parts, "part").withColumn("weight", F.pmod(nth - 1, F.lit(weights)) + 1).drop("part", "at", "before")


def token_targets(sources: DataFrame) -> DataFrame:
    """Share all tokens by ``weight``; no ``target`` exceeds ``MAX_COPIES`` times its ``source_size``.

    What a capped source leaves is shared among the others by weight, until none is above its cap.
    """
    cap = MAX_COPIES * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, known = 0.0, -1
    while True:
        full = F.lit(False) if known < 0 else cap <= level * F.col("weight")
        free = F.sum(F.when(~full, F.col("weight")))
        row = sources.agg(F.sum(F.when(full, cap)), free, F.count(F.when(full, 1))).first()
        if row[2] == known or not row[1]:
            return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")).cast("double"))
        level, known = (total - (row[0] or 0)) / row[1], row[2]


def _pull(c: Column) -> Column:
    return F.when(c["tokens"] > 0, c["tokens"] / (c["tokens"] + STEADY_WORDS * c["n"])).otherwise(0.0)


def _rate(exponent: Column, c: Column) -> Column:
    return F.least(F.round(F.exp(exponent * _pull(c)), 9), F.lit(float(MAX_COPIES)))


def balancing_exponent(classes: Column, target: Column) -> Column:
    """The ``x`` at which the documents' rates, none above ``MAX_COPIES``, meet the source's ``target``.

    ``classes`` lists a source's documents by size. A Newton step that leaves the range known to hold
    the solution is replaced by the middle of that range.
    """
    widest = 50.0 * (STEADY_WORDS + 1)

    def step(state: Column, _: Column) -> Column:
        x = state["x"]

        def add(sums: Column, c: Column) -> Column:
            rate = F.least(F.exp(x * _pull(c)), F.lit(float(MAX_COPIES)))
            slope = F.when(rate < MAX_COPIES, rate * c["tokens"] * _pull(c)).otherwise(0.0)
            return F.struct((sums["taken"] + rate * c["tokens"]).alias("taken"), (sums["slope"] + slope).alias("slope"))

        def move(sums: Column) -> Column:
            low = F.when(sums["taken"] < target, x).otherwise(state["low"])
            high = F.when(sums["taken"] < target, state["high"]).otherwise(x)
            newton = x + F.try_divide(target - sums["taken"], sums["slope"])
            inside = (newton >= low) & (newton <= high)
            return F.struct(low.alias("low"), high.alias("high"), F.when(inside, newton).otherwise((low + high) / 2).alias("x"))

        return F.aggregate(classes, F.struct(F.lit(0.0).alias("taken"), F.lit(0.0).alias("slope")), add, move)

    start = F.struct(F.lit(-widest).alias("low"), F.lit(widest).alias("high"), F.lit(0.0).alias("x"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)["x"]


def _copies_by_class(classes: Column, exponent: Column) -> Column:
    """Each size class with its ``rate``, and the copies of its documents: all get ``whole`` ones and
    ``extra`` of them one more.

    Goes from the largest class to the smallest and carries on what rounding leaves, in tokens. To
    make up for that, a class may give up to one copy per document more or less than its rate.
    """

    def copies(state: Column, c: Column) -> Column:
        rate = _rate(exponent, c)
        wanted = F.round(F.try_divide(state["left"] + rate * c["tokens"], c["tokens"] / c["n"]))
        least, most = F.ceil(c["n"] * F.greatest(rate - 1, F.lit(0.0))), F.floor(c["n"] * F.least(rate + 1, F.lit(float(MAX_COPIES))))
        return F.when(c["tokens"] > 0, F.greatest(least, F.least(most, wanted)).cast("bigint")).otherwise(c["n"])

    def settle(state: Column, c: Column) -> Column:
        def given(n: Column) -> Column:
            row = F.struct(
                c["class"].alias("class"), c["n"].alias("class_n"), _rate(exponent, c).alias("rate"),
                F.floor(n / c["n"]).alias("whole"), (n % c["n"]).alias("extra"),
            )
            left = state["left"] + _rate(exponent, c) * c["tokens"] - n * c["tokens"] / c["n"]
            return F.struct(left.alias("left"), F.concat(state["given"], F.array(row)).alias("given"))

        return F.transform(F.array(copies(state, c)), given)[0]  # works the copies out once

    none = F.expr("cast(array() as array<struct<class:int,class_n:bigint,rate:double,whole:bigint,extra:bigint>>)")
    return F.aggregate(classes, F.struct(F.lit(0.0).alias("left"), none.alias("given")), settle)["given"]


def mixed_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", keep: list[str] | None = None
) -> DataFrame:
    """Decide how often the mix takes each document.

    A document's size is its number of words. Sources weigh 1, 2, 3 in turn (see ``cyclic_weights``)
    and share the corpus' total size by weight (see ``token_targets``). Returns one row per input
    row: ``doc`` (a struct of the columns in ``keep``, all by default), ``size``, ``source_size``,
    ``target``, ``rate`` and ``copies`` (0 to 3). Which documents get the odd copy depends on a hash
    of the id and on the table's size, so reruns agree. Documents without a source form one source; null and wordless texts
    have size 0 and are taken once. An empty table gives none.
    """
    size = F.size(words(docs[text_column])).cast("bigint")
    size_class = F.when(size <= _EXACT_SIZES, size).otherwise(_EXACT_SIZES + F.ceil(64 * F.log(size / _EXACT_SIZES)))
    rows = stored(
        docs.select(
            F.struct(*(docs[c] for c in keep or docs.columns)).alias("doc"),
            docs[source_column].alias("source"),
            F.xxhash64(docs[source_column], F.lit("no")).alias("source_no"),
            size.alias("size"),
            size_class.cast("int").alias("class"),
            F.xxhash64(docs[id_column]).alias("draw"),
        ),
        "mix-sizes",
    )
    # a source may hold a third of all rows, and all of them may be equally long
    rows = rows.withColumn("bin", F.pmod("draw", F.lit(max(64, rows.count() >> 20))).cast("int"))
    cell = [F.min("source").alias("source"), F.count("*").alias("n"), F.sum("size").alias("tokens")]
    bins = stored(rows.groupBy("source_no", "class", "bin").agg(*cell), "mix-bins")
    classes = bins.groupBy("source_no", "class").agg(F.min("source").alias("source"), F.sum("n").alias("n"), F.sum("tokens").alias("tokens"))
    # the number of size classes is bounded by the logarithm of the longest text
    each = F.sort_array(F.collect_list(F.struct("class", "n", "tokens")), asc=False).alias("classes")
    sources = stored(classes.groupBy("source_no").agg(F.min("source").alias("source"), F.sum("tokens").alias("source_size"), each), "mix-sources")
    solved = token_targets(cyclic_weights(sources)).withColumn("exponent", balancing_exponent(F.col("classes"), F.col("target")))
    solved = stored(solved, "mix-exponents")
    given = solved.select("source_no", "source_size", "target", F.inline(_copies_by_class(F.col("classes"), F.col("exponent"))))
    upto = F.sum("n").over(Window.partitionBy("source_no", "class").orderBy("bin"))
    share = lambda c: F.floor(F.col("extra") * c / F.col("class_n"))
    quota = (
        bins.withColumn("upto", upto)
        .join(given, ["source_no", "class"])
        .withColumn("quota", share(F.col("upto")) - share(F.col("upto") - F.col("n")))
        .select("source_no", "class", "bin", "source_size", "target", "rate", "whole", "quota")
    )
    nth = F.row_number().over(Window.partitionBy("source_no", "class", "bin").orderBy("draw", "size"))
    copies = F.col("whole") + (F.col("nth") <= F.col("quota")).cast("bigint")
    return (
        rows.withColumn("nth", nth)
        .join(quota, ["source_no", "class", "bin"])
        .select("doc", "size", "source_size", "target", "rate", copies.cast("int").alias("copies"))
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of words the mix takes from every document."""
    mix = mixed_documents(documents(spark, base_dir), keep=["doc_id"])
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate")
