"""Quality rules on documents, and on the hosts they come from.

A document fails on its own if it is very short or mostly repeats itself. A host whose documents
fail too often is rejected as a whole. Its failure rate is drawn towards the rate of all hosts by a
beta prior fitted to them, so a host with few documents is not judged by one bad page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.llm.storage import documents, stored
from tabular_learn.llm.text_columns import bind, words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_HOST_FAILURES = 0.5
WINDOW = 8


def repeated_words(tokens: Column, width: int = WINDOW) -> Column:
    """Words inside windows of ``width`` words that occur twice or more in the array.

    Windows are compared by a 64-bit hash of their words' hashes. Only texts that repeat a window
    pay for finding out where: windows are sorted by hash, equal neighbours kept, and the ranges
    they cover added up in order of place.
    """

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(pairs, i)["h"] == F.get(pairs, j)["h"], F.lit(False))
            twice = F.filter(pairs, lambda p, i: same(i, i - 1) | same(i, i + 1))
            return F.array_sort(F.transform(twice, lambda p: p["i"]))

        add = lambda a, s: F.struct((s + width).alias("end"), (a["n"] + s + width - F.greatest(a["end"], s)).alias("n"))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(bind(placed, starts), zero, add)["n"]

    def hashed(h: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(h) - width + 1), lambda i: F.xxhash64(F.slice(h, i, width)))
        return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    own = bind(F.transform(tokens, lambda w: F.xxhash64(w)), hashed)
    return F.when(F.size(tokens) > width, own).otherwise(0).cast("bigint")


def text_rules(text: Column) -> Column:
    """The measured quantities of a text as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            count(F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).alias("n_symbols"),
            count(bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """Documents, failures and the shrunk failure rate per ``host``."""
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("int")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("f"), F.count("*").alias("hosts"), F.sum(rate * rate * F.col("n")).alias("sq")).first()
    if not total.n:
        return hosts.withColumn("failure_rate", F.lit(0.0))
    mean = total.f / total.n
    noise = mean * (1 - mean) * total.hosts / total.n  # what counting few documents adds to the spread
    spread = max(total.sq / total.n - mean * mean - noise, 1e-9)
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6)
    return hosts.withColumn("failure_rate", (F.col("failed") + mean * strength) / (F.col("n") + strength))


def judged_documents(
    docs: DataFrame, text_column: str = "text", host_column: str = "source", keep: list[str] | None = None
) -> DataFrame:
    """Apply the rules to every document and its host.

    Returns one row per input row: ``doc`` (a struct of the columns in ``keep``, all by default),
    ``host``, ``rules`` (see ``text_rules``), ``base_failed``, ``failure_rate`` of the host and
    ``kept``. A null text has no words and fails. Documents without a host form one host. Input
    columns may have any names, as they stay inside ``doc``.
    """
    measured = docs.select(
        F.struct(*(docs[c] for c in keep or docs.columns)).alias("doc"),
        docs[host_column].alias("host"),
        text_rules(docs[text_column]).alias("rules"),
    )
    repeats = 100 * F.col("rules.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("rules.n_words")
    judged = stored(measured.withColumn("base_failed", (F.col("rules.n_words") < MIN_WORDS) | repeats), "rules")
    rates = host_failure_rates(judged).select(F.col("host").alias("known_host"), "failure_rate")
    return (
        judged.join(rates, F.col("host").eqNullSafe(F.col("known_host")))
        .drop("known_host")
        .withColumn("kept", ~F.col("base_failed") & (F.col("failure_rate") <= MAX_HOST_FAILURES))
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and the verdict for every document."""
    judged = judged_documents(documents(spark, base_dir), keep=["doc_id"])
    return judged.select("doc.doc_id", "rules.*", "base_failed", "kept", "host", "failure_rate")
