"""Remove long byte strings that occur more than once in the corpus.

Equal strings of ``length`` bytes have the same smallest ``GRAM``-byte hash inside them, their
anchor. Texts are cut into stretches of neighbouring strings with one anchor; only stretches whose
anchor occurs twice travel, and each anchor's stretches meet in one place. There, the common prefixes
of all suffixes are derived from a Burrows-Wheeler transform: intervals of suffixes with a common
prefix are extended backwards by one character at a time, breadth first, so common prefixes come out
by increasing value, and the search stops at ``length``. Suffixes not yet told apart are repeats.

Stretches of one anchor may be too many for one place, as those of a footer that millions of texts
share are. Their strings are hashed one by one and counted instead, which splits over any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_learn.llm.storage import documents, stored
from tabular_learn.llm.words import mixed, pieces, text_buffer

GRAM = 64
BLOCK_BYTES = 1 << 20
#: The strings of an anchor whose stretches hold more than this are counted by hash.
HOT_BYTES = 4 << 20
SIEVE_BITS = 26
_PIECE = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xD1B54A32D192ED03)


def _least(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of each ``window`` neighbours."""
    width = 1
    while 2 * width <= window:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = window - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _gram_hashes(data: np.ndarray, gram: int, seed: np.uint64 = _ODD) -> np.ndarray:
    """Hashes of all ``gram``-byte strings, joined from those of 1, 2, 4, .. bytes.

    Each width has a factor of its own, so the place of every byte counts.
    """
    factors = mixed(np.arange(256, 256 + gram.bit_length(), dtype=np.uint64) + seed) | np.uint64(3)
    power, width, have, total = mixed(np.arange(256, dtype=np.uint64) + seed)[data], 1, 0, None
    for factor in factors:
        if gram & width:
            total = power if total is None else total[: len(power) - have] * factor + power[have:]
            have += width
        if have < gram:
            power = power[:-width] * factor + power[width:]
            width *= 2
    return mixed(total)


def _close_pairs(grams: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Places of anchors that the next string has too, though it starts behind them.

    They occur twice. A stretch that repeats itself has one before its last start.
    """
    return np.flatnonzero((grams[: len(anchor) - 1] == anchor[:-1]) & (anchor[1:] == anchor[:-1]))


def _stretches(
    data: np.ndarray, bounds: np.ndarray, length: int, gram: int, anchor: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Anchor, text, and first and last start of the strings of each stretch (places in ``data``)."""
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return empty.astype(np.uint64), empty, empty, empty
    if anchor is None:
        anchor = _least(_gram_hashes(data, gram), length - gram + 1)
    new = np.ones(len(anchor), dtype=bool)
    new[1:] = anchor[1:] != anchor[:-1]
    edges = np.append(bounds[:-1], np.maximum(bounds[1:] - length + 1, bounds[:-1]))  # strings run over a text's end from here
    new[edges[edges < len(anchor)]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    text = np.searchsorted(bounds, first, side="right") - 1
    keep = first + length <= bounds[text + 1]
    text, first, last = text[keep], first[keep], last[keep]
    return anchor[first], text, first, last


def _sieve(texts: DataFrame, length: int) -> np.ndarray:
    """A table of fixed size that marks every anchor with two stretches or more (and some others)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", _PIECE):
                data, bounds = text_buffer(piece.column(0))
                grams = _gram_hashes(data, GRAM)
                anchor = _least(grams, length - GRAM + 1)
                own = anchor[_close_pairs(grams, anchor)]
                anchor, n = np.unique(np.append(_stretches(data, bounds, length, GRAM, anchor)[0], own), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(n)], ["anchor", "n"])

    counts = texts.select("text").mapInArrow(count, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))
    return _bit_table(counts.where("n > 1"))


def _bit_table(anchors: DataFrame) -> np.ndarray:
    """Marks the low bits of every ``anchor``."""
    bit = F.col("anchor").bitwiseAND((1 << SIEVE_BITS) - 1)  # anchors are small numbers: only their low bits are even
    marks = (
        anchors.groupBy(F.shiftright(bit, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(anchor & 63 as int))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros(1 << (SIEVE_BITS - 6), dtype=np.int64)
    words[marks.column("word").to_numpy()] = marks.column("bits").to_numpy()
    return words.view(np.uint64)


def _marked(marks: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Places of the anchors that a bit table marks."""
    bit = anchor & np.uint64((1 << SIEVE_BITS) - 1)
    return np.flatnonzero(marks[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))


def _candidates(texts: DataFrame, length: int) -> DataFrame:
    """The stretches that pass the sieve: anchor, bytes, whether they may repeat themselves, text key and place."""
    sieve = texts.sparkSession.sparkContext.broadcast(_sieve(texts, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = sieve.value
        for batch in batches:
            for piece in pieces(batch, "text", _PIECE):
                data, bounds = text_buffer(piece.column("text"))
                grams = _gram_hashes(data, GRAM)
                anchor = _least(grams, length - GRAM + 1)
                close = _close_pairs(grams, anchor)
                anchor, text, first, last = _stretches(data, bounds, length, GRAM, anchor)
                some = _marked(marks, anchor)
                again = np.searchsorted(close, last[some]) > np.searchsorted(close, first[some])
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor[some].view(np.int64)),
                        pa.array([raw[a : b + length] for a, b in zip(first[some], last[some])], pa.binary()),
                        pa.array(again),
                        piece.column("k1").take(pa.array(text[some])),
                        piece.column("k2").take(pa.array(text[some])),
                        pa.array(first[some] - bounds[text[some]]),
                    ],
                    ["anchor", "bytes", "again", "k1", "k2", "start"],
                )

    return texts.mapInArrow(cut, "anchor bigint, bytes binary, again boolean, k1 bigint, k2 bigint, start bigint")


def _suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Suffixes of ``text``, read as a ring, by their first ``length`` symbols (0 to 511) at least."""
    n, known = len(text), 7  # symbols of 9 bits that fit into a key
    padded = np.append(text, np.resize(text, known)).astype(np.uint64)
    key = padded[:n]
    for k in range(1, known):
        key = key << np.uint64(9) | padded[k : n + k]
    order = np.argsort(key).astype(np.int32)
    rank = np.zeros(n, dtype=np.int32)  # place of the first suffix with the same known prefix
    new = np.ones(n, dtype=bool)
    new[1:] = key[order][1:] != key[order][:-1]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n, dtype=np.int32), 0))
    while known < length:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        own = order[tied]
        key = rank[own].astype(np.uint64) << np.uint64(32) | rank.take(own + known, mode="wrap").astype(np.uint64)
        by = np.argsort(key)
        order[tied], key = own[by], key[by]
        new[tied[1:]] = key[1:] != key[:-1]
        start = np.maximum.accumulate(np.where(new[tied], tied, 0))
        rank[order[tied]] = start
        known *= 2
    return order


def common_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and for each suffix the prefix it shares with the one before, up to ``length``.

    Where suffix ``i`` departs from the one before after ``v`` symbols, an interval of suffixes that share
    ``v + 1`` begins. Those in it that follow a given symbol are an interval too once that symbol is put in
    front. Its first suffix departs from the one before after ``v + 1`` symbols, unless it did so sooner.
    """
    n = len(text)
    order = _suffix_order(text, length)
    before = text[order - 1]  # the transform
    back = np.argsort(before, kind="stable")
    ahead = np.empty(n, dtype=np.int32)  # place of a suffix once the symbol before it is put in front
    ahead[back] = np.arange(n, dtype=np.int32)
    again = before[back[1:]] == before[back[:-1]]
    earlier, later = back[:-1][again], back[1:][again]
    last_same, next_same = np.full(n, -1, dtype=np.int32), np.full(n, n, dtype=np.int32)  # places with the same symbol
    last_same[later], next_same[earlier] = earlier, later
    shared = np.full(n, length, dtype=np.int32)
    front = text[order]
    begin = np.flatnonzero(np.append(True, front[1:] != front[:-1]))
    end = np.append(begin[1:], n)
    shared[begin] = 0
    for value in range(1, length):
        size = end - begin
        place = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        # the intervals don't overlap, so sorting pairs their first and last places
        first = np.sort(ahead[place[last_same[place] < np.repeat(begin, size)]])
        last = np.sort(ahead[place[next_same[place] >= np.repeat(end, size)]])
        new = shared[first] == length
        begin, end = first[new], last[new] + 1
        if not len(begin):
            break
        shared[begin] = value
    return order, shared


def _repeats(stretches: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretch number, first and last start of all runs of strings that occur twice among them."""
    sizes = np.array([len(s) for s in stretches])
    ends = np.cumsum(sizes + 1)
    text = np.frombuffer(b"\0".join(stretches) + b"\0", dtype=np.uint8).astype(np.uint16) + 1
    text[ends - 1] = 0  # sorts before all bytes
    order, shared = common_prefixes(text, length)
    twice = shared >= length
    found = np.zeros(len(text) + 1, dtype=bool)
    found[order[twice]] = True
    found[order[np.flatnonzero(twice) - 1]] = True
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    first_byte = ends - sizes - 1
    at = np.flatnonzero(found)
    at = at[at + length < ends[owner[at]]]  # strings that run over a stretch's end are none
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(owner[at]) != 0)
    first, last = at[new], at[np.append(new[1:], True)] if len(at) else at
    return owner[first], first - first_byte[owner[first]], last - first_byte[owner[first]]


def _compare(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated strings among the stretches of each anchor; ``seg`` names a stretch."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def done() -> pa.RecordBatch:
            owner, first, last = _repeats([h[1] for h in held], length)
            seg = np.array([h[2] for h in held], dtype=np.int64)[owner]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (seg, first, last)], ["seg", "low", "high"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > BLOCK_BYTES and row[0] != held[-1][0]:
                    yield done()
                    held, size = [], 0
                held.append(row)
                size += len(row[1])
        if held:
            yield done()

    together = stretches.select("anchor", "bytes", "seg").repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(search, "seg bigint, low bigint, high bigint")


def _count(stretches: DataFrame, length: int) -> DataFrame:
    """What ``_compare`` finds, by counting the hashes (of 128 bits) of all strings."""

    def strings(marks: Broadcast | None = None):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch, "bytes", _PIECE):
                    texts = piece.column("bytes").to_pylist()
                    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
                    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
                    anchor, text, first, last = _stretches(data, bounds, length, length)
                    some = np.arange(len(anchor)) if marks is None else _marked(marks.value, anchor)
                    anchor, text, first, last = anchor[some], text[some], first[some], last[some]
                    second = _gram_hashes(data, length, _SECOND)[first]
                    columns = [pa.array(x) for x in (anchor.view(np.int64), second.view(np.int64), first - bounds[text], last - bounds[text])]
                    yield pa.RecordBatch.from_arrays([*columns, piece.column("seg").take(pa.array(text))], ["anchor", "second", "low", "high", "seg"])

        return stretches.select("bytes", "seg").mapInArrow(cut, "anchor bigint, second bigint, low bigint, high bigint, seg bigint")

    size = F.col("high") - F.col("low") + 1
    twice = strings().groupBy("anchor", "second").agg(F.sum(size).alias("n")).where("n > 1").select("anchor", "second")
    twice = stored(twice, "frequent-strings")
    marks = stretches.sparkSession.sparkContext.broadcast(_bit_table(twice))
    before = F.sum(size).over(Window.partitionBy("seg").orderBy("low").rowsBetween(Window.unboundedPreceding, -1))
    found = strings(marks).join(twice, ["anchor", "second"]).select("seg", "low", "high")
    runs = found.withColumn("run", F.col("low") - F.coalesce(before, F.lit(0))).groupBy("seg", "run")  # neighbours agree on it
    return runs.agg(F.min("low").alias("low"), F.max("high").alias("high")).select("seg", "low", "high")


def repeated_passages(docs: DataFrame, length: int = 200, text_column: str = "text") -> DataFrame:
    """Where texts hold byte strings of ``length`` bytes that start anywhere else too.

    Returns ``k1`` and ``k2`` (two hashes of a text, see ``text_keys``) and ``spans``, the ranges of
    starts of such strings, for each distinct text that has any. Equal texts share one row. Null and
    shorter texts have none; matches never cross texts.
    """
    texts = docs.select(F.col(text_column).alias("text"), *text_keys(F.col(text_column))).where(F.octet_length("text") >= length)
    seg = F.xxhash64("anchor", "bytes").alias("seg")
    found = stored(_candidates(texts, length), "stretches")
    distinct = found.groupBy("anchor", "bytes", "again").agg(F.count("*").alias("n"))  # the bytes decide on again
    distinct = stored(distinct.select("anchor", "bytes", "again", "n", seg), "distinct-stretches")
    by_anchor = distinct.groupBy("anchor").agg(F.count("*").alias("forms"), F.sum(F.octet_length("bytes")).alias("size"))
    # a stretch that is alone can only repeat itself; one that occurs twice as it is needs no search
    shared = distinct.join(by_anchor, "anchor").where("forms > 1 or (n = 1 and again)")
    frequent = stored(shared.where(F.col("size") > HOT_BYTES).select("bytes", "seg"), "frequent-stretches")
    apart = _compare(shared.where(F.col("size") <= HOT_BYTES), length)
    if not frequent.isEmpty():
        apart = apart.union(_count(frequent, length))
    equal = distinct.where("n > 1").select("seg", F.lit(0).cast("bigint"), (F.octet_length("bytes") - length).cast("bigint"))
    ranges = stored(apart.union(equal), "ranges")
    places = found.select(seg, "k1", "k2", "start").join(ranges, "seg")
    span = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return places.groupBy("k1", "k2").agg(F.collect_set(span).alias("spans"))


def text_keys(text) -> tuple:
    return F.xxhash64(text).alias("k1"), F.xxhash64(F.lit("second"), text).alias("k2")


def without_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut all bytes covered by a repeated string out of every text.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``rest`` (the remaining bytes end to end). Null texts count as empty.
    """
    spans = repeated_passages(docs, length, text_column)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *text_keys(F.col(text_column)))
    rows = rows.join(spans, ["k1", "k2"], "left").select("id", "text", "spans")
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                out = []
                for text, spans in zip(piece.column(1).to_pylist(), piece.column(2).to_pylist()):
                    raw, rest, end, runs, removed = (text or "").encode(), [], 0, 0, 0
                    for s in sorted(spans or [], key=lambda s: s["low"]):
                        if s["low"] > end or not runs:
                            rest.append(raw[end : s["low"]])
                            runs += 1
                            end = s["low"]
                        removed += max(0, s["high"] + length - end)
                        end = max(end, s["high"] + length)
                    out.append((len(raw), removed, runs, b"".join([*rest, raw[end:]])))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([piece.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "rest"])

    cutout = rows.mapInArrow(cut, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, rest binary")
    return cutout.withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the 200-byte passages that occur elsewhere, as sizes and a digest."""
    rest = without_repeats(documents(spark, base_dir))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
