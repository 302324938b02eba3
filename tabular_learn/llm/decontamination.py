"""Find benchmark passages inside documents by a prefix-filtered join of word windows.

Every benchmark item is cut into windows of consecutive words. A document holds a window only if it
holds all of the window's shingles, so it is enough to look up one: the one that is rarest over all
documents. Where it occurs, the window's place follows from the shingle's place inside it; windows
that would cross the ends of the text are dropped, the others are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.llm.storage import documents
from tabular_learn.llm.words import byte_class, hashed_words, mixed, pieces

#: Letters and digits: everything but the other ASCII characters (A-Z are read as a-z).
LETTERS_DIGITS = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Benchmark text held in memory at a time; more items are matched in further passes.
BLOCK_BYTES = 2 << 20
_SIEVE_BITS = 22


@dataclass
class Windows:
    """The distinct windows of a block of items, as word hashes padded with zeros."""

    words: np.ndarray  # window x place
    lengths: np.ndarray
    owners: np.ndarray  # pairs of window and item, ordered by window
    items: np.ndarray

    @classmethod
    def of(cls, items: list[str], texts: list[str | None], width: int) -> Windows:
        hashes, firsts = hashed_words(pa.array(texts, pa.string()), LETTERS_DIGITS)
        rows, lengths, item = [], [], []
        for i, (first, last) in enumerate(zip(firsts[:-1], firsts[1:])):
            size = min(width, last - first)
            if size:
                view = np.lib.stride_tricks.sliding_window_view(hashes[first:last], size)
                rows.append(np.pad(view, ((0, 0), (0, width - size))))
                lengths.append(np.full(len(view), size))
                item.append(np.full(len(view), i))
        if not rows:
            none = np.zeros((0, 2), dtype=np.int64)
            return cls(np.zeros((0, width), dtype=np.uint64), none[:, 0], none, np.array(items, dtype=object))
        words, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        size = np.zeros(len(words), dtype=np.int64)
        size[which.ravel()] = np.concatenate(lengths)
        owners = np.unique(np.stack([which.ravel(), np.concatenate(item)], axis=1), axis=0)
        return cls(words, size, owners, np.array(items, dtype=object))

    def shingles(self) -> np.ndarray:
        """Word pairs by window and place; zero where there is none. A single word stands for itself."""
        pairs = _pairs(self.words[:, :-1], self.words[:, 1:]) if self.words.shape[1] > 1 else self.words[:, :0]
        pairs = np.where(np.arange(pairs.shape[1]) < self.lengths[:, None] - 1, pairs, 0)
        single = np.where(self.lengths == 1, self.words[:, 0] if len(self.words) else 0, 0)
        return np.concatenate([pairs, single[:, None]], axis=1)


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(3) + second)


class Lookup:
    """Finds the places of known 64-bit keys in a long array: a bit table first, then a search."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys[keys != 0]).astype(np.uint64)
        self.sieve = np.zeros(1 << _SIEVE_BITS, dtype=bool)
        self.sieve[self.keys >> np.uint64(64 - _SIEVE_BITS)] = True

    def __call__(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``values`` that hold a key, and which key."""
        if not len(self.keys):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        at = np.flatnonzero(self.sieve[values >> np.uint64(64 - _SIEVE_BITS)])
        key = np.minimum(np.searchsorted(self.keys, values[at]), len(self.keys) - 1)
        true = self.keys[key] == values[at]
        return at[true], key[true]


def _document_shingles(words: np.ndarray, with_single: bool) -> Iterator[np.ndarray]:
    yield _pairs(words[:-1], words[1:])
    if with_single:
        yield words


def _rarity(docs: DataFrame, keys: np.ndarray, with_single: bool) -> np.ndarray:
    """How often each shingle key occurs in all documents."""
    lookup = docs.sparkSession.sparkContext.broadcast(Lookup(keys))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = lookup.value
        seen = np.zeros(len(find.keys), dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, _ = hashed_words(piece.column(0), LETTERS_DIGITS)
                for shingles in _document_shingles(words, with_single):
                    seen += np.bincount(find(shingles)[1], minlength=len(seen))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["key", "n"])

    counts = docs.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    total = np.zeros(len(lookup.value.keys), dtype=np.int64)
    for key, n in counts.collect():
        total[key] = n
    return total


@dataclass
class Index:
    """Windows by their rarest shingle: ``offsets`` is its place in the window."""

    windows: Windows
    lookup: Lookup
    first: np.ndarray  # by key: its first entry in ``order``
    order: np.ndarray
    offsets: np.ndarray
    with_single: bool


def _index(docs: DataFrame, windows: Windows) -> Index:
    shingles = windows.shingles()
    with_single = bool((windows.lengths == 1).any())
    lookup = Lookup(shingles)
    counts = _rarity(docs, shingles, with_single) if len(lookup.keys) else np.zeros(0, dtype=np.int64)
    if len(lookup.keys):
        key = np.minimum(np.searchsorted(lookup.keys, shingles), len(lookup.keys) - 1)
        place = np.where(shingles != 0, counts[key], np.iinfo(np.int64).max).argmin(axis=1)
    else:
        place = np.zeros(0, dtype=np.int64)
    rarest = shingles[np.arange(len(place)), place]
    lookup = Lookup(rarest)
    key = np.searchsorted(lookup.keys, rarest)
    order = np.argsort(key, kind="stable")
    first = np.searchsorted(key[order], np.arange(len(lookup.keys) + 1))
    place = np.where(windows.lengths == 1, 0, place)
    return Index(windows, lookup, first, order, place, with_single)


def _occurrences(index: Index, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places at which windows begin, and the windows."""
    starts, found = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for shingles in _document_shingles(words, index.with_single):
        at, key = index.lookup(shingles)
        for i in range(0, len(at), 1 << 16):
            a, k = at[i : i + (1 << 16)], key[i : i + (1 << 16)]
            many = index.first[k + 1] - index.first[k]
            nth = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
            window = index.order[np.repeat(index.first[k], many) + nth]
            a = np.repeat(a, many)
            start, size = a - index.offsets[window], index.windows.lengths[window]
            text = np.searchsorted(firsts, a, side="right") - 1
            fits = (start >= firsts[text]) & (start + size <= firsts[text + 1])
            start, size, window = start[fits], size[fits], window[fits]
            same = np.ones(len(start), dtype=bool)
            for place in range(index.windows.words.shape[1]):
                still = same & (place < size)
                same[still] = words[start[still] + place] == index.windows.words[window[still], place]
            starts.append(start[same])
            found.append(window[same])
    return np.concatenate(starts), np.concatenate(found)


def _match(docs: DataFrame, index: Index) -> DataFrame:
    """Add the hit word ranges and items of one block to the columns ``hits`` and ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, firsts = hashed_words(piece.column("text"), LETTERS_DIGITS)
                start, window = _occurrences(index, words, firsts)
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + index.windows.lengths[window], -1)
                hit = np.cumsum(edge) > 0
                hits, items = piece.column("hits").to_pylist(), piece.column("items").to_pylist()
                text = np.searchsorted(firsts, start, side="right") - 1
                for t in np.unique(text):
                    own = hit[firsts[t] : firsts[t + 1]]
                    hits[t] = np.union1d(hits[t], np.flatnonzero(own)).astype(np.int64)
                    w = np.unique(window[text == t])
                    a, b = np.searchsorted(index.windows.owners[:, 0], [w, w + 1])
                    owned = np.concatenate([index.windows.owners[x:y, 1] for x, y in zip(a, b)])
                    items[t] = sorted(set(items[t]) | set(index.windows.items[owned]))
                out = {
                    "hits": pa.array(hits, pa.list_(pa.int64())),
                    "items": pa.array(items, pa.list_(pa.string())),
                    "n_words": pa.array(np.diff(firsts)),
                }
                names = piece.schema.names
                yield pa.RecordBatch.from_arrays([out.get(n, piece.column(n)) for n in names], names)

    return docs.mapInArrow(match, docs.schema)


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Count the words of each document that lie inside a window of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, A-Z counted as a-z. A window is
    ``width`` consecutive words of an item; a shorter item is one window, a wordless or null one has
    none. Returns per input row: the id, ``n_words``, ``n_hit`` (words inside any occurrence of any
    window), ``hits`` (their places), ``items`` (ids of items with an occurring window, sorted as
    strings) and the columns named in ``keep``. Null texts have no words; repeated rows and items are
    treated one by one; items without an id
    are ignored.

    Items are matched in blocks of bounded text size, each in one pass over the documents without a
    shuffle, so neither memory nor the broadcast grows with the benchmark.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    texts = docs.select(F.col(text_column).alias("text"))
    others = [c for c in keep if c not in (id_column, text_column)]
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<bigint>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
        F.struct(F.lit(0).alias("_"), *(docs[c] for c in others)).alias("kept"),
    )

    def matched(rows: DataFrame, block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        found = part.where("item is not null").collect()
        return _match(rows, _index(texts, Windows.of([r.item for r in found], [r.text for r in found], width)))

    rows = reduce(matched, range(blocks), rows)
    return rows.select(
        F.col("id").alias(id_column),
        "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        "hits",
        "items",
        *([F.col("text").alias(text_column)] if text_column in keep else []),
        *(F.col("kept")[c].alias(c) for c in others),
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of its words that repeat a benchmark passage."""
    benchmark = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    found = benchmark_overlap(documents(spark, base_dir), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
