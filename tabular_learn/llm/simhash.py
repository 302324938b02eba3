"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in a few bits.

Two fingerprints that differ in few bits agree on at least one of a few more blocks of bits. They
meet under that block's value, and a value that gathers too many is split by further blocks of the
bits left. Fingerprints that meet are sorted by their rank in the Gray code, so that neighbours share
long bit patterns, and indexed as a tree: every node holds the bits that all below it share, less
those its parent holds already. A search adds up differences on its way down and leaves a node, with
all below it, once they are too many.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabular_learn.llm.links import components
from tabular_learn.llm.storage import documents, stored
from tabular_learn.llm.words import pieces

SEED = 42
#: Most fingerprints that meet under one value before it is split.
MEETING = 1 << 15
ROWS_PER_TASK = 100_000
_CHUNK = 1 << 20
_SPACE = re.compile(rb"\s")
_FANOUT, _QUERIES = 16, 4096
_ALL = (1 << 64) - 1


def shingles(text: bytes, width: int) -> Iterator[bytes]:
    """Runs of ``width`` words, repeats included; a shorter text as one run. A-Z count as a-z."""
    carried: list[bytes] = []
    start, some = 0, False
    while start < len(text):
        space = _SPACE.search(text, start + _CHUNK)
        end = space.start() if space else len(text)
        words = carried + text[start:end].lower().split()
        for run in zip(*(words[k:] for k in range(width))):
            some = True
            yield b" ".join(run)
        carried, start = words[max(0, len(words) - width + 1) :] if width > 1 else [], end
    if carried and not some:
        yield b" ".join(carried)


def fingerprint(text: bytes, width: int = 3) -> int:
    """Bit by bit what most shingle hashes have; 0 without words."""
    hashes = map(xxh64_intdigest, shingles(text, width), repeat(SEED))
    ones, total = np.zeros(64, dtype=np.int64), 0
    while len(block := np.fromiter(islice(hashes, _QUERIES), dtype=">u8")):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(block)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """The ``id`` and ``fingerprint`` (as a signed 64-bit number) of each row's ``text``."""
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                codes = [fingerprint(t or b"", width) for t in piece.column(1).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(np.array(codes, dtype=np.uint64).view(np.int64))], ["id", "fingerprint"])

    return docs.select("id", "text").mapInArrow(run, f"id {kind}, fingerprint bigint")


def _split(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` blocks of the bits that it leaves open."""
    open_bits = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in block) for block in np.array_split(open_bits, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _meetings(codes: DataFrame, most: int) -> DataFrame:
    """Each fingerprint under all values (``mask``, ``value``) at which it meets possible partners."""
    masks = _split(0, most + 1)
    met, done = codes.select("fingerprint", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask")), None
    while True:
        met = stored(met.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask"))), "meetings")
        often = met.groupBy("mask", "value").count().where("count > 1").withColumn("crowded", F.col("count") > MEETING)
        met = met.join(often.drop("count"), ["mask", "value"])
        new = met.where("not crowded").drop("crowded")
        done = new if done is None else done.unionByName(new)
        crowded = met.where("crowded")
        if crowded.isEmpty():
            return done
        finer = {m: _split(m, most + 1) for m in masks}
        choice = F.create_map(*(x for m, f in finer.items() for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(k)) for k in f)))))
        met = crowded.select("fingerprint", F.explode(choice[F.col("mask")]).alias("mask"))
        masks = [k for f in finer.values() for k in f]


def gray_index(codes: np.ndarray, groups: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels of nodes, the root's children first: own bits, their values, first and last group.

    ``codes`` lie in Gray order within their ``groups``. A node covers ``_FANOUT`` neighbours of the
    level below; the last level holds the codes themselves.
    """
    fixed, values, first, last = np.full(len(codes), _ALL, dtype=np.uint64), codes, groups, groups
    levels = []
    while len(values) > _FANOUT:
        at = np.arange(0, len(values), _FANOUT)
        ones, some = np.bitwise_and.reduceat(values, at), np.bitwise_or.reduceat(values, at)
        shared = np.bitwise_and.reduceat(fixed, at) & ~(ones ^ some)
        levels.append((fixed & ~np.repeat(shared, _FANOUT)[: len(fixed)], values, first, last))
        fixed, values = shared, ones & shared
        first, last = first[at], np.maximum.reduceat(last, at)
    return [(fixed, values, first, last), *reversed(levels)]


def close_pairs(codes: np.ndarray, groups: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i < j) of codes in one group that differ in at most ``most`` bits, block by block."""
    levels = gray_index(codes, groups)
    for start in range(0, len(codes), _QUERIES):
        query = np.arange(start, min(start + _QUERIES, len(codes)))
        node = np.tile(np.arange(len(levels[0][0])), len(query))
        query = np.repeat(query, len(levels[0][0]))
        apart = np.zeros(len(query), dtype=np.uint8)
        for depth, (own, values, first, last) in enumerate(levels):
            if depth:  # go on to the children of what is left
                node = (node[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                query, apart = np.repeat(query, _FANOUT), np.repeat(apart, _FANOUT)
                inside = node < len(own)
                query, node, apart = query[inside], node[inside], apart[inside]
            below = _FANOUT ** (len(levels) - 1 - depth)
            near = (first[node] <= groups[query]) & (groups[query] <= last[node]) & ((node + 1) * below > query + 1)
            query, node, apart = query[near], node[near], apart[near]
            apart = apart + np.bitwise_count((codes[query] ^ values[node]) & own[node])
            near = apart <= most
            query, node, apart = query[near], node[near], apart[near]
        yield query, node


def _joined(codes: np.ndarray, groups: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever the close pairs connect, at most one for each code."""
    label = np.arange(len(codes))
    for a, b in close_pairs(codes, groups, most):
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            np.minimum.at(label, high, low)
            while (label[label] != label).any():
                label = label[label]
            open_pairs = label[a] != label[b]
            a, b = a[open_pairs], b[open_pairs]
    linked = np.flatnonzero(label != np.arange(len(codes)))
    return codes[linked], codes[label[linked]]


def _links(codes: DataFrame, most: int) -> DataFrame:
    """Pairs (a, b) of fingerprints that connect all that differ in at most ``most`` bits."""
    met = stored(_meetings(codes, most), "meeting-fingerprints")
    rank = F.col("fingerprint")
    for shift in (1, 2, 4, 8, 16, 32):  # the Gray code's inverse
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    met = met.withColumn("rank", rank)
    tasks = -(-met.count() // ROWS_PER_TASK) or 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = np.zeros((0, 3), dtype=np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                waiting = np.concatenate([waiting, np.column_stack([c.to_numpy() for c in batch.columns])])
                if len(waiting) < MEETING:
                    continue
            changes = np.flatnonzero((waiting[1:, :2] != waiting[:-1, :2]).any(axis=1)) + 1
            whole = len(waiting) if batch is None else changes[-1] if len(changes) else 0
            if whole:
                groups = np.searchsorted(changes, np.arange(whole), side="right")
                a, b = _joined(waiting[:whole, 2].copy().view(np.uint64), groups, most)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                waiting = waiting[whole:]

    sorted_codes = met.repartition(tasks, "mask", "value").sortWithinPartitions("mask", "value", "rank")
    return sorted_codes.select("mask", "value", "fingerprint").mapInArrow(search, "a bigint, b bigint")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def similar_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, most: int = 2) -> DataFrame:
    """Group documents that are linked by fingerprints differing in at most ``most`` bits.

    Words are runs of anything but ASCII white space, A-Z counted as a-z; shingles have ``width``
    words and count as often as they occur. Returns one row per input row: the id, ``fingerprint``
    (16 hexadecimal digits) and ``component_id`` (the smallest id reachable over links).

    Null and wordless texts have fingerprint zero and are linked like any other. Rows that repeat an
    id are linked by their own text each; rows without an id are in the component that their text
    belongs to, and have none if no row with an id is in it. Other columns are ignored. An empty table
    gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = stored(fingerprints(texts, width), "fingerprints")
    codes = stored(signed.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "distinct-fingerprints")
    groups = components(stored(_links(codes, most), "fingerprint-links")).withColumnRenamed("id", "fingerprint")
    joined = stored(codes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-groups")
    smallest = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    owners = joined.join(smallest, "component").select("fingerprint", "component_id")
    text = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return signed.join(owners, "fingerprint").select(F.col("id").alias(id_column), text, "component_id")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of all documents by SimHash over three-word shingles."""
    return similar_fingerprints(documents(spark, base_dir), width=3)
