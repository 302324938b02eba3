"""Near-duplicate documents by circulant MinHash and exact Jaccard verification.

One permutation scatters a document's shingles over a circle of positions. A second one gives the
values on that circle, and signature coordinate ``k`` is the smallest value found ``k`` places
further on from any of the positions. All coordinates so come from two permutations, and those of
one shingle are one contiguous slice of a table. Coordinates are grouped into bands; documents that
agree in a band are compared on their full shingle sets, until the compared links fix the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.llm.links import components
from tabular_learn.llm.storage import documents, small_batches, stored
from tabular_learn.llm.words import NOT_SPACE, hashed_words, mixed, pieces

BANDS, ROWS = 32, 5  # a pair that is 80% alike meets in no band once in 300,000 times
POSITIONS = 1 << 22
STAR_ROUNDS = 2
_BLOCK, _GROUP = 2048, 1024


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """Places of shingles on the circle, and the values found from each place on."""
    rng = np.random.default_rng(7)
    places = rng.permutation(POSITIONS).astype(np.int32)
    values = rng.permutation(POSITIONS).astype(np.uint32)
    values = np.concatenate([values, values[: BANDS * ROWS - 1]])
    return places, np.lib.stride_tricks.sliding_window_view(values, BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash coordinates of a set of 64-bit shingle hashes."""
    places, circle = _permutations()
    at = places[(shingles >> np.uint64(42)).astype(np.int64)]
    return np.min([circle[at[i : i + _BLOCK]].min(axis=0) for i in range(0, len(at), _BLOCK)], axis=0)


def _bands(shingles: np.ndarray) -> np.ndarray:
    rows = signature(shingles).astype(np.uint64).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        key = mixed(key ^ rows[:, r])
    return key.view(np.int64)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, or its whole word sequence if shorter."""
    words, firsts = hashed_words(texts, NOT_SPACE)
    for first, last in zip(firsts[:-1], firsts[1:]):
        own = words[first:last]
        size = min(width, len(own))
        joined = np.full(max(0, len(own) - size + 1) if size else 0, size, dtype=np.uint64)
        for k in range(size):
            joined = mixed(joined + own[k : len(own) - size + 1 + k])
        yield np.unique(joined)


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """Per row: set size, a 128-bit digest of the set, and its band keys."""
    kind = docs.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                sizes, one, two, bands = [], [], [], []
                for s in _shingle_sets(piece.column(1), width):
                    sizes.append(len(s))
                    one.append(mixed(s).sum(dtype=np.uint64))
                    two.append(mixed(~s).sum(dtype=np.uint64))
                    bands.append(_bands(s) if len(s) else None)
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column(0),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array(one, dtype=np.uint64).view(np.int64)),
                        pa.array(np.array(two, dtype=np.uint64).view(np.int64)),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "d1", "d2", "bands"],
                )

    return docs.mapInArrow(sign, f"id {kind}, n_shingles bigint, d1 bigint, d2 bigint, bands array<bigint>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                own = [s.view(np.int64) for s in _shingle_sets(piece.column(1), width)]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(own, pa.list_(pa.int64()))], ["id", "shingles"]
                )

    return docs.mapInArrow(sets, f"id {kind}, shingles array<bigint>")


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` of their union."""
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .where(100 * both >= percent * (F.size("x") + F.size("y") - both))
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents that are linked by near-equal texts.

    Words are runs of anything but ASCII white space, A-Z counted as a-z. Two documents are linked
    if their sets of ``width``-word shingles share at least ``percent`` of their union. Returns one
    row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links) and ``kept`` (whether that is the row's own id).

    Documents with equal sets form one class, which takes part once. In each shared band one
    document is compared with all others of the band, then leaves it; bands whose documents are all
    connected need no more comparisons. What is left after a few such rounds is compared inside tasks,
    across components only. No link between different texts is skipped within a band.

    A null or wordless text has no shingles and is linked with nothing. Rows without an id are kept
    and linked with nothing; rows that repeat an id count as one document. Other columns are
    ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    with small_batches(docs.sparkSession):
        signed = stored(_signed(texts, width), "signatures")
    found = signed.where("n_shingles > 0 and id is not null")
    classes = found.groupBy("d1", "d2").agg(F.min("id").alias("rep"), F.min_by("bands", "id").alias("bands"))
    buckets = stored(classes.select(F.col("rep").alias("id"), F.explode("bands").alias("bucket")), "bands")
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    members = stored(buckets.join(shared, "bucket").distinct(), "band-members")

    links = found.join(classes.drop("bands"), ["d1", "d2"]).where("id != rep").select(F.col("id").alias("a"), F.col("rep").alias("b"))
    if not members.isEmpty():
        with small_batches(docs.sparkSession):
            sets = stored(_full_sets(texts.join(members.select("id").distinct(), "id", "left_semi"), width), "shingle-sets")
        links = links.union(_links(members, sets, percent))
    groups = components(links)
    own = F.coalesce("component", "id")
    return (
        signed.select("id", "n_shingles")
        .join(groups, "id", "left")
        .select(
            F.col("id").alias(id_column), "n_shingles", own.alias("component_id"), F.col("id").eqNullSafe(own).alias("kept")
        )
    )


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verified links (a, b) that connect all documents which any links within bands connect."""
    links = None
    for turn in range(STAR_ROUNDS + 1):
        if links is not None:
            members = members.drop("component").join(components(links), "id", "left")
        own = F.coalesce("component", "id") if links is not None else F.col("id")
        members = members.withColumn("component", own)
        bands = members.groupBy("bucket").agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.count("*").alias("n"),
            F.max_by(F.struct("id", "component"), F.xxhash64("id", "bucket")).alias("star"),
        )
        members = stored(members.join(bands.where("low < high").select("bucket", "n", "star"), "bucket"), "open-bands")
        if members.isEmpty():
            break
        if turn < STAR_ROUNDS:
            pairs = members.where("component != star.component").select(F.col("star.id").alias("a"), F.col("id").alias("b"))
            new = _alike(pairs.distinct(), sets, percent)
            members = members.where("id != star.id").drop("star", "n")
        else:
            new = _rest(members, sets, percent)
        new = stored(new, "verified-links")
        links = new if links is None else links.union(new)
    if links is None:  # bands that only one document's rows share
        links = sets.select(F.col("id").alias("a"), F.col("id").alias("b")).where("false")
    return links


def _rest(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components of each open band, found inside tasks.

    A band is cut into blocks of ``_GROUP`` documents, and each two blocks meet in a task of their
    own, so no task holds more than two. Only links that join components leave a task.
    """
    blocks = F.ceil(F.col("n") / _GROUP).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    placed = members.select("bucket", "id", "component", block.alias("block"), other.alias("other"))
    meeting = placed.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "component")
    kind = members.schema["id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        ids, groups = table.column("id").to_pylist(), table.column("component").to_pylist()
        lists = table.column("shingles").combine_chunks()
        edges = lists.offsets.to_numpy().astype(np.int64)
        values, sizes = lists.values.to_numpy(), np.diff(edges)
        order = np.argsort(values, kind="stable")
        ordered, owner = values[order], np.repeat(np.arange(len(ids)), sizes)[order]
        number = {g: k for k, g in enumerate(dict.fromkeys(groups))}
        label = np.array([number[g] for g in groups])
        largest = np.bincount(label).argmax()
        found = []
        for i in np.flatnonzero(label != largest):
            own = values[edges[i] : edges[i + 1]]
            first, last = np.searchsorted(ordered, own), np.searchsorted(ordered, own, side="right")
            many = last - first
            at = np.repeat(first - np.cumsum(many) + many, many) + np.arange(int(many.sum()))
            both = np.bincount(owner[at], minlength=len(ids))
            for j in np.flatnonzero(100 * both >= percent * (sizes[i] + sizes - both)):
                if label[i] != label[j]:
                    found.append((ids[i], ids[j]))
                    label[label == label[i]] = label[j]
        return pa.table({c: pa.array([f[k] for f in found], table.schema.field("id").type) for k, c in enumerate("ab")})

    return meeting.join(sets, "id").groupBy("bucket", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over two-word shingles."""
    return near_duplicates(documents(spark, base_dir), width=2)
