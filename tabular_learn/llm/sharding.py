"""Shards of near-equal bytes over a fixed number of virtual slots.

Records are hashed into thousands of slots once and for all. Only the small table that maps slots to
shards ever changes: it is planned from the bytes per slot, stored under a version number, and edited
by moving few slots when loads drift or the number of shards changes.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_learn.llm.storage import documents, stored

SLOTS = 4096


def virtual_slot(key: Column, other: Column, slots: int = SLOTS) -> Column:
    """The slot of a record by its key; records without a key spread by ``other``."""
    return F.pmod(F.coalesce(F.xxhash64(F.when(key.isNotNull(), key)), F.lit(0)) + F.when(key.isNull(), F.xxhash64(other)).otherwise(0), F.lit(slots)).cast("int")


def plan_slots(loads: dict[int, int], shards: int, previous: dict[int, int] | None = None) -> dict[int, int]:
    """A shard for every slot, with near-equal loads.

    Without a previous map the heaviest slots go first, each to the lightest shard. With one, slots
    stay where they are unless moving one from the heaviest to the lightest shard evens the two out;
    slots of shards that no longer exist are placed anew.
    """
    placed = {s: k for s, k in (previous or {}).items() if s in loads and k < shards}
    totals = [0] * shards
    for slot, shard in placed.items():
        totals[shard] += loads[slot]
    lightest = [(total, shard) for shard, total in enumerate(totals)]
    heapq.heapify(lightest)
    for slot in sorted(loads.keys() - placed.keys(), key=lambda s: (-loads[s], s)):
        total, shard = lightest[0]
        placed[slot] = shard
        totals[shard] = total + loads[slot]
        heapq.heapreplace(lightest, (totals[shard], shard))
    if previous:
        held = [sorted((loads[s], s) for s, k in placed.items() if k == shard) for shard in range(shards)]
        while True:
            high, low = max(range(shards), key=totals.__getitem__), min(range(shards), key=totals.__getitem__)
            gap = totals[high] - totals[low]
            movable = [x for x in held[high] if 0 < x[0] < gap]
            if not movable or gap * shards * 100 <= sum(totals):
                break
            load, slot = min(movable, key=lambda x: (abs(2 * x[0] - gap), x[1]))
            held[high].remove((load, slot))
            held[low].append((load, slot))
            placed[slot] = low
            totals[high] -= load
            totals[low] += load
    return placed


def slot_map(rows: DataFrame, shards: int, slots: int = SLOTS, previous: DataFrame | None = None) -> DataFrame:
    """Plan and store the map of ``rows`` with columns ``virtual_slot`` and ``size``.

    One row for each of the ``slots``, in use or not, so that later rows find their shard as well:
    ``version``, ``virtual_slot``, ``shard``, ``bytes``, ``rows`` and ``first``, the number of the
    shard's rows in slots before it. A ``previous`` map is edited: few slots move, and the result is
    its next version.
    """
    loads = rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*"))
    used = {slot: (size, n) for slot, size, n in loads.collect()}  # at most one row per slot
    before = previous.collect() if previous is not None else []
    version = 1 + max((r.version for r in before), default=0)
    plan = plan_slots({s: used.get(s, (0, 0))[0] + 1 for s in range(slots)}, shards, {r.virtual_slot: r.shard for r in before})
    entries, first = [], [0] * shards
    for slot, shard in sorted(plan.items()):
        size, n = used.get(slot, (0, 0))
        entries.append([version, slot, shard, size, n, first[shard]])
        first[shard] += n
    names = ["version", "virtual_slot", "shard", "bytes", "rows", "first"]
    row = F.explode(F.from_json(F.lit(json.dumps(entries)), "array<array<bigint>>"))
    values = rows.sparkSession.range(0, 1, 1, 1).select(row.alias("e"))
    kinds = ["int", "int", "int", "bigint", "bigint", "bigint"]
    return stored(values.select(*(F.col("e")[i].cast(k).alias(n) for i, (n, k) in enumerate(zip(names, kinds)))), "slot-map")


def planned_shards(
    docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text", previous: DataFrame | None = None
) -> DataFrame:
    """The stored map from slots to shards that gives all shards about the same number of bytes.

    With a ``previous`` map, documents stay where they are except in the few slots that even out the
    shards, or fill new ones.
    """
    slot = virtual_slot(docs[id_column], docs[text_column])
    return slot_map(docs.select(slot.alias("virtual_slot"), _size(docs[text_column]).alias("size")), shards, previous=previous)


def shard_documents(
    docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text", plan: DataFrame | None = None
) -> DataFrame:
    """Add ``shard`` to each document, by a stored ``plan`` (see ``planned_shards``) or a new one.

    Returns all input columns, then ``shard`` (which replaces a column of that name). Texts are
    read twice but never shuffled. Null and empty texts count one byte. Rows that repeat an id share
    a shard; rows without one are spread by their text. An empty table gives an empty result.
    """
    plan = planned_shards(docs, shards, id_column, text_column) if plan is None else plan
    slot = virtual_slot(docs[id_column], docs[text_column])
    rows = docs.select(F.struct("*").alias("doc"), slot.alias("virtual_slot"))
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c != "shard"]
    return rows.join(F.broadcast(plan.select("virtual_slot", "shard")), "virtual_slot").select(*own, "shard")  # one row per slot


def _size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, and its gapless place inside that shard."""
    docs = documents(spark, base_dir)
    rows = stored(
        docs.select(
            "doc_id",
            _size(F.col("text")).alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            virtual_slot(F.col("doc_id"), F.col("text")).alias("virtual_slot"),
        ),
        "sizes",
    )
    plan = slot_map(rows, 16).select("virtual_slot", "shard", "first")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return rows.join(F.broadcast(plan), "virtual_slot").select(  # one row per slot
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first") + place - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
