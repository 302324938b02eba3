"""A Merkle manifest: digests that prove which rows a dataset holds, and what has changed since.

The rows of a group are the leaves of a tree, and the tops of all groups those of one more tree.
Every 16 neighbours are hashed together, level by level. A tree is worked on in blocks of three
levels: each block first yields its top, the tops form the next tree, and then every block is
cogrouped with the outer nodes on its way up. There its own levels are built again, the proofs of its
leaves completed, and the leaves as received folded up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.llm.storage import documents, stored
from tabular_learn.operators.running import running_totals

WIDTH = 16

_NODES = "tree string, place bigint, digest string"
_PATHS = "tree string, place bigint, before array<string>, after array<string>, top string"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over the values' text: ``-`` for null, else the number of bytes, ``:`` and the value."""
    text = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(block: pd.DataFrame, levels: int) -> list[list[str]]:
    """The nodes of a block, by place, and those above them: ``levels`` more, or less in a tree of one small block."""
    rows = [block["digest"].tolist()]
    others = block["place"].iloc[0] > 0
    while len(rows) <= levels and (others or len(rows[-1]) > 1):
        below = rows[-1]
        rows.append([_hash("".join(below[i : i + WIDTH])) for i in range(0, len(below), WIDTH)])
    return rows


def _siblings(rows: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """The digests before and after a node's way up, level by level."""
    for row in rows[:-1]:
        start = place // WIDTH * WIDTH
        yield "".join(row[start:place]), "".join(row[place + 1 : start + WIDTH])
        place //= WIDTH


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top of every block, as the nodes of the next tree."""

    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "digest": [_levels(block.sort_values("place"), levels)[-1][0]]})

    return nodes.select("tree", "place", "digest").groupBy("tree", _block(levels)).applyInPandas(top, _NODES)


def _block(levels: int) -> Column:
    return F.expr(f"place div {WIDTH**levels}").alias("block")


def _paths(nodes: DataFrame, most: int, levels: int) -> DataFrame:
    """For every node the digests beside its way up, and the top of its tree; no tree has over ``most`` nodes."""
    tops = stored(_tops(nodes, levels), "manifest-tops")
    none = F.array().cast("array<string>")
    outer = tops.select("tree", "place", none.alias("before"), none.alias("after"), F.col("digest").alias("top"))
    if most > WIDTH**levels:
        outer = _paths(tops, -(-most // WIDTH**levels), levels)

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        rows = _levels(block, levels)
        ways = [list(_siblings(rows, place)) for place in range(len(block))]
        out = block[["tree", "place"]].assign(top=above["top"])
        for side, name in enumerate(("before", "after")):
            out[name] = [[level[side] for level in way] + list(above[name]) for way in ways]
        return out[["tree", "place", "before", "after", "top"]]

    return _with_outer(nodes, outer, levels).applyInPandas(join, _PATHS)


def _with_outer(nodes: DataFrame, outer: DataFrame, levels: int):
    return nodes.groupBy("tree", _block(levels)).cogroup(outer.groupBy("tree", F.col("place").alias("block")))


def _placed(rows: DataFrame, order: str) -> DataFrame:
    """Add ``place`` of each row in its tree, from 0."""
    counted = running_totals(rows.withColumn("place", F.lit(1)), ["tree"], order, ["place"], suffix="_so_far")
    return stored(counted.withColumn("place", F.col("place_so_far") - 1).drop("place_so_far", order), "manifest-nodes")


def merkle_manifest(
    docs: DataFrame,
    columns: list[str],
    id_column: str = "doc_id",
    group_column: str = "source",
    received: dict[str, Column] | None = None,
    levels: int = 3,
) -> DataFrame:
    """Digest the rows of a dataset into one root, and check rows as received against it.

    ``columns`` are the ones that count. ``received`` gives, by column, values as they came back from
    elsewhere; columns not named are taken as unchanged. A task holds blocks of ``levels`` levels. Leaves are ordered by id within their group,
    groups by their name's UTF-8 bytes; nulls come first in both. Returns one row per input row: the
    id, ``leaf``, ``subroot`` (of its group), ``root``, ``proof_sha256`` (over all digests beside the
    leaf's way up, from left to right), ``folded_root`` (the root that the received row leads to) and
    ``verified`` (whether it is the root).

    Nulls, empty and long values each have their own text in the digest. Rows that repeat an id are
    ordered by their digest. Other columns are ignored. An empty table gives an empty result.
    """
    own = row_digest([F.col(c) for c in columns])
    came = row_digest([(received or {}).get(c, F.col(c)) for c in columns])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))  # null comes first
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(tree.alias("tree"), F.col(id_column).alias("id"), own.alias("digest"), (came if received else own).alias("received"))
    leaves = _placed(rows.withColumn("order", F.struct("id", "digest")), "order").withColumn("id", F.col("id").cast("string"))
    most = leaves.agg(F.coalesce(F.max("place") + 1, F.lit(0))).first()[0]

    outer = stored(_subtrees(leaves, most, levels), "manifest-outer")

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        rows = _levels(block, levels)
        outside = list(zip(above["before"], above["after"]))
        proofs, folded = [], []
        for place, digest in enumerate(block["received"]):
            way = [*_siblings(rows, place), *outside]
            proofs.append(_hash("".join(before + after for before, after in way)))
            for before, after in way:
                digest = _hash(before + digest + after)
            folded.append(digest)
        out = block[["id", "digest"]].assign(subroot=above["subroot"], root=above["top"], proof_sha256=proofs, folded_root=folded)
        return out.assign(verified=out["folded_root"] == out["root"])

    # ids travel as text, since pandas has no whole numbers beside nulls
    result = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    names = dict(digest="leaf")
    found = _with_outer(leaves, outer, levels).applyInPandas(lambda block, above: finish(block, above).rename(columns=names), result)
    return found.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_column)


def _subtrees(leaves: DataFrame, most: int, levels: int) -> DataFrame:
    """For every block of leaves: the digests beside its way up to the root, ``subroot`` and the root."""
    tops = stored(_tops(leaves, levels), "manifest-tops")
    within = stored(_paths(tops, -(-most // WIDTH**levels), levels), "manifest-paths")
    subroots = within.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("digest"))
    groups = _placed(subroots.withColumn("order", F.col("group")), "order")
    across = _paths(groups.drop("group"), groups.count(), levels).drop("tree")
    above = groups.select("place", "group").join(across, "place").select(F.col("group").alias("tree"), F.col("before").alias("b"), F.col("after").alias("a"), F.col("top").alias("root"))
    return within.join(above, "tree").select("tree", "place", F.concat("before", "b").alias("before"), F.concat("after", "a").alias("after"), F.col("top").alias("subroot"), F.col("root").alias("top"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which a fifth had their text lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(changed, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    return merkle_manifest(documents(spark, base_dir), ["doc_id", "source", "lang", "n_chars", "text"], received={"text": text})
