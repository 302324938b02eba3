"""Deterministic row assignment that does not depend on partitioning or run.

``keyed_bucket`` hashes a key with md5 so that another engine can recompute the
same split; ``random_side`` uses Spark's 64-bit xxHash of a seed and the row's
identity for a split that looks random but is repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 12345
BUCKETS = 10000
TRAIN_BUCKETS = 7000


def keyed_bucket(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') read as an integer, modulo 10000."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast("int")


def side_of(bucket: Column) -> Column:
    return F.when(bucket < TRAIN_BUCKETS, F.lit("train")).otherwise(F.lit("test"))


def random_side(seed: int, *identity: Column, train_share: float = 0.7) -> Column:
    """'train' for about ``train_share`` of rows, chosen by a hash of seed and identity."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(BUCKETS))
    return F.when(bucket < int(round(train_share * BUCKETS)), F.lit("train")).otherwise(
        F.lit("test")
    )
