"""Seeded, partition-independent hashing used for every random draw."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(seed: int, key: Column | str) -> Column:
    """The first 15 hex digits of md5('<seed>:<key>') as a non-negative long.

    The value depends only on the seed and the key, never on row order or partitioning, so
    every split and sample is reproducible on any cluster layout.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def seeded_uniform(seed: int, key: Column | str) -> Column:
    """A uniform draw in [0, 1) from the seeded hash."""
    return seeded_hash(seed, key) / F.lit(float(2 ** HASH_BITS))
