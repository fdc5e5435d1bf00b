"""Merging tables on a key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_on_key(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """One row per ``key`` found in any of the tables, with the columns of all.

    All tables are merged by one aggregate and one shuffle, however many there are, and their order doesn't matter.
    Columns of tables that lack a key are missing. Where several rows have a value, the largest counts.
    """
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return rows.groupBy(key).agg(*[F.max(c).alias(c) for c in rows.columns if c != key])
