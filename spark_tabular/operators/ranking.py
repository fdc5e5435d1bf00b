"""Global ranks without a single-partition window.

A rank over all rows is computed in three steps: rows are cut into buckets by the high bits of a
uniform hash, each bucket is counted (a bounded table of at most ``2**bits`` rows per group),
the running offsets of the buckets are joined back by broadcast, and rows are numbered within
their bucket by a window partitioned by bucket. Every step is parallel, and the result does
not depend on the partitioning of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_tabular.functions.hashing import HASH_BITS, seeded_hash


def hash_rank(df: DataFrame, seed: int, key: str, by: Sequence[str] = (), bits: int = 10,
              rank_col: str = "rank", count_col: str = "n_units") -> DataFrame:
    """Add the 0-based rank of each row by (seeded hash of ``key``, ``key``) within ``by`` groups.

    ``count_col`` holds the number of rows of the group. ``key`` must be unique within a group.
    ``by`` is meant for a few groups (class labels, targets): the offset table that is broadcast
    holds ``2**bits`` rows per group.
    """
    by = list(by)
    hashed = df.withColumn("_h", seeded_hash(seed, key)).withColumn(
        "_bucket", F.shiftright(F.col("_h"), HASH_BITS - bits).cast("int"))
    counts = hashed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by, "_bucket",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*by)).alias(count_col),
    )
    # At most 2**bits rows per group: a bounded table, safe to broadcast.
    within = Window.partitionBy(*by, "_bucket").orderBy("_h", key)
    return (hashed.join(F.broadcast(offsets), [*by, "_bucket"])
            .withColumn(rank_col, F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_h", "_bucket", "_offset"))


def sorted_rank(df: DataFrame, key: str, by: Sequence[str] = (), buckets: int = 1024,
                rank_col: str = "rank", count_col: str = "n_units") -> DataFrame:
    """Add the 0-based rank of each row by ascending ``key`` (unique within ``by`` groups;
    ``by`` is meant for a few groups, as the broadcast offset table has ``buckets`` rows each).

    Bucket boundaries come from one approximate-quantile pass (a bounded list of numbers) and
    a ``Bucketizer`` assigns each row its bucket; rows are then ranked inside their bucket,
    with the running offsets of the buckets joined back by broadcast. Ranks are exact; only
    the balance of the buckets is approximate. Casting the key to double is monotonic, so
    bucket order agrees with key order even where the cast rounds.
    """
    by = list(by)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(key, probs, 1.0 / (4 * buckets)) if buckets > 1 else []
    splits = [float("-inf"), *sorted(set(float(c) for c in cuts if c is not None) or [0.0]), float("inf")]
    keyed = df.withColumn("_key_d", F.col(key).cast("double"))
    keyed = Bucketizer(splits=splits, inputCol="_key_d", outputCol="_bucket").transform(keyed).drop("_key_d")
    counts = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by, "_bucket",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*by)).alias(count_col),
    )
    # At most ``buckets`` rows per group: a bounded table, safe to broadcast.
    within = Window.partitionBy(*by, "_bucket").orderBy(key)
    return (keyed.join(F.broadcast(offsets), [*by, "_bucket"])
            .withColumn(rank_col, F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_bucket", "_offset"))
