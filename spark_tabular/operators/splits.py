"""Exact-size, partition-independent splits and samples.

Units are ranked by (seeded hash, key) with ``hash_rank``; every cut is then a comparison of
the rank with counts that travel as columns, so no result depends on row order, partitioning
or a driver-side loop.
"""

from __future__ import annotations

from fractions import Fraction

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_tabular.functions.hashing import seeded_uniform
from spark_tabular.operators.ranking import hash_rank


def train_test_split(units: DataFrame, key: str, seed: int, train_size: float = 0.8,
                     part: str = "part") -> DataFrame:
    """The first floor(train_size * n) units in hash order are 'train', the rest 'test'."""
    ranked = hash_rank(units, seed, key)
    cut = F.floor(F.col("n_units") * F.lit(train_size))
    return ranked.select(*units.columns, F.when(F.col("rank") < cut, "train").otherwise("test").alias(part))


def three_way_split(units: DataFrame, key: str, seed: int, train_size: float = 0.8,
                    part: str = "part") -> DataFrame:
    """train = first floor(0.8 n); of the remaining r, the next floor(r/2) are 'validation'."""
    ranked = hash_rank(units, seed, key)
    t = F.floor(F.col("n_units") * F.lit(train_size))
    v = t + F.floor((F.col("n_units") - t) / 2)
    label = F.when(F.col("rank") < t, "train").when(F.col("rank") < v, "validation").otherwise("test")
    return ranked.select(*units.columns, label.alias(part))


def fold_of_rank(rank: Column, n: Column, k: int) -> Column:
    """Index of the consecutive run holding ``rank`` when n units are cut into k runs and the
    first (n mod k) runs have one more unit."""
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return F.when(rank < big, F.floor(rank / (q + 1))).otherwise(r + F.floor((rank - big) / q)).cast("int")


def assign_folds(units: DataFrame, key: str, seed: int, k: int = 10, fold: str = "fold") -> DataFrame:
    """k shuffled folds of near-equal size."""
    ranked = hash_rank(units, seed, key)
    return ranked.select(*units.columns, fold_of_rank(F.col("rank"), F.col("n_units"), k).alias(fold))


def stratified_split(units: DataFrame, key: str, label: str, seed: int, train_size: float = 0.8,
                     part: str = "part") -> DataFrame:
    """Per class c the first q_c units in hash order are 'train'. q_c = floor(0.8 n_c), then
    classes gain one each, by largest fractional part (ties: smaller class), until the quotas
    sum to floor(0.8 n). The quota table has one row per class."""
    counts = units.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    everything = Window.partitionBy()
    # Whole numbers: equal fractions of two classes then compare as equal.
    share = Fraction(str(train_size))
    base = F.expr(f"n_c * {share.numerator}L div {share.denominator}L")
    quotas = counts.select(
        label, "n_c", base.alias("base"), (F.col("n_c") * share.numerator % share.denominator).alias("frac"),
        F.floor(F.sum("n_c").over(everything) * share.numerator / share.denominator).alias("target"),
        F.sum(base).over(everything).alias("assigned"))
    order = Window.orderBy(F.desc("frac"), F.col(label))
    quotas = quotas.select(label, (F.col("base") + F.when(
        F.row_number().over(order) <= F.col("target") - F.col("assigned"), 1).otherwise(0)).alias("quota"))
    ranked = hash_rank(units, seed, key, by=[label])
    return ranked.join(F.broadcast(quotas), label).select(
        *units.columns, F.when(F.col("rank") < F.col("quota"), "train").otherwise("validation").alias(part))


def undersample(units: DataFrame, key: str, label: str, seed: int, classes: Sequence = (0.0, 1.0)) -> DataFrame:
    """Keep, from each class, the first m units in hash order, m = the smallest class count
    (0 when a class is absent). The class table has one row per class."""
    spark = units.sparkSession
    dtype = units.schema[label].dataType.simpleString()
    wanted = spark.createDataFrame([(c,) for c in classes], f"{label} {dtype}")
    counts = wanted.join(units.groupBy(label).agg(F.count(F.lit(1)).alias("n_c")), label, "left")
    limits = counts.select(label, F.min(F.coalesce(F.col("n_c"), F.lit(0))).over(Window.partitionBy()).alias("m"))
    ranked = hash_rank(units, seed, key, by=[label])
    return ranked.join(F.broadcast(limits), label).where(F.col("rank") < F.col("m")).select(*units.columns)


def sample_exact(units: DataFrame, key: str, seed: int, n: Column | int | None = None,
                 fraction: float | None = None) -> DataFrame:
    """Exactly n units (or floor(fraction * D)) without replacement: the first in hash order."""
    ranked = hash_rank(units, seed, key)
    limit = F.lit(n) if isinstance(n, int) else (n if n is not None else F.floor(F.col("n_units") * F.lit(fraction)))
    return ranked.where(F.col("rank") < limit).select(*units.columns)


def shuffle_positions(units: DataFrame, key: str, seed: int, pos: str = "pos") -> DataFrame:
    """A reproducible random position 0..n-1 for every unit."""
    return hash_rank(units, seed, key, rank_col=pos).drop("n_units")


def approx_split(units: DataFrame, key: str, seed: int, train_size: float = 0.8, part: str = "part") -> DataFrame:
    """Each unit is 'train' with probability ``train_size``, independently; no ranking pass."""
    return units.select("*", F.when(seeded_uniform(seed, key) < train_size, "train").otherwise("test").alias(part))
