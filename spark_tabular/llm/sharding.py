"""Documents in shards of a fixed capacity, with equal texts kept together.

Groups of equal texts are packed by best-fit decreasing: the largest group comes first, and each enters
the fullest shard that still has room for it. The rule sees a group's size only, so the packing needs
no more than the number of groups of each size. That table is small: if d sizes differ, the
documents hold at least d * d / 2 bytes, which makes 350,000 sizes at most for 60 GB.
"""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tabular.llm.common import free_name, read_table, saved

#: Parts in which the rows of one size or one shard are numbered.
PARTS = 256


class Capacities:
    """Shards ordered by the room left in them, in a tree that random priorities keep balanced.

    A node is (priority, (room, shard), lesser nodes, greater nodes).
    """

    def __init__(self) -> None:
        self._root, self._random = None, Random(0)

    def _split(self, node, key):
        if node is None:
            return None, None
        priority, held, low, high = node
        if held < key:
            middle, rest = self._split(high, key)
            return (priority, held, low, middle), rest
        rest, middle = self._split(low, key)
        return rest, (priority, held, middle, high)

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[0] > high[0]:
            return *low[:3], self._merge(low[3], high)
        return *high[:2], self._merge(low, high[2]), high[3]

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self._root, (room, shard))
        self._root = self._merge(self._merge(low, (self._random.random(), (room, shard), None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room that ``size`` fits in."""
        low, high = self._split(self._root, (size, -1))
        first = high
        while first and first[2]:
            first = first[2]
        if first:
            high = self._split(high, (first[1][0], first[1][1] + 1))[1]
        self._root = self._merge(low, high)
        return first and first[1]


def best_fit_decreasing(sizes: Iterable[tuple[int, int]], capacity: int, max_shards: int | None = None) -> list[tuple[int, int, int, int]] | None:
    """Pack groups, given as (size, number of groups), into as few shards as the rule needs.

    Returns runs (size, first, end, shard): of the groups of that size, numbered from 0, those from
    ``first`` to before ``end`` go to the shard. A group above the capacity gets a shard of its own. None
    if more than ``max_shards`` are needed.
    """
    open_shards, runs, shards = Capacities(), [], 0
    for size, groups in sorted(sizes, reverse=True):
        done = 0
        while done < groups:
            room, shard = open_shards.take_tightest(size) or (max(capacity, size), shards)
            if shard == shards:
                shards += 1
                if max_shards is not None and shards > max_shards:
                    return None
            # With one group more, this shard is still the fullest one with room for the next.
            fit = min(groups - done, room // size)
            runs.append((size, done, done + fit, shard))
            open_shards.add(room - fit * size, shard)
            done += fit
    return runs


def even_packing(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Pack groups into ``shards`` shards at nearly the least capacity for which the rule needs no more.

    Groups above an even share first get shards of their own; the others share the rest evenly.
    """
    sizes, own = sorted(sizes, reverse=True), []
    left = sum(s * n for s, n in sizes)
    while sizes and sizes[0][0] * (shards - len(own)) > left and len(own) < shards - 1:
        (size, groups), first = sizes[0], sum(run[0] == sizes[0][0] for run in own)
        own.append((size, first, first + 1, len(own)))
        sizes, left = [*([(size, groups - 1)] if groups > 1 else []), *sizes[1:]], left - size
    free = shards - len(own)
    least = max(-(-left // free), sizes[0][0] if sizes else 1)
    low, step = least - 1, max(1, least >> 20)
    while (runs := best_fit_decreasing(sizes, low + step, free)) is None:
        low, step = low + step, step * 2
    best, high = runs, low + step
    for _ in range(8):
        middle = (low + high) // 2
        if middle == low:
            break
        runs = best_fit_decreasing(sizes, middle, free)
        low, high, best = (middle, high, best) if runs is None else (low, middle, runs)
    before = {run[0]: run[2] for run in own}
    return own + [(s, first + before.get(s, 0), end + before.get(s, 0), shard + len(own)) for s, first, end, shard in best]


def numbered(df: DataFrame, by: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each value of ``by`` from 0 without gaps, in ``PARTS`` parts each, so that a
    value that most rows have is still numbered in many tasks."""
    part = free_name(df, "part")
    df = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(PARTS)))
    before = Window.partitionBy(by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(by, part).agg(F.count(F.lit(1)).alias(name))
    counts = counts.select(by, part, F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name))
    within = F.row_number().over(Window.partitionBy(by, part).orderBy(*order)) - 1
    return df.join(counts, [by, part]).withColumn(name, F.col(name) + within).drop(part)


def shard_documents(docs: DataFrame, shards: int | None = 16, capacity: int | None = None, text: str = "text", key: str = "doc_id",
                    shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``docs`` with the number of each row's shard and its place there, both from 0 without gaps.

    Give ``shards`` for that many of nearly equal bytes, or ``capacity`` for the fewest that hold so many bytes
    each. A row takes the UTF-8 bytes of its text (none if null) plus one. Equal texts share a shard, null
    being equal to null but not to the empty text; a group larger than a shard has one for
    itself. Repeated rows each get a place. Columns named ``shard`` and ``slot`` are replaced.
    """
    docs = docs.drop(shard, slot)
    same, size, groups, number = (free_name(docs, n) for n in ("same", "size", "groups", "number"))
    marked = docs.withColumn(same, F.coalesce(F.sha2(F.col(text), 256), F.lit("")))
    bytes_of = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    equal = saved(marked.groupBy(same).agg(F.sum(bytes_of).alias(size)), "equal-texts")
    sizes = [tuple(r) for r in equal.groupBy(size).agg(F.count(F.lit(1)).alias(groups)).collect()]
    runs = best_fit_decreasing(sizes, capacity) if capacity else even_packing(sizes, shards)
    plan = docs.sparkSession.createDataFrame(runs, f"{size} long, first long, end long, {shard} int")
    placed = numbered(equal, size, [same], number).join(plan, size).where(f"{number} >= first and {number} < end")
    placed = saved(placed.select(same, shard), "shards-of-texts")
    return numbered(marked.join(placed, same), shard, [key, same], slot).select(*docs.columns, shard, slot)


def write_shards(sharded: DataFrame, path: str, shard: str = "shard", slot: str = "slot") -> None:
    """Write each shard to a folder of its own below ``path``, its rows in the order of their places."""
    sharded.repartitionByRange(shard, slot).sortWithinPartitions(shard, slot).write.partitionBy(shard).parquet(path)


def run_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread all documents over 16 shards of nearly equal bytes, with equal texts together.

    Returns each document's size, a checksum of its text, its shard and its place there.
    """
    docs = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    docs = docs.select("doc_id", "text", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shard_documents(docs).select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
