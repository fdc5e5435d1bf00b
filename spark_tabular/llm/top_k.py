"""Exact top-k search by inner product, with MaxScore in shards.

Every position of a vector is a term. In each shard, a query sorts its terms by the most they can add
to a score. Those that can't lift an item to the current k-th best score even together are
not essential: only items in the other terms' postings are looked at. The remaining terms are then
probed one after another, for the items that can still compete. The shards' best are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tabular.llm.common import read_table, saved


class Shard:
    """Items of one shard: ids in ascending order, and one row of weights per term."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.terms = ids[order], np.ascontiguousarray(weights[order].T)
        self.low, self.high = self.terms.min(axis=1), self.terms.max(axis=1)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best items but ``own``; equal scores go to smaller ids."""
        bound = np.maximum(np.maximum(query * self.low, query * self.high), 0)
        order = np.argsort(-bound, kind="stable")
        rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)
        others = self.ids != own
        # A first guess at the k-th best score: the items to which the weightiest term adds most.
        first = np.flatnonzero(others)
        if len(first) > 4 * k:
            gain = query[order[0]] * self.terms[order[0], first]
            first = first[np.argpartition(-gain, 4 * k)[:4 * k]]
        scores = query @ self.terms[:, first]
        least = np.partition(scores, -k)[-k] if len(scores) >= k else np.iinfo(np.int64).min

        essential = max(1, int((rest[:-1] >= least).sum()))
        listed = np.zeros(len(self.ids), bool) if least > 0 else others.copy()
        if least > 0:
            for term in order[:essential]:
                listed |= self.terms[term] * query[term] > 0
            listed &= others
        at = np.flatnonzero(listed)
        total = np.zeros(len(at), np.int64)
        for done, term in enumerate(order, 1):
            total += query[term] * self.terms[term, at]
            if done % 8 == 0:
                compete = total + rest[done] >= least
                if not compete.all():
                    at, total = at[compete], total[compete]
        best = np.lexsort((self.ids[at], -total))[:k]
        return self.ids[at][best], total[best]


def exact_top_k(queries: DataFrame, items: DataFrame, k: int = 5, shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """The ``k`` items with the highest inner product for each query, not counting the query itself.

    Both tables have ``id`` (long) and ``vector`` (array of whole numbers; shorter ones are filled with
    zeros). Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; equal scores go to the smaller id. Rows
    without an id or a vector take no part, and exact repeats count once. Each task searches one shard of
    at most about ``shard_rows`` items for one block of about ``block_rows`` queries.
    """
    queries = saved(queries.select("id", "vector").where("id is not null and vector is not null").distinct(), "queries")
    items = saved(items.select("id", "vector").where("id is not null and vector is not null").distinct(), "items")
    shards, blocks = max(1, -(-items.count() // shard_rows)), max(1, -(-queries.count() // block_rows))

    def deal(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def matrix(vectors: pd.Series, width: int) -> np.ndarray:
        out = np.zeros((len(vectors), width), np.int64)
        for row, vector in zip(out, vectors):
            row[:len(vector)] = vector
        return out

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        width = max([0, *map(len, asked.vector), *map(len, held.vector)])
        if len(asked) and len(held) and width:
            shard = Shard(held.id.to_numpy(), matrix(held.vector, width))
            for own, query in zip(asked.id, matrix(asked.vector, width)):
                ids, scores = shard.search(own, query, k)
                found.append(pd.DataFrame({"query_id": own, "id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")

    asked = deal(queries, "block", blocks, "shard", shards).groupBy("block", "shard")
    held = deal(items, "shard", shards, "block", blocks).groupBy("block", "shard")
    best = asked.cogroup(held).applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_numbers(vector: str, scale: int = 256):
    """floor(``scale`` * x) of each component; null for a vector with a missing or non-finite one."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def run_vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others.

    Queries are the rows whose ``vec_id`` is divisible by 50. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``, the inner product of the components in 256ths.
    """
    items = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), whole_numbers("embedding").alias("vector"))
    return exact_top_k(items.where("id % 50 = 0"), items).withColumnRenamed("id", "vec_id")


#: The same over a table ``embeddings``, scoring every vector for every query.
VECTOR_TOP_K_SQL = """
with item as (
    select distinct vec_id, list_transform(embedding, lambda x: cast(floor(cast(x as double) * 256) as bigint)) as v
    from embeddings
    where embedding is not null and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0),
pair as (
    select q.vec_id as query_id, i.vec_id, cast(list_sum(list_transform(list_zip(q.v, i.v), lambda p: p[1] * p[2])) as bigint) as score
    from item q join item i on q.vec_id % 50 = 0 and i.vec_id <> q.vec_id)
select query_id, rank, vec_id, score
from (select *, row_number() over (partition by query_id order by score desc, vec_id) as rank from pair) where rank <= 5
"""
