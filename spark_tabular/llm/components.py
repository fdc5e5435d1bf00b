"""Connected components of a large graph, as rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_tabular.llm.common import BROADCAST_BYTES, saved


def _toward_minimum(links: DataFrame, large: bool, few: bool) -> DataFrame:
    """One star step on links (``a`` > ``b``): tie each node's larger (or smaller) neighbours to the
    least node around it. ``few`` says that a row per node may be broadcast. Links can repeat."""
    if large:
        around = links.union(links.select("b", "a")).toDF("node", "other")
        least = around.groupBy("node").agg(F.min("other").alias("least"))
        tied = around.where("other > node").join(F.broadcast(least) if few else least, "node").select(F.col("other").alias("a"), F.least("node", "least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        tied = links.join(F.broadcast(least) if few else least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = tied.union(least)
    return tied


def connected_components(links: DataFrame) -> DataFrame:
    """For links between long ids (columns ``a``, ``b``), each linked node's least reachable node.

    Returns ``node`` and ``component`` for all nodes but the least of each component. Alternates steps
    that tie the larger neighbours of a node, and then the smaller ones, to the least node around
    it, until every component is a star. The number of rounds grows with the logarithm of the longest
    path. Each round is written to the shared folder, so a lost executor doesn't undo earlier rounds.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    seen, count = None, links.count()
    while True:
        few = 2 * count * 16 <= BROADCAST_BYTES  # a link has two nodes, and a node's row two longs
        starred = _toward_minimum(_toward_minimum(links, large=True, few=few), large=False, few=few)
        links = saved(starred.distinct(), "links")
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen, count = mark, mark[0]
