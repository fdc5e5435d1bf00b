"""Jobs that compare items by their embeddings and by what people said about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.operators.neighbors import nearest
from spark_tabular.plans.triplet_jobs import run_ingest_item_vectors, triplet_distance_table
from spark_tabular.plans.triplet_sql import ITEM_DISTANCES


def run_similar_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items nearest to each item by the distance of their pictures' embeddings.

    Exact: no nearer item is missed. Equal distances go by the smaller id; items with equal vectors are
    neighbours at distance 0.
    """
    items = run_ingest_item_vectors(spark, data_dir).where("variant = 0").select(F.col("item_id").alias("id"), "vector")
    # Embeddings lie about as far from each other as from any pivot, so small cells would only multiply the moves.
    others = nearest(items, items, k + 1, cell=1 << 14).select(F.col("id").alias("item_id"), F.filter("near", lambda n: n["id"] != F.col("id")).alias("near"))
    ranked = others.select("item_id", F.posexplode(F.slice("near", 1, k)).alias("place", "n"))
    return ranked.select("item_id", (F.col("place") + 1).alias("rank"), F.col("n.id").alias("neighbour_id"), "n.distance")


# Compares all pairs: for small tables.
SIMILAR_ITEMS_SQL = """
WITH v AS (SELECT item_id, any_value(vector)::DOUBLE[] AS vector FROM item_vectors
           WHERE variant = 0 AND len(vector) = 128 AND len(list_filter(vector, lambda x: x IS NOT NULL AND isfinite(x))) = 128
           GROUP BY item_id HAVING count(DISTINCT vector) = 1),
d AS (SELECT a.item_id, b.item_id AS neighbour_id, list_distance(a.vector, b.vector) AS distance
      FROM v a JOIN v b ON a.item_id <> b.item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY distance, neighbour_id) AS rank FROM d)
SELECT item_id, rank::INTEGER AS rank, neighbour_id, distance FROM r WHERE rank <= 10
"""


def run_item_judgement_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often judgements that name an item agree with the distances of the embeddings.

    A judgement is scored if all three items have a vector, and agrees if the item judged closer is closer.
    Items with a low share have a poor picture, a poor embedding or unreliable judges.
    """
    judged = triplet_distance_table(spark, data_dir, "train")
    scored = F.col("d_ab").isNotNull() & F.col("d_ac").isNotNull()
    named = judged.select(F.explode(F.array_distinct(F.array("a", "b", "c"))).alias("item_id"), scored.alias("scored"),
                          (scored & (F.col("d_ab") < F.col("d_ac"))).alias("agrees"))
    # Sums combine before the shuffle, so an item that most judgements name is no burden.
    counts = named.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_judgements"), F.count_if("scored").alias("n_scored"), F.count_if("agrees").alias("n_agree"))
    return counts.withColumn("agree_share", F.try_divide("n_agree", "n_scored"))


ITEM_JUDGEMENT_AGREEMENT_SQL = f"""
WITH {ITEM_DISTANCES},
n AS (SELECT unnest(list_distinct([t.a, t.b, t.c])) AS item_id, d.d_ab, d.d_ac
      FROM item_triplets t JOIN d USING (triplet_id) WHERE t.cohort = 'train')
SELECT item_id, count(*) AS n_judgements, count(d_ab + d_ac) AS n_scored, count(*) FILTER (WHERE d_ab < d_ac) AS n_agree,
       count(*) FILTER (WHERE d_ab < d_ac) / nullif(count(d_ab + d_ac), 0) AS agree_share
FROM n GROUP BY item_id
"""
