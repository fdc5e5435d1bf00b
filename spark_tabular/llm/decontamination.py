"""Benchmark decontamination: find short test items inside long documents.

A document holds an item if it has at least the share ``min_containment`` of the item's distinct
five-word shingles. Items are partitioned by size, and each is represented by its smallest shingle
hashes (a bottom-k MinHash). The size class sets how many: enough that a document which holds
the item can't miss them all. The search therefore loses nothing, however long the document is. What it finds is
verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.common import free_name, read_table, saved, small_side


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, size: int, join) -> Column:
    """``join`` of each run of ``size`` words; an empty array for fewer words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: join(*[F.get(words, i + k - 1) for k in range(size)]))


def item_sketches(items: DataFrame, item: str, text: str, size: int, min_containment: float) -> DataFrame:
    """One row per item with shingles: ``item``, distinct ``shingles`` and the ``sketch`` of hashes.

    A size class reaches from one power of two to the next. An item of n shingles can lack
    (1 - ``min_containment``) n of them, so the sketch has one more than that share of the class's upper end.
    """
    words = items.select(F.col(item).alias("item"), _words(F.col(text)).alias("words"))
    made = words.select("item", F.array_distinct(_shingles(F.col("words"), size, lambda *w: F.concat_ws(" ", *w))).alias("shingles")).where(F.size("shingles") > 0)
    upper = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles") + 1)))
    length = (F.floor(upper * (1 - min_containment) + 1e-9) + 1).cast("int")
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(F.split(s, " "))))
    return made.select("item", "shingles", F.slice(hashes, F.lit(1), length).alias("sketch"))


def find_contained_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                         item_text: str = "text", size: int = 5, min_containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a test item that it holds.

    Returns ``key``, ``item`` and ``containment``, the share of the item's shingles in the document.
    Case and punctuation don't matter. Null texts, and items under ``size`` words, are never found. A
    repeated document or item row repeats its pairs.
    """
    return _verified(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), items, item, item_text, size, min_containment).select(
        F.col("id").alias(key), F.col("item").alias(item), "containment")


def _verified(docs: DataFrame, items: DataFrame, item: str, item_text: str, size: int, min_containment: float) -> DataFrame:
    known = saved(item_sketches(items, item, item_text, size, min_containment), "item-sketches")
    docs = docs.withColumn("content", F.xxhash64("text"))
    sketch = saved(known.select("item", F.explode("sketch").alias("hash")), "sketch-hashes")
    hashes = docs.select("content", _words(F.col("text")).alias("words")).select("content", F.explode(_shingles(F.col("words"), size, lambda *w: F.xxhash64(F.array(*w)))).alias("hash"))
    pairs = saved(hashes.join(small_side(sketch, 24), "hash").select("content", "item").distinct(), "candidate-pairs")
    texts = small_side(known.select("item", "shingles"), 4096)
    held = docs.join(small_side(pairs, 24), "content").select("id", "content", "item", _words(F.col("text")).alias("words"))
    held = held.select("id", "content", "item", _shingles(F.col("words"), size, lambda *w: F.concat_ws(" ", *w)).alias("own")).join(texts, "item")
    share = F.size(F.array_intersect("shingles", "own")) / F.size("shingles")
    return held.select("id", "content", "item", share.alias("containment")).where(F.col("containment") >= min_containment)


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                      size: int = 5, min_containment: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a test item; all columns stay."""
    found = _verified(docs.select(F.lit(None).cast("long").alias("id"), F.col(text).alias("text")), items, item, item_text, size, min_containment)
    name = free_name(docs, "leaked_content")
    leaked = saved(found.select(F.col("content").alias(name)).distinct(), "leaked")
    return docs.join(small_side(leaked, 16), F.xxhash64(F.col(text)) == F.col(name), "left_anti")


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item of which it holds four fifths or more.

    Returns ``doc_id``, ``item_id`` and ``containment``.
    """
    return find_contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


#: The same over tables ``documents`` and ``benchmark``, comparing every document with every item.
BENCHMARK_LEAKS_SQL = r"""
with word as (
    select 'd' as kind, doc_id as id, list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{N}]+'), lambda x: x <> '') as w from documents
    union all
    select 'i', item_id, list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{N}]+'), lambda x: x <> '') from benchmark),
shingle as (
    select kind, id, list_distinct(list_transform(range(1, len(w) - 3), lambda i: array_to_string(w[i:i + 4], ' '))) as s
    from word where len(w) >= 5)
select d.id as doc_id, i.id as item_id, len(list_intersect(i.s, d.s)) / len(i.s) as containment
from shingle d, shingle i
where d.kind = 'd' and i.kind = 'i' and len(list_intersect(i.s, d.s)) >= 0.8 * len(i.s)
"""
