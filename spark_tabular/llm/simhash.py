"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; each is the majority vote of that bit in the hashes of all word shingles.
For a radius r, every bit gets a non-zero vector of r + 1 binary digits, and every such vector v
defines a table, keyed by the bits whose vector has an odd product with v. Any r differing bits are
all missing from the key of some table, so each pair within the radius shares a bucket there: none
is lost. Inside shared buckets, fingerprints are linked without comparing pairs: two of them
are within two bits exactly if flipping at most one bit in each gives the same value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.common import free_memory, free_name, read_table, saved, small_side
from spark_tabular.llm.components import connected_components

#: Shingles hashed at once, so that a very long text needs little memory.
SLICE = 1 << 16


def _fingerprint(text: str | None, words: int) -> int:
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    count = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, count, SLICE):
        part = tokens[start:start + SLICE + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
        hashes = np.array([digest(s, 42) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count).view(">i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """The SimHash of a text as a long, over shingles of ``words`` words with repeats.

    Only A to Z are lower-cased. A shorter text is one shingle; a null or blank one gives 0.
    """
    @F.pandas_udf("long")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([_fingerprint(t, words) for t in batch], dtype="int64")
        free_memory()
    return compute(text)


def covering_masks(radius: int) -> list[int]:
    """The bits that make up the key of each table, as signed longs."""
    vectors = range(1, 2 ** (radius + 1))
    of_bit = [1 + bit % len(vectors) for bit in range(64)]
    masks = [sum(1 << bit for bit in range(64) if (of_bit[bit] & v).bit_count() % 2) for v in vectors]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _sharing(prints: DataFrame, masks: list[int]) -> DataFrame:
    """The fingerprints that share a bucket of some table, with the bits ``free`` in those tables."""
    tables = F.array(*[F.struct(F.lit(~m).alias("free"), F.col("print").bitwiseAND(F.lit(m)).alias("bucket")) for m in masks])
    keyed = prints.select("print", "node", F.explode(tables).alias("t")).select("print", "node", "t.free", "t.bucket")
    shared = keyed.groupBy("free", "bucket").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low != high")
    return keyed.join(shared, ["free", "bucket"], "left_semi").groupBy("print").agg(F.first("node").alias("node"), F.bit_or("free").alias("free"))


def close_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that join exactly the nodes whose fingerprints are within ``max_bits``.

    ``prints`` has one row per distinct fingerprint: ``print`` and ``node``, both long. Each
    fingerprint stands with its one-bit neighbours (for 2 bits; with itself alone for 0), and those
    that meet at a value are tied to the least node there. At most 65 meet, however many copies exist.
    """
    if max_bits not in (1, 2):
        raise ValueError("links within one or two bits can be found; 0 needs no search")
    near = saved(_sharing(prints, covering_masks(max_bits)), "sharing")
    bits = F.array(*[F.lit(b - (1 << 64) if b >> 63 else b) for b in (1 << i for i in range(64))])
    flips = F.concat(F.array(F.lit(0).cast("long")), F.filter(bits, lambda b: F.col("free").bitwiseAND(b) != 0))
    met = near.repartition("print").select("node", "print", F.explode(flips).alias("flip"))
    met = met.select("node", F.col("print").bitwiseXOR(F.col("flip")).alias("value"), (F.col("flip") == 0).alias("itself"))
    groups = met.groupBy("value").agg(F.min("node").alias("b"), F.collect_list(F.struct("node", "itself")).alias("nodes"), F.min(F.when(F.col("itself"), F.col("node"))).alias("centre"))
    if max_bits == 1:
        groups = groups.where("centre is not null").withColumn("b", F.col("centre"))
    return groups.where(F.size("nodes") > 1).select(F.explode("nodes.node").alias("a"), "b").where("a != b").distinct()


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``key``, ``print`` (long) and ``component``, the least key
    reachable over links of at most ``max_bits`` differing bits. Repeated rows repeat. Rows without a
    key get a fingerprint, but no component, and link nothing.
    """
    marked = saved(docs.select(F.col(key).cast("long").alias("id"), fingerprint(F.col(text), words).alias("print")), "fingerprints")
    prints = saved(marked.where("id is not null").groupBy("print").agg(F.min("id").alias("node")), "distinct-fingerprints")
    found = connected_components(close_links(prints, max_bits)) if max_bits else None
    if found is not None:
        prints = prints.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    else:
        prints = prints.select("print", F.col("node").alias("component"))
    joined = marked.join(prints, "print", "left")
    return joined.select(F.col("id").alias(key), "print", F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document over 3-word shingles and group those linked within 2 bits.

    One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id of its group. Documents without words have fingerprint 0 and form one group.
    """
    found = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near duplicates: the document with the least key of each group stays.

    Of rows that repeat a key, one stays. Rows without a key can't be told apart and stay.
    """
    groups = saved(near_duplicate_groups(docs, text, key, words, max_bits), "groups")
    name = free_name(docs, "dropped_key")
    dropped = saved(groups.where(F.col(key) != F.col("component")).select(F.col(key).alias(name)).distinct(), "dropped")
    kept = docs.join(small_side(dropped, 16), F.col(key) == F.col(name), "left_anti")
    repeated = saved(groups.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(name)).count().where("count > 1").select(name), "repeated")
    if repeated.isEmpty():
        return kept
    repeated = small_side(repeated, 16)
    again = kept.join(repeated, F.col(key) == F.col(name), "left_semi").dropDuplicates([key])
    return kept.join(repeated, F.col(key) == F.col(name), "left_anti").unionByName(again)
