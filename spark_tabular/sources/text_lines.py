"""Text files read with line numbers in file order.

Spark reads a text file in splits; within a split rows keep their order. Lines are numbered
once on read: each row carries its file, the split's start offset and its position within
the split; the splits are counted (one row per split, a bounded table), ordered by (file,
offset), and their running offsets are joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, path: str, line_col: str = "line_no") -> DataFrame:
    """(line_no, value) for every line of the text files under ``path``, numbered from 0 in
    order of file name and position."""
    raw = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"))
    splits = raw.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_file", "_start").orderBy("_seq")
    return (raw.join(F.broadcast(offsets), ["_file", "_start"])
            .select((F.col("_off") + F.row_number().over(within) - 1).alias(line_col), "value"))


def parse_id(token: F.Column) -> F.Column:
    """An integer id written plainly ('00012') or in float notation ('1.2e+01')."""
    return F.coalesce(token.try_cast("bigint"), token.try_cast("decimal(38,18)").cast("bigint"))
