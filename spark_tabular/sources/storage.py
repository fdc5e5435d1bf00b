"""Saving and reusing tables in the shared folder.

A table is saved into a fresh attempt folder below its name; Spark's committer writes
``_SUCCESS`` only when every task finished. Readers use a completed attempt and ignore partial
ones, so a stop during saving leaves no half-written table in use, and a rerun reuses the
saved table instead of writing it twice.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def inputs_key(spark: SparkSession, *paths: str) -> str:
    """A name for the present state of some input tables: it changes with their place and with the
    names, sizes and times of their files, so tables saved under it are never stale."""
    found = []
    for path in paths:
        fs, jpath = _fs(spark, path)
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:32]


def completed_attempt(spark: SparkSession, path: str) -> str | None:
    """The first completed attempt folder below ``path``, or None."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    names = sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath) if st.isDirectory())
    for name in names:
        if name.startswith("attempt-") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")):
            return f"{path}/{name}"
    return None


def save_attempt(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (), **options) -> str:
    """Write ``df`` to a new attempt folder below ``path`` and return that folder."""
    target = f"{path.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).options(**options).mode("errorifexists").save(target, partitionBy=list(partition_by) or None)
    return target


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Reuse the table saved at ``path`` if a completed attempt exists, else save ``df`` there.

    Returns the saved table read back, which also cuts the lineage of ``df``. Put every
    parameter that changes the content (seeds, inputs) into ``path``.
    """
    spark = df.sparkSession
    done = completed_attempt(spark, path)
    if done is None:
        done = save_attempt(df, path, fmt)
    return spark.read.format(fmt).schema(df.schema).load(done)


def save_json_rows(spark: SparkSession, rows: list[dict], path: str) -> str:
    """Save a small list of records (fitted statistics, reports) as a JSON table."""
    df = spark.createDataFrame([(json.dumps(r),) for r in rows], "value string")
    return save_attempt(df.coalesce(1), path, "text")


def write_single_csv(df: DataFrame, path: str, order: list[str], compression: str | None = None,
                     header: bool = True) -> str:
    """Write ``df`` sorted by ``order`` as one CSV file in a new attempt folder, plain or with ``gzip``.

    Many tasks sort and write the parts of the file. These are then joined by copying their bytes, a buffer at a
    time; files that were compressed apart are one valid file when they follow each other.
    """
    if compression not in (None, "gzip"):
        raise ValueError("one file can be joined from plain or gzip parts only")
    spark = df.sparkSession
    parts = save_attempt(df.orderBy(*order), f"{path.rstrip('/')}/parts", "csv", emptyValue="", nullValue="", compression=compression or "none")
    target = f"{path.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
    suffix = ".csv.gz" if compression else ".csv"
    fs, folder = _fs(spark, parts)
    jvm = spark.sparkContext._jvm.org.apache.hadoop
    out = fs.create(jvm.fs.Path(f"{target}/part-00000{suffix}"))
    if header:
        line = (",".join(df.columns) + "\n").encode()
        out.write(bytearray(gzip.compress(line) if compression else line))
    for name in sorted(str(f.getPath().getName()) for f in fs.listStatus(folder)):
        if name.startswith("part-"):
            part = fs.open(jvm.fs.Path(f"{parts}/{name}"))
            jvm.io.IOUtils.copyBytes(part, out, 1 << 20, False)
            part.close()
    out.close()
    fs.create(jvm.fs.Path(f"{target}/_SUCCESS")).close()
    fs.delete(folder, True)
    return target


def write_lines(df: DataFrame, value: str, order: list[str], path: str) -> str:
    """Write one value per line without a header, in ``order``; part files follow range order."""
    text = F.coalesce(F.col(value).cast("string"), F.lit(""))
    return save_attempt(df.orderBy(*order).select(text.alias("value")), path, "text")
