"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_tabular.session import run_dir

#: ASCII white space, the characters that part words.
SPACE = r"[\x20\x09-\x0D]+"
#: Tables up to this many bytes, measured before the join, may be broadcast.
BROADCAST_BYTES = 32 << 20


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't use yet, whatever extra columns it has."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def saved(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back: later steps reuse the rows, and a
    lost executor costs a reread instead of a recomputation."""
    path = run_dir(df.sparkSession, "llm", label)
    df.write.options(**options).parquet(path)
    _written[path.rsplit("/", 1)[1]] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Folders that ``saved`` made in this process, by their unique last name.
_written: dict[str, str] = {}


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``saved`` returned, once all that is read from them is saved itself."""
    for table in tables:
        for name in {file.rsplit("/", 2)[1] for file in table.inputFiles()} & _written.keys():
            path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(name))
            path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def small_side(df: DataFrame, row_bytes: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast if its counted rows fit ``max_bytes``; else leave the join to
    shuffle. Call it on saved tables, since it counts them."""
    return F.broadcast(df) if df.count() * row_bytes <= max_bytes else df


def free_memory() -> None:
    """Give what a finished task no longer uses back to the system. Its Python worker waits for the next
    task and would keep the memory, objects that refer to each other included."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
