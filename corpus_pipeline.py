"""Prepares the table of documents for training a language model, stage by stage.

Each stage gets what the one before kept, and its result is written as Parquet in the shared folder
before the next one reads it. A run can therefore lose executors without starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_tabular.llm.boilerplate_lines import drop_frequent_lines
from spark_tabular.llm.common import read_table, saved
from spark_tabular.llm.decontamination import drop_contaminated
from spark_tabular.llm.language_id import keep_identified
from spark_tabular.llm.piece_encoding import digest_pieces
from spark_tabular.llm.simhash import keep_one_of_each_group


#: Bytes of text that a Python worker gets at once. Fewer documents travel together where they are longer.
BATCH_BYTES = 4 << 20


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose text is in a known language."""
    _bound_batches(spark)
    return keep_identified(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out the lines that a source repeats on many of its documents."""
    return drop_frequent_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with fingerprints of 3-word shingles linked within 2 bits."""
    _bound_batches(spark)
    return keep_one_of_each_group(docs, words=3, max_bits=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts to token ids, which a model is trained on; returns them with their number and digests."""
    _bound_batches(spark)
    return digest_pieces(docs, keep_ids=True)


STAGES = [
    ("language_id", identify_languages),
    ("boilerplate_lines", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("piece_encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns one row per document that is left."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
