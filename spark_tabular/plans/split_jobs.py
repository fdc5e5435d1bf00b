"""Reproducible splits and samples of the raw tables (seeded hash ranks, exact sizes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tabular.operators import splits
from spark_tabular.sources.tables import read_table


def labelled_regression_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct row_id of regression rows with a target."""
    return read_table(spark, data_dir, "regress_rows").where(F.col("y").isNotNull()).select("row_id").distinct()


def run_train_test_split(spark: SparkSession, data_dir: str, seed: int = 11, train_size: float = 0.8) -> DataFrame:
    """Labelled regression rows split 80/20 with exact sizes."""
    return splits.train_test_split(labelled_regression_units(spark, data_dir), "row_id", seed, train_size)


def run_assign_folds(spark: SparkSession, data_dir: str, seed: int = 14, k: int = 10) -> DataFrame:
    """Ten shuffled folds of labelled regression rows."""
    return splits.assign_folds(labelled_regression_units(spark, data_dir), "row_id", seed, k)


def run_approx_hash_split(spark: SparkSession, data_dir: str, seed: int = 18, train_size: float = 0.8) -> DataFrame:
    """An independent 80/20 coin per labelled regression row, without ranking."""
    return splits.approx_split(labelled_regression_units(spark, data_dir), "row_id", seed, train_size)


def labelled_training_stays(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """(pid, label) of training stays with chart rows and one agreed, present label value."""
    chart = read_table(spark, data_dir, "patient_steps").where(F.col("cohort") == "train").select("pid").distinct()
    labels = (read_table(spark, data_dir, "patient_labels").where(F.col(label).isNotNull())
              .groupBy("pid").agg(F.min(label).alias("label"), F.max(label).alias("_hi"))
              .where(F.col("label") == F.col("_hi")).drop("_hi"))
    return labels.join(chart, "pid", "left_semi")


def run_stratified_split(spark: SparkSession, data_dir: str, seed: int = 12, label: str = "LABEL_Sepsis") -> DataFrame:
    """Training stays split 80/20 keeping the sepsis class shares, exact quotas per class."""
    return splits.stratified_split(labelled_training_stays(spark, data_dir, label), "pid", "label", seed)


def run_undersample(spark: SparkSession, data_dir: str, seed: int = 15, label: str = "LABEL_BaseExcess") -> DataFrame:
    """As many stays of each class as the smaller class has, drawn without replacement."""
    return splits.undersample(labelled_training_stays(spark, data_dir, label), "pid", "label", seed)


def run_sample_exact(spark: SparkSession, data_dir: str, seed: int = 16) -> DataFrame:
    """Exactly half of the embedded items, as the training item set."""
    items = read_table(spark, data_dir, "item_vectors").select("item_id").distinct()
    return splits.sample_exact(items, "item_id", seed, fraction=0.5)


def training_sequence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_sequences").where(
        (F.col("cohort") == "train") & F.col("active").isNotNull())


def run_three_way_split(spark: SparkSession, data_dir: str, seed: int = 13) -> DataFrame:
    """Training sequence lines split 80/10/10 into train, validation and test."""
    return splits.three_way_split(training_sequence_lines(spark, data_dir).select("line_no"), "line_no", seed)


def run_shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Every sequence line with a reproducible random position; features and labels stay paired."""
    lines = read_table(spark, data_dir, "site_sequences").select("line_no", "sequence", "active")
    return splits.shuffle_positions(lines, "line_no", seed).select("line_no", "pos", "sequence", "active")


def run_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row weights for the rare active class: ratio n0/n1 and balanced n/(2 n_c)."""
    counts = training_sequence_lines(spark, data_dir).groupBy("active").agg(F.count(F.lit(1)).alias("n_rows"))
    everything = Window.partitionBy()
    n0 = F.max(F.when(F.col("active") == 0, F.col("n_rows"))).over(everything)
    n1 = F.max(F.when(F.col("active") == 1, F.col("n_rows"))).over(everything)
    n = F.sum("n_rows").over(everything)
    return counts.select(
        "active", "n_rows",
        F.when(F.col("active") == 0, F.lit(1.0)).otherwise(F.try_divide(F.coalesce(n0, F.lit(0)), n1).cast("double")).alias("w_ratio"),
        (n / (2.0 * F.col("n_rows"))).alias("w_balanced"))
