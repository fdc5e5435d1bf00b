"""Jobs over the four-letter site sequences: cleaning, encodings and stand-in scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.functions.sequences import (
    alphabet_position, is_valid_sequence, normal_form, one_hot, strong_site_score)
from spark_tabular.operators.metrics import confusion_metrics, threshold_sweep
from spark_tabular.session import job_dir, run_dir
from spark_tabular.sources.storage import inputs_key, materialize, save_attempt
from spark_tabular.sources.tables import ALPHABET, read_table


def sequence_problems(seq: DataFrame) -> F.Column:
    """Why a line is unusable, or NULL when it is valid."""
    norm = normal_form(F.col("sequence"))
    return (F.when(F.col("sequence").isNull(), "missing sequence")
            .when(~is_valid_sequence(norm), "not four alphabet letters")
            .when((F.col("cohort") == "train") & ~F.coalesce(F.col("active").isin(0, 1), F.lit(False)),
                  "training line without a 0/1 label"))


def split_valid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines in normal form, quarantined lines with a reason)."""
    tagged = lines.withColumn("reason", sequence_problems(lines))
    clean = tagged.where(F.col("reason").isNull()).select(
        "line_no", normal_form(F.col("sequence")).alias("sequence"), "active", "cohort")
    return clean, tagged.where(F.col("reason").isNotNull())


def run_ingest_site_sequences(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalize sequence lines, quarantine invalid ones, save the clean table once."""
    clean, bad = split_valid_lines(read_table(spark, data_dir, "site_sequences"))
    base = out_dir or job_dir(spark, "ingest_site_sequences",
                              inputs_key(spark, f"{data_dir}/site_sequences.parquet"))
    materialize(bad, f"{base}/quarantine")
    return materialize(clean, f"{base}/clean")


def run_one_hot_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """84 site-by-letter indicators per line, in the fixed alphabet order."""
    lines = read_table(spark, data_dir, "site_sequences")
    return lines.select("line_no", one_hot(normal_form(F.col("sequence"))).alias("onehot"))


def run_ordinal_encode_sequences(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per valid line: alphabet positions of the four letters and vocabulary codes / V.

    The vocabulary (distinct letters of valid lines, sorted, numbered from 1) has at most as
    many entries as the alphabet, so it is gathered once and applied as a literal map.
    Invalid lines are saved as errors.
    """
    lines = read_table(spark, data_dir, "site_sequences").select(
        "line_no", "sequence", normal_form(F.col("sequence")).alias("norm"))
    valid = is_valid_sequence(F.col("norm"))
    save_attempt(lines.where(~valid).withColumn("error", F.lit("not four alphabet letters")),
                 out_dir or run_dir(spark, "ordinal_encode_sequences", "errors"))
    good = lines.where(valid)
    letters = sorted(r.ch for r in good.select(F.explode(F.split("norm", "")).alias("ch"))
                     .where(F.col("ch") != "").distinct().collect())
    size = float(len(letters))
    codes = F.create_map(*[x for i, ch in enumerate(letters, 1) for x in (F.lit(ch), F.lit(i / size))])
    return good.select(
        "line_no",
        *[alphabet_position(F.col("norm"), i).alias(f"site{i}") for i in range(1, 5)],
        *[F.element_at(codes, F.substring("norm", i, 1)).alias(f"code{i}") for i in range(1, 5)])


def scored_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training lines with a label and a stand-in score (share of R, H, K, D in the first four)."""
    lines = read_table(spark, data_dir, "site_sequences").where(
        (F.col("cohort") == "train") & F.col("active").isNotNull() & F.col("sequence").isNotNull())
    return lines.select("line_no", F.col("active").cast("double").alias("y"),
                        strong_site_score("sequence").alias("score"))


def run_binary_label_metrics(spark: SparkSession, data_dir: str, cut: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy, F1, cross-entropy and absolute error at cut 0.5."""
    return confusion_metrics(scored_training_lines(spark, data_dir), "y", "score", cut)


def run_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 at cuts 0.00, 0.01, ..., 1.09 and the best cut (earliest on ties)."""
    cuts = [i / 100 for i in range(110)]
    return threshold_sweep(scored_training_lines(spark, data_dir), "y", "score", cuts)


__all__ = ["ALPHABET"]


def run_site_pair_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often training lines with two given letters at two sites are active.

    ``lift`` compares their share with that of all lines; it is missing if no line is active.
    """
    lines = split_valid_lines(read_table(spark, data_dir, "site_sequences"))[0].where("cohort = 'train'")
    # Few sequences exist, so the lines collapse before they are paired.
    known = lines.groupBy("sequence").agg(F.count(F.lit(1)).alias("n"), F.sum("active").alias("k"))
    pairs = [F.struct(F.lit(i).alias("site_1"), F.substring("sequence", i, 1).alias("letter_1"),
                      F.lit(j).alias("site_2"), F.substring("sequence", j, 1).alias("letter_2")) for i in range(1, 5) for j in range(i + 1, 5)]
    counted = known.select(F.inline(F.array(*pairs)), "n", "k").groupBy("site_1", "letter_1", "site_2", "letter_2").agg(
        F.sum("n").alias("n_lines"), F.sum("k").cast("long").alias("n_active"))
    share = F.col("n_active") / F.col("n_lines")
    everywhere = known.agg(F.try_divide(F.sum("k"), F.sum("n")).alias("usual"))
    return counted.crossJoin(F.broadcast(everywhere)).select(
        *counted.columns, share.alias("active_share"), F.try_divide(share, F.col("usual")).alias("lift"))
