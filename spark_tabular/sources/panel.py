"""Cleaning of raw hourly chart rows into a panel with one row per stay and hour.

Raw chart rows arrive in filing order and carry exact repeats, late rows and corrections. The
clean panel keeps, per (pid, Time), only the rows with the latest ``charted_at``; each other
column takes its largest non-missing value among them. NaN counts as missing.

Rows are dealt out by stay and hour as they are, so tasks that read large files hold nothing in
memory. Each task sorts its share once, keeps the latest filing of each hour and merges its rows, one
hour after the other. A missing value at the latest filing therefore loses to a present one at the
same filing but wins over any earlier filing, and a missing filing time is the earliest. The rule
is idempotent and order-free, so a cleaned row can be merged again with newer raw rows (see
``merge_clean_rows``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_tabular.sources.tables import MEASURES

KEY = ["pid", "Time"]


def nan_to_null(name: str) -> Column:
    """The column with NaN replaced by NULL, so aggregates skip it."""
    return F.nanvl(F.col(name), F.lit(None).cast("double")).alias(name)


def panel_value_columns(measures: Sequence[str] = MEASURES) -> list[str]:
    return ["Age", *measures]


def merge_clean_rows(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Collapse rows to one per (pid, Time) by the latest-filing rule; NaN must already be NULL."""
    columns = [*panel_value_columns(measures), "cohort"]
    newest = Window.partitionBy(*KEY).orderBy(F.desc("charted_at"))
    ranked = rows.repartition(*KEY).withColumns({"_filing": F.rank().over(newest), "_row": F.row_number().over(newest)})
    # The windows share one sort and hold one hour at a time; an aggregate would hold all hours of the task.
    hour = Window.partitionBy(*KEY)
    merged = ranked.where("_filing = 1").select(*KEY, *[F.max(c).over(hour).alias(c) for c in columns], "charted_at", "_row")
    return merged.where("_row = 1").drop("_row")


def clean_panel(steps: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per (pid, Time) present among rows that have a Time.

    Columns: pid, Time, Age, the measures, cohort, charted_at. The shuffle is keyed by
    (pid, Time), so a catch-all stay id with many rows is spread over its hours.
    """
    values = [nan_to_null(c) for c in panel_value_columns(measures)]
    rows = steps.where(F.col("Time").isNotNull()).select("pid", "Time", *values, "cohort", "charted_at")
    return merge_clean_rows(rows, measures).select(
        "pid", "Time", *panel_value_columns(measures), "cohort", "charted_at")


def quarantined_steps(steps: DataFrame) -> DataFrame:
    """Raw rows that cannot enter the panel, with the reason."""
    return steps.where(F.col("Time").isNull()).withColumn("reason", F.lit("missing Time"))
