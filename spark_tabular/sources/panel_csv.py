"""The patient panel as comma-separated text files, written and read without loss.

Missing numbers are empty fields. Text is quoted where it needs to be, and may hold quotes, commas and line breaks; an
empty text is a pair of quotes, which tells it from a missing one. Times are written in UTC with microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.sources.panel import nan_to_null, panel_value_columns

PANEL = {"pid": "bigint", "Time": "int", **dict.fromkeys(panel_value_columns(), "double"), "cohort": "string", "charted_at": "timestamp"}
#: A quote within a quoted text is doubled, and white space is kept as it is.
FORMAT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}


def write_panel_csv(panel: DataFrame, path: str) -> None:
    """Write the panel to the new folder ``path``, a file per task, each with a header line."""
    micros = F.unix_micros("charted_at")
    seconds = F.floor(micros / 1_000_000)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")
    rest = F.pmod(seconds, F.lit(86400)).cast("int")
    # Built from the instant itself, so that no session's time zone matters.
    time = F.format_string("%sT%02d:%02d:%02d.%06dZ", day, (rest / 3600).cast("int"), (rest / 60).cast("int") % 60, rest % 60, F.pmod(micros, F.lit(1_000_000)))
    values = [nan_to_null(c) for c in panel_value_columns()]
    panel.select("pid", "Time", *values, "cohort", F.when(F.col("charted_at").isNotNull(), time).alias("charted_at")).write.options(**FORMAT, emptyValue='""').csv(path)


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the files of a folder, with the panel's names and types also for columns that are empty in some files.

    As a text may hold line breaks, a file can't be split and is read by one task: write many of moderate size.
    """
    schema = ", ".join(f"{name} {'string' if kind == 'timestamp' else kind}" for name, kind in PANEL.items())
    # Empty fields become this value and then missing; with the default, quoted empty texts would be missing too.
    missing = "\0"
    rows = spark.read.schema(schema).options(**FORMAT, multiLine="true", mode="FAILFAST", nullValue=missing, emptyValue="").csv(path)
    return rows.withColumn("charted_at", F.col("charted_at").cast("timestamp"))
