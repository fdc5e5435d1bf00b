"""CSV files keep every value, one file is written in order from many parts, and merging keeps all keys."""

from __future__ import annotations

import gzip
from datetime import datetime, timezone
from itertools import permutations

from pyspark.sql import functions as F

from spark_tabular.operators.merging import merge_on_key
from spark_tabular.sources.panel_csv import PANEL, read_panel_csv, write_panel_csv
from spark_tabular.sources.storage import write_single_csv


def test_panel_files_keep_every_value(spark, tmp_path):
    # Made-up cohorts with all that a text file could spoil.
    texts = ["train", "", " Test ", 'a "b" c', '"', "x,y", "two\nlines", "cr\rlf\r\nend", "back\\slash\\", "\\\"", "\t", "#", "é日"]
    times = [datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc), datetime(2026, 3, 29, 1, 30, 0, 1, timezone.utc), datetime(2026, 10, 25, 0, 30, tzinfo=timezone.utc)]
    values = [0.1 + 0.2, 1e-300, -0.0, float("nan"), None, 123456789.123456789]
    rows = spark.createDataFrame([(i, None if i % 3 else i, t, times[i % 3], values[i % 6]) for i, t in enumerate(texts)], "pid long, Time int, cohort string, charted_at timestamp, Age double")
    rows = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in PANEL.items()])
    zone = spark.conf.get("spark.sql.session.timeZone")
    micros = lambda df: sorted(map(repr, df.select("pid", "Time", "cohort", F.unix_micros("charted_at"), F.nanvl("Age", F.lit(None).cast("double"))).collect()))
    try:
        write_panel_csv(rows.repartition(4), str(tmp_path / "csv"))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        back = read_panel_csv(spark, str(tmp_path / "csv"))
        assert dict(back.dtypes) == PANEL and micros(back) == micros(rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_one_file_from_many_sorted_parts(spark, tmp_path):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("id"), F.lit("x").alias("v")).repartition(6)
    for kind in (None, "gzip"):
        folder = write_single_csv(rows, str(tmp_path / str(kind)), ["id"], compression=kind)
        files = list((tmp_path / str(kind)).glob("attempt-*/part-*"))
        assert len(files) == 1 and str(files[0].parent) == folder
        text = (gzip.open if kind else open)(files[0], "rt").read()
        assert text.splitlines() == ["id,v", *(f"{i},x" for i in range(5000))]


def test_merging_keeps_all_keys_in_any_order(spark):
    tables = [spark.createDataFrame(rows, f"pid long, {c} double") for c, rows in
              (("a", [(1, 1.0), (2, None)]), ("b", [(2, 2.0)]), ("c", [(3, 3.0), (1, 0.0)]))]
    for some in permutations(tables):
        found = {tuple(r) for r in merge_on_key(some, "pid").select("pid", "a", "b", "c").collect()}
        assert found == {(1, 1.0, None, 0.0), (2, None, 2.0, None), (3, None, None, 3.0)}
