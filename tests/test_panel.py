"""Panel cleaning, summaries and feature recipes against independent DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spark_tabular.operators.panel import first_steps
from spark_tabular.plans import panel_jobs, panel_sql
from spark_tabular.sources.panel import panel_value_columns
from spark_tabular.sources.tables import MEASURES
from tests.conftest import assert_same_rows, duck

SUMMARY_COLS = ["pid", "measure", "age", "value_n", "value_avg", "value_min", "value_max", "value_diff", "value_slope"]


def test_entity_summary_matches_sql(spark, sf001):
    got = panel_jobs.run_entity_summary(spark, sf001)
    assert got.columns == SUMMARY_COLS
    want = duck(sf001).execute(panel_sql.ENTITY_SUMMARY_SQL).fetchall()
    assert_same_rows(got, want, SUMMARY_COLS, ["pid", "measure"], tol=1e-7)


def test_entity_summary_on_odd_rows(spark, odd):
    got = panel_jobs.run_entity_summary(spark, odd)
    want = duck(odd).execute(panel_sql.ENTITY_SUMMARY_SQL).fetchall()
    assert_same_rows(got, want, SUMMARY_COLS, ["pid", "measure"], tol=1e-7)


def test_clean_panel_rule_on_made_up_rows(spark):
    rows = [
        # exact repeat, counted once
        (1, 1, 50.0, 80.0, None, "train", "2026-01-01 10:00:00"),
        (1, 1, 50.0, 80.0, None, "train", "2026-01-01 10:00:00"),
        # a later correction replaces the earlier row; its missing value stays missing
        (1, 2, 50.0, 90.0, 7.0, "train", "2026-01-01 11:00:00"),
        (1, 2, 50.0, 95.0, None, "train", "2026-01-02 11:00:00"),
        # same filing time: largest non-missing value; NaN counts as missing
        (1, 3, 50.0, float("nan"), 1.0, "train", "2026-01-01 12:00:00"),
        (1, 3, 50.0, 70.0, 2.0, "train", "2026-01-01 12:00:00"),
        # no Time: dropped from the panel
        (1, None, 50.0, 60.0, 3.0, "train", "2026-01-01 13:00:00"),
        # no filing time at all: the rows of that one filing merge
        (1, 4, 50.0, 61.0, None, "train", None),
        (1, 4, 50.0, None, 4.0, "train", None),
        # a filing time beats a missing one, even where its value is missing
        (1, 5, 50.0, 62.0, 5.0, "train", None),
        (1, 5, 50.0, None, 6.0, "train", "2026-01-01 09:00:00"),
    ]
    df = spark.createDataFrame(rows, "pid long, Time int, Age double, Heartrate double, RRate double, "
                                     "cohort string, charted_at string").withColumn(
        "charted_at", F.to_timestamp("charted_at"))
    from spark_tabular.sources.panel import clean_panel
    got = {r.Time: (r.Heartrate, r.RRate) for r in clean_panel(df, ["Heartrate", "RRate"]).collect()}
    assert got == {1: (80.0, None), 2: (95.0, None), 3: (70.0, 2.0), 4: (61.0, 4.0), 5: (None, 6.0)}


def test_summary_edge_cases(spark):
    from spark_tabular.operators.panel import entity_summary
    rows = [(7, t, 40.0, {1: 1.0, 3: 5.0}.get(t), None, 9.0 if t == 5 else None, "test") for t in range(1, 13)]
    df = spark.createDataFrame(rows, "pid long, Time int, Age double, A double, B double, C double, cohort string")
    got = {r.measure: r for r in entity_summary(df, ["A", "B", "C"]).collect()}
    a, b, c = got["A"], got["B"], got["C"]
    assert (a.value_n, a.value_avg, a.value_min, a.value_max, a.value_diff, a.value_slope) == (2 / 12, 3.0, 1.0, 5.0, 4.0, 2.0)
    assert (b.value_n, b.value_avg, b.value_slope) == (0.0, None, None)
    assert (c.value_diff, c.value_slope) == (0.0, None)


def test_summary_keeps_no_table_of_all_hours_or_stays_in_memory(spark, sf001):
    plan = panel_jobs.run_entity_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Aggregate" not in plan


def test_summary_of_stays_cut_by_batches_equals_that_of_whole_ones(spark):
    from spark_tabular.operators.panel import entity_summary
    # made-up stays, one of them without an id, longer than a batch or ending within one
    rows = [(p, t, 30.0, float(t * (p or 5) % 7) if t % 3 else None, c) for p, n, c in ((1, 25, "a"), (2, 3, None), (None, 9, "b"), (3, 1, "a")) for t in range(n)]
    df = spark.createDataFrame(rows, "pid long, Time int, Age double, A double, cohort string")
    whole = sorted(map(str, entity_summary(df, ["A"], keep=["cohort"]).collect()))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        cut = sorted(map(str, entity_summary(df, ["A"], keep=["cohort"]).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert cut == whole and len(cut) == 4


@pytest.mark.parametrize("job, sql, per_stay", [
    (panel_jobs.run_panel_summary_features, panel_sql.PANEL_SUMMARY_FEATURES_SQL, 186),
    (panel_jobs.run_panel_summary_slopes, panel_sql.PANEL_SUMMARY_SLOPES_SQL, 223)])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_summary_features_match_sql(spark, request, tables, job, sql, per_stay):
    data_dir = request.getfixturevalue(tables)
    got = job(spark, data_dir)
    cols = ["pid", "cohort", "feature", "value"]
    assert got.columns == cols and got.count() == per_stay * got.select("pid").distinct().count()
    assert_same_rows(got, duck(data_dir).execute(sql).fetchall(), cols, ["pid", "feature"], tol=1e-6)


def test_wide_summary_features_equal_the_long_ones(spark, odd):
    long = {(r.pid, r.feature): r.value for r in panel_jobs.run_panel_summary_features(spark, odd).collect()}
    wide = panel_jobs.summary_features_wide(spark, odd)
    assert wide.columns == ["pid", "cohort", *panel_jobs.SUMMARY_FEATURE_ORDER]
    got = {(r.pid, f): r[f] for r in wide.collect() for f in panel_jobs.SUMMARY_FEATURE_ORDER}
    assert got.keys() == long.keys()
    assert all(got[k] == pytest.approx(long[k], abs=1e-9) if long[k] is not None else got[k] is None for k in long)


def test_wide_summary_features_are_read_without_a_shuffle(spark, sf001):
    plan = panel_jobs.summary_features_wide(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "Exchange" not in plan


def test_masked_features_join_stays_before_they_spread_over_features(spark, sf001):
    got = panel_jobs.run_panel_masked_features(spark, sf001)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")
    want = dict(duck(sf001).execute("SELECT pid, max(cohort) FROM patient_steps WHERE Time IS NOT NULL GROUP BY pid").fetchall())
    stays = got.groupBy("pid", "cohort").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("feature", "step").alias("kinds")).collect()
    assert {r.pid: r.cohort for r in stays} == want and len(stays) == len(want) and {(r.n, r.kinds) for r in stays} == {(456, 456)}


def _nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))


def test_masked_features_number_hours_without_sorting_their_values(spark, tmp_path):
    # Made-up chart rows: stay 1 has 14 hours and a later filing of the first that lacks values, stay 2 has one hour, one row no stay.
    rows = [(1, t, float(t), 0) for t in range(16, 2, -1)] + [(1, 3, None, 1), (2, 5, 20.0, 0), (2, 5, 20.0, 0), (None, 1, 0.0, 0)]
    steps = spark.createDataFrame(rows, "pid long, Time int, x double, filed int")
    steps.select("pid", "Time", *[F.col("x").alias(c) for c in panel_value_columns()], F.lit("train").alias("cohort"),
                 F.timestamp_seconds("filed").alias("charted_at")).write.parquet(str(tmp_path / "patient_steps.parquet"))
    got = panel_jobs.run_panel_masked_features(spark, str(tmp_path))
    windows = [n.output().mkString(" ") for n in _nodes(got._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Window"]
    assert windows and not any("Heartrate" in columns for columns in windows)
    want = {(1, k): ((k + 2) / 20, 1) for k in range(2, 13)} | {(1, 1): (0.5, 0), (2, 1): (1.0, 1)}
    want |= {(p, k): (None, None) for p in (2, None) for k in range(2, 13)}
    found = got.where("feature = 'Heartrate'").collect()
    assert {(r.pid, r.step): (r.value, r.present) for r in found} == want and len(found) == len(want)


def test_series_features_read_only_their_vitals(spark, tmp_path):
    # Made-up chart rows: stay 1 has 13 hours, the first of them twice, stay 2 one hour without a value, one row no stay.
    rows = [(1, t, 40.0, float(t)) for t in (*range(13, 0, -1), 1)] + [(2, 5, 60.0, None), (None, 1, 50.0, 7.0)]
    steps = spark.createDataFrame(rows, "pid long, Time int, Age double, x double")
    steps.select("pid", "Time", "Age", *[F.col("x").alias(m) for m in MEASURES], F.lit("train").alias("cohort"),
                 F.timestamp_seconds(F.lit(0)).alias("charted_at")).write.parquet(str(tmp_path / "patient_steps.parquet"))
    got = panel_jobs.run_panel_series_features(spark, str(tmp_path))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "ABPs" not in plan
    found = {r.pid: r for r in got.collect()}
    want = {1: (-1.0, [(k - 7) / 14 ** 0.5 for k in range(1, 13)], 13, 1.0), 2: (1.0, [0.0] + [None] * 11, 0, 0.0), None: (0.0, [None] * 12, 1, 0.0)}
    assert found.keys() == want.keys() and got.count() == 3
    for pid, (age, values, n, slope) in want.items():
        r = found[pid]
        assert (r.Age, r.SpO2_n, r.SpO2_slope) == pytest.approx((age, n, slope)) and [r[f"SpO2_{k}"] for k in range(1, 13)] == pytest.approx(values)


def test_distinct_entities_matches_sql(spark, odd):
    got = panel_jobs.run_distinct_entities(spark, odd)
    cols = ["cohort", "n_rows", "n_stays", "n_steps", "max_rows_per_stay"]
    assert_same_rows(got, duck(odd).execute(panel_sql.DISTINCT_ENTITIES_SQL).fetchall(), cols, ["cohort"])


def test_head_entities_matches_sql(spark, sf001):
    got = panel_jobs.run_head_entities(spark, sf001)
    assert_same_rows(got, duck(sf001).execute(panel_sql.HEAD_ENTITIES_SQL).fetchall(), ["pid", "n_rows"], ["pid"])


def test_check_panel_label_keys_matches_sql(spark, odd):
    got = panel_jobs.run_check_panel_label_keys(spark, odd)
    want = duck(odd).execute(panel_sql.CHECK_PANEL_LABEL_KEYS_SQL).fetchall()
    assert_same_rows(got, want, ["pid", "side"], ["pid"])


def test_score_histogram_matches_sql(spark, sf001):
    got = panel_jobs.run_score_histogram(spark, sf001)
    want = duck(sf001).execute(panel_sql.SCORE_HISTOGRAM_SQL).fetchall()
    assert_same_rows(got, want, ["bin", "lo", "hi", "n"], ["bin"], tol=1e-9)


def test_first_steps_matches_plain_window_with_a_hot_stay(spark):
    # made-up stays: stay 1 holds most rows in shuffled hour order, stay 2 has fewer rows than
    # the cut, stay 3 has exactly the cut, stay 4 has gaps between its hours
    rows = [(1, t, float(t)) for t in sorted(range(1, 500), key=lambda t: (t * 37) % 499)]
    rows += [(2, t, -1.0) for t in (5, 3)]
    rows += [(3, t, 0.5) for t in range(1, 13)]
    rows += [(4, t, None) for t in (40, 2, 17, 9, 100, 64, 33, 1, 250, 71, 8, 12, 300, 5)]
    df = spark.createDataFrame(rows, "pid long, Time int, v double")
    got = first_steps(df, 12, salts=8)
    want = (df.withColumn("step", F.row_number().over(Window.partitionBy("pid").orderBy("Time")))
            .where(F.col("step") <= 12))
    assert sorted(map(tuple, got.select("pid", "step", "Time").collect()), key=lambda r: r[:2]) == \
        sorted(map(tuple, want.select("pid", "step", "Time").collect()), key=lambda r: r[:2])
    assert got.count() == 12 + 2 + 12 + 12


def test_estimated_stays_are_close_and_exact_for_small_groups(spark, sf01, odd):
    for folder in (sf01, odd):
        want = duck(folder).execute("SELECT cohort, charted_at::DATE, count(DISTINCT pid) FROM patient_steps GROUP BY ALL").fetchall()
        got = {(r.cohort, r.day): r.n_stays_approx for r in panel_jobs.run_approx_distinct_stays(spark, folder).collect()}
        assert len(got) == len(want) and all(abs(got[c, d] - n) <= (0.05 * n if n > 10 else 0) for c, d, n in want)
