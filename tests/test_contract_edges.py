"""Edge cases of splits, weights, metrics and saved tables, on small made-up rows."""

from __future__ import annotations

import pytest
from spark_tabular.operators.splits import stratified_split
from spark_tabular.plans import panel_jobs, split_jobs


@pytest.mark.parametrize("small,large", [(1, 6), (3, 8), (2, 12), (4, 9)])
def test_stratified_ties_go_to_the_smaller_class(spark, small, large):
    units = spark.createDataFrame([(i, float(i >= small)) for i in range(small + large)], "pid long, label double")
    parts = {(r.label, r.part): r["count"] for r in stratified_split(units, "pid", "label", 3).groupBy("label", "part").count().collect()}
    extra = (small + large) * 4 // 5 - small * 4 // 5 - large * 4 // 5
    first = small * 4 % 5 >= large * 4 % 5
    assert parts.get((0.0, "train"), 0) == small * 4 // 5 + (extra if first else 0)


def test_class_weights_without_class_zero(spark, tmp_path):
    rows = [(i, "ACDE", 1, "train") for i in range(4)]
    spark.createDataFrame(rows, "line_no long, sequence string, active int, cohort string").write.parquet(str(tmp_path / "site_sequences.parquet"))
    assert [(r.active, r.w_ratio) for r in split_jobs.run_class_weights(spark, str(tmp_path)).collect()] == [(1, 0.0)]


def test_changed_input_gives_a_new_clean_panel(spark, sf001, tmp_path):
    steps = spark.read.parquet(f"{sf001}/patient_steps.parquet")
    path = str(tmp_path / "patient_steps.parquet")
    steps.where("pid % 2 = 0").write.parquet(path)
    first = panel_jobs.run_ingest_patient_steps(spark, str(tmp_path)).count()
    steps.where("pid % 2 = 1").write.mode("append").parquet(path)
    assert panel_jobs.run_ingest_patient_steps(spark, str(tmp_path)).count() > first
