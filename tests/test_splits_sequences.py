"""Splits and sequence jobs against DuckDB SQL, plus split laws on made-up rows."""

from __future__ import annotations

from spark_tabular.operators import splits
from spark_tabular.plans import sequence_jobs, sequence_sql, split_jobs, split_sql
from tests.conftest import assert_same_rows, duck


def _check(spark_df, data_dir, sql, key, tol=1e-9):
    assert_same_rows(spark_df, duck(data_dir).execute(sql).fetchall(), spark_df.columns, key, tol)


def test_train_test_split(spark, odd):
    _check(split_jobs.run_train_test_split(spark, odd), odd, split_sql.TRAIN_TEST_SPLIT_SQL, ["row_id"])


def test_assign_folds(spark, sf001):
    got = split_jobs.run_assign_folds(spark, sf001)
    _check(got, sf001, split_sql.ASSIGN_FOLDS_SQL, ["row_id"])


def test_stratified_split(spark, sf001):
    _check(split_jobs.run_stratified_split(spark, sf001), sf001, split_sql.STRATIFIED_SPLIT_SQL, ["pid"])


def test_undersample(spark, odd):
    _check(split_jobs.run_undersample(spark, odd), odd, split_sql.UNDERSAMPLE_SQL, ["pid"])


def test_sample_exact(spark, sf001):
    _check(split_jobs.run_sample_exact(spark, sf001), sf001, split_sql.SAMPLE_EXACT_SQL, ["item_id"])


def test_three_way_split(spark, sf001):
    _check(split_jobs.run_three_way_split(spark, sf001), sf001, split_sql.THREE_WAY_SPLIT_SQL, ["line_no"])


def test_shuffle_rows(spark, odd):
    _check(split_jobs.run_shuffle_rows(spark, odd), odd, split_sql.SHUFFLE_ROWS_SQL, ["line_no"])


def test_class_weights(spark, sf001):
    _check(split_jobs.run_class_weights(spark, sf001), sf001, split_sql.CLASS_WEIGHTS_SQL, ["active"])


def test_approx_split_share(spark, sf01):
    rows = split_jobs.run_approx_hash_split(spark, sf01).groupBy("part").count().collect()
    counts = {r.part: r["count"] for r in rows}
    n = sum(counts.values())
    assert abs(counts["train"] / n - 0.8) <= 4 * (0.16 / n) ** 0.5


def test_folds_sizes_and_partition_independence(spark):
    units = spark.range(10).withColumnRenamed("id", "k")
    sizes = sorted(r["count"] for r in splits.assign_folds(units, "k", 3, k=4).groupBy("fold").count().collect())
    assert sizes == [2, 2, 3, 3]
    a = {r.k: r.part for r in splits.train_test_split(units.repartition(1), "k", 5).collect()}
    b = {r.k: r.part for r in splits.train_test_split(units.repartition(7), "k", 5).collect()}
    assert a == b and sum(v == "train" for v in a.values()) == 8


def test_ingest_site_sequences(spark, odd, tmp_path):
    got = sequence_jobs.run_ingest_site_sequences(spark, odd, out_dir=str(tmp_path))
    _check(got, odd, sequence_sql.INGEST_SITE_SEQUENCES_SQL, ["line_no"])


def test_one_hot_sequences(spark, odd):
    _check(sequence_jobs.run_one_hot_sequences(spark, odd), odd, sequence_sql.ONE_HOT_SEQUENCES_SQL, ["line_no"])


def test_binary_label_metrics(spark, odd):
    _check(sequence_jobs.run_binary_label_metrics(spark, odd), odd, sequence_sql.BINARY_LABEL_METRICS_SQL, ["n"])


def test_threshold_sweep(spark, sf001):
    _check(sequence_jobs.run_threshold_sweep(spark, sf001), sf001, sequence_sql.THRESHOLD_SWEEP_SQL, ["i"])


def test_ordinal_encode(spark, odd, tmp_path):
    got = sequence_jobs.run_ordinal_encode_sequences(spark, odd, out_dir=str(tmp_path / "errors"))
    rows = {r.line_no: r for r in got.collect()}
    raw = {r.line_no: r.sequence for r in spark.read.parquet(f"{odd}/site_sequences.parquet").collect()}
    valid = {k: v.strip().upper() for k, v in raw.items()
             if v is not None and len(v.strip()) == 4 and all(c in "RHKDESTNQCUGPAILMFWYV" for c in v.strip().upper())}
    assert set(rows) == set(valid)
    vocab = sorted({c for v in valid.values() for c in v})
    for k, v in valid.items():
        r = rows[k]
        assert [r.site1, r.site2, r.site3, r.site4] == ["RHKDESTNQCUGPAILMFWYV".index(c) for c in v]
        assert [r.code1, r.code2, r.code3, r.code4] == [(vocab.index(c) + 1) / len(vocab) for c in v]
