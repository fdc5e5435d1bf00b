"""Triplet and vector jobs against DuckDB SQL and NumPy."""

from __future__ import annotations

import numpy as np

from spark_tabular.plans import triplet_jobs, triplet_sql
from tests.conftest import assert_same_rows, duck


def _check(got, data_dir, sql, key, tol=1e-9):
    assert_same_rows(got, duck(data_dir).execute(sql).fetchall(), got.columns, key, tol)


def test_gather_triplets(spark, odd):
    _check(triplet_jobs.run_gather_triplets(spark, odd), odd, triplet_sql.GATHER_TRIPLETS_SQL, ["triplet_id"])


def test_triplet_distances(spark, odd):
    _check(triplet_jobs.run_triplet_distances(spark, odd), odd, triplet_sql.TRIPLET_DISTANCES_SQL, ["triplet_id"])


def test_predict_by_distance(spark, sf001, tmp_path):
    got = triplet_jobs.run_predict_by_distance(spark, sf001, out_dir=str(tmp_path))
    _check(got, sf001, triplet_sql.PREDICT_BY_DISTANCE_SQL, ["triplet_id"])
    lines = "".join(open(p).read() for p in sorted(tmp_path.glob("attempt-*/part-*"))).splitlines()
    want = [("" if r.pred is None else str(r.pred)) for r in got.orderBy("triplet_id").collect()]
    assert lines == want


def test_projection_is_a_matrix_product_that_skips_broken_vectors(spark):
    from spark_tabular.operators.triplet_embedding import project
    # made-up items: the last three have no vector, a missing entry and too few entries
    items = spark.createDataFrame([(1, [1.0, 2.0]), (2, [0.0, -1.0]), (3, None), (4, [1.0, None]), (5, [1.0])], "item_id long, vector array<float>")
    got = {r.item_id: list(r.vector) for r in project(items, np.array([[1.0, 1.0], [0.0, 3.0]])).collect()}
    assert got == {1: [3.0, 6.0], 2: [-1.0, -3.0]}


def test_triplet_losses(spark, odd):
    got = triplet_jobs.run_triplet_losses(spark, odd)
    _check(got, odd, triplet_sql.TRIPLET_LOSSES_SQL, ["n"])


def test_mirror_and_flip(spark, odd):
    _check(triplet_jobs.run_mirror_triplets(spark, odd), odd, triplet_sql.MIRROR_TRIPLETS_SQL, ["triplet_id", "label"])
    _check(triplet_jobs.run_flip_triplets(spark, odd), odd, triplet_sql.FLIP_TRIPLETS_SQL, ["triplet_id"])


def test_expand_augmented(spark, sf001):
    got = triplet_jobs.run_expand_augmented(spark, sf001)
    _check(got, sf001, triplet_sql.EXPAND_AUGMENTED_SQL, ["triplet_id", "variant"])


def test_item_disjoint_split(spark, odd, tmp_path):
    got = triplet_jobs.run_item_disjoint_split(spark, odd, out_dir=str(tmp_path))
    _check(got, odd, triplet_sql.ITEM_DISJOINT_SPLIT_SQL, ["triplet_id"])
    again = triplet_jobs.run_item_disjoint_split(spark, odd, out_dir=str(tmp_path))
    assert sorted(again.collect()) == sorted(got.collect())
    assert len(list(tmp_path.glob("*/attempt-*"))) == 1


def test_distinct_members_and_dense_ids(spark, odd):
    _check(triplet_jobs.run_distinct_members(spark, odd), odd, triplet_sql.DISTINCT_MEMBERS_SQL, ["item_id"])
    _check(triplet_jobs.run_check_dense_item_ids(spark, odd), odd, triplet_sql.CHECK_DENSE_ITEM_IDS_SQL, ["n"])


def test_vector_transforms(spark, odd, tmp_path):
    _check(triplet_jobs.run_l2_normalize_vectors(spark, odd), odd, triplet_sql.L2_NORMALIZE_VECTORS_SQL, ["item_id"], 1e-7)
    got = triplet_jobs.run_standardize_vectors(spark, odd, out_dir=str(tmp_path / "stats"))
    _check(got, odd, triplet_sql.STANDARDIZE_VECTORS_SQL, ["item_id"], 1e-6)
    wide = triplet_jobs.run_vectors_to_wide(spark, odd, out_dir=str(tmp_path / "wide"))
    _check(wide, odd, triplet_sql.VECTORS_TO_WIDE_SQL, ["item_id", "position"], 0.0)


def test_read_triplet_lines(spark, sf001, tmp_path):
    got = triplet_jobs.run_read_triplet_lines(spark, sf001, out_dir=str(tmp_path))
    _check(got, sf001, triplet_sql.READ_TRIPLET_LINES_SQL, ["line_no"])
    first = open(sorted(tmp_path.glob("attempt-*/part-*"))[0]).readline()
    assert "e+" in first


def test_float_notation_ids(spark):
    from pyspark.sql import functions as F
    from spark_tabular.sources.text_lines import parse_id
    df = spark.createDataFrame([("00012 00007 00100",), ("1.2e+01 7.0e+00 1.0e+02",)], "v string")
    parts = F.split("v", " ")
    rows = df.select(*[parse_id(parts[i]).alias(f"x{i}") for i in range(3)]).collect()
    assert [tuple(r) for r in rows] == [(12, 7, 100), (12, 7, 100)]


def test_pca_matches_numpy(spark, sf001, tmp_path):
    axes = triplet_jobs.run_vector_pca(spark, sf001, out_dir=str(tmp_path)).orderBy("k").collect()
    coords = {r.item_id: r.coords for r in triplet_jobs.run_pca_project(spark, sf001).collect()}
    pdf = triplet_jobs.load_vectors(spark, sf001).toPandas().sort_values("item_id")
    x = np.vstack(pdf["vector"].to_numpy()).astype(float)
    sd = x.std(0)
    z = np.where(sd > 0, (x - x.mean(0)) / np.where(sd > 0, sd, 1), 0.0)
    vals, vecs = np.linalg.eigh(np.cov(z.T, bias=True))
    vals = vals[::-1]
    assert np.allclose([r.ratio for r in axes], vals / vals.sum(), atol=1e-9)
    assert abs(axes[-1].cumulative - 1.0) < 1e-9
    for r in axes[:16]:
        a = np.array(r.loadings)
        assert abs(np.linalg.norm(a) - 1) < 1e-9 and a[np.argmax(np.abs(a))] > 0
    top = np.array([r.loadings for r in axes[:16]])
    ids = pdf["item_id"].to_numpy()
    assert np.allclose(np.array([coords[i] for i in ids]), z @ top.T, atol=1e-8)


def test_ingest_item_vectors(spark, odd, tmp_path):
    got = triplet_jobs.run_ingest_item_vectors(spark, odd, out_dir=str(tmp_path))
    _check(got, odd, triplet_sql.INGEST_ITEM_VECTORS_SQL, ["item_id", "variant"], 0.0)
    again = triplet_jobs.run_ingest_item_vectors(spark, odd, out_dir=str(tmp_path))
    assert again.count() == got.count()


def test_vector_problems_on_made_up_rows(spark):
    rows = [(1, 0, [0.0] * 128), (2, 0, [0.0] * 127), (3, 0, [float("nan")] + [0.0] * 127),
            (4, 9, [0.0] * 128), (5, 0, [float("inf")] + [0.0] * 127)]
    df = spark.createDataFrame(rows, "item_id long, variant int, vector array<float>")
    got = {r.item_id: r.reason for r in df.select("item_id", triplet_jobs.vector_problem().alias("reason")).collect()}
    assert got[1] is None and all(got[k] for k in (2, 3, 4, 5))


def test_triplet_classifier_beats_chance(spark, sf01, tmp_path):
    import json
    out = triplet_jobs.run_triplet_classifier(spark, sf01, out_dir=str(tmp_path))
    report = [json.loads(line) for p in tmp_path.glob("report/attempt-*/part-*") for line in open(p)][0]
    assert report["test_accuracy"] >= 0.6 and report["unflipped_test_accuracy"] >= 0.6
    assert out.count() == spark.read.parquet(f"{sf01}/item_triplets.parquet").where("cohort = 'test'").count()
