"""Picture jobs against NumPy on the decoded bytes."""

from __future__ import annotations

import numpy as np
import pytest

from spark_tabular.plans import image_jobs


def _decode(row):
    a = np.frombuffer(bytes(row.data), dtype=np.uint8).reshape(row.height, row.width, row.n_channels)
    if row.n_channels == 1:
        a = np.repeat(a, 3, axis=2)
    return a[:, :, :3].astype(float)


def test_catalog_and_prepare(spark, odd):
    cat = {r.origin: r for r in image_jobs.run_image_catalog(spark, odd).collect()}
    raw = {r.origin: r for r in spark.read.parquet(f"{odd}/item_images.parquet").collect()}
    for origin, r in raw.items():
        name = origin.rsplit("/", 1)[-1]
        stem, _, ext = name.rpartition(".")
        if ext.lower() == "jpg" and stem.isdigit():
            c = cat[origin]
            assert c.item_id == int(stem)
            assert c.valid == (r.height > 0 and r.width > 0 and r.n_channels > 0
                               and len(r.data) == r.height * r.width * r.n_channels)
        else:
            assert origin not in cat
    prepared = {r.origin: r for r in image_jobs.run_prepare_images(spark, odd).collect()}
    assert set(prepared) == {o for o, c in cat.items() if c.valid}
    for origin, p in list(prepared.items())[:25]:
        a = _decode(raw[origin])
        h, w = a.shape[:2]
        rows = [int((i + 0.5) * h / 8) for i in range(8)]
        cols = [int((j + 0.5) * w / 8) for j in range(8)]
        want = (a[np.ix_(rows, cols)] - np.array([103.939, 116.779, 123.68])).ravel()
        assert np.allclose(np.array(p.pixels), want, atol=1e-4)


def test_augment_and_embed(spark, sf001):
    aug = image_jobs.run_augment_images(spark, sf001)
    rows = aug.collect()
    items = image_jobs.one_picture_per_item(image_jobs.valid_pictures(spark, sf001)).count()
    assert len(rows) == 5 * items
    assert all(len(r.pixels) == r.height * r.width * 3 and 0 <= min(r.pixels) and max(r.pixels) <= 255 for r in rows)
    assert {r.variant for r in rows} == {1, 2, 3, 4, 5}
    emb = image_jobs.run_embed_items(spark, sf001).collect()
    assert len(emb) == items and all(len(r.vector) == 128 for r in emb)
    assert len({r.item_id for r in emb}) == items


def test_variants_with_the_same_id_stop_the_job(spark):
    # made-up ids: variant 2 of item 5 and variant 1 of item 10005 would share one; 5 and 50005 are too far apart
    items = lambda *ids: spark.createDataFrame([(i,) for i in ids], "item_id long")
    image_jobs.check_variant_ids(items(5, 5, 7, 50005), 5, 10000)
    with pytest.raises(ValueError, match="20005"):
        image_jobs.check_variant_ids(items(5, 10005), 2, 10000)


def test_catalog_matches_sql(spark, odd):
    from tests.conftest import assert_same_rows, duck
    got = image_jobs.run_image_catalog(spark, odd)
    assert_same_rows(got, duck(odd).execute(image_jobs.IMAGE_CATALOG_SQL).fetchall(), got.columns, ["origin"])


def test_one_picture_per_item_keeps_the_first_origin(spark):
    # made-up catalog rows: item 5 arrives from three folders, item 6 from one
    rows = [("b/5.png", 5, [2.0]), ("a/5.png", 5, [1.0]), ("c/5.png", 5, None), ("z/6.png", 6, [9.0])]
    df = spark.createDataFrame(rows, "origin string, item_id long, pixels array<double>")
    got = image_jobs.one_picture_per_item(df)
    assert got.columns == ["origin", "item_id", "pixels"]
    assert sorted(map(tuple, got.collect())) == [("a/5.png", 5, [1.0]), ("z/6.png", 6, [9.0])]
