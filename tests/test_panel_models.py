"""Per-outcome panel models: optimality of the fitted weights checked in NumPy."""

from __future__ import annotations

import json

import numpy as np
import pytest


def _by_target(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.target, {})[r.position] = r.weight
    return {t: np.array([w[p] for p in sorted(w)]) for t, w in out.items()}


def test_many_wide_models_score_in_one_product(spark):
    from pyspark.sql import functions as F

    from spark_tabular.operators.linear import linear_scores
    names, random = [f"f{i}" for i in range(400)], np.random.default_rng(3)
    rows = spark.range(50).select("id", *[((F.col("id") * (i + 3)) % 11 / 11.0).alias(f) for i, f in enumerate(names)])
    rows = rows.withColumn("f7", F.when(F.col("id") != 4, F.col("f7")))
    models = {f"m{k}": (float(k), random.normal(0, 0.1, 400)) for k in range(12)}
    scored = linear_scores(rows, names, models, ["id"], logistic=["m1"])
    assert len(scored._jdf.queryExecution().executedPlan().toString()) < 200_000
    got, x = scored.toPandas().sort_values("id"), rows.toPandas().sort_values("id")[names].to_numpy(float)
    for t, (b, w) in models.items():
        want = b + x @ w
        assert np.allclose(got[t], 1 / (1 + np.exp(-want)) if t == "m1" else want, equal_nan=True) and got[t].isna().sum() == 1
