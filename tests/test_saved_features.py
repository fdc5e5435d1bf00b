"""Saved statistics and models give the same results on other stays as the jobs that fitted them."""

from __future__ import annotations

import numpy as np

from spark_tabular.operators.linear import fit_logistic, linear_moments, solve_lasso
from spark_tabular.plans import feature_set_jobs


def test_models_of_feature_sets_are_those_fitted_alone(spark, sf01):
    stays = feature_set_jobs.summary_features_wide(spark, sf01, slopes=True).where("cohort = 'train' and Age is not null")
    stays = stays.join(spark.read.parquet(f"{sf01}/patient_labels.parquet").distinct(), "pid").persist()
    models = feature_set_jobs.fit_feature_sets(stays)
    for target, name in (("LABEL_Lactate", "own"), ("LABEL_Lactate", "averages")):
        features = feature_set_jobs.features_of(target, name)
        b, w = fit_logistic(stays, features, [target])[target]
        assert np.isclose(models[target, name][0], b) and np.allclose(models[target, name][1][[feature_set_jobs.FEATURES.index(f) for f in features]], w, atol=1e-6)
    features = feature_set_jobs.features_of("LABEL_RRate", "own")
    b, w = solve_lasso(linear_moments(stays, features, "LABEL_RRate")[0], 0.1)
    assert np.isclose(models["LABEL_RRate", "own"][0], b) and np.isclose(np.abs(models["LABEL_RRate", "own"][1]).sum(), np.abs(w).sum(), atol=1e-5)


def test_feature_sets_are_compared(spark, sf01):
    rows = feature_set_jobs.run_compare_feature_sets(spark, sf01).collect()
    assert len(rows) == 14 * 4 and {r.n_features for r in rows} == {5, 38, 75}
    scores = {(r.target, r.feature_set): r.score for r in rows}
    own = [scores[t, "own"] for t in feature_set_jobs.TESTS if scores[t, "own"] is not None]
    assert scores["LABEL_Heartrate", "own"] > 0.5 and np.mean(own) > 0.55
