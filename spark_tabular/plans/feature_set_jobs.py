"""Compares which features predict each outcome best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.operators.linear import fit_logistic, linear_moments, solve_lasso
from spark_tabular.operators.metrics import regression_scores, roc_auc
from spark_tabular.plans.panel_jobs import summary_features_wide
from spark_tabular.session import run_dir
from spark_tabular.sources.storage import save_attempt
from spark_tabular.sources.tables import BINARY_LABELS, MEASURES, VITAL_LABELS, read_table

TESTS = [t for t in BINARY_LABELS if t != "LABEL_Sepsis"]
FEATURES = ["Age"] + [f"{m}_{s}" for s in ("n", "avg", "diff", "slope") for m in MEASURES]


def features_of(target: str, feature_set: str) -> list[str]:
    """Age with the target's own measure (``own``), or with the named statistics of all measures."""
    if feature_set == "own":
        return ["Age"] + [f"{target.removeprefix('LABEL_')}_{s}" for s in ("n", "avg", "diff", "slope")]
    stats = {"averages": ["avg"], "counts_averages": ["n", "avg"], "averages_slopes": ["avg", "slope"]}[feature_set]
    return ["Age"] + [f"{m}_{s}" for s in stats for m in MEASURES]


SETS = ["own", "averages", "counts_averages", "averages_slopes"]


def fit_feature_sets(train: DataFrame, alpha: float = 0.1) -> dict[tuple[str, str], tuple[float, np.ndarray]]:
    """Intercept and weights over ``FEATURES`` of the model of each target and set.

    All logistic models share their passes over the rows. The lasso models of a vital are solved from one matrix of
    moments, which all sets use in part.
    """
    found: dict = {}

    def keep(target: str, name: str, fit: tuple[float, np.ndarray]) -> None:
        weights = np.zeros(len(FEATURES))
        weights[[FEATURES.index(f) for f in features_of(target, name)]] = fit[1]
        found[target, name] = fit[0], weights

    pairs = {f"{t}|{s}": (t, s) for t in TESTS for s in SETS}
    rows = train.select(*FEATURES, *[F.col(t).alias(p) for p, (t, _) in pairs.items()])
    for pair, fit in fit_logistic(rows, FEATURES, list(pairs), subsets={p: features_of(*ts) for p, ts in pairs.items()}).items():
        keep(*pairs[pair], fit)
    labels = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("y")) for t in VITAL_LABELS])
    for target, moments in linear_moments(train.select(*FEATURES, F.inline(labels)), FEATURES, "y", group="target").items():
        for name in SETS:
            keep(target, name, solve_lasso(moments.subset([FEATURES.index(f) for f in features_of(target, name)]), alpha))
    return found


def run_compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well four sets of features predict the ordered tests (ROC AUC) and later vitals (R squared).

    Models are fitted on training stays and scored on those whose id is divisible by five.
    """
    stays = summary_features_wide(spark, data_dir, slopes=True).where("cohort = 'train'").select("pid", *FEATURES)
    stays = stays.join(read_table(spark, data_dir, "patient_labels").distinct(), "pid").where("Age is not null")
    stays = spark.read.parquet(save_attempt(stays, run_dir(spark, "compare_feature_sets")))
    models = fit_feature_sets(stays.where("pid % 5 != 0"))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = b[FEATURES].to_numpy(float)
            for (target, name), (intercept, weights) in models.items():
                yield pd.DataFrame({"target": target, "feature_set": name, "y": b[target].to_numpy(float), "p": intercept + x @ weights}).dropna()

    scored = stays.where("pid % 5 = 0").mapInPandas(predict, "target string, feature_set string, y double, p double").persist()
    by, tests = ["target", "feature_set"], F.col("target").isin(TESTS)
    scores = roc_auc(scored.where(tests), "y", "p", by).select(*by, F.col("auc").alias("score")).unionByName(
        regression_scores(scored.where(~tests), "y", "p", by).select(*by, F.col("r2").alias("score")))
    grid = [(t, s, "auc" if t in TESTS else "r2", len(features_of(t, s))) for t in TESTS + VITAL_LABELS for s in SETS]
    return spark.createDataFrame(grid, "target string, feature_set string, metric string, n_features int").join(scores, by, "left")
