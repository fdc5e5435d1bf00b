"""Non-linear per-outcome models on the flagship summary features: RBF kernel classifiers
for the ten ordered tests, RBF kernel regressors and small neural networks for the four
later vital means."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.operators import kernels
from spark_tabular.operators import networks as nn
from spark_tabular.operators.linear import fit_logistic, linear_moments, linear_scores, solve_ridge
from spark_tabular.plans.panel_jobs import SUMMARY_FEATURE_ORDER, summary_features_wide
from spark_tabular.sources.tables import TEST_LABELS, VITAL_LABELS, read_table

log = logging.getLogger(__name__)


def feature_frames(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """(labelled training stays, test stays, feature names); Age, the only feature left
    unfilled by the recipe, is filled with 0 (its scaled training mean)."""
    wide = summary_features_wide(spark, data_dir)
    wide = wide.withColumn("Age", F.coalesce(F.col("Age"), F.lit(0.0))).persist()
    labels = read_table(spark, data_dir, "patient_labels").distinct()
    train = wide.where(F.col("cohort") == "train").join(labels, "pid")
    return train, wide.where(F.col("cohort") == "test"), list(SUMMARY_FEATURE_ORDER)


def kernel_features(train: DataFrame, others: list[DataFrame], features: list[str], dim: int = 200):
    """Random Fourier features of the RBF kernel (gamma = 1/(d Var X)) next to the scaled
    features themselves: a linear-plus-RBF kernel. With a few hundred Fourier features the
    RBF part alone underfits the strong linear signal of these outcomes."""
    gamma = kernels.scale_gamma(train, features)
    w, b = kernels.fourier_map(features, gamma, dim)
    names = list(features) + [f"rff{k}" for k in range(dim)]

    def mapped(df: DataFrame) -> DataFrame:
        keep = [c for c in df.columns if c != "cohort"]
        return kernels.fourier_features(df, features, w, b, keep)

    return mapped(train), [mapped(o) for o in others], names


def kernel_classifier(train: DataFrame, test: DataFrame, features: list[str], labels: list[str]) -> DataFrame:
    """Balanced L2 logistic models (C = 1) on random Fourier features: calibrated P(y = 1)."""
    ktrain, (ktest,), names = kernel_features(train, [test], features)
    ktrain = ktrain.persist()
    fits = fit_logistic(ktrain, names, labels, c=1.0)
    return all_labels(linear_scores(ktest, names, fits, ["pid"], logistic=labels), labels)


def all_labels(scored: DataFrame, labels: list[str]) -> DataFrame:
    """pid and every label in order, missing where no model could be fitted."""
    return scored.select("pid", *[F.col(t) if t in scored.columns else F.lit(None).cast("double").alias(t) for t in labels])


def run_panel_kernel_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each of the ten tests being ordered, per test stay, from balanced RBF
    kernel classifiers (random Fourier features with a balanced logistic link)."""
    train, test, features = feature_frames(spark, data_dir)
    return kernel_classifier(train, test, features, TEST_LABELS)


def kernel_regressor(train: DataFrame, test: DataFrame, features: list[str], labels: list[str],
                     alpha: float = 1.0) -> DataFrame:
    """Ridge on random Fourier features (an RBF kernel ridge regression) per label."""
    ktrain, (ktest,), names = kernel_features(train, [test], features)
    ktrain = ktrain.persist()
    moments = {t: linear_moments(ktrain, names, t).get(0) for t in labels}
    fits = {t: solve_ridge(m, alpha) for t, m in moments.items() if m is not None}
    return all_labels(linear_scores(ktest, names, fits, ["pid"]), labels)


def run_vital_kernel_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later vital means per test stay from RBF kernel regression."""
    train, test, features = feature_frames(spark, data_dir)
    return kernel_regressor(train, test, features, VITAL_LABELS)


def mlp_regressor(train: DataFrame, test: DataFrame, features: list[str], labels: list[str],
                  rounds: int = 15, seed: int = 4) -> DataFrame:
    """One network per label: 100 ReLU units, squared loss, L2 penalty 100, Adam at 0.01.

    The target is centred and scaled by its training mean and deviation during training; the
    penalty is divided by that deviation: a network with ReLU units fits a target twice as large with
    weights whose squares add up to twice as much, while its squared loss grows fourfold."""
    arr = F.array(*[F.col(c).cast("double") for c in features])
    out = test.select("pid", arr.alias("x"))
    for t in labels:
        rows = train.where(F.col(t).isNotNull()).select("pid", arr.alias("x"), F.col(t).cast("double").alias("y"))
        st = rows.agg(F.avg("y").alias("m"), F.stddev_samp("y").alias("s")).first()
        mean, sd = st.m or 0.0, (st.s or 1.0) or 1.0
        scaled = rows.withColumn("y", (F.col("y") - mean) / sd)
        spec = nn.NetSpec(sizes=[len(features), 100, 1], output="linear", l2=100.0 / sd, lr=0.01, epochs=2,
                          rounds=rounds, seed=seed)
        params = nn.train(scaled, "x", "y", spec, key="pid")
        pred = nn.predict_column(out.select("pid", "x"), "x", params, spec, "pid", t).select(
            "pid", (F.col(t) * sd + mean).alias(t))
        out = out.join(pred, "pid", "left")
    return out.drop("x")


def run_vital_mlp_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later vital means per test stay from a small network per vital."""
    train, test, features = feature_frames(spark, data_dir)
    return mlp_regressor(train, test, features, VITAL_LABELS)


__all__ = ["np"]
