"""RBF kernel models through random Fourier features (Rahimi and Recht 2007).

exp(-gamma |x - y|^2) is approximated by the inner product of z(x) = sqrt(2/D) cos(Wx + b),
W ~ N(0, 2 gamma), b ~ U(0, 2 pi). The map is a fixed projection applied batch by batch in the
task, so any linear model fitted on z (logistic for classification, ridge for regression)
becomes a kernel model that scales linearly with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


def scale_gamma(df: DataFrame, features: Sequence[str]) -> float:
    """gamma = 1 / (d * Var X), Var X taken over all feature values of all rows."""
    vals = F.array(*[F.col(c).cast("double") for c in features])
    row = df.select(F.explode(vals).alias("v")).agg(F.var_pop("v").alias("var")).first()
    var = row.var or 1.0
    return 1.0 / (len(features) * var) if var > 0 else 1.0


def fourier_map(features: Sequence[str], gamma: float, dim: int = 200, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(dim, len(features)))
    b = rng.uniform(0.0, 2 * np.pi, size=dim)
    return w, b


def fourier_features(df: DataFrame, features: Sequence[str], w: np.ndarray, b: np.ndarray, keep: Sequence[str],
                     prefix: str = "rff") -> DataFrame:
    """``keep`` columns plus D columns sqrt(2/D) cos(w_k . x + b_k), one matrix product per
    Arrow batch (the D x d projection ships with the task)."""
    scale = float(np.sqrt(2.0 / len(b)))
    names = [f"{prefix}{k}" for k in range(len(b))]
    feats = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            x = part[feats].to_numpy(dtype=float)
            z = scale * np.cos(x @ w.T + b)
            out = part[list(keep)].reset_index(drop=True)
            yield pd.concat([out, pd.DataFrame(z, columns=names)], axis=1)

    schema = StructType([df.schema[c] for c in keep] + [StructField(n, DoubleType()) for n in names])
    extra = [f for f in feats if f not in keep]
    return df.select(*keep, *extra).mapInPandas(run, schema)
