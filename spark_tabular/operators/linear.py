"""Linear and logistic models fitted from distributed aggregates.

Training rows never leave the executors. One pass computes, per group (fold, split part or
target), the moment matrix Z'WZ of Z = [1, x - shift, y - shift]; every least-squares, ridge or
lasso fit, every fold's training set (total minus fold) and every held-out error then follows
from these small matrices on the driver. Logistic models are fitted by Newton's method, one
pass per iteration over the cached rows, for all targets at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

GROUP = "_group"


def _sum_arrays(parts: DataFrame) -> dict:
    """Element-wise sums of the ``vec`` arrays per ``_group`` (a tree aggregate in the JVM)."""
    summed = parts.groupBy(GROUP).agg(Summarizer.sum(array_to_vector(F.col("vec"))).alias("s")).collect()
    return {r[GROUP]: r["s"].toArray() for r in summed}


@dataclass
class Moments:
    """Z'WZ for Z = [1, x_1 - s_1, ..., x_d - s_d, y - s_y] and the shifts s."""

    zz: np.ndarray
    shift: np.ndarray

    @property
    def n(self) -> float:
        return float(self.zz[0, 0])

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.zz + other.zz, self.shift)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.zz - other.zz, self.shift)

    def subset(self, features: Sequence[int]) -> "Moments":
        """The moments with only those features, by position."""
        kept = [*features, len(self.shift) - 1]
        rows = [0, *(i + 1 for i in kept)]
        return Moments(self.zz[np.ix_(rows, rows)], self.shift[kept])

    def centered(self) -> tuple[np.ndarray, np.ndarray, float, np.ndarray, float]:
        """(Sxx, Sxy, Syy, mean of x, mean of y) about the group's own means."""
        n = self.n
        s = self.zz[0, 1:] / n
        c = self.zz[1:, 1:] - n * np.outer(s, s)
        d = c.shape[0] - 1
        return c[:d, :d], c[:d, d], float(c[d, d]), s[:d] + self.shift[:d], float(s[d] + self.shift[d])

    def raw(self) -> tuple[np.ndarray, np.ndarray, float]:
        """(X'X, X'y, y'y) about zero."""
        k = self.zz.shape[0]
        t = np.eye(k)
        t[0, 1:] = self.shift
        raw = t.T @ self.zz @ t
        d = k - 2
        return raw[1:d + 1, 1:d + 1], raw[1:d + 1, d + 1], float(raw[d + 1, d + 1])

    def sse(self, intercept: float, w: np.ndarray) -> float:
        """Sum of squared errors of y ~ intercept + x.w over the rows of these moments.

        The residual is Z.beta with beta = [s_y - b - s_x.w, -w, 1]."""
        sx, sy = self.shift[:-1], self.shift[-1]
        beta = np.concatenate([[sy - intercept - float(np.dot(sx, w))], -np.asarray(w, dtype=float), [1.0]])
        return float(beta @ self.zz @ beta)

    def sst(self) -> float:
        return self.centered()[2]


def linear_moments(df: DataFrame, features: Sequence[str], label: str, group: str | None = None,
                   weight: str | None = None) -> dict:
    """Per group: Moments over rows with the label and every feature present.

    Pass 1 is a plain aggregate for the shifts (column means); pass 2 runs one Arrow-batched
    NumPy product per partition and sums the partial matrices by group.
    """
    cols = [*features, label]
    rows = df.where(F.col(label).isNotNull())
    for c in features:
        rows = rows.where(F.col(c).isNotNull())
    rows = rows.select((F.col(group) if group else F.lit(0)).alias(GROUP),
                       *[F.col(c).cast("double").alias(c) for c in cols],
                       (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"))
    mean_row = rows.agg(*[F.avg(c).alias(c) for c in cols]).first()
    shift = np.array([mean_row[c] or 0.0 for c in cols], dtype=float)
    k = len(cols) + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for b in batches:
            if b.empty:
                continue
            z = np.empty((len(b), k))
            z[:, 0] = 1.0
            z[:, 1:] = b[cols].to_numpy(dtype=float) - shift
            w = b["_w"].to_numpy(dtype=float)
            for g, idx in b.groupby(GROUP).indices.items():
                zg = z[idx]
                m = (zg * w[idx, None]).T @ zg
                acc[g] = acc.get(g, 0) + m
        yield pd.DataFrame({GROUP: list(acc), "vec": [m.ravel() for m in acc.values()]})

    gtype = rows.schema[GROUP].dataType.simpleString()
    parts = rows.mapInPandas(partial, f"{GROUP} {gtype}, vec array<double>")
    return {g: Moments(v.reshape(k, k), shift) for g, v in _sum_arrays(parts).items()}


def solve_ridge(m: Moments, alpha: float = 0.0) -> tuple[float, np.ndarray]:
    """argmin sum (y - b - xw)^2 + alpha |w|^2, b unpenalized (alpha = 0: least squares)."""
    sxx, sxy, _, mx, my = m.centered()
    w = np.linalg.lstsq(sxx + alpha * np.eye(len(sxy)), sxy, rcond=None)[0] if alpha == 0 else \
        np.linalg.solve(sxx + alpha * np.eye(len(sxy)), sxy)
    return float(my - mx @ w), w


def _lasso_violation(a: np.ndarray, q: np.ndarray, alpha: float, w: np.ndarray) -> float:
    """Largest breach of the lasso optimality conditions, relative to alpha."""
    g = q - a @ w
    on = w != 0
    breach = 0.0
    if on.any():
        breach = float(np.max(np.abs(g[on] - alpha * np.sign(w[on]))))
    if (~on).any():
        breach = max(breach, float(np.max(np.abs(g[~on]) - alpha)))
    return breach / max(alpha, 1e-300)


def _lasso_solve(a: np.ndarray, q: np.ndarray, alpha: float, w0: np.ndarray | None = None,
                 tol: float = 1e-7, max_iter: int = 50000) -> np.ndarray:
    """argmin w'Aw/2 - q'w + alpha |w|_1 for a small, possibly singular A.

    ADMM (Boyd et al. 2011) splits the smooth and the L1 part; its linear step uses the
    well-conditioned A + rho*I, so it converges where coordinate descent stalls on nearly
    collinear columns. Every few hundred steps the support found so far is polished by solving
    the optimality conditions on it exactly. ``w0`` warm-starts the iteration.
    """
    d = len(q)
    # Unit-diagonal rescaling w = D v: the penalty becomes alpha * D_jj * |v_j| per column.
    diag = np.diag(a).copy()
    scale = np.where(diag > 0, 1.0 / np.sqrt(np.where(diag > 0, diag, 1.0)), 1.0)
    a_s = a * np.outer(scale, scale)
    q_s = q * scale
    thresh = alpha * scale
    rho = 1.0
    inv = np.linalg.inv(a_s + rho * np.eye(d))
    z = np.zeros(d) if w0 is None else np.asarray(w0, dtype=float) / scale
    u = np.zeros(d)
    best = z * scale
    best_breach = _lasso_violation(a, q, alpha, best)
    for it in range(1, max_iter + 1):
        x = inv @ (q_s + rho * (z - u))
        v = x + u
        z = np.sign(v) * np.maximum(np.abs(v) - thresh / rho, 0.0)
        u = v - z
        if it % 50 == 0:
            w = z * scale
            for cand in (w, _polish(a, q, alpha, w)):
                if cand is None:
                    continue
                breach = _lasso_violation(a, q, alpha, cand)
                if breach < best_breach:
                    best, best_breach = cand.copy(), breach
            if best_breach <= tol:
                break
    return best


def _polish(a: np.ndarray, q: np.ndarray, alpha: float, w: np.ndarray) -> np.ndarray | None:
    """Solve the optimality conditions on the support of w with its signs (None if empty)."""
    support = np.flatnonzero(w)
    if support.size == 0:
        return None
    signs = np.sign(w[support])
    ws = np.linalg.lstsq(a[np.ix_(support, support)], q[support] - alpha * signs, rcond=None)[0]
    out = np.zeros_like(w)
    out[support] = ws
    return out


def solve_lasso(m: Moments, alpha: float, intercept: bool = True, w0: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """argmin sum (y - b - xw)^2 / (2n) + alpha |w|_1; b unpenalized, or absent.

    ``w0`` warm-starts the solver, for instance from the next penalty of a grid."""
    n = m.n
    if intercept:
        sxx, sxy, _, mx, my = m.centered()
        w = _lasso_solve(sxx / n, sxy / n, alpha, w0)
        return float(my - mx @ w), w
    xx, xy, _ = m.raw()
    return 0.0, _lasso_solve(xx / n, xy / n, alpha, w0)


def weights_frame(spark, names: Sequence[str], intercept: float | None, w: np.ndarray,
                  extra: Mapping[str, object] | None = None) -> DataFrame:
    """(position, feature, weight) rows: 0 = 'intercept' (when given), then the features."""
    rows = []
    if intercept is not None:
        rows.append((0, "intercept", float(intercept)))
    start = 1 if intercept is not None else 0
    rows += [(start + i, f, float(x)) for i, (f, x) in enumerate(zip(names, w))]
    df = spark.createDataFrame(rows, "position int, feature string, weight double")
    for k, v in (extra or {}).items():
        df = df.withColumn(k, F.lit(v))
    return df


def predict_linear(df: DataFrame, features: Sequence[str], intercept: float, w: np.ndarray) -> F.Column:
    """intercept + x.w as a column expression (missing when any feature is missing)."""
    expr = F.lit(float(intercept))
    for f, x in zip(features, w):
        expr = expr + F.col(f) * F.lit(float(x))
    return expr


def linear_scores(df: DataFrame, features: Sequence[str], models: Mapping[str, tuple[float, np.ndarray]], keep: Sequence[str],
                  logistic: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns and one column per model (name -> (intercept, weights)): intercept + x.w, or
    P(y = 1) for the models in ``logistic``; missing when any feature is missing.

    All models are one matrix product per Arrow batch. Written out as column expressions, hundreds of
    features times several models are more code than Spark can compile.
    """
    names, used = list(models), [*dict.fromkeys(features)]
    intercepts = np.array([models[t][0] for t in names])
    weights = np.array([models[t][1] for t in names], dtype=float).reshape(len(names), len(used)).T
    curved = np.array([t in logistic for t in names], dtype=bool)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = b[[f"_x{i}" for i in range(len(used))]].to_numpy(dtype=float) @ weights + intercepts
            out[:, curved] = 1.0 / (1.0 + np.exp(-out[:, curved]))
            yield pd.concat([b[list(keep)], pd.DataFrame(out, columns=names, index=b.index)], axis=1)

    schema = StructType([df.schema[c] for c in keep] + [StructField(t, DoubleType()) for t in names])
    return df.select(*keep, *[F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(used)]).mapInPandas(run, schema)


def balanced_weights(df: DataFrame, targets: Sequence[str]) -> dict[str, dict[float, float]]:
    """Per binary target: class -> n/(2 n_c) over rows with the target present."""
    aggs = []
    for i, t in enumerate(targets):
        aggs += [F.count_if(F.col(t) == 1).alias(f"p{i}"), F.count_if(F.col(t) == 0).alias(f"z{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, t in enumerate(targets):
        p, z = row[f"p{i}"], row[f"z{i}"]
        n = p + z
        out[t] = {1.0: n / (2.0 * p) if p else 0.0, 0.0: n / (2.0 * z) if z else 0.0}
    return out


def fit_logistic(df: DataFrame, features: Sequence[str], targets: Sequence[str], class_weight: str = "balanced",
                 c: float = 1.0, max_iter: int = 50, tol: float = 1e-10,
                 subsets: Mapping[str, Sequence[str]] | None = None) -> dict[str, tuple[float, np.ndarray]]:
    """Per binary target: argmin sum_i w_i logloss(y_i, b + x_i.beta) + |beta|^2 / (2C).

    Row weights are n/(2 n_c) when balanced. Rows missing the target or any feature are
    skipped for that target; a target with one class only is left out of the result. ``subsets`` names
    the features of targets that don't use all. Each
    Newton step is one pass over ``df`` for all targets; ``df`` should be cached.
    """
    used = {t: [list(features).index(f) for f in (subsets or {}).get(t, features)] for t in targets}
    rows = df.select(*[F.col(f).cast("double").alias(f) for f in features],
                     *[F.col(t).cast("double").alias(t) for t in targets])
    cw = balanced_weights(rows, targets) if class_weight == "balanced" else {t: {0.0: 1.0, 1.0: 1.0} for t in targets}
    live = [t for t in targets if cw[t][0.0] > 0 and cw[t][1.0] > 0]
    beta = {t: np.zeros(len(used[t]) + 1) for t in live}
    penalties = {t: np.diag([0.0] + [1.0 / c] * len(used[t])) for t in live}
    done: set = set()
    last_obj: dict = {}
    for _ in range(max_iter):
        active = [t for t in live if t not in done]
        if not active:
            break
        current = {t: beta[t] for t in active}
        weights = {t: cw[t] for t in active}

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            acc: dict = {}
            for b in batches:
                x = b[list(features)].to_numpy(dtype=float)
                gaps = np.isnan(x)
                for t in active:
                    y = b[t].to_numpy(dtype=float)
                    ok = ~(gaps[:, used[t]].any(axis=1) | np.isnan(y))
                    if not ok.any():
                        continue
                    z = np.hstack([np.ones((ok.sum(), 1)), x[ok][:, used[t]]])
                    yy = y[ok]
                    w = np.where(yy == 1.0, weights[t][1.0], weights[t][0.0])
                    eta = z @ current[t]
                    p = 1.0 / (1.0 + np.exp(-eta))
                    grad = z.T @ (w * (p - yy))
                    hess = (z * (w * p * (1 - p))[:, None]).T @ z
                    loss = float(np.sum(w * (np.logaddexp(0.0, eta) - yy * eta)))
                    prev = acc.get(t)
                    vec = np.concatenate([grad, hess.ravel(), [loss]])
                    acc[t] = vec if prev is None else prev + vec
            yield pd.DataFrame({GROUP: list(acc), "vec": list(acc.values())})

        sums = _sum_arrays(rows.mapInPandas(partial, f"{GROUP} string, vec array<double>"))
        for t in active:
            v, d, penalty = sums.get(t), len(used[t]), penalties[t]
            if v is None:
                done.add(t)
                continue
            objective = v[-1] + 0.5 * float(beta[t] @ penalty @ beta[t])
            if t in last_obj and objective > last_obj[t][0] * (1 + 1e-12) + 1e-12:
                # The full Newton step overshot: go back half way and evaluate again.
                beta[t] = 0.5 * (beta[t] + last_obj[t][1])
                continue
            last_obj[t] = (objective, beta[t].copy())
            grad = v[:d + 1] + penalty @ beta[t]
            hess = v[d + 1:d + 1 + (d + 1) ** 2].reshape(d + 1, d + 1) + penalty
            step = np.linalg.solve(hess + 1e-12 * np.eye(d + 1), grad)
            beta[t] = beta[t] - step
            if np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(beta[t]))):
                done.add(t)
    return {t: (float(beta[t][0]), beta[t][1:]) for t in live}
