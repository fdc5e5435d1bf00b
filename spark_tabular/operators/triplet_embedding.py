"""A shared linear projection of item vectors learned with the triplet margin loss.

mean max(|W(a - b)|^2 - |W(a - c)|^2 + margin, 0) is minimized by rounds of local mini-batch
Adam on each partition's triplets followed by averaging the projections (weighted by rows).
W starts at the identity, i.e. at the unprojected distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_tabular.operators.networks import mean_of_parts, training_rows


def _stack(col: pd.Series) -> np.ndarray:
    return np.vstack(col.to_numpy()).astype(float)


def triplet_loss_grad(w: np.ndarray, a: np.ndarray, b: np.ndarray, c: np.ndarray, margin: float):
    u, v = (a - b) @ w.T, (a - c) @ w.T
    d1, d2 = (u * u).sum(1), (v * v).sum(1)
    hinge = d1 - d2 + margin
    act = hinge > 0
    loss = float(np.maximum(hinge, 0).mean())
    n = max(len(a), 1)
    g = 2 * (u[act].T @ (a - b)[act] - v[act].T @ (a - c)[act]) / n
    return loss, float((d1 < d2).mean()), g


def train_projection(triplets: DataFrame, dim: int, margin: float = 0.5, rounds: int = 8, epochs: int = 1,
                     batch: int = 256, lr: float = 1e-3, seed: int = 0,
                     validation: DataFrame | None = None) -> tuple[np.ndarray, list[tuple]]:
    """Learn W from rows (triplet_id, va, vb, vc); returns W and per-round (round, split, metric, value)."""
    rows = training_rows(triplets.select("triplet_id", "va", "vb", "vc"), "triplet_id", seed).persist()
    tasks = rows.rdd.getNumPartitions()
    w = np.eye(dim)
    history: list[tuple] = []
    for r in range(rounds):
        current = w.copy()

        def step(batches: Iterator[pd.DataFrame], current=current, r=r) -> Iterator[pd.DataFrame]:
            frames = [b for b in batches if len(b)]
            if not frames:
                return
            b = pd.concat(frames)
            a, p, q = _stack(b["va"]), _stack(b["vb"]), _stack(b["vc"])
            rng = np.random.default_rng(seed * 1000 + r)
            wl, m, v, t = current.copy(), np.zeros_like(current), np.zeros_like(current), 0
            for _ in range(epochs):
                order = rng.permutation(len(a))
                for s in range(0, len(a), batch):
                    idx = order[s:s + batch]
                    _, _, g = triplet_loss_grad(wl, a[idx], p[idx], q[idx], margin)
                    t += 1
                    m = 0.9 * m + 0.1 * g
                    v = 0.999 * v + 0.001 * g * g
                    wl -= lr * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
            loss, acc, _ = triplet_loss_grad(wl, a, p, q, margin)
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "n": [float(len(a))], "vec": [np.append(wl, [loss, acc])]})

        mean = mean_of_parts(rows.mapInPandas(step, "part int, n double, vec array<double>"), tasks)
        w = mean[:-2].reshape(dim, dim)
        history += [(r, "train", "loss", float(mean[-2])), (r, "train", "accuracy", float(mean[-1]))]
        if validation is not None:
            loss, acc = evaluate(validation, w, margin)
            history += [(r, "validation", "loss", loss), (r, "validation", "accuracy", acc)]
    rows.unpersist()
    return w, history


def evaluate(triplets: DataFrame, w: np.ndarray, margin: float = 0.5) -> tuple[float, float]:
    """Mean triplet loss and distance accuracy under projection W (partial sums per partition)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tot_l, tot_a, n = 0.0, 0.0, 0.0
        for b in batches:
            if not len(b):
                continue
            loss, acc, _ = triplet_loss_grad(w, _stack(b["va"]), _stack(b["vb"]), _stack(b["vc"]), margin)
            tot_l += loss * len(b)
            tot_a += acc * len(b)
            n += len(b)
        yield pd.DataFrame({"l": [tot_l], "a": [tot_a], "n": [n]})

    agg = triplets.select("va", "vb", "vc").mapInPandas(run, "l double, a double, n double").agg(
        F.sum("l").alias("l"), F.sum("a").alias("a"), F.sum("n").alias("n")).first()
    return (agg.l / agg.n, agg.a / agg.n) if agg.n else (float("nan"), float("nan"))


def project(items: DataFrame, w: np.ndarray, key: str = "item_id", vector: str = "vector") -> DataFrame:
    """(key, W x) for every item with a whole vector x, as one matrix product per batch of rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield pd.DataFrame({key: b[key], vector: list(_stack(b[vector]) @ w.T)})

    whole = (F.size(vector) == w.shape[1]) & ~F.exists(vector, lambda x: x.isNull())
    return items.where(whole).select(key, vector).mapInPandas(run, f"{key} {items.schema[key].dataType.simpleString()}, {vector} array<double>")
