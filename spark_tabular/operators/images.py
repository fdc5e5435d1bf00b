"""Decoded pictures: catalog, nearest-neighbour resizing, centring, augmentation and embedding.

Pictures arrive in the usual decoded layout (height, width, n_channels, mode, data with
row-major BGR bytes). Resizing and augmentation sample the source bytes with SQL higher-order
functions, so pixels are never handed to Python and never shuffled; only the embedding step
runs a model, batch by batch over Arrow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_tabular.functions.hashing import seeded_uniform

# Per-channel means subtracted for networks trained on BGR input, in B, G, R order.
BGR_MEANS = (103.939, 116.779, 123.68)


def catalog(images: DataFrame, *keep: str) -> DataFrame:
    """Picture files named '<digits>.jpg' (any case): origin, item_id, valid, sizes, and the
    columns of ``images`` named in ``keep``."""
    name = F.regexp_extract("origin", r"([^/]*)$", 1)
    stem = F.regexp_extract(name, r"^([0-9]+)\.[jJ][pP][gG]$", 1)
    valid = ((F.col("height") > 0) & (F.col("width") > 0) & (F.col("n_channels") > 0)
             & (F.length("data") == F.col("height").cast("long") * F.col("width") * F.col("n_channels")))
    return images.where(stem != "").select(
        "origin", stem.cast("decimal(38,0)").cast("long").alias("item_id"), valid.alias("valid"),
        "height", "width", "n_channels", *keep)


def _byte_at(offset: str) -> str:
    return f"conv(hex(substring(data, ({offset}) + 1, 1)), 16, 10)"


def resized_pixels(size: int = 8, means: tuple[float, float, float] = BGR_MEANS) -> Column:
    """size x size x 3 values: nearest source pixel of each output pixel, BGR, minus ``means``.

    A 1-channel picture counts as equal B, G, R; a 4-channel one drops its fourth channel.
    """
    src_r = f"floor((floor(floor(i / 3) / {size}) + 0.5) * height / {size})"
    src_c = f"floor((floor(i / 3) % {size} + 0.5) * width / {size})"
    channel = "CASE WHEN n_channels = 1 THEN 0 ELSE i % 3 END"
    offset = f"(({src_r}) * width + ({src_c})) * n_channels + {channel}"
    mean = f"element_at(array({means[0]}D, {means[1]}D, {means[2]}D), i % 3 + 1)"
    return F.expr(f"transform(sequence(0, {size * size * 3 - 1}), i -> "
                  f"CAST(CAST({_byte_at(offset)} AS DOUBLE) - {mean} AS FLOAT))")


def augment(pictures: DataFrame, key: str, max_rotate: float = 40.0, shift: float = 0.2, shear: float = 0.2,
            zoom: float = 0.2) -> DataFrame:
    """Adds ``pixels``: the picture warped by a random rotation, shift, shear, zoom and
    horizontal flip drawn from the seeded hash of ``key``, sampled by nearest neighbour with
    edge pixels filling the outside; height x width x 3 BGR bytes as integers."""
    def u(k: int) -> Column:
        return seeded_uniform(k, F.col(key)) * 2 - 1

    with_params = pictures.select(
        "*", (u(101) * max_rotate * np.pi / 180).alias("_rot"), (u(102) * shift).alias("_dy"),
        (u(103) * shift).alias("_dx"), (u(104) * shear).alias("_shr"), (1 + u(105) * zoom).alias("_zm"),
        (u(106) > 0).alias("_flip"))
    # Inverse map of each output pixel (y, x), taken about the picture centre.
    y = "(floor(floor(i / 3) / width) - (height - 1) / 2.0)"
    x0 = "(floor(i / 3) % width - (width - 1) / 2.0)"
    x = f"(CASE WHEN _flip THEN -{x0} ELSE {x0} END)"
    yy = f"((cos(_rot) * {y} - sin(_rot) * {x}) / _zm - _dy * height + (height - 1) / 2.0)"
    xx = f"((sin(_rot) * {y} + cos(_rot) * {x}) / _zm + _shr * {y} - _dx * width + (width - 1) / 2.0)"
    offset = (f"(least(greatest(CAST(round({yy}) AS INT), 0), height - 1) * width"
              f" + least(greatest(CAST(round({xx}) AS INT), 0), width - 1)) * n_channels"
              f" + CASE WHEN n_channels = 1 THEN 0 ELSE i % 3 END")
    pixels = F.expr(f"transform(sequence(0, height * width * 3 - 1), i -> CAST({_byte_at(offset)} AS INT))")
    return with_params.select("*", pixels.alias("pixels")).drop("_rot", "_dy", "_dx", "_shr", "_zm", "_flip")


def embed(pictures: DataFrame, model: Callable[[np.ndarray], np.ndarray], dim: int, key: str = "item_id",
          pixels: str = "pixels", batch_rows: int = 256) -> DataFrame:
    """Runs ``model`` (a batch of pixel rows -> a batch of vectors) once per row, batch by
    batch in Arrow; returns (key, vector array<float>)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for start in range(0, len(b), batch_rows):
                part = b.iloc[start:start + batch_rows]
                x = np.vstack(part[pixels].to_numpy()).astype(np.float32) if len(part) else np.zeros((0, 1))
                out = model(x) if len(part) else np.zeros((0, dim))
                yield pd.DataFrame({key: part[key].to_numpy(), "vector": list(np.asarray(out, dtype=np.float32))})

    return pictures.select(key, pixels).mapInPandas(run, f"{key} bigint, vector array<float>")


class FrozenProjection:
    """A fixed stand-in feature extractor: a seeded random projection with ReLU, average-pooled
    over groups of units. Built identically on every worker from its seed; callers can pass
    any other callable, such as an ONNX session wrapper."""

    def __init__(self, in_dim: int, dim: int = 128, pool: int = 4, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = rng.standard_normal((in_dim, dim * pool)).astype(np.float32) / np.sqrt(in_dim)
        self.dim, self.pool = dim, pool

    def __call__(self, x: np.ndarray) -> np.ndarray:
        h = np.maximum(x / 128.0 @ self.weights, 0.0)
        return h.reshape(len(x), self.dim, self.pool).mean(axis=2)
