"""Per-stay summaries and step layouts of a clean panel."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_tabular.sources.tables import MEASURES

SUMMARY_STATS = ["n", "avg", "min", "max", "diff"]
SUMMARY_VALUES = [f"value_{s}" for s in (*SUMMARY_STATS, "slope")]


def _numbers(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """The columns as a matrix, with NaN where a value is missing."""
    return np.column_stack([table[c].to_numpy() for c in columns])


def _largest(column: pa.ChunkedArray, starts: np.ndarray) -> pa.Array:
    """The largest value of each run of rows, missing if the run has none."""
    coded = column.combine_chunks().dictionary_encode()
    kinds = coded.dictionary.take(pa.compute.sort_indices(coded.dictionary))
    place = np.append(np.argsort(pa.compute.sort_indices(coded.dictionary).to_numpy()), -1)
    best = np.maximum.reduceat(place[coded.indices.fill_null(len(kinds)).to_numpy()], starts)
    return kinds.take(pa.array(best, mask=best < 0))


def _summarize(table: pa.Table, measures: Sequence[str], key: str, steps: int, keep: Sequence[str]) -> pa.RecordBatch:
    """One row per stay, for whole stays whose rows follow each other."""
    ids = table[key].combine_chunks()
    codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    stay = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes))))

    def total(x: np.ndarray) -> np.ndarray:
        return np.add.reduceat(x, starts, axis=0)

    x, t, age = _numbers(table, measures), _numbers(table, ["_t"]), _numbers(table, ["_age"])
    here = ~np.isnan(x)
    n = total(here.astype(float))
    with np.errstate(divide="ignore", invalid="ignore"):
        ages = total(np.nan_to_num(age, nan=0.0, posinf=np.inf, neginf=-np.inf)) / total((~np.isnan(age)).astype(float))
        mean = total(np.where(here, x, 0.0)) / n
        low, high = (f.reduceat(np.where(here, x, end), starts, axis=0) for f, end in ((np.minimum, np.inf), (np.maximum, -np.inf)))
        timed = here & ~np.isnan(t)
        n_timed = total(timed.astype(float))
        dt = np.where(timed, t - (total(np.where(timed, t, 0.0)) / n_timed)[stay], 0.0)
        spread = total(dt * dt)
        slope = np.where(high == low, 0.0, total(np.where(timed, dt * (x - mean[stay]), 0.0)) / spread)
        diff = high - low
    none = n == 0
    ends = pa.array(np.arange(len(starts) + 1, dtype="int32") * len(measures))
    values = [pa.ListArray.from_arrays(ends, pa.array(v.ravel(), mask=m.ravel())) for v, m in (
        (n / steps, np.zeros_like(none)), (mean, none), (low, none), (high, none), (diff, none), (slope, ~(spread > 0)))]
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(starts)), pa.array(ages[:, 0], from_pandas=True), *values, *[_largest(table[c], starts) for c in keep]],
        names=[key, "age", *SUMMARY_VALUES, *keep])


def stay_summaries(panel: DataFrame, measures: Sequence[str] = MEASURES, key: str = "pid", static: str = "Age",
                   steps: int = 12, time: str = "Time", keep: Sequence[str] = ()) -> DataFrame:
    """Per stay: age, then arrays value_n, value_avg, value_min, value_max, value_diff and value_slope with an entry for
    each of ``measures``, then the stay's largest value of each column in ``keep``.

    The panel is shuffled and sorted by stay, one row per hour. A task then summarizes some thousand rows at a time, so
    it holds no table of all its stays and measures; rows of a stay that the next batch may go on with wait for it.
    The slope is missing with fewer than two values and exactly 0 when all of them are equal.
    """
    rows = panel.repartition(key).sortWithinPartitions(key).select(
        key, F.col(time).cast("double").alias("_t"), F.col(static).cast("double").alias("_age"),
        *[F.col(m).cast("double").alias(m) for m in measures], *keep)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(key)
            last = ids[-1].as_py()
            if waiting and waiting[-1].column(key)[-1].as_py() == last:
                waiting.append(batch)
                continue
            same = ids.is_null() if last is None else pa.compute.equal(ids, last).fill_null(False)
            begin = pa.compute.index(same, True).as_py()
            if waiting or begin:
                yield _summarize(pa.Table.from_batches([*waiting, batch.slice(0, begin)]), measures, key, steps, keep)
            waiting = [batch.slice(begin)]
        if waiting:
            yield _summarize(pa.Table.from_batches(waiting), measures, key, steps, keep)

    kinds = {f.name: f.dataType.simpleString() for f in panel.schema}
    numbers = ", ".join(f"{c} array<double>" for c in SUMMARY_VALUES)
    return rows.mapInArrow(summarize, ", ".join([f"`{key}` {kinds[key]}", "age double", numbers, *[f"`{c}` {kinds[c]}" for c in keep]]))


def by_measure(summaries: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """The rows of :func:`stay_summaries` with one row per stay and measure, and a value in place of each array."""
    names = F.array(*[F.lit(m) for m in measures]).alias("measure")
    return summaries.select(*[c for c in summaries.columns if c not in SUMMARY_VALUES], F.inline(F.arrays_zip(names, *SUMMARY_VALUES)))


def entity_summary(panel: DataFrame, measures: Sequence[str] = MEASURES, key: str = "pid", static: str = "Age",
                   steps: int = 12, time: str = "Time", keep: Sequence[str] = ()) -> DataFrame:
    """The summaries of :func:`stay_summaries` per stay and measure: every stay gets all measures."""
    rows = by_measure(stay_summaries(panel, measures, key, static, steps, time, keep), measures)
    return rows.select(key, "measure", "age", *SUMMARY_VALUES, *keep)


def first_steps(panel: DataFrame, steps: int = 12, key: str = "pid", time: str = "Time", step: str = "step",
                salts: int = 64) -> DataFrame:
    """The first ``steps`` rows of each stay by ascending time, numbered 1..steps in ``step``.

    ``(key, time)`` must be unique. Each stay's rows are first cut into ``salts`` groups by a
    hash of the time and every group keeps its own first ``steps`` rows; the stay's first
    ``steps`` rows are among those, so the numbering window sees at most ``salts * steps`` rows
    per stay and a stay holding a large share of all rows is spread over many tasks.
    """
    salted = panel.withColumn("_salt", F.pmod(F.xxhash64(F.col(time)), F.lit(salts)))
    local = Window.partitionBy(key, "_salt").orderBy(time)
    kept = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= steps).drop("_salt", "_r")
    numbered = kept.withColumn(step, F.row_number().over(Window.partitionBy(key).orderBy(time)))
    return numbered.where(F.col(step) <= steps)
