"""Exact nearest neighbours in any number of dimensions, without comparing points that lie far apart.

Every member is put in the cell of its nearest pivot (a sample of the members; Lu et al. 2012). A
query first searches one block of its own cell, which bounds how far its neighbours can be. The
triangle inequality then rules out every cell whose members must all be farther away, and only the
other cells are searched. Cells are searched in blocks of bounded size, and a block that many queries
visit is copied for as many groups of them, so no task grows with the data. Equal vectors count as
one query and one member, of which only the first ids can matter.

How much is ruled out depends on the data. Where neighbours are much nearer than other points, few cells
are searched; where all distances are alike, as noise in many dimensions makes them, most are. A query moves to
each block that it searches, so such data wants few large cells.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_tabular.session import run_dir
from spark_tabular.sources.storage import save_attempt

#: Pivots at most; their distances to a batch of queries are held in memory.
PIVOTS = 2048
#: Members that a cell has on average, up to that number of pivots.
CELL = 1024
#: Members of a block, and queries that one task compares with it.
BLOCK = 4096
QUERIES = 1 << 16
NEAR = "array<struct<distance: double, id: bigint>>"


def _saved(df: DataFrame, label: str) -> DataFrame:
    path = save_attempt(df, run_dir(df.sparkSession, "neighbors", label))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances by a matrix product, which rounds them to about 1e-14 of the squared lengths."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0.0)


def _nearest_in_block(queries: pd.DataFrame, members: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(queries) and len(members):
        m, ids = _matrix(members["vector"]), members["ids"].to_numpy()
        first, most = np.array([i[0] for i in ids]), min(k, len(members))
        slack = 1e-12 * (m * m).sum(axis=1).max()
        # Distances of one step, 16 MB.
        step = max(1, (1 << 21) // len(members))
        for start in range(0, len(queries), step):
            q = _matrix(queries["vector"].iloc[start:start + step])
            rough = _squares(q, m)
            cut = np.partition(rough, most - 1, axis=1)[:, most - 1] + slack + 1e-12 * (q * q).sum(axis=1)
            for row, limit, point in zip(rough, cut, q):
                close = np.flatnonzero(row <= limit)
                exact = np.sqrt(((m[close] - point) ** 2).sum(axis=1))
                order = np.lexsort((first[close], exact))[:k]
                near = sorted((float(exact[i]), int(x)) for i in order for x in ids[close[i]])[:k]
                found.append([{"distance": d, "id": x} for d, x in near])
    return pd.DataFrame({"query": queries["query"], "near": pd.Series(found, dtype=object)})


def _search(visits: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest members in each visited block: ``query`` and ``near``."""
    crowd = visits.groupBy("cell", "part").agg(F.ceil(F.count(F.lit(1)) / QUERIES).cast("int").alias("groups"))
    visits = visits.join(crowd, ["cell", "part"]).withColumn("of", F.pmod(F.xxhash64("query"), "groups").cast("int"))
    copies = members.join(crowd, ["cell", "part"]).withColumn("of", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    by = ["cell", "part", "of"]
    return visits.select(*by, "query", "vector").groupBy(*by).cogroup(copies.select(*by, "ids", "vector").groupBy(*by)).applyInPandas(
        lambda q, m: _nearest_in_block(q, m, k), f"query bigint, near {NEAR}")


class _Cells:
    """What is known of each cell: its pivot, its members' number, least and greatest distance, and its blocks."""

    def __init__(self, pivots: np.ndarray, stats: list, k: int) -> None:
        self.pivots, self.k = pivots, k
        self.count, self.inner, self.outer, self.parts = np.zeros(len(pivots), int), *np.zeros((2, len(pivots))), np.zeros(len(pivots), int)
        for r in stats:
            self.count[r.cell], self.inner[r.cell], self.outer[r.cell], self.parts[r.cell] = r.ids, r.inner, r.outer, r.parts
        self.apart = np.sqrt(_squares(pivots, pivots))

    def to_visit(self, vectors: np.ndarray, own: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Which cells (columns) may hold one of the nearest members of each vector (rows)."""
        gap = np.sqrt(_squares(vectors, self.pivots))
        farthest = np.where(self.count > 0, gap + self.outer, np.inf)
        order = np.argsort(farthest, axis=1)
        enough = (np.cumsum(self.count[order], axis=1) >= self.k).argmax(axis=1)
        bound = farthest[np.arange(len(own)), order[np.arange(len(own)), enough]]
        bound = np.where(self.count.sum() >= self.k, bound, np.inf)
        home = gap[np.arange(len(own)), own][:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            # A member of another cell lies beyond the plane halfway between both pivots.
            beyond = np.nan_to_num((gap ** 2 - home ** 2) / (2 * self.apart[own]), nan=0.0, posinf=0.0, neginf=0.0)
        least = np.maximum.reduce([gap - self.outer, self.inner - gap, beyond])
        slack = 1e-5 * (1 + np.sqrt((vectors ** 2).sum(axis=1)).max() + np.sqrt((self.pivots ** 2).sum(axis=1)).max())
        return (least <= np.minimum(reach, bound)[:, None] + slack) & (self.count > 0)


def nearest(queries: DataFrame, members: DataFrame, k: int, cell: int | None = None) -> DataFrame:
    """The ``k`` nearest members of each query, all if there are fewer: ``id`` and ``near``.

    Both tables have ``id`` (long, unique) and ``vector`` (finite numbers, of one length). ``near`` lists the
    Euclidean ``distance`` and ``id`` of the members, by distance and then id. A query that is also a
    member is its own neighbour. ``cell`` is how many members a cell has on average, if not ``CELL``; it changes how
    much is moved and compared, never the result.
    """
    spark = queries.sparkSession
    block = BLOCK if cell is None else 2 * cell
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    members = members.select("id", "vector").withColumn("n", first).where(F.col("n") <= k)
    members = _saved(members.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "members")
    size = min(PIVOTS, members.count() // (cell or CELL) + 8)
    chosen = members.select("vector", F.xxhash64("vector").alias("h")).orderBy("h", "vector").limit(size).collect()
    if not chosen:
        return queries.select("id", F.array().cast(NEAR).alias("near"))
    pivots = np.array([r.vector for r in chosen], float)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                squares = _squares(_matrix(batch["vector"]), pivots)
                yield batch.assign(cell=squares.argmin(axis=1).astype("int32"), gap=np.sqrt(squares.min(axis=1)))

    def placed(df: DataFrame) -> DataFrame:
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
        return df.mapInPandas(place, f"{kinds}, cell int, gap double")

    members = _saved(placed(members), "placed-members")
    stats = members.groupBy("cell").agg(F.sum(F.size("ids")).alias("ids"), F.min("gap").alias("inner"), F.max("gap").alias("outer"),
                                        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts")).collect()
    cells = _Cells(pivots, stats, k)
    # One row per pivot: a bounded table.
    parts = F.broadcast(spark.createDataFrame([(r.cell, r.parts) for r in stats], "cell int, parts int"))
    members = members.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("vector"), "parts").cast("int"))
    members = _saved(members.select("cell", "part", "ids", "vector"), "blocks")

    alike = _saved(queries.groupBy("vector").agg(F.min("id").alias("query")), "queries")
    asked = placed(alike).join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("vector"), "parts").cast("int"))
    asked = _saved(asked.select("query", "vector", "cell", "part"), "placed-queries")
    here = _saved(_search(asked, members, k), "own-block")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.iloc[start:start + 256]
                rows, to = np.nonzero(cells.to_visit(_matrix(some["vector"]), some["cell"].to_numpy(), some["reach"].to_numpy()))
                times = cells.parts[to]
                rows, to = np.repeat(rows, times), np.repeat(to, times)
                part = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
                other = (to != some["cell"].to_numpy()[rows]) | (part != some["part"].to_numpy()[rows])
                yield pd.DataFrame({"query": some["query"].to_numpy()[rows], "vector": some["vector"].to_numpy()[rows],
                                    "cell": to.astype("int32"), "part": part.astype("int32")})[other]

    reach = F.when(F.size("near") >= k, F.element_at("near", -1)["distance"]).otherwise(float("inf"))
    kind = alike.schema["vector"].dataType.simpleString()
    visits = asked.join(here, "query").select("query", "vector", "cell", "part", reach.alias("reach"))
    visits = _saved(visits.mapInPandas(spread, f"query bigint, vector {kind}, cell int, part int"), "visits")
    found = here.unionByName(_search(visits, members, k)).groupBy("query").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    return queries.select("id", "vector").join(alike, "vector").join(found, "query").select("id", "near")


def knn_mean(train: DataFrame, queries: DataFrame, features: Sequence[str], key: str, label: str, k: int = 25) -> DataFrame:
    """(key, y_pred) = mean label of the k nearest training rows (ties to the smaller key);
    all of them when the training set has fewer than k rows. ``features`` are already scaled."""
    point = F.array(*[F.col(f).cast("double") for f in features]).alias("vector")
    near = nearest(queries.select(F.col(key).alias("id"), point), train.select(F.col(key).alias("id"), point), k)
    votes = near.select(F.col("id").alias("of"), F.explode_outer("near.id").alias(key)).join(train.select(key, label), key, "left")
    return votes.groupBy(F.col("of").alias(key)).agg(F.avg(label).alias("y_pred"))
