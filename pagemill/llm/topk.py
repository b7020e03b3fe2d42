"""Exact top-k search by inner product, as a Voronoi join.

Pivots cut the vectors into cells.  A cell is summed up by its pivot p, its
radius r and its size; for a query q every vector x of the cell has
q.p - |q| r <= q.x <= q.p + |q| r.  A cell that holds enough vectors thus
guarantees a k-th best score, and the query is sent only to the cells that
can reach it, where it is solved by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.session import ship_package, stage

PIVOTS = 64
#: Vectors and queries that are multiplied in one task; larger cells and query sets are dealt out in blocks.
DATA_BLOCK, QUERY_BLOCK = 4096, 4096


def scaled(embedding: Column, factor: int = 256) -> Column:
    """floor(factor * x) of every component; null if the vector is null or
    holds a null, infinite or undefined component."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(embedding, lambda x: F.floor(x.cast("double") * factor)))


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.int64).reshape(len(column), -1)


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer products; in floating point where all sums fit it."""
    most = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if most < 1 << 53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def _best(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best of ``data`` but itself, ties to smaller ids."""
    data = data.sort_values("vec_id", kind="stable")
    ids, right = data["vec_id"].to_numpy(), _matrix(data["v"])
    found = []
    for start in range(0, len(queries), 256):
        part = queries.iloc[start:start + 256]
        own = part["query_id"].to_numpy()
        scores = _product(_matrix(part["v"]), right)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1 + len(ids) - len(np.unique(ids))]
        pairs = pd.DataFrame({"query_id": np.repeat(own, order.shape[1]), "vec_id": ids[order].ravel(),
                              "score": np.take_along_axis(scores, order, axis=1).ravel()})
        pairs = pairs[pairs["query_id"] != pairs["vec_id"]]
        found.append(pairs.groupby("query_id", sort=False).head(k))
    return pd.concat(found)


def top_k(data: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS, seed: int = 7) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    vectors of ``data`` with the highest inner product, all if fewer.

    Both tables have ``vec_id`` and ``v``, an array of whole numbers.  A row
    is no answer to the query of its own id.  Rows with a null id or vector
    take no part, nor do vectors whose length is not the most common one.
    Equal scores go to the smaller id.  A query id that repeats is asked once,
    with its smallest vector; repeated data rows count as often as they occur."""
    ship_package(data.sparkSession)
    usable = lambda df: df.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull()).select("vec_id", "v")
    data = usable(data)
    size = data.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims = size["n"] if size else 0
    data = data.where(F.size("v") == dims)
    asked = (usable(queries).where(F.size("v") == dims).groupBy("vec_id").agg(F.min("v").alias("v")))
    centres = np.array([r["v"] for r in data.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(pivots)
                        .select("v").collect()], dtype=float).reshape(-1, max(dims, 1))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), dims).astype(np.int64)
            x = vectors.astype(float)
            cells = ((centres ** 2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)
            gaps = np.sqrt(((x - centres[cells]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([row.tobytes() for row in vectors], pa.binary()),
                 pa.array(cells, pa.int32()), pa.array(gaps)], ["vec_id", "v", "cell", "gap"])

    placed = stage(data.mapInArrow(assign, "vec_id bigint, v binary, cell int, gap double"))
    cells = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("gap").alias("radius"))
             .collect()}
    n = np.array([cells[c]["n"] if c in cells else 0 for c in range(len(centres))])
    radius = np.array([cells[c]["radius"] if c in cells else 0.0 for c in range(len(centres))])
    blocks = -(-n // DATA_BLOCK)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), dims).astype(np.int64)
            x = vectors.astype(float)
            middle, reach = x @ centres.T, np.sqrt((x ** 2).sum(axis=1))[:, None] * radius
            slack = 1e-6 * (1 + np.abs(middle) + reach)
            sure = np.where(n > k, middle - reach - slack, -np.inf).max(axis=1)
            rows, to = np.nonzero((middle + reach + slack >= sure[:, None]) & (n > 0))
            rows, to = np.repeat(rows, blocks[to]), np.repeat(to, blocks[to])
            block = np.arange(len(to)) - np.searchsorted(to + rows * len(centres), to + rows * len(centres))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows)), pa.array([vectors[r].tobytes() for r in rows], pa.binary()),
                 pa.array(to, pa.int32()), pa.array(block, pa.int32())], ["query_id", "v", "cell", "block"])

    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    sent = (asked.mapInArrow(route, "query_id bigint, v binary, cell int, block int")
            .withColumn("asks", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")))
    of_cell = F.element_at(F.array(*[F.lit(int(max(1, b))) for b in blocks] or [F.lit(1)]), F.col("cell") + 1)
    held = (placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), of_cell).cast("int"))
            .withColumn("asks", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).drop("gap"))
    keys = ["cell", "block", "asks"]

    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or data.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return _best(queries, data, k)

    found = (sent.groupBy(*keys).cogroup(held.groupBy(*keys))
             .applyInPandas(solve, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
