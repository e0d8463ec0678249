"""Exact top-k search by inner product as a Voronoi join.

Vectors are grouped by their nearest pivot.  Summaries of the groups bound how
far the k-th best match of a query can be, and these bounds say which data
vectors a group of queries may need.  Only those are copied to the group, whose
searches are then solved locally and merged.

The largest inner product is the smallest Euclidean distance once each data
vector gets one more component that brings all of them to the same length, so
the triangle inequality applies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.llm.frames import stored

PIVOTS = 64
GROUP_QUERIES = 512  # queries solved together
CHUNK_VECTORS = 16_384  # data vectors that one local search holds
SLACK = 1e-6  # relative; bounds are widened by it against rounding


def integer_vectors(vectors: DataFrame, scale: int = 1024, id_col: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``v``, each component times ``scale`` rounded down.

    Rows whose id or vector is null, or whose vector holds a null or non-finite
    component, are left out.
    """
    x = F.col(column)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("v"),
    )


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled with zeros."""
    if len(column) and all(len(v) == width for v in column):
        return np.stack(column.to_numpy()).astype(np.int64, copy=False)
    out = np.zeros((len(column), width), np.int64)
    for i, v in enumerate(column):
        out[i, : len(v)] = v
    return out


def _distances(x: np.ndarray, last: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances from vectors with the added component ``last`` to the pivots, which have it too."""
    y = np.column_stack([x.astype(np.float64), last])
    squares = (y**2).sum(1)[:, None] + (pivots**2).sum(1)[None, :] - 2 * y @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where that is exact too, which is faster."""
    if q.size and x.size and float(np.abs(q).max()) * float(np.abs(x).max()) * q.shape[1] < 2**53:
        return (q.astype(np.float64) @ x.T.astype(np.float64)).astype(np.int64)
    return q @ x.T


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Positions of the k best scores, ties to the smaller id, without the query's own row."""
    allowed = np.flatnonzero(ids != own)
    s = scores[allowed]
    if len(s) > k:
        edge = np.partition(s, len(s) - k)[len(s) - k]
        allowed = allowed[s >= edge]
        s = scores[allowed]
    return allowed[np.lexsort((ids[allowed], -s))[:k]]


def top_k_products(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and the integer vector ``v``; the SQL condition
    ``is_query`` marks the queries.  A query's own id is no match of it.  Ties
    go to the smaller id, and a query with fewer than ``k`` candidates gets all
    of them.  Vectors of unequal length are compared as if filled with zeros.
    An empty table gives an empty table.
    """
    data = stored(vectors, "vectors")
    norms = F.aggregate("v", F.lit(0.0), lambda a, c: a + c.cast("double") * c)
    size = data.agg(F.max(norms).alias("norm"), F.max(F.size("v")).alias("width"), F.count(F.lit(1)).alias("n"),
                    F.count(F.when(F.expr(is_query), 1)).alias("queries")).first()
    if not size["queries"]:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    longest, width = size["norm"], size["width"]

    picked = data.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).toPandas()
    base = np.unique(_matrix(picked["v"], width), axis=0)
    pivots = np.column_stack([base, np.sqrt(np.maximum(longest - (base.astype(float) ** 2).sum(1), 0))])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = _matrix(b["v"], width)
            far = _distances(x, np.sqrt(np.maximum(longest - (x.astype(float) ** 2).sum(1), 0)), pivots)
            cell = far.argmin(1)
            yield pd.DataFrame({"vec_id": b["vec_id"], "x": [r.tobytes() for r in x], "cell": cell, "far": far[np.arange(len(x)), cell]})

    placed = stored(data.select("vec_id", "v").mapInPandas(place, "vec_id long, x binary, cell int, far double"), "cells")

    # Summary of a cell: the distances of its k + 1 members nearest to the pivot (one may be the query itself).
    near = placed.select("cell", "far", F.row_number().over(Window.partitionBy("cell").orderBy("far")).alias("at"))
    near = near.where(F.col("at") <= k + 1).toPandas()
    near_cell, near_far = near["cell"].to_numpy(), near["far"].to_numpy()

    # Cells of queries are joined into groups around the first pivots, and large groups are split.
    leaders = pivots[: max(1, min(len(pivots), -(-size["queries"] // GROUP_QUERIES)))]

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            q = _matrix(b["v"], width)
            far = _distances(q, np.zeros(len(q)), pivots)
            reach = np.sort(far[:, near_cell] + near_far[None, :], axis=1)
            reach = reach[:, min(k, reach.shape[1] - 1)] if reach.shape[1] > k else np.full(len(q), np.inf)
            reach = reach * (1 + SLACK) + SLACK
            group = _distances(q, np.zeros(len(q)), leaders).argmin(1)
            yield pd.DataFrame({"query_id": b["vec_id"], "q": [r.tobytes() for r in q], "grp": group,
                                "low": list(far - reach[:, None]), "high": list(far + reach[:, None])})

    bounded = data.where(is_query).select("vec_id", "v").dropDuplicates(["vec_id"]).mapInPandas(
        bound, "query_id long, q binary, grp int, low array<double>, high array<double>"
    )
    bounded = stored(bounded, "queries")
    limits = bounded.select("grp", F.posexplode(F.arrays_zip("low", "high")).alias("cell", "r"))
    limits = limits.groupBy("grp", "cell").agg(F.min("r.low").alias("low"), F.max("r.high").alias("high")).toPandas()
    low, high = np.full((len(leaders), len(pivots)), np.inf), np.full((len(leaders), len(pivots)), -np.inf)
    low[limits["grp"], limits["cell"]], high[limits["grp"], limits["cell"]] = limits["low"], limits["high"]
    counts = {r["grp"]: r["count"] for r in bounded.groupBy("grp").count().collect()}
    splits = {g: -(-n // GROUP_QUERIES) for g, n in counts.items()}
    chunks = -(-size["n"] // CHUNK_VECTORS)

    # Copy each data vector to the groups that may need it.
    wanted = F.array(*[F.array(*[F.struct(F.lit(g).alias("grp"), F.lit(float(low[g, c])).alias("low"), F.lit(float(high[g, c])).alias("high"))
                                 for g in sorted(splits)]) for c in range(len(pivots))])
    parts = F.array(*[F.lit(splits.get(g, 1)) for g in range(len(leaders))])
    near_enough = F.filter(F.get(wanted, F.col("cell")), lambda w: (F.col("far") * (1 + SLACK) + SLACK >= w["low"]) & (F.col("far") * (1 - SLACK) - SLACK <= w["high"]))
    chunk_of = F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")
    copies = placed.select("vec_id", "x", chunk_of.alias("chunk"), F.explode(F.transform(near_enough, lambda w: w["grp"])).alias("grp"))
    copies = copies.select("vec_id", "x", "chunk", "grp", F.explode(F.sequence(F.lit(0), F.get(parts, F.col("grp")) - 1)).alias("part"))
    asked = bounded.select(
        "query_id", "q", "grp", F.pmod(F.xxhash64("query_id"), F.get(parts, F.col("grp"))).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"),
    )

    def solve(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int]] = []
        if len(queries) and len(found):
            x = np.frombuffer(b"".join(found["x"]), np.int64).reshape(len(found), width)
            q = np.frombuffer(b"".join(queries["q"]), np.int64).reshape(len(queries), width)
            ids = found["vec_id"].to_numpy()
            for at in range(0, len(q), 128):
                scores = _products(q[at : at + 128], x)
                for own, row in zip(queries["query_id"].to_numpy()[at : at + 128], scores, strict=True):
                    out += [(own, ids[i], row[i]) for i in _best(row, ids, own, k)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["grp", "part", "chunk"]
    local = asked.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInPandas(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
