"""Nearest neighbours by inner product, as a join of matrix blocks.

Queries and candidates are dealt into blocks, and every pair of blocks is one
tile of the product matrix. In a tile, vectors are rounded to 8-bit integers,
whose products give each inner product up to a known error. Only pairs that can
still be among the best are computed in double precision, and the best of all
tiles are merged in heaps. The error bounds are proven, so nothing near is lost.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Queries and candidates in a tile, about; a tile's matrix takes 32 MB.
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192

FOUND = "query_id long, vec_id long, score double"


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit integers and the step of each row, so that integers times step is near the row."""
    step = np.abs(vectors).max(axis=1, keepdims=True) / 127
    return np.rint(vectors / step).astype(np.int8), step


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` nearest of a tile's candidates to each of its queries, ties to smaller ids."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    # of equal vectors only the first k + 1 can be among the nearest (one may be the query itself)
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    seen = pd.Series(same.ravel()).groupby(same.ravel()).cumcount().to_numpy()
    ids, vectors = ids[seen <= k], vectors[seen <= k]

    q, q_step = rounded(queries)
    c, c_step = rounded(vectors)
    exact = np.float32 if q.shape[1] <= 1024 else np.float64  # sums of 8-bit products stay whole numbers
    near = (q.astype(exact) @ c.astype(exact).T) * (q_step * c_step.T)
    # the rounding moves each number by half a step at most
    error = (q_step / 2 * np.abs(vectors).sum(axis=1) + np.abs(q * q_step).sum(axis=1, keepdims=True) * c_step.T / 2) * (1 + 1e-6)
    near[query_ids[:, None] == ids] = -np.inf
    least = near - error
    kth = np.partition(least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
    for row, query_id in enumerate(query_ids.tolist()):
        at = np.flatnonzero((near[row] + error[row] >= kth[row]) & (ids != query_id))
        scores = (queries[row] * vectors[at]).sum(axis=1)
        for minus, vec_id in heapq.nsmallest(k, zip((-scores).tolist(), ids[at].tolist(), strict=True)):
            yield query_id, vec_id, -minus


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest.

    Both inputs have ``vec_id`` and ``embedding``. A vector is never found for
    its own id. Vectors that are NULL, empty or zero, or hold a NULL or
    non-finite number, take no part, nor do rows without ``vec_id``. Vectors of
    different lengths are never compared. Rows that repeat an id and its vector
    count once.
    """

    def sound(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))

    targets, asked = sound(vectors), sound(queries)
    rows, columns = asked.count() // QUERY_BLOCK + 1, targets.count() // CANDIDATE_BLOCK + 1

    def dealt(part: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        """Each vector in its own block, once for every block of the other side."""
        return part.select(
            "*",
            F.size("embedding").alias("length"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_n)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_n - 1).cast("long"))).alias(other),
        )

    tiles = dealt(asked, "row", rows, "column", columns).withColumn("asked", F.lit(True)).unionByName(
        dealt(targets, "column", columns, "row", rows).withColumn("asked", F.lit(False))
    )

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates(["vec_id", "asked"]) if tile.duplicated(["vec_id", "asked"]).any() else tile
        ask, give = tile[tile["asked"]], tile[~tile["asked"]]
        if ask.empty or give.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        sides = (x for part in (ask, give) for x in (part["vec_id"].to_numpy(np.int64), np.stack(part["embedding"].to_list())))
        return pd.DataFrame(nearest_in_tile(*sides, k), columns=["query_id", "vec_id", "score"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query_id, vec_id, score in zip(batch["query_id"].tolist(), batch["vec_id"].tolist(), batch["score"].tolist(), strict=True):
                heap = heaps.setdefault(query_id, [])
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec_id))
                else:
                    heapq.heappushpop(heap, (score, -vec_id))
        for query_id, heap in heaps.items():
            best = sorted(heap, reverse=True)
            yield pd.DataFrame(
                {"query_id": query_id, "rank": range(1, len(best) + 1), "vec_id": [-v for _, v in best], "score": [s for s, _ in best]}
            )

    found = tiles.groupBy("length", "row", "column").applyInPandas(search, FOUND)
    return found.repartition("query_id").mapInPandas(merge, "query_id long, rank int, vec_id long, score double")
