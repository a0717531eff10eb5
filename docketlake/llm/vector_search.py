"""Exact top-k search by inner product.

Tiles of queries are multiplied with tiles of the searched vectors, each
product keeps a query's best rows of that tile, and these short lists are
merged up a tree until one per query is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlake.llm.tiles import meet, tiles, usable

#: Lists merged into one at each node of the tree.
FAN_IN = 16
#: Whole numbers up to here are exact in double precision.
EXACT = 1 << 53


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest scores of each row, all columns if fewer; ties go to the lower column."""
    k = min(k, scores.shape[1])
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
    above = scores > least
    room = k - above.sum(1, keepdims=True)
    level = scores == least
    return np.nonzero(above | (level & (np.cumsum(level, axis=1) <= room)))


def _top_of_tile(k: int):
    def compare(queries: dict, shard: dict) -> pa.Table:
        from docketlake.llm.tiles import unpack

        (q, a), (v, b) = unpack(queries), unpack(shard)
        most, nothing = np.abs(a).max() * np.abs(b).max() * a.shape[1], -np.inf
        large, found = most >= EXACT, []
        if large:
            nothing = -np.iinfo(np.int64).max
            whole = b.astype(np.int64).T
        for low in range(0, len(q), 256):
            scores = a[low : low + 256] @ b.T
            own = v[None, :] == q[low : low + 256, None]
            if large:
                if (np.abs(scores[~own]) + most * a.shape[1] / EXACT >= 2.0**63).any():
                    raise OverflowError("a score doesn't fit in 64 bits")
                scores = a[low : low + 256].astype(np.int64) @ whole  # exact, as sums that overflow on the way come back
            scores[own] = nothing
            row, column = _best(scores, k)
            real = scores[row, column] != nothing
            row, column = row[real], column[real]
            found.append((q[low + row], v[column], scores[row, column].astype(np.int64)))
        ids, near, score = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"query_id": ids, "node": np.full(len(ids), shard["shard"], np.int32), "near_id": near, "score": score})

    return compare


def top_k(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 5, tile: int = 8192) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each query: ``query_id``, ``rank`` from 1, ``near_id`` and ``score``.

    Components must be whole numbers; scores are exact, ties go to the smaller
    key.  A query is not compared with rows of its own key, nor with vectors of
    another length.  Vectors that are null, empty or hold null or non-finite
    components take no part; repeated queries count once, repeated rows each
    time.  With fewer than ``k`` rows to find, all are returned.
    """
    asked = queries.where(usable(vector)).dropDuplicates([key])
    shards = tiles(vectors.where(usable(vector)), key, vector, tile, "shard")
    lists = meet(
        tiles(asked, key, vector, tile, "block"), shards, _top_of_tile(k), "query_id long, node int, near_id long, score long"
    )
    nodes = shards[1]
    while True:
        nodes = -(-nodes // FAN_IN)
        lists = lists.withColumn("node", F.floor(F.col("node") / FAN_IN).cast("int"))
        best = Window.partitionBy("query_id", "node").orderBy(F.desc("score"), "near_id")
        lists = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if nodes == 1:
            return lists.select("query_id", "rank", "near_id", "score")
        lists = lists.drop("rank")
