"""Vectors in tiles: matrices of bounded size that tasks compare tile by tile.

Comparing a set of queries with all rows is work for matrix products, not row
pairs.  Rows are dealt evenly into tiles; every tile of queries then meets
every tile of the searched rows in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Tasks that compare tiles at most; each takes several pairs if there are more.
MOST_TASKS = 10_000


def usable(vector: str) -> Column:
    """True for vectors with at least one component and no null or non-finite one."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def tiles(df: DataFrame, key: str, vector: str, rows: int, name: str) -> tuple[DataFrame, int]:
    """``df`` in tiles of about ``rows`` vectors, and how many; the column ``name`` numbers them from 0.

    A tile holds its vectors as a matrix of doubles in ``data``, their keys in
    ``ids`` and their length in ``width``; vectors of other lengths share the
    number but not the tile.
    """
    count = max(1, -(-df.count() // rows))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts = None, {}
        for batch in batches:
            number = batch.column(2)[0].as_py() if len(batch) else number
            flat, sizes = batch.column(1).flatten().to_numpy(zero_copy_only=False), np.diff(batch.column(1).offsets.to_numpy())
            ids, starts = batch.column(0).to_numpy(), np.cumsum(sizes) - sizes
            for width in np.unique(sizes):
                own = np.flatnonzero(sizes == width)
                parts.setdefault(int(width), []).append((ids[own], flat[starts[own][:, None] + np.arange(width)]))
        for width, found in parts.items():
            ids, data = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(ids, kind="stable")
            columns = [[number], [width], [ids[order].tobytes()], [data[order].astype(np.float64).tobytes()]]
            types = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, types)], [name, "width", "ids", "data"])

    dealt = df.select(F.col(key).cast("long"), F.col(vector).cast("array<double>")).repartition(count)
    packed = dealt.withColumn("number", F.spark_partition_id())
    return packed.mapInArrow(pack, f"{name} int, width int, ids binary, data binary"), count


def unpack(tile: dict) -> tuple[np.ndarray, np.ndarray]:
    """Keys and matrix of one tile row."""
    return np.frombuffer(tile["ids"], np.int64), np.frombuffer(tile["data"]).reshape(-1, tile["width"])


def meet(
    queries: tuple[DataFrame, int], shards: tuple[DataFrame, int], compare: Callable[[dict, dict], pa.Table], schema: str
) -> DataFrame:
    """Rows of ``compare`` for every pair of a tile numbered ``block`` with one numbered ``shard``, of one width."""
    (left, blocks), (right, parts) = queries, shards
    left = left.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = right.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def of_pair(a: pa.Table, b: pa.Table) -> pa.Table:
        found = [compare(x, y) for x in a.to_pylist() for y in b.to_pylist() if x["width"] == y["width"]]
        return pa.concat_tables(found) if found else empty

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    empty = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    # Pairs are few and heavy, so they are dealt to tasks by number, not by size.
    left, right = (side.repartition(min(blocks * parts, MOST_TASKS), "block", "shard") for side in (left, right))
    return left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInArrow(of_pair, schema)
