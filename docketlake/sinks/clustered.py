"""A stored dataset laid out so that looking up one court or one decision year reads few of its files.

Rows are cut into slabs by court and each slab into pieces by decision date, one
file each, so the smallest and largest values that Parquet keeps of a file rule
it out for most lookups of either kind.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.schema import UNIFIED_COLUMNS
from docketlake.sources.dataset import conform, parquet_scan

#: Rows looked at for each file, to find where slabs and pieces end.
SAMPLE = 200


def _bounds(keys: list[tuple], parts: int) -> list[tuple]:
    """Keys that cut the sorted ``keys`` into equal parts."""
    keys = sorted(keys)
    return [keys[i * len(keys) // parts] for i in range(1, parts)] if keys else []


def _part(bounds: list[tuple], key: list[Column]) -> Column:
    """How many of the bounds a row's key reaches."""
    reached = [F.struct(*key) >= F.struct(*map(F.lit, b)) for b in bounds]
    return reduce(Column.__add__, (r.cast("int") for r in reached), F.lit(0))


def write_clustered(spark: SparkSession, rows: DataFrame, path: str, files: int) -> None:
    """Write unified rows as a Parquet dataset of ``files`` files, or fewer if there are few rows.

    Where slabs and pieces end is told by a sample of a fixed size for each
    file; rows of one court and date are told apart by a hash, so a court with
    much of the table fills several slabs.
    """
    keyed = conform(rows).withColumns({
        "_court": F.coalesce("court", F.lit("")), "_date": F.coalesce("decision_date", F.lit("")), "_hash": F.xxhash64(*UNIFIED_COLUMNS),
    })
    count = rows.count()
    files = max(min(files, count), 1)
    looked_at = keyed.select("_court", "_date", "_hash").sample(min(1.0, SAMPLE * files / max(count, 1)), seed=1)
    sample = [tuple(r) for r in looked_at.collect()]
    slabs = math.isqrt(files)
    cuts = _bounds(sample, slabs)
    groups: list[list[tuple]] = [[] for _ in range(slabs)]
    for court, date, digest in sample:
        groups[bisect_right(cuts, (court, date, digest))].append((date, court, digest))
    slab, tile, first = _part(cuts, [F.col(c) for c in ("_court", "_date", "_hash")]), F.lit(0), 0
    for number, group in enumerate(groups):
        pieces = files // slabs + (number < files % slabs)
        piece = _part(_bounds(group, pieces), [F.col(c) for c in ("_date", "_court", "_hash")])
        tile = F.when(F.col("_slab") == number, piece + first).otherwise(tile)
        first += pieces
    placed = keyed.withColumn("_slab", slab).withColumn("_tile", tile.cast("int"))
    placed.repartitionById(files, F.col("_tile")).select(*UNIFIED_COLUMNS).write.parquet(path)


def lookups(spark: SparkSession, path: str) -> DataFrame:
    """For each court and decision year: its rows, and how many files their value ranges leave to read.

    Columns: kind ('court' or 'decision_year'), value, row_count, files_read.
    The ranges, one per file, are few.
    """
    stored = parquet_scan(spark, path)
    ends = [f(c).alias(f"{n}_{c}") for c in ("court", "decision_date") for f, n in ((F.min, "least"), (F.max, "most"))]
    file = F.col("_metadata.file_path")
    ranges = [r.asDict() for r in spark.read.parquet(path).groupBy(file).agg(*ends).collect()]
    year = F.regexp_extract("decision_date", "^[0-9]{4}", 0)
    found = []
    for kind, value, column in (("court", F.col("court"), "court"), ("decision_year", F.when(year != "", year), "decision_date")):
        counted = stored.select(value.alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("row_count"))
        width = 4 if kind == "decision_year" else None
        inside = [
            ((F.col("value") >= r[f"least_{column}"][:width]) & (F.col("value") <= r[f"most_{column}"])).cast("bigint")
            for r in ranges if r[f"least_{column}"] is not None
        ]
        found.append(counted.select(F.lit(kind).alias("kind"), "value", "row_count", reduce(Column.__add__, inside, F.lit(0).cast("bigint")).alias("files_read")))
    return found[0].unionByName(found[1])
