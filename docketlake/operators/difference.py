"""Which rows two datasets don't share, repeats included.

Rows are first dealt into buckets by a hash, and each bucket of either side is
reduced to a digest that doesn't depend on order.  Only rows of buckets whose
digests differ are compared, so two datasets that are nearly the same are read
but hardly shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.schema import UNIFIED_COLUMNS
from docketlake.sources.dataset import conform

BUCKETS = 1 << 16


def _digests(rows: DataFrame, name: str) -> DataFrame:
    """Per bucket the number of its rows and two sums over their hashes."""
    apart = F.shiftrightunsigned(F.xxhash64(F.lit(1), "digest"), 24)
    return rows.groupBy("bucket").agg(F.struct(F.count(F.lit(1)), F.bit_xor("digest"), F.sum(apart)).alias(name))


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct unified rows with different numbers of copies: the ten columns, copies_before and copies_after.

    NULL equals NULL, and '' is not NULL.
    """
    null = F.concat(*(F.col(c).isNull().cast("string") for c in UNIFIED_COLUMNS))  # a hash passes over NULLs
    sides = [
        conform(side).withColumn("digest", F.xxhash64(null, *UNIFIED_COLUMNS)).withColumn("bucket", F.pmod("digest", F.lit(BUCKETS)))
        for side in (before, after)
    ]
    old, new = (_digests(side, name) for side, name in zip(sides, ("old", "new"), strict=True))
    changed = F.broadcast(old.join(new, "bucket", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("bucket"))
    copies = [
        side.join(changed, "bucket", "left_semi").select(*UNIFIED_COLUMNS, F.lit(a).alias("a"), F.lit(1 - a).alias("b"))
        for side, a in zip(sides, (1, 0), strict=True)
    ]
    counted = copies[0].unionByName(copies[1]).groupBy(*UNIFIED_COLUMNS)
    return counted.agg(F.sum("a").alias("copies_before"), F.sum("b").alias("copies_after")).where("copies_before <> copies_after")
