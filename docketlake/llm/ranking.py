"""Numbering the rows of each group when one group may hold much of the table.

A window over the group would put a hot group into one task.  Here each group
is cut into slices by a hash of the row's key; rows are numbered inside their
slice, and the slices' counts, a small table, give each slice's first number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024


def number_within(df: DataFrame, group: list[str], key: list[str], name: str, slices: int = SLICES, order: str | None = None) -> DataFrame:
    """Add ``name``: the row's number, from 0, among the rows with equal ``group`` columns.

    Rows are numbered in the order of a hash of ``key``, a shuffled but
    repeatable order, ties by ``key`` itself, or in that of the column
    ``order``, whole numbers from 0.  Null groups are groups too.
    ``df`` is read twice, so an expensive one should be written first.
    """
    keys, groups = [f"key{i}" for i in range(len(key))], [f"group{i}" for i in range(len(group))]
    cut = df.select(
        F.struct(*df.columns).alias("row"),
        *(F.col(c).alias(k) for c, k in zip(key, keys, strict=True)),
        *(F.col(c).alias(g) for c, g in zip(group, groups, strict=True)),
        (F.xxhash64(*key) if order is None else F.col(order)).alias("digest"),
    )
    if order is None:
        cut = cut.withColumn("slice", F.pmod(F.shiftright("digest", 40), F.lit(slices)))
    else:
        last = df.agg(F.max(order)).first()[0] or 0
        cut = cut.withColumn("slice", F.floor(F.col("digest") / (last // slices + 1)))
    counts = cut.groupBy(*groups, "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*groups).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *(F.col(g).alias(f"of_{g}") for g in groups),
        F.col("slice").alias("of_slice"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in (*groups, "slice")]
    inside = Window.partitionBy(*groups, "slice").orderBy("digest", *keys)
    return cut.join(starts, same).select("row.*", (F.col("first") + F.row_number().over(inside) - 1).alias(name))
