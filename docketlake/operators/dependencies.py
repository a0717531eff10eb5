"""Which stored columns determine which others, and how many rows break the rule.

Rows that are equal in several columns are equal in each of them.  So once the
rows are dealt out by one column, every set with that column, or that determines
it, can be counted task by task, and a few shuffles of the table serve hundreds
of sets.  Only columns that no value dominates deal evenly; where a set has none,
its few combinations are counted where the rows lie and then added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.schema import UNIFIED_COLUMNS
from docketlake.session import work_dir

RESULT = "determinants string, determined string, violations bigint, violation_share double"

#: Rows that a task holds in memory, and the share of rows with one value from which a column doesn't deal them evenly.
TASK_ROWS, HOT = 1 << 19, 0.03


def _mixed(columns: list[np.ndarray]) -> np.ndarray:
    """One hash of several columns of hashes."""
    total = np.zeros(len(columns[0]), np.uint64)
    for x in columns:
        total = (total ^ x) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total


def _most_frequent(known: np.ndarray, value: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each ``known`` the most frequent value, given how often each value occurs."""
    order = np.lexsort((n, known))
    last = np.append(known[order][1:] != known[order][:-1], True)
    return known[order][last], value[order][last], n[order][last]


def _counts(hashed: DataFrame, by: str | None, wanted: list[tuple[frozenset, str]], total: int) -> DataFrame:
    """How often values occur with equal values of a set: ``set`` (its number in ``wanted``), ``known``, ``value``, ``n``.

    With rows dealt out by the determined column, a value is in one task, and
    only the most frequent ones of each task are listed.  With rows dealt out by
    a column of the set, these are final, and just their sum is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        data = {c: rows[c].to_numpy().view(np.uint64) for c in rows.column_names}
        for i, (columns, column) in enumerate(wanted):
            known = _mixed([data[c] for c in sorted(columns)])
            _, first, n = np.unique(_mixed([known, data[column]]), return_index=True, return_counts=True)
            found = known[first], data[column][first], n
            if by is not None:
                found = _most_frequent(*found)
            if by in columns:
                found = np.zeros(1, np.uint64), np.zeros(1, np.uint64), found[2].sum(keepdims=True)
            arrays = [np.full(len(found[0]), i, np.int32), *(x.view(np.int64) for x in found)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["set", "known", "value", "n"])

    if by is not None:
        tasks = max(hashed.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_ROWS))
        hashed = hashed.repartition(tasks, by)
    return hashed.mapInArrow(count, "set int, known long, value long, n long")


def _violations(hashed: DataFrame, wanted: list[tuple[frozenset, str]], total: int, shares: dict[str, float]) -> dict[tuple[frozenset, str], int]:
    """For each set and column: the rows to take away so that equal values in the set mean an equal value in the column.

    Of each value of the set the most frequent value of the column stays; all
    other rows break the rule.  ``shares`` says how many of the rows hold a
    column's most frequent value.
    """
    dealt: dict[str | None, list] = {}
    for known, column in wanted:
        even = [c for c in (*sorted(known, key=shares.get), column) if shares[c] < HOT]
        dealt.setdefault(even[0] if even else None, []).append((known, column))
    found = {}
    for by, sets in dealt.items():
        counted = _counts(hashed, by, sets, total).groupBy("set", "known", "value").agg(F.sum("n").alias("n"))
        kept = counted.groupBy("set", "known").agg(F.max("n").alias("n")).groupBy("set").agg(F.sum("n").alias("kept"))
        found |= {sets[r["set"]]: total - r["kept"] for r in kept.collect()}
    return found


def field_dependencies(spark: SparkSession, rows: DataFrame, most_columns: int = 3, tolerance: float = 0.01) -> DataFrame:
    """Minimal sets of up to ``most_columns`` unified columns that determine another one.

    Columns: determinants (joined by ','), determined, violations and
    violation_share, the share of distinct rows that break the rule, at most
    ``tolerance``.  NULL equals NULL only.  Sets are tried by size, and a column
    that a smaller set determines is not tried again with more columns.
    """
    path = f"{work_dir(spark, 'dependencies')}/hashes"
    hashes = [F.xxhash64(F.col(c).isNull(), c).alias(c) for c in UNIFIED_COLUMNS]
    rows.select(*UNIFIED_COLUMNS).distinct().select(*hashes).write.parquet(path)
    hashed = spark.read.parquet(path)
    total, found = hashed.count(), {}
    if total:
        top = hashed.agg(*(F.expr(f"approx_top_k(`{c}`, 1)").alias(c) for c in UNIFIED_COLUMNS)).first()
        shares = {c: top[c][0]["count"] / total if top[c] else 0.0 for c in UNIFIED_COLUMNS}
    for size in range(1, most_columns + 1):
        wanted = [
            (frozenset(known), column)
            for known in combinations(UNIFIED_COLUMNS, size)
            for column in UNIFIED_COLUMNS
            if column not in known and not any(column == c and smaller < set(known) for smaller, c in found)
        ]
        if wanted and total:
            found |= {k: n for k, n in _violations(hashed, wanted, total, shares).items() if n <= tolerance * total}
    result = [(",".join(c for c in UNIFIED_COLUMNS if c in known), column, n, n / total) for (known, column), n in found.items()]
    return spark.createDataFrame(result, RESULT)
