"""The structure of raw records at any depth, and how it changes from ingest to ingest."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
_COUNTS = "feed string, archive string, path string, type string, n bigint"


def paths(value: object) -> Iterator[tuple[str, str]]:
    """Path and JSON type of every value inside a record: keys joined by '.', '[]' for each array entered."""
    inside = [("", value)]
    while inside:
        path, value = inside.pop()
        if isinstance(value, dict):
            found = [(f"{path}.{key}" if path else key, x) for key, x in value.items()]
        else:
            found = [(f"{path}[]", x) for x in value]
        for at, x in found:
            yield at, _TYPES[type(x)]
            if isinstance(x, (dict, list)):
                inside.append((at, x))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values per run, path and type, added up in the task."""
    for batch in batches:
        counts: Counter = Counter()
        for feed, archive, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts.update((feed, archive, *found) for found in paths(json.loads(line)))
        columns = list(zip(*((*key, n) for key, n in counts.items()), strict=True)) or [[]] * 5
        kinds = [pa.string()] * 4 + [pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["feed", "archive", "path", "type", "n"])


def nested_schema_drift(lines: DataFrame) -> DataFrame:
    """Per run and path: how many values, of which types, and what changed since the feed's run before.

    ``lines`` are records (``feed``, ``archive``, ``line``), each a JSON object;
    an archive is a run, and a feed's runs follow each other by name.  A path
    appears in the runs that have it and in the one after.
    """
    counted = lines.select("feed", "archive", "line").mapInArrow(_count, _COUNTS).groupBy("feed", "archive", "path").agg(
        F.sum("n").alias("value_count"), F.array_sort(F.collect_set("type")).alias("types")
    )
    in_order = Window.partitionBy("feed").orderBy("archive")
    runs = lines.select("feed", "archive").distinct().select(
        "feed", "archive", F.lag("archive").over(in_order).alias("before"), F.lead("archive").over(in_order).alias("after")
    )
    known = counted.join(F.broadcast(runs), ["feed", "archive"])
    here = known.select("feed", "archive", "before", "path", "value_count", "types", F.lit(None).cast("array<string>").alias("old"))
    later = known.where(F.col("after").isNotNull()).select(
        "feed", F.col("after").alias("archive"), F.col("archive").alias("before"), "path",
        F.lit(None).cast("bigint").alias("value_count"), F.lit(None).cast("array<string>").alias("types"), F.col("types").alias("old"),
    )
    both = here.unionByName(later).groupBy("feed", "archive", "before", "path").agg(*(F.max(c).alias(c) for c in ("value_count", "types", "old")))
    change = (
        F.when(F.col("before").isNull(), "first")
        .when(F.col("old").isNull(), "added")
        .when(F.col("types").isNull(), "removed")
        .when(F.col("types") != F.col("old"), "types")
        .otherwise("same")
    )
    types = F.coalesce("types", F.array().cast("array<string>")).alias("types")
    return both.select("feed", "archive", "path", F.coalesce("value_count", F.lit(0)).alias("value_count"), types, change.alias("change"))
