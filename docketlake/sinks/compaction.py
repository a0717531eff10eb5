"""Merging the small files that repeated appends leave in a stored dataset."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.schema import PARTITION_COLUMNS, UNIFIED_COLUMNS, UNIFIED_SCHEMA
from docketlake.sinks.replacement import SLICE, STAGING, finish_replacements, replace_with_copy

SMALL_FILE = 128 << 20


def partition_files(spark: SparkSession, dataset: str, small: int = SMALL_FILE) -> DataFrame:
    """Per partition: rows, data files, how many of them are small, and bytes."""
    stored = spark.read.schema(UNIFIED_SCHEMA).parquet(dataset)
    per_file = stored.groupBy(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("n"), F.first("_metadata.file_size").alias("size")
    )
    return per_file.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("size") < small).alias("small_files"),
        F.sum("size").alias("bytes"),
    )


def _same_partition(left: DataFrame, right: DataFrame):
    match = F.lit(True)
    for c in PARTITION_COLUMNS:
        match = match & left[c].eqNullSafe(right[c])
    return match


def compact(spark: SparkSession, dataset: str, small: int = SMALL_FILE) -> DataFrame:
    """Merge small files in place, so that no partition holds more than one; the rows stay the same.

    Only partitions with several small files are rewritten.  Their rows are
    first copied to a folder inside the dataset that readers skip; a run
    stopped while replacing them is finished from that copy by the next one, so
    no row is lost or doubled.  Nothing else may write to the dataset until
    then.  A partition larger than two small files' limits is cut into several
    files, each above the limit.  Returns, per partition, row_count,
    files_before and files_after.
    """
    finish_replacements(spark, dataset, PARTITION_COLUMNS)
    counts = f"{dataset}/{STAGING}/{uuid.uuid4().hex}.before"
    partition_files(spark, dataset, small).write.parquet(counts)
    before = spark.read.parquet(counts)
    crowded = before.where("small_files > 1").withColumn(
        "slices", F.greatest(F.lit(1), F.floor(F.col("bytes") / (2 * small)))
    )
    if not crowded.isEmpty():
        stored = spark.read.schema(UNIFIED_SCHEMA).parquet(dataset).select(
            *UNIFIED_COLUMNS, F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
        )
        merged = stored.join(crowded, _same_partition(stored, crowded)).select(
            *[stored[c] for c in UNIFIED_COLUMNS], F.pmod("place", "slices").alias(SLICE)
        )
        replace_with_copy(spark, merged, dataset, PARTITION_COLUMNS)
    after = partition_files(spark, dataset, small)
    return after.join(before, _same_partition(after, before)).select(
        *[after[c] for c in PARTITION_COLUMNS],
        after["row_count"],
        before["files"].alias("files_before"),
        after["files"].alias("files_after"),
    )
