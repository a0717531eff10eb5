"""Replacing partitions of a stored dataset so that a stopped run loses nothing.

Spark replaces a partition by deleting its folder and moving the new one there,
so a run stopped in between leaves it missing.  The new rows are therefore
first written in full to a staging folder, then put in place, and this is noted.
The next run starts with :func:`finish_replacements`, which puts complete copies
in place again where the note is missing.  Doing so twice changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.sources.dataset import path_exists

#: Staging folder inside a dataset; readers skip names with an underscore in front.
STAGING = "_staged"

#: A column of this name in the new rows deals a partition to files; it is not stored.
SLICE = "slice"


def _empty(spark: SparkSession, dataset: str, partition_cols: Sequence[str], emptied: DataFrame, stored: DataFrame) -> None:
    """Overwrite each partition listed in ``emptied`` with no rows, several at a time.

    Replacing partitions only touches those that get new rows; the others are
    overwritten by their folder, which also names NULL values.
    """
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    nothing = stored.drop(*partition_cols).limit(0)

    def overwrite(row) -> None:
        folder = "/".join(names.getPartitionPathString(c, None if row[c] is None else str(row[c])) for c in partition_cols)
        nothing.write.mode("overwrite").parquet(f"{dataset}/{folder}")

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(overwrite, emptied.toLocalIterator()))


def _put_in_place(spark: SparkSession, dataset: str, partition_cols: Sequence[str], copy: str) -> None:
    rows = spark.read.parquet(copy)
    if SLICE in rows.columns:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # given, so that many tiny files stay spread over tasks
        dealt = rows.repartition(tasks, *partition_cols, SLICE).drop(SLICE)
    else:
        dealt = rows.hint("rebalance", *partition_cols)
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(dataset)
    if path_exists(spark, f"{copy}.emptied"):
        _empty(spark, dataset, partition_cols, spark.read.parquet(f"{copy}.emptied"), rows.drop(SLICE))
    spark.range(0).write.mode("overwrite").parquet(f"{copy}.done")


def replace_with_copy(
    spark: SparkSession, rows: DataFrame, dataset: str, partition_cols: Sequence[str], staging: str | None = None, touched: DataFrame | None = None
) -> None:
    """Replace the partitions that ``rows`` fall in; ``rows`` may be computed from the dataset itself.

    ``touched`` may name more partitions, by their columns; those without new
    rows are emptied.  The copies stay in ``staging``, by default a folder in
    the dataset that readers skip.
    """
    copy = f"{staging or f'{dataset}/{STAGING}'}/{uuid.uuid4().hex}"
    rows.write.parquet(copy)
    if touched is not None:
        filled = spark.read.parquet(copy).select(*(F.col(c).alias(f"new_{c}") for c in partition_cols)).distinct()
        parts = touched.select(*partition_cols).distinct()
        same = [parts[c].eqNullSafe(filled[f"new_{c}"]) for c in partition_cols]
        parts.join(filled, same, "left_anti").write.parquet(f"{copy}.emptied")
    spark.range(0).write.parquet(f"{copy}.ready")
    _put_in_place(spark, dataset, partition_cols, copy)


def finish_replacements(spark: SparkSession, dataset: str, partition_cols: Sequence[str], staging: str | None = None) -> None:
    """Put in place what an earlier, stopped run had copied in full; call it before reading the dataset to change it."""
    staging = staging or f"{dataset}/{STAGING}"
    if not path_exists(spark, staging):
        return
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staging)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    for name in sorted(f.getPath().getName() for f in listed):
        copy = f"{staging}/{name}"
        if "." not in name and path_exists(spark, f"{copy}.ready/_SUCCESS") and not path_exists(spark, f"{copy}.done/_SUCCESS"):
            _put_in_place(spark, dataset, partition_cols, copy)
