"""Reading the input tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketlake.session import spread

#: Size of the files that a stream takes at once.
TRIGGER_BYTES = 512 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw feed table (saved pages, archive files, archive lines), spread over all cores.

    Each row carries a whole JSON document to parse; see :func:`docketlake.session.spread`.
    """
    return spread(read_table(spark, data_dir, name))


def arriving(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """The rows of a table as a stream, be the table one file or a folder of part files.

    A micro-batch takes ``files_per_trigger`` files or, by default, as many as
    have ``TRIGGER_BYTES``: each batch has a fixed cost, so a backlog of many
    small files isn't worked off one by one.  Streams take a plain path for a
    folder; as a pattern it may be either.
    """
    limit = ("maxBytesPerTrigger", TRIGGER_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(f"{path[:-1]}[{path[-1]}]")


def with_stored_place(stored: DataFrame, name: str) -> DataFrame:
    """Rows read from Parquet with ``name``, their number from 0 in the order in which they were written."""
    rows = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_file").agg(F.max("_row").alias("last"))
    starts = files.select("_file", F.coalesce(F.sum(F.col("last") + 1).over(before), F.lit(0)).alias("_start"))
    return rows.join(F.broadcast(starts), "_file").withColumn(name, F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")
