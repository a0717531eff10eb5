"""Streaming bulk ingest: archive files arrive in any order and are stored as they come.

Each file is independent of all others, so the stream is stateless: two
queries over the same file stream write unified rows and rejects through
Spark's Parquet file sink, whose commit log makes every micro-batch land
exactly once, across restarts too.  Rows are brought together by source, year
and month before they are written, so a micro-batch adds about one file to each
partition, not one from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.operators import normalize as N
from docketlake.schema import PARTITION_COLUMNS, UNIFIED_COLUMNS, UNIFIED_SCHEMA
from docketlake.session import use_json_rules
from docketlake.sources import bulk_archive as B
from docketlake.sources.dataset import conform, path_exists
from docketlake.sources.tables import arriving

FILE_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"


def run_bulk_stream(
    spark: SparkSession, path: str, state_dir: str, files_per_trigger: int | None = None
) -> None:
    """Process every present file of the stream: rows to ``dataset/``, rejects to ``rejects/``."""
    use_json_rules(spark)
    rows = conform(B.bulk_cases(arriving(spark, path, FILE_SCHEMA, files_per_trigger)).select(
        *N.bulk_columns(F.col("rec"))
    )).hint("rebalance", *PARTITION_COLUMNS)
    rejects = B.bulk_skip_malformed(arriving(spark, path, FILE_SCHEMA, files_per_trigger))
    q1 = (
        rows.writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", f"{state_dir}/dataset")
        .option("checkpointLocation", f"{state_dir}/checkpoint/rows")
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        rejects.writeStream.format("parquet")
        .option("path", f"{state_dir}/rejects")
        .option("checkpointLocation", f"{state_dir}/checkpoint/rejects")
        .trigger(availableNow=True)
        .start()
    )
    q1.awaitTermination()
    q2.awaitTermination()


def stored_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows committed by the stream so far (the file sink's log decides what is committed)."""
    path = f"{state_dir}/dataset"
    if not path_exists(spark, path):
        return spark.createDataFrame([], UNIFIED_SCHEMA)
    return spark.read.parquet(path).select(*UNIFIED_COLUMNS).transform(conform)


def stored_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/rejects")
