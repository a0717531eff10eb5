"""File and table sinks.

Spark writes every output as a folder of part files, one per task, so no
output ever funnels through a single task; the small report CSVs are the only
outputs written by one task, because their row order is part of the report.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.schema import PARTITION_COLUMNS, SQL_NAME, UNIFIED_COLUMNS, UNIFIED_SCHEMA
from docketlake.session import run_stamp
from docketlake.sources.dataset import conform, parquet_scan

# CSV options that round-trip commas, quotes, newlines and surrounding spaces.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def stamped_name(label: str, moment: _dt.datetime | None = None, suffix: str = "") -> str:
    """LABEL_YYYYMMDD_HHMMSS plus an optional suffix."""
    return f"{label}_{run_stamp(moment)}{suffix}"


def write_jsonl(records: DataFrame, folder: str, label: str, moment: _dt.datetime | None = None) -> str:
    """Write a ``record`` column of JSON text as JSON Lines named LABEL_YYYYMMDD_HHMMSS.jsonl.

    The name is a folder of part files, one per task, so large archives are
    written in parallel.  Returns the output path.
    """
    path = f"{folder.rstrip('/')}/{stamped_name(label, moment, '.jsonl')}"
    records.select(F.col("record").alias("value")).write.mode("errorifexists").text(path)
    return path


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a JSON Lines output, one row per line (``record``)."""
    return spark.read.text(path).select(F.col("value").alias("record"))


def append_partitioned(df: DataFrame, path: str, partition_cols=PARTITION_COLUMNS) -> None:
    """Append unified rows to Parquet laid out as source=S/year=Y/month=M.

    Append mode adds files and never touches existing partitions.  The
    rebalance hint lets adaptive execution split a large partition across
    tasks and merge small ones, so one hot (source, year, month) does not end
    up as one huge task.
    """
    conform(df).hint("rebalance", *partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols=PARTITION_COLUMNS) -> None:
    """Overwrite only the (source, year, month) partitions that ``df`` has rows for."""
    (
        conform(df)
        .hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_csv(df: DataFrame, folder: str, label: str, moment: _dt.datetime | None = None) -> str:
    """Write unified rows as CSV with a header, named LABEL_YYYYMMDD_HHMMSS.  Returns the path."""
    path = f"{folder.rstrip('/')}/{stamped_name(label, moment)}"
    conform(df).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema=UNIFIED_SCHEMA) -> DataFrame:
    """Read a CSV output back with its schema; '' and NULL both come back NULL."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def append_table(spark: SparkSession, df: DataFrame, table: str = SQL_NAME) -> DataFrame:
    """Append unified rows to a catalog table, creating it when absent; returns the table."""
    conform(df).write.mode("append").format("parquet").saveAsTable(table)
    return spark.table(table).select(*UNIFIED_COLUMNS)


def export_report(df: DataFrame, path: str) -> None:
    """Write one report as a single CSV with header, replacing an earlier export.

    Reports are small aggregates whose row order matters, so they are written
    by one task in their sorted order.
    """
    df.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    return parquet_scan(spark, path)
