"""The stored unified dataset: Parquet, optionally partitioned by source, year, month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.schema import UNIFIED_COLUMNS, UNIFIED_SCHEMA


def conform(df: DataFrame) -> DataFrame:
    """The ten unified columns in their fixed order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in UNIFIED_SCHEMA.fields])


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored dataset with the unified schema, integer year and month.

    Partition folders (``source=/year=/month=``) are discovered; the explicit
    schema keeps year and month integers, keeps NULL partitions NULL and lets an
    empty dataset be read.  A missing path raises, as a missing dataset is an
    error for this reader.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"stored dataset not found: {path}")
    return spark.read.schema(UNIFIED_SCHEMA).parquet(path).select(*UNIFIED_COLUMNS)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
