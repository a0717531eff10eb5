"""Session settings and shared work folders.

Jobs that write intermediate tables put them under the folder the cluster
names in ``spark.checkpoint.dir``: it is shared by all executors, so a written
table survives the loss of any one of them.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

# Repeated object keys in JSON keep the last value, as Python's json module does.
_JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def use_json_rules(spark: SparkSession) -> None:
    """Make JSON parsing keep the last of repeated object keys."""
    for key, value in _JSON_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before CPU-heavy row work such as JSON parsing.

    Raw feed tables hold few, large values per row, so a small table can
    arrive as a single split and parse in one task.  When the input has fewer
    partitions than the cluster has cores, it is redistributed round-robin;
    a large input already has many splits and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if the session names none."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for intermediate tables")
    if path != spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    stamp = _dt.datetime.now().strftime("%Y%m%d_%H%M%S")
    return f"{shared_dir(spark)}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_stamp(moment: _dt.datetime | None = None) -> str:
    """The YYYYMMDD_HHMMSS stamp that names timestamped outputs."""
    return (moment or _dt.datetime.now()).strftime("%Y%m%d_%H%M%S")
