"""Keeping the ten standard reports current by reading only the partitions that changed.

A folder beside the reports holds the summary they are computed from, each row
with the fingerprint that its partition's files had when they were read.  A
renewal lists the files, reads the partitions whose fingerprint is another one,
and stores the summary anew under the next number.  A summary counts once all
of it is written, so a stopped renewal leaves the last one in force, and
repeating it counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.operators.summary import reports_of, summarize
from docketlake.plans.storage import export_frames
from docketlake.schema import UNIFIED_COLUMNS, UNIFIED_SCHEMA
from docketlake.sources.dataset import path_exists


def _folder() -> Column:
    return F.regexp_extract("_metadata.file_path", "^(.*)/", 1).alias("folder")


def partition_fingerprints(spark: SparkSession, dataset: str) -> DataFrame:
    """Each partition's ``folder`` and a ``fingerprint`` of its files' names, sizes and times; opens no file."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(dataset)
    one = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return files.select(_folder(), one.alias("one")).groupBy("folder").agg(
        F.concat_ws("-", F.count(F.lit(1)), F.bit_xor("one"), F.sum(F.shiftrightunsigned("one", 24))).alias("fingerprint")
    )


def _rows(spark: SparkSession, dataset: str, folders: list[str]) -> DataFrame:
    """The stored rows in ``folders`` of the dataset and the folder each lies in."""
    stored = spark.read.schema(UNIFIED_SCHEMA).option("basePath", dataset).parquet(*folders)
    return stored.select(*UNIFIED_COLUMNS, _folder())


def _last_number(spark: SparkSession, state: str) -> int:
    """Number of the last complete summary, 0 if there is none."""
    if not path_exists(spark, state):
        return 0
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(state)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    numbers = sorted((int(f.getPath().getName()) for f in listed), reverse=True)
    return next((n for n in numbers if path_exists(spark, f"{state}/{n}/_SUCCESS")), 0)


def renew_summary(spark: SparkSession, dataset: str, state: str) -> DataFrame:
    """The summary of the dataset as it is now, read from its changed partitions and the summary before.

    ``state`` is a folder that only renewals of this dataset write to, empty
    before the first one, which reads all partitions.  Partitions that are gone
    leave the summary.  Nothing else may write to the dataset meanwhile.
    """
    number = _last_number(spark, state)
    now = partition_fingerprints(spark, dataset)
    folders, kept = [dataset], None
    if number:
        before = spark.read.parquet(f"{state}/{number}")
        known = before.select("folder", "fingerprint").distinct()
        folders = [r.folder for r in now.join(known, ["folder", "fingerprint"], "left_anti").collect()]
        if not folders and known.join(now, "folder", "left_anti").isEmpty():
            return before.drop("folder", "fingerprint")
        kept = before.join(now, ["folder", "fingerprint"], "left_semi")
    if folders:
        fresh = summarize(_rows(spark, dataset, folders), "folder").join(now, "folder")
        kept = kept.unionByName(fresh) if kept else fresh
    kept.write.mode("overwrite").parquet(f"{state}/{number + 1}")  # a stopped renewal may have left part of it
    return spark.read.parquet(f"{state}/{number + 1}").drop("folder", "fingerprint")


def renew_reports(spark: SparkSession, dataset: str, out_dir: str) -> dict[str, DataFrame]:
    """Renew the ten reports' CSVs in ``out_dir`` after the stored dataset has changed; returns the reports.

    The summary they come from is kept in ``<out_dir>/_summaries``.  A report
    that can't be written raises an error once the others are done.
    """
    frames = reports_of(renew_summary(spark, dataset, f"{out_dir.rstrip('/')}/_summaries"))
    failed = export_frames(spark, frames, out_dir).where("status <> 'ok'").collect()
    if failed:
        raise RuntimeError(f"reports not written: {[(r.report, r.error) for r in failed]}")
    return frames
