"""Ingests that can stop after any batch and restart without losing or repeating input.

State lives in a folder of the caller's choosing:

* ``staging/batch=<id>/`` holds each batch's candidate rows, written whole;
* ``progress/`` holds one small Parquet write per finished batch listing the
  inputs it covered (page ids or file paths) under the batch id.

A batch counts as done only once its progress entry is written, and that
entry is written after its staging rows.  A restart skips every input listed
in progress and ignores staging folders of batches that never reached
progress, so a stop at any point neither loses nor repeats input.  Once all
input is covered, the final rows are computed from the staged rows of done
batches and written as the stored dataset, partitioned by source, year and
month; that last step overwrites, so repeating it is harmless.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.functions import json as J
from docketlake.operators import api_selection as A
from docketlake.operators import normalize as N
from docketlake.plans.ingest import select_api_records
from docketlake.schema import PARTITION_COLUMNS, UNIFIED_COLUMNS
from docketlake.session import use_json_rules, work_dir
from docketlake.sources import api_pages as P
from docketlake.sources import bulk_archive as B
from docketlake.sources.dataset import conform, parquet_scan, path_exists
from docketlake.sources.tables import read_feed, read_table

#: Batches of a whole input at most.  A batch costs some seconds whatever it holds, so those of a large input are larger.
MOST_BATCHES = 16


def _done(spark: SparkSession, state_dir: str, key: str) -> DataFrame | None:
    path = f"{state_dir}/progress"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).select("batch", key)


def _pending(spark: SparkSession, inputs: DataFrame, state_dir: str, key: str) -> DataFrame:
    done = _done(spark, state_dir, key)
    return inputs if done is None else inputs.join(done.select(key), key, "left_anti")


def _ranges(pending: DataFrame, key: str, batch_size: int) -> list[tuple]:
    """First and last key of each batch of about ``batch_size`` pending inputs; only keys are read."""
    keys = pending.select(key)
    n = keys.count()
    parts = keys.repartitionByRange(max(1, -(-n // batch_size)), key).groupBy(F.spark_partition_id().alias("part"))
    return sorted((r["first"], r["last"]) for r in parts.agg(F.min(key).alias("first"), F.max(key).alias("last")).collect())


def _run_batches(
    spark: SparkSession,
    inputs: DataFrame,
    key: str,
    state_dir: str,
    batch_size: int,
    stage,
    max_batches: int | None,
) -> bool:
    """Process pending inputs batch by batch; returns True when nothing is left pending.

    A batch is a range of keys, which the Parquet reader can skip by, so
    inputs outside it are not read.  It has about ``batch_size`` inputs, or a
    sixteenth of all if that is more (``MOST_BATCHES``).
    """
    done_now, batch_size = 0, max(batch_size, -(-inputs.count() // MOST_BATCHES))
    for first, last in _ranges(_pending(spark, inputs, state_dir, key), key, batch_size):
        batch = _pending(spark, inputs.where(F.col(key).between(first, last)), state_dir, key)
        if max_batches is not None and done_now >= max_batches:
            return False
        batch_id = f"{_dt.datetime.now().strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
        stage(batch).write.mode("overwrite").parquet(f"{state_dir}/staging/batch={batch_id}")
        batch.select(F.lit(batch_id).alias("batch"), key).write.mode("append").parquet(f"{state_dir}/progress")
        done_now += 1
    return True


def _committed(spark: SparkSession, state_dir: str) -> DataFrame:
    """Staged rows of the batches whose progress entry was written; other staging folders are never read.

    The list of finished batch ids is small (one per batch, not per input),
    so it is read to the driver to name the folders to load.
    """
    progress = spark.read.parquet(f"{state_dir}/progress").select("batch").distinct()
    batches = sorted(r["batch"] for r in progress.collect())
    staging = f"{state_dir}/staging"
    paths = [f"{staging}/batch={b}" for b in batches]
    return spark.read.option("basePath", staging).parquet(*paths).drop("batch")


def _finish(spark: SparkSession, rows: DataFrame, state_dir: str) -> DataFrame:
    dataset = f"{state_dir}/dataset"
    conform(rows).hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite").partitionBy(
        *PARTITION_COLUMNS
    ).parquet(dataset)
    return parquet_scan(spark, dataset)


def resume_api_pages(
    spark: SparkSession,
    pages: DataFrame,
    courts: DataFrame,
    state_dir: str,
    batch_pages: int = 500,
    max_batches: int | None = None,
) -> DataFrame | None:
    """Run (or continue) a batched API ingest; returns the stored rows once all pages are done.

    Each batch stages every record of its pages of listed courts with the
    keys the final selection needs.  Choosing the latest copy and applying the
    window and cap needs all pages, so it runs once, over the staged records.
    Returns None when stopped by ``max_batches`` before the end.
    """
    use_json_rules(spark)

    def stage(batch: DataFrame) -> DataFrame:
        recs = A.keep_courts(P.page_records(batch), courts)
        return recs.select(
            "page_id", "court", "fetch_run", "fetched_at", "position", J.canonical(F.col("rec")).alias("record")
        )

    finished = _run_batches(spark, pages, "page_id", state_dir, batch_pages, stage, max_batches)
    if not finished:
        return None
    staged = _committed(spark, state_dir).withColumn("rec", J.parse(F.col("record")))
    chosen = select_api_records(staged, courts)
    return _finish(spark, chosen.select(*N.api_columns(F.col("rec"), F.col("court"))), state_dir)


def resume_bulk_files(
    spark: SparkSession,
    files: DataFrame,
    state_dir: str,
    batch_files: int = 200,
    max_batches: int | None = None,
) -> DataFrame | None:
    """Run (or continue) a batched bulk ingest; returns the stored rows once all files are done.

    Each batch stages its unified rows and its rejects (kept apart by a
    ``kind`` column); the rejects of done batches are readable with
    :func:`resumed_rejects`.  Returns None when stopped by ``max_batches``.
    """
    use_json_rules(spark)

    def stage(batch: DataFrame) -> DataFrame:
        kind = F.when(F.col("reason").isNull(), "row").otherwise("reject").alias("kind")
        return B.bulk_outcomes(batch).select(kind, "path", "position", "reason", *N.bulk_columns(F.col("rec")))

    finished = _run_batches(spark, files, "path", state_dir, batch_files, stage, max_batches)
    if not finished:
        return None
    staged = _committed(spark, state_dir)
    return _finish(spark, staged.where(F.col("kind") == "row").select(*UNIFIED_COLUMNS), state_dir)


def resumed_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rejected files and elements of the done batches, each once."""
    return _committed(spark, state_dir).where(F.col("kind") == "reject").select("path", "position", "reason")


def resume_api_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Batched, restartable API ingest of the saved pages, run to the end."""
    state_dir = state_dir or work_dir(spark, "resume-api")
    courts = A.listed_courts(read_table(spark, data_dir, "feed_courts"))
    pages = read_feed(spark, data_dir, "api_pages")
    result = None
    while result is None:
        result = resume_api_pages(spark, pages, courts, state_dir, max_batches=2)
    return result


def resume_bulk_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Batched, restartable bulk ingest of the archive files, run to the end."""
    state_dir = state_dir or work_dir(spark, "resume-bulk")
    files = read_feed(spark, data_dir, "bulk_files")
    result = None
    while result is None:
        result = resume_bulk_files(spark, files, state_dir, max_batches=2)
    return result
