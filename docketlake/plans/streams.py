"""Streaming jobs over the saved-page and archive-file tables, each run until the present input is consumed.

The stream source is the table itself, one file or a folder of part files;
files that arrive in the folder are picked up by the next run.

A restart with the same state folder resumes from the checkpoints and
changes nothing for input already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlake.operators.api_selection import listed_courts
from docketlake.session import work_dir
from docketlake.sources.tables import read_table, table_path
from docketlake.streaming import api_stream, bulk_stream, late_pages
from docketlake.streaming import unfollowed_pages as U


def stream_api_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Latest copy per (court, id) of listed courts' records, kept if filed inside the window."""
    state_dir = state_dir or work_dir(spark, "stream-api")
    courts = listed_courts(read_table(spark, data_dir, "feed_courts"))
    store = api_stream.run_latest_stream(spark, table_path(data_dir, "api_pages"), state_dir, courts=courts)
    return api_stream.stream_api_rows(store)


def stream_year_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Distinct latest records per court and filing year, over all arrived pages."""
    state_dir = state_dir or work_dir(spark, "stream-years")
    store = api_stream.run_latest_stream(spark, table_path(data_dir, "api_pages"), state_dir)
    return api_stream.year_counts(store)


def stream_bulk_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bulk cases of arriving archive files, stored as they come; bad files quarantined."""
    state_dir = state_dir or work_dir(spark, "stream-bulk")
    bulk_stream.run_bulk_stream(spark, table_path(data_dir, "bulk_files"), state_dir)
    return bulk_stream.stored_rows(spark, state_dir)


def stream_late_pages(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Saved pages fetched more than an hour after their chain's previous page."""
    state_dir = state_dir or work_dir(spark, "stream-late")
    late_pages.run_page_log(spark, table_path(data_dir, "api_pages"), state_dir)
    return late_pages.stream_late_page_flags(spark, state_dir)


def stream_unfollowed_pages(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Saved pages that name a next page which did not arrive within two hours."""
    state_dir = state_dir or work_dir(spark, "stream-next")
    U.run_next_log(spark, table_path(data_dir, "api_pages"), state_dir)
    return U.unfollowed_pages(spark.read.parquet(f"{state_dir}/next_log"))
