"""Jobs over the raw feeds: saved API pages, bulk archive files and the JSON Lines archive."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.operators import api_selection as A
from docketlake.operators import clusters, history, normalize, profile, reports, structure
from docketlake.session import use_json_rules
from docketlake.sources import api_pages as P
from docketlake.sources import bulk_archive as B
from docketlake.sources import raw_archive as R
from docketlake.sources.tables import read_feed, read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_json_rules(spark)
    return read_feed(spark, data_dir, "api_pages")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    use_json_rules(spark)
    return read_feed(spark, data_dir, "bulk_files")


def api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every saved page, as (page_id, court, fetch_run, fetched_at, position, rec)."""
    return P.page_records(_pages(spark, data_dir))


def bulk_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case of every readable case file, as (path, folder, file_name, position, rec)."""
    return B.bulk_cases(_files(spark, data_dir))


def api_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved API pages to one row per record, labelled with the page's court."""
    return P.api_page_scan(_pages(spark, data_dir))


def api_window_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the listed courts in the default filing window, capped per court by id."""
    courts = A.listed_courts(read_table(spark, data_dir, "feed_courts"))
    pages = A.keep_courts(_pages(spark, data_dir), courts)  # before their bodies are parsed
    return A.api_window_select(P.page_records(pages), courts)


def api_record_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetched copy of each (court, id)."""
    return A.api_record_latest(api_records(spark, data_dir))


def api_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-chain health per fetch run and court."""
    return A.api_page_gaps(_pages(spark, data_dir))


def api_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose content changed between fetches, and the keys that changed."""
    return A.api_record_changes(api_records(spark, data_dir))


def tag_provenance(spark: SparkSession, data_dir: str, ingested_at: _dt.datetime | None = None) -> DataFrame:
    """Raw records of both feeds tagged with their provenance and one ingest time."""
    moment = ingested_at or _dt.datetime.now()
    return normalize.tag_api(api_records(spark, data_dir), moment).unionByName(
        normalize.tag_bulk(bulk_cases(spark, data_dir), moment)
    )


def normalize_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every API record as one unified row, keyed by page_id and position."""
    return normalize.normalize_api(api_records(spark, data_dir))


def normalize_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bulk case as one unified row, keyed by path and position."""
    return normalize.normalize_bulk(bulk_cases(spark, data_dir))


def court_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The court each bulk case resolves to, and the kind of value it came from."""
    return normalize.court_resolve(bulk_cases(spark, data_dir))


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bulk case's opinions and its document count (at least one)."""
    return normalize.opinion_counts(bulk_cases(spark, data_dir))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified rows of both feeds together, duplicates kept."""
    return normalize.union_sources(normalize_api(spark, data_dir), normalize_bulk(spark, data_dir))


def bulk_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bulk_json_scan(_files(spark, data_dir))


def bulk_shape_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bulk_shape_flatten(_files(spark, data_dir))


def bulk_skip_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bulk_skip_malformed(_files(spark, data_dir))


def bulk_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bulk_file_inventory(_files(spark, data_dir))


def bulk_limit(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    return B.bulk_limit(_files(spark, data_dir), n)


def bulk_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bulk_volume_stats(_files(spark, data_dir))


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    use_json_rules(spark)
    return R.archive_scan(read_feed(spark, data_dir, "archive_lines"))


def archive_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    use_json_rules(spark)
    return R.archive_integrity(read_feed(spark, data_dir, "archive_lines"))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level key profile of API records and bulk cases."""
    records = (
        api_records(spark, data_dir)
        .select(F.lit("api").alias("feed"), "rec")
        .unionByName(bulk_cases(spark, data_dir).select(F.lit("bulk").alias("feed"), "rec"))
    )
    return profile.raw_field_profile(records)


def duplicate_case_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk cases stored in several files, clustered by id or by name and date."""
    return clusters.duplicate_case_clusters(spark, bulk_cases(spark, data_dir))


def feed_decade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case volume per decade and source straight from the raw feeds: normalize both, combine, count."""
    return reports.by_decade(union_sources(spark, data_dir))


def case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each API case, with the time it held."""
    return history.case_history(_pages(spark, data_dir))


def volume_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per court and year as they were known at each month's end."""
    return history.volume_as_of(_pages(spark, data_dir))


def nested_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """What appeared, vanished or changed type in the archived records from one ingest to the next, at any depth."""
    use_json_rules(spark)
    lines = R.parsed_lines(read_feed(spark, data_dir, "archive_lines"))
    return structure.nested_schema_drift(lines.where((F.col("status") == "ok") & F.col("feed").isNotNull()))
