"""Jobs over the stored unified dataset (the ``case_metadata`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlake.operators import breaks, case_types, courts, dependencies, duplicates, name_links, quality, reports, sketches, trends
from docketlake.session import use_json_rules
from docketlake.sources.bulk_archive import bulk_cases
from docketlake.sources.tables import read_feed, read_table


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_metadata")


def by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.by_court(stored(spark, data_dir))


def by_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.by_jurisdiction(stored(spark, data_dir))


def by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.by_source(stored(spark, data_dir))


def by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.by_year(stored(spark, data_dir))


def peak_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_years(stored(spark, data_dir))


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.year_range(stored(spark, data_dir))


def top_courts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_courts(stored(spark, data_dir))


def coverage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.coverage_comparison(stored(spark, data_dir))


def by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.by_decade(stored(spark, data_dir))


def by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.by_year_month(stored(spark, data_dir))


def valid_year_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.valid_years(stored(spark, data_dir))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.completeness(stored(spark, data_dir))


def completeness_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.completeness_by_source(stored(spark, data_dir))


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_schema(spark, stored(spark, data_dir))


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_rates(stored(spark, data_dir))


def basic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.basic_summary(stored(spark, data_dir))


def year_month_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.year_month_extract(stored(spark, data_dir))


def date_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_quality_audit(stored(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview(stored(spark, data_dir))


def dedup_case_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.dedup_case_metadata(stored(spark, data_dir))


def duplicate_case_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.duplicate_case_report(stored(spark, data_dir))


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.partition_stats(stored(spark, data_dir))


def cross_source_id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.cross_source_id_overlap(stored(spark, data_dir))


def court_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.court_name_variants(stored(spark, data_dir))


def probable_duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.probable_duplicate_cases(stored(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.year_over_year_change(stored(spark, data_dir))


def rolling_five_year_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_five_year_volume(stored(spark, data_dir))


def volume_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.volume_trend_forecast(stored(spark, data_dir))


def court_rank_in_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.court_rank_in_jurisdiction(stored(spark, data_dir))


def top_courts_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.top_courts_per_decade(stored(spark, data_dir))


def court_gap_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.court_gap_years(stored(spark, data_dir))


def court_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.court_activity_by_year(stored(spark, data_dir))


def filing_decision_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.filing_decision_lag(stored(spark, data_dir))


def docs_per_case_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.docs_per_case_histogram(stored(spark, data_dir))


def approx_distinct_courts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_courts_by_year(stored(spark, data_dir))


def approx_name_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_name_length_quantiles(stored(spark, data_dir))


def approx_heavy_courts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_courts(stored(spark, data_dir))


def approx_distinct_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_case_ids(stored(spark, data_dir))


def court_name_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical court per stored court value, using the feed's court list and the bulk archive's court objects."""
    use_json_rules(spark)
    names = courts.bulk_court_names(bulk_cases(read_feed(spark, data_dir, "bulk_files")))
    return courts.court_name_reconciliation(stored(spark, data_dir), read_table(spark, data_dir, "feed_courts"), names)


def court_level_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """API case volume per court level of the feed's court list, per year after 1800."""
    return courts.court_level_volume(stored(spark, data_dir), read_table(spark, data_dir, "feed_courts"))


def volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_cube(stored(spark, data_dir))


def cross_feed_case_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Federal and state cases of nearly the same name, which share no identifiers."""
    return name_links.linked_cases(spark, stored(spark, data_dir), ("federal", "state"))


def case_type_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, documents and share per jurisdiction, decade and type of case."""
    return case_types.case_type_volume(stored(spark, data_dir))


def volume_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years in which each named court's yearly volume moved to a new level."""
    return breaks.volume_breaks(stored(spark, data_dir))


def field_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored columns determine which others, with the rows that break the rule."""
    return dependencies.field_dependencies(spark, stored(spark, data_dir))
