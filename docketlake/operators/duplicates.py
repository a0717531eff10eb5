"""Repeated rows and repeated keys in the stored dataset.

Ingests append, so a rerun stores its rows again.  Exact repeats are found by
grouping on all ten columns (Spark's grouping treats NULLs as equal), and that
grouping is the first step of every measure here: later steps work on distinct
rows with their copy counts, which is never larger than the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.functions.text import loose_key, named
from docketlake.schema import API_SOURCE, BULK_SOURCE, UNIFIED_COLUMNS


def dedup_case_metadata(df: DataFrame) -> DataFrame:
    """One row per distinct full row, with how many copies there were."""
    return df.groupBy(*UNIFIED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_case_report(df: DataFrame) -> DataFrame:
    """(source, case_id) keys held by more than one row, with copies and distinct versions."""
    distinct = dedup_case_metadata(df.where(named(F.col("case_id"))))
    return (
        distinct.groupBy("source", "case_id")
        .agg(F.sum("copies").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def partition_stats(df: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeated rows and distinct courts per stored (source, year, month)."""
    distinct = dedup_case_metadata(df)
    return distinct.groupBy("source", "year", "month").agg(
        F.sum("copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.countDistinct("court").alias("courts"),
    )


def cross_source_id_overlap(df: DataFrame) -> DataFrame:
    """Case ids used by both feeds, with row counts and courts on each side."""
    keyed = df.where(named(F.col("case_id")) & F.col("source").isin(API_SOURCE, BULK_SOURCE))
    per_court = keyed.groupBy("case_id", "source", "court").agg(F.count(F.lit(1)).alias("n"))
    is_api = F.col("source") == API_SOURCE
    return (
        per_court.groupBy("case_id")
        .agg(
            F.sum(F.when(is_api, F.col("n")).otherwise(0)).cast("bigint").alias("api_rows"),
            F.sum(F.when(~is_api, F.col("n")).otherwise(0)).cast("bigint").alias("bulk_rows"),
            F.sort_array(F.collect_list(F.when(is_api, F.col("court")))).alias("api_courts"),
            F.sort_array(F.collect_list(F.when(~is_api, F.col("court")))).alias("bulk_courts"),
        )
        .where((F.col("api_rows") > 0) & (F.col("bulk_rows") > 0))
    )


def court_name_variants(df: DataFrame) -> DataFrame:
    """Court values equal up to case and white space, which reports count as different courts.

    '' is only ever equal to itself, so it never forms a group.
    """
    per_value = df.where(named(F.col("court"))).groupBy("court").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy(loose_key(F.col("court")).alias("normal_form"))
        .agg(
            F.sort_array(F.collect_list("court")).alias("variants"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.size("variants") > 1)
    )


def probable_duplicate_cases(df: DataFrame) -> DataFrame:
    """Different case ids sharing source, court, decision date and name up to case and spacing."""
    keyed = df.where(
        named(F.col("case_id")) & named(F.col("court")) & named(F.col("decision_date")) & named(F.col("case_name"))
    ).select("source", "court", "decision_date", loose_key(F.col("case_name")).alias("name_key"), "case_id")
    per_id = keyed.groupBy("source", "court", "decision_date", "name_key", "case_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_id.groupBy("source", "court", "decision_date", "name_key")
        .agg(F.sort_array(F.collect_list("case_id")).alias("case_ids"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.size("case_ids") > 1)
    )
