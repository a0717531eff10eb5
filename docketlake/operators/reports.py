"""The ten standard reports over the unified table, plus monthly volume.

Every report is one grouped aggregate: Spark computes partial aggregates
before the shuffle, so a court or year holding a large share of the rows costs
no more than any other key.  Ties in count-ordered reports are broken by the
group keys ascending, so every report has one defined row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.functions.rounding import ratio_half_up
from docketlake.functions.text import blank, named
from docketlake.schema import MIN_YEAR, UNIFIED_COLUMNS

_LONG = "bigint"


def valid_years(df: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Rows with a known year strictly after ``min_year``."""
    return df.where(F.col("year").isNotNull() & (F.col("year") > F.lit(min_year)))


def decade(year) -> F.Column:
    """The year rounded down to a multiple of ten."""
    return (F.floor(year / F.lit(10)) * F.lit(10)).cast(_LONG)


def by_court(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("court", "jurisdiction")
        .agg(
            F.count(F.lit(1)).alias("case_count"),
            F.avg("document_count").alias("avg_docs"),
            F.countDistinct("year").alias("years_active"),
        )
        .orderBy(F.desc("case_count"), F.asc_nulls_first("court"), F.asc_nulls_first("jurisdiction"))
    )


def by_jurisdiction(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("jurisdiction")
        .agg(
            F.count(F.lit(1)).alias("case_count"),
            F.sum("document_count").cast(_LONG).alias("total_docs"),
            F.countDistinct("court").alias("court_count"),
        )
        .orderBy(F.desc("case_count"), F.asc_nulls_first("jurisdiction"))
    )


def by_source(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("source")
        .agg(F.count(F.lit(1)).alias("case_count"))
        .orderBy(F.desc("case_count"), F.asc_nulls_first("source"))
    )


def by_year(df: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    return (
        valid_years(df, min_year)
        .groupBy("year", "source")
        .agg(F.count(F.lit(1)).alias("case_count"))
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("source"))
    )


def peak_years(df: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    return (
        valid_years(df, min_year)
        .groupBy("source", "year")
        .agg(F.count(F.lit(1)).alias("case_count"))
        .orderBy(F.asc_nulls_first("source"), F.desc("case_count"), F.asc("year"))
    )


def year_range(df: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    return (
        valid_years(df, min_year)
        .groupBy("source")
        .agg(
            F.min("year").alias("earliest_year"),
            F.max("year").alias("latest_year"),
            F.count(F.lit(1)).alias("total_records"),
            F.countDistinct("year").alias("years_with_data"),
        )
        .orderBy(F.asc_nulls_first("source"))
    )


def top_courts(df: DataFrame, n: int = 10) -> DataFrame:
    """The n named courts with most rows; Spark keeps n per partition before one small final sort."""
    return (
        df.where(named(F.col("court")))
        .groupBy("court", "jurisdiction")
        .agg(
            F.count(F.lit(1)).alias("case_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .orderBy(F.desc("case_count"), F.asc("court"), F.asc_nulls_first("jurisdiction"))
        .limit(n)
    )


def coverage_comparison(df: DataFrame) -> DataFrame:
    grouped = df.groupBy("jurisdiction", "source").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("court").alias("unique_courts"),
        F.sum("document_count").alias("_docs"),
        F.count("document_count").alias("_with_docs"),
        F.count_if(blank(F.col("decision_date"))).alias("missing_decision_date"),
    )
    return grouped.select(
        "jurisdiction",
        "source",
        "records",
        "unique_courts",
        ratio_half_up(F.col("_docs"), F.col("_with_docs"), 2).alias("avg_docs_per_case"),
        "missing_decision_date",
    ).orderBy(F.desc("records"), F.asc_nulls_first("jurisdiction"), F.asc_nulls_first("source"))


def by_decade(df: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    return (
        valid_years(df, min_year)
        .groupBy(decade(F.col("year")).alias("decade"), "source")
        .agg(F.count(F.lit(1)).alias("case_count"))
        .orderBy("decade", F.asc_nulls_first("source"))
    )


def by_year_month(df: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    return (
        valid_years(df, min_year)
        .where(F.col("month").between(1, 12))
        .groupBy("source", "year", "month")
        .agg(F.count(F.lit(1)).alias("case_count"), F.sum("document_count").cast(_LONG).alias("docs"))
        .orderBy(F.asc_nulls_first("source"), "year", "month")
    )


def volume_cube(df: DataFrame) -> DataFrame:
    """Cases, documents and named courts for every subset of jurisdiction, court and decade.

    Rows repeated by reruns count once.  The ``by_*`` flags tell a NULL court
    from a subtotal over all courts.  Rows are counted per finest group before
    the subtotals are formed, so these work on a few rows per court.
    """
    dims = ("jurisdiction", "court", "decade")
    finest = (
        valid_years(df.select(*UNIFIED_COLUMNS)).distinct()
        .groupBy("jurisdiction", "court", decade(F.col("year")).cast("int").alias("decade"))
        .agg(F.count(F.lit(1)).alias("cases"), F.sum("document_count").alias("documents"))
    )
    measures = [
        F.coalesce(F.sum("cases"), F.lit(0)).cast(_LONG).alias("cases"),
        F.coalesce(F.sum("documents"), F.lit(0)).cast(_LONG).alias("documents"),
        F.countDistinct(F.when(F.col("court") != "", F.col("court"))).alias("courts"),
    ]
    subtotals = finest.cube(*dims).agg(*[(F.grouping(d) == 0).alias(f"by_{d}") for d in dims], *measures)
    total = finest.agg(*measures).select(  # apart, since a cube of no rows has no grand total
        *[F.lit(False).alias(f"by_{d}") for d in dims],
        *[F.lit(None).cast(finest.schema[d].dataType).alias(d) for d in dims],
        "cases", "documents", "courts",
    )
    return total.unionByName(subtotals.where("by_jurisdiction OR by_court OR by_decade").select(*total.columns))
