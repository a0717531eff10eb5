"""Volume over time and court activity beyond the standard reports.

All of these start from per-(source, year) or per-court aggregates, so the
windows and self-comparisons that follow run over aggregated rows (one per
year or court), never over case rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlake.functions import dates as D
from docketlake.functions.text import named
from docketlake.operators.reports import decade, valid_years
from docketlake.schema import API_SOURCE, MIN_YEAR


def yearly_counts(df: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    return valid_years(df, min_year).groupBy("source", "year").agg(F.count(F.lit(1)).alias("case_count"))


def year_over_year_change(df: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Per (source, year): count, count of the calendar year before (0 if none), change, percent change."""
    counts = yearly_counts(df, min_year)
    w = Window.partitionBy("source").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("case_count").over(w)).otherwise(F.lit(0))
    return (
        counts.withColumn("prev_count", prev.cast("bigint"))
        .withColumn("change", (F.col("case_count") - F.col("prev_count")).cast("bigint"))
        .withColumn(
            "pct_change",
            F.when(F.col("prev_count") == 0, F.lit(None)).otherwise(
                F.lit(100.0) * F.col("change") / F.col("prev_count")
            ),
        )
        .select("source", "year", "case_count", "prev_count", "change", "pct_change")
    )


def rolling_five_year_volume(df: DataFrame, min_year: int = MIN_YEAR, span: int = 5) -> DataFrame:
    """Per (source, year): that year's count and the count over the span of years ending there."""
    counts = yearly_counts(df, min_year)
    w = Window.partitionBy("source").orderBy("year").rangeBetween(-(span - 1), 0)
    return counts.select(
        "source",
        "year",
        "case_count",
        F.sum("case_count").over(w).cast("bigint").alias("window_count"),
        (F.sum("case_count").over(w) / F.lit(float(span))).alias("window_mean"),
    )


def volume_trend_forecast(df: DataFrame, min_year: int = MIN_YEAR, horizon: int = 3) -> DataFrame:
    """Least-squares line through each source's yearly counts, projected ``horizon`` years ahead."""
    counts = yearly_counts(df, min_year)
    fit = (
        counts.groupBy("source")
        .agg(
            F.regr_slope(F.col("case_count").cast("double"), F.col("year").cast("double")).alias("slope"),
            F.regr_intercept(F.col("case_count").cast("double"), F.col("year").cast("double")).alias("intercept"),
            F.max("year").alias("latest"),
            F.countDistinct("year").alias("_years"),
        )
        .where(F.col("_years") >= 2)
    )
    ahead = fit.select(
        "source", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"), "latest"
    ).withColumn("year", (F.col("latest") + F.col("_k")).cast("int"))
    return ahead.select(
        "source",
        "year",
        (F.col("intercept") + F.col("slope") * F.col("year")).alias("forecast"),
        "slope",
        "intercept",
    )


def court_rank_in_jurisdiction(df: DataFrame) -> DataFrame:
    """Named courts ranked by rows within their jurisdiction, with their share of its rows."""
    per_court = df.groupBy("jurisdiction", "court").agg(F.count(F.lit(1)).alias("case_count"))
    totals = per_court.withColumn("_total", F.sum("case_count").over(Window.partitionBy("jurisdiction")))
    named_courts = totals.where(named(F.col("court")))
    w = Window.partitionBy("jurisdiction").orderBy(F.desc("case_count"))
    return named_courts.select(
        "jurisdiction",
        "court",
        "case_count",
        F.rank().over(w).cast("int").alias("rank"),
        (F.col("case_count") / F.col("_total")).alias("share"),
    )


def top_courts_per_decade(df: DataFrame, n: int = 3, min_year: int = MIN_YEAR) -> DataFrame:
    """The n busiest named courts of each (decade, source)."""
    per_court = (
        valid_years(df, min_year)
        .where(named(F.col("court")))
        .groupBy(decade(F.col("year")).alias("decade"), "source", "court")
        .agg(F.count(F.lit(1)).alias("case_count"))
    )
    w = Window.partitionBy("decade", "source").orderBy(F.desc("case_count"), F.asc("court"))
    return (
        per_court.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= n)
        .select("decade", "source", "position", "court", "case_count")
    )


def court_gap_years(df: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Per named court: first and last year, active years, missing years and the longest gap."""
    years = (
        valid_years(df, min_year)
        .where(named(F.col("court")))
        .select("court", "jurisdiction", "year")
        .distinct()
    )
    w = Window.partitionBy("court", "jurisdiction").orderBy("year")
    gaps = years.withColumn("_gap", F.col("year") - F.lag("year").over(w) - 1)
    return gaps.groupBy("court", "jurisdiction").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("active_years"),
        (F.max("year") - F.min("year") + 1 - F.count(F.lit(1))).cast("bigint").alias("missing_years"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )


def court_activity_by_year(df: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Rows and documents per named court and year."""
    return (
        valid_years(df, min_year)
        .where(named(F.col("court")))
        .groupBy("court", "jurisdiction", "year")
        .agg(F.count(F.lit(1)).alias("case_count"), F.sum("document_count").cast("bigint").alias("docs"))
    )


def filing_decision_lag(df: DataFrame) -> DataFrame:
    """Per API court: days from decision date to the record's creation date."""
    filed = D.calendar_date(F.col("filing_date"))
    decided = D.calendar_date(F.col("decision_date"))
    lags = df.where((F.col("source") == API_SOURCE) & filed.isNotNull() & decided.isNotNull()).select(
        "court", F.datediff(filed, decided).alias("lag")
    )
    return lags.groupBy("court").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
        F.count_if(F.col("lag") < 0).alias("negative_rows"),
    )


def docs_per_case_histogram(df: DataFrame) -> DataFrame:
    """Rows per (source, document_count) and their share of the source's rows."""
    counts = df.groupBy("source", "document_count").agg(F.count(F.lit(1)).alias("cases"))
    total = F.sum("cases").over(Window.partitionBy("source"))
    return counts.select("source", "document_count", "cases", (F.col("cases") / total).alias("share"))
