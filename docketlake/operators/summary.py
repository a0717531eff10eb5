"""One aggregate from which all ten standard reports follow.

The summary counts stored rows per partition, court and jurisdiction, so it is
far smaller than the rows, and parts of it can be replaced when partitions
change.  Every report adds up summary rows; distinct counts stay exact because
courts and years are kept apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.functions.rounding import ratio_half_even, ratio_half_up
from docketlake.functions.text import blank, named
from docketlake.operators.reports import decade, valid_years
from docketlake.schema import MIN_YEAR, PARTITION_COLUMNS, REPORT_NAMES, STRING_COLUMNS, UNIFIED_COLUMNS

KEYS = (*PARTITION_COLUMNS, "court", "jurisdiction")

#: The columns that name a row of each report; its other columns are measures.
REPORT_KEYS = {
    "by_court": ["court", "jurisdiction"],
    "by_jurisdiction": ["jurisdiction"],
    "by_source": ["source"],
    "by_year": ["year", "source"],
    "completeness": ["field"],
    "peak_years": ["source", "year"],
    "year_range": ["source"],
    "top_courts": ["court", "jurisdiction"],
    "coverage_comparison": ["jurisdiction", "source"],
    "by_decade": ["decade", "source"],
}


def summarize(rows: DataFrame, *apart: str) -> DataFrame:
    """Rows, documents and blank values per source, year, month, court and jurisdiction; the only pass over the rows.

    ``apart`` names further columns whose values are kept apart.
    """
    blanks = [
        F.count_if(blank(F.col(c)) if c in STRING_COLUMNS else F.col(c).isNull()).alias(f"blank_{c}") for c in UNIFIED_COLUMNS
    ]
    return rows.groupBy(*apart, *KEYS).agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum("document_count").cast("bigint").alias("documents"),
        F.count("document_count").alias("counted"),
        *blanks,
    )


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _completeness(summary: DataFrame) -> DataFrame:
    """One row per column of the stored rows, least complete first, then in column order."""
    totals = summary.agg(_total("cases").alias("n"), *(_total(f"blank_{c}").alias(c) for c in UNIFIED_COLUMNS))
    columns = F.array(*(F.struct(F.lit(c).alias("field"), F.lit(i).alias("place"), F.col(c).alias("blank")) for i, c in enumerate(UNIFIED_COLUMNS)))
    complete = F.col("n") - F.col("blank")
    share = F.coalesce(ratio_half_even(complete * 100, F.col("n"), 2), F.lit(0.0))
    rows = totals.select("n", F.inline(columns)).select(
        "field", F.col("n").alias("total_records"), complete.alias("complete_count"), F.col("blank").alias("null_count"), share.alias("completeness_pct"), "place"
    )
    return rows.orderBy("completeness_pct", "place").drop("place")


def reports_of(summary: DataFrame, min_year: int = MIN_YEAR, top: int = 10) -> dict[str, DataFrame]:
    """The ten standard reports by name, equal to those computed from the rows themselves."""
    cases = F.sum("cases")
    dated = valid_years(summary, min_year)
    least, most = F.min("year"), F.max("year")

    def report(rows: DataFrame, name: str, order: list[str | Column], **measures: Column) -> DataFrame:
        return rows.groupBy(*REPORT_KEYS[name]).agg(*(m.alias(n) for n, m in measures.items())).orderBy(*order)

    average = ratio_half_up(F.sum("documents"), F.sum("counted"), 2)
    found = {
        "by_court": report(
            summary, "by_court", [F.desc("case_count"), "court", "jurisdiction"],
            case_count=cases, avg_docs=F.try_divide(F.sum("documents"), F.sum("counted")), years_active=F.countDistinct("year"),
        ),
        "by_jurisdiction": report(
            summary, "by_jurisdiction", [F.desc("case_count"), "jurisdiction"],
            case_count=cases, total_docs=F.sum("documents"), court_count=F.countDistinct("court"),
        ),
        "by_source": report(summary, "by_source", [F.desc("case_count"), "source"], case_count=cases),
        "by_year": report(dated, "by_year", ["year", "source"], case_count=cases),
        "completeness": _completeness(summary),
        "peak_years": report(dated, "peak_years", ["source", F.desc("case_count"), "year"], case_count=cases),
        "year_range": report(
            dated, "year_range", ["source"], earliest_year=least, latest_year=most, total_records=cases, years_with_data=F.countDistinct("year")
        ),
        "top_courts": report(
            summary.where(named(F.col("court"))), "top_courts", [F.desc("case_count"), "court", "jurisdiction"],
            case_count=cases, first_year=least, last_year=most,
        ).limit(top),
        "coverage_comparison": report(
            summary, "coverage_comparison", [F.desc("records"), "jurisdiction", "source"],
            records=cases, unique_courts=F.countDistinct("court"), avg_docs_per_case=average, missing_decision_date=F.sum("blank_decision_date"),
        ),
        "by_decade": report(
            dated.withColumn("decade", decade(F.col("year"))), "by_decade", ["decade", "source"], case_count=cases
        ),
    }
    return {name: found[name] for name in REPORT_NAMES}


def measures_of(name: str, report: DataFrame) -> DataFrame:
    """A report as one row per key and measure: report, key1, key2, measure, value."""
    keys = [F.col(k).cast("string") for k in REPORT_KEYS[name]] + [F.lit(None).cast("string")]
    numbers = [c for c in report.columns if c not in REPORT_KEYS[name]]
    pairs = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers))
    return report.select(F.lit(name).alias("report"), keys[0].alias("key1"), keys[1].alias("key2"), F.inline(pairs))
