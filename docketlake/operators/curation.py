"""Stored rows as consumers are promised them: full dates, no repeats, constraints checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.functions.dates import calendar_date
from docketlake.operators.normalize import padded
from docketlake.schema import API_JURISDICTION, API_SOURCE, BULK_JURISDICTION, BULK_SOURCE, UNIFIED_COLUMNS
from docketlake.sources.dataset import conform


def _breaks(broken: Column, column: str) -> Column:
    return F.when(broken, F.lit(column))


def curated(df: DataFrame) -> DataFrame:
    """Distinct rows with completed dates, and in ``problems`` the sorted columns that break a constraint.

    Partial dates get their first day, blank ones become NULL, and year and
    month follow the filing date (NULL unless it is a real day).  An id is
    unique within its source; a missing or shared one is a problem of every row
    that has it.
    """
    dates = {c: F.nullif(padded(F.col(c)), F.lit("")) for c in ("filing_date", "decision_date")}
    filed = calendar_date(F.col("filing_date"))
    rows = (
        conform(df)
        .withColumns(dates)
        .withColumns({"year": F.year(filed), "month": F.month(filed)})
        .distinct()
    )
    shared = (
        rows.where(F.col("case_id") != "")
        .groupBy(F.col("source").alias("_source"), F.col("case_id").alias("_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
    )
    checked = rows.join(shared, F.col("source").eqNullSafe(F.col("_source")) & (F.col("case_id") == F.col("_id")), "left")

    def no_date(column: str) -> Column:
        return F.col(column).isNotNull() & calendar_date(F.col(column)).isNull()

    def not_in(column: str, *allowed: str) -> Column:
        return ~F.coalesce(F.col(column).isin(*allowed), F.lit(False))

    problems = F.array_compact(
        F.array(
            _breaks(F.col("case_id").isNull() | (F.col("case_id") == "") | F.col("_n").isNotNull(), "case_id"),
            _breaks(F.col("court").isNull(), "court"),
            _breaks(no_date("decision_date"), "decision_date"),
            _breaks(F.col("document_count") < 1, "document_count"),
            _breaks(no_date("filing_date"), "filing_date"),
            _breaks(not_in("jurisdiction", API_JURISDICTION, BULK_JURISDICTION), "jurisdiction"),
            _breaks(not_in("source", API_SOURCE, BULK_SOURCE), "source"),
        )
    )
    return checked.select(*UNIFIED_COLUMNS, problems.alias("problems"))
