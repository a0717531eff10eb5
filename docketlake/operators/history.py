"""Versions of API cases over time, from the copies that repeated fetches saved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlake.operators.normalize import api_columns
from docketlake.schema import UNIFIED_COLUMNS
from docketlake.sources.api_pages import page_records

_SAVED = ("fetched_at", "page_id", "position")


def _changes(copies: DataFrame, *group: str) -> DataFrame:
    """The copies that differ from the one before them in their group."""
    before = F.lag("row").over(Window.partitionBy(*group).orderBy(*_SAVED))
    return copies.withColumn("_before", before).where(~F.col("row").eqNullSafe(F.col("_before"))).drop("_before")


def case_history(pages: DataFrame) -> DataFrame:
    """Every version of each API case with the time it held.

    A version is a run of consecutive copies with the same unified row; it
    holds from its first copy until the next version's, the last one openly
    (NULL).  Records without an id have no history.  Copies are first reduced
    to changes within each day, so a case fetched very often is spread over
    tasks and only its changes meet in one.
    """
    rows = page_records(pages).select(*_SAVED, F.struct(*api_columns(F.col("rec"), F.col("court"))).alias("row"))
    copies = rows.where(F.col("row.case_id") != "").select(
        "*", F.col("row.court").alias("court"), F.col("row.case_id").alias("case_id"), F.to_date("fetched_at").alias("day")
    )
    versions = _changes(_changes(copies, "court", "case_id", "day"), "court", "case_id")
    in_time = Window.partitionBy("court", "case_id").orderBy(*_SAVED)
    return versions.select(
        *[F.col(f"row.{c}").alias(c) for c in UNIFIED_COLUMNS],
        F.row_number().over(in_time).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"),
    )


def _month_number(moment: str) -> Column:
    return F.year(moment) * 12 + F.month(moment) - 1


def volume_as_of(pages: DataFrame) -> DataFrame:
    """Cases per court and year as known at the end of every month up to the last fetch: month_end, court, year, cases.

    A version of a case counts from the month it was first fetched in until the
    month in which a later one replaced it.  Instead of comparing versions with
    months, each adds one in its first month and takes one away in the month of
    its end; a running sum over these few changes gives every month's number.
    """
    versions = case_history(pages)
    starts = versions.select("court", "year", _month_number("valid_from").alias("month"), F.lit(1).alias("change"))
    ends = versions.where(F.col("valid_to").isNotNull()).select("court", "year", _month_number("valid_to").alias("month"), F.lit(-1).alias("change"))
    changes = starts.unionByName(ends).groupBy("court", "year", "month").agg(F.sum("change").alias("change")).where("change <> 0")
    last = pages.agg(F.max(_month_number("fetched_at"))).first()[0]
    in_time = Window.partitionBy("court", "year").orderBy("month")
    spans = changes.select(
        "court", "year", "month", F.sum("change").over(in_time).alias("cases"), F.lead("month", 1, (last or 0) + 1).over(in_time).alias("next")
    ).where("cases > 0")
    month = F.explode(F.sequence("month", F.col("next") - 1)).alias("month")
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return spans.select("court", "year", "cases", month).select(F.last_day(first_day).alias("month_end"), "court", "year", "cases")
