"""Date text rules of the unified table.

Dates stay text exactly as the feeds give them (full, year-month or year-only
ISO dates, sometimes junk).  Year and month come from splitting the text on
'-' with no calendar check, so '1850-13-01' gives month 13.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rule "trim, split on '-', first part year, second part month (1 when there is
# no second part), each an integer with optional surrounding white space" as one
# pattern: group 1 is the year part, group 2 the month part, and anything after a
# second '-' is ignored.  A part cannot carry a '-' sign, since '-' splits.
_YEAR_MONTH = r"(?sU)^\s*(\+?[0-9]+)\s*(?:-\s*(\+?[0-9]+)\s*(?:-.*)?)?\z"


def strip(text: Column) -> Column:
    """Remove surrounding white space (Unicode white space, as Python's str.strip)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def first10(text: Column) -> Column:
    """The first ten characters of the text."""
    return F.substring(text, 1, 10)


def year_month(text: Column, unparsed: int | None = None) -> tuple[Column, Column]:
    """Year and month of date text split on '-'.

    The first part is the year, the second the month, and a text with no '-'
    gets month 1.  When the text is NULL or '', or a needed part is not an
    integer, both are ``unparsed`` (NULL for the API feed, 0 for the bulk feed).
    """
    year_part = F.regexp_extract(text, _YEAR_MONTH, 1)
    month_part = F.regexp_extract(text, _YEAR_MONTH, 2)
    y = year_part.try_cast("int")
    m = F.when(month_part == "", F.lit(1)).otherwise(month_part.try_cast("int"))
    ok = F.coalesce((year_part != "") & y.isNotNull() & m.isNotNull(), F.lit(False))
    fallback = F.lit(unparsed).cast("int")
    return (
        F.when(ok, y).otherwise(fallback).cast("int"),
        F.when(ok, m).otherwise(fallback).cast("int"),
    )


def calendar_date(text: Column) -> Column:
    """A DATE for text written exactly YYYY-MM-DD that names a real day, else NULL."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (F.substring(text, 1, 4) != "0000"),
        F.try_to_date(text, "yyyy-MM-dd"),
    )


def date_form(text: Column) -> Column:
    """Shape of date text as written: full, year_month, year, null, empty or other."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit("full"))
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.lit("year_month"))
        .when(text.rlike(r"^[0-9]{4}\z"), F.lit("year"))
        .otherwise(F.lit("other"))
    )
