"""Saved pages of the paged API feed.

Each saved page is one row: the court the page was asked for, the fetch run,
the page number, when it was saved, and the response body as JSON text.  The
body holds ``results``, an array of case records.  A page body is parsed once
and its results are exploded into one row per record; everything downstream
works on the parsed VARIANT records, so unknown keys and explicit nulls are
carried along unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.functions import json as J

PAGE_COLUMNS = ("page_id", "court", "fetch_run", "page_no", "fetched_at", "body")


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with the parsed body as ``doc`` (NULL when the body does not parse)."""
    return pages.select(*[c for c in PAGE_COLUMNS if c in pages.columns], J.parse(F.col("body")).alias("doc"))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per element of a page's ``results`` array, as a VARIANT ``rec``.

    A body that does not parse, is not an object, lacks ``results`` or holds a
    non-array there gives no rows.  Pages saved twice give their records twice,
    each under its own page_id.  Columns: page_id, court, fetch_run,
    fetched_at, position (0-based), rec.
    """
    return parsed_pages(pages).select(
        "page_id",
        "court",
        "fetch_run",
        "fetched_at",
        F.posexplode(J.as_array(J.field(F.col("doc"), "results"))).alias("position", "rec"),
    ).withColumn("position", F.col("position").cast("int"))


def api_page_scan(pages: DataFrame) -> DataFrame:
    """Saved pages to one row per record with the record as JSON text."""
    return page_records(pages).select(
        "page_id", "court", "fetch_run", "fetched_at", "position", J.canonical(F.col("rec")).alias("record")
    )
