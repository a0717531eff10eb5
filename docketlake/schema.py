"""The unified table and the constants the jobs share."""

from __future__ import annotations

from pyspark.sql import types as T

UNIFIED_COLUMNS = (
    "case_id",
    "court",
    "jurisdiction",
    "filing_date",
    "decision_date",
    "case_name",
    "document_count",
    "source",
    "year",
    "month",
)

STRING_COLUMNS = tuple(c for c in UNIFIED_COLUMNS if c not in ("document_count", "year", "month"))

UNIFIED_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in ("document_count", "year", "month") else T.StringType())
        for c in UNIFIED_COLUMNS
    ]
)

# Columns a unified table must have to pass validation.
REQUIRED_COLUMNS = ("case_id", "court", "filing_date", "source")

# Folder levels of the stored dataset.
PARTITION_COLUMNS = ("source", "year", "month")

# Values stamped on rows of each feed.
API_SOURCE = "courtlistener"
API_JURISDICTION = "federal"
BULK_SOURCE = "cap"
BULK_JURISDICTION = "state"

# Default state tag of bulk records.
DEFAULT_STATE = "vel"

# Time-based reports keep years strictly above this.
MIN_YEAR = 1800

# API selection defaults: filing-date window and paging limits per court.
WINDOW_START = "2014-01-01"
WINDOW_END = "2024-12-31"
PAGE_SIZE = 100
MAX_PAGES = 50

# Name of the SQL view and table over the unified rows.
SQL_NAME = "court_metadata"

# The ten standard reports, in export order.
REPORT_NAMES = (
    "by_court",
    "by_jurisdiction",
    "by_source",
    "by_year",
    "completeness",
    "peak_years",
    "year_range",
    "top_courts",
    "coverage_comparison",
    "by_decade",
)
