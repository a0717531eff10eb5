"""Each report over the stored dataset against its plain-SQL statement, run by DuckDB."""

from __future__ import annotations

import os

import pytest

from docketlake.operators import sql as oracle
from docketlake.plans import reports, storage
from helpers import assert_same_rows, duck_rows, spark_rows

# Statements whose text ends in an ORDER BY over unique keys: row order is compared too.
ORDERED = {
    "by_court", "by_jurisdiction", "by_source", "by_year", "peak_years", "year_range", "top_courts",
    "coverage_comparison", "by_decade", "by_year_month", "completeness", "completeness_by_source", "preview",
    "court_level_volume",
}

JOBS = {name: getattr(reports, name) for name in oracle.names() if hasattr(reports, name)}
JOBS["verify_dataset"] = storage.verify_dataset
JOBS["curate_dataset"] = storage.curate_dataset
JOBS["stored_rows"] = storage.sql_view


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    df = JOBS[name](spark, data_dir)
    cols, expected = duck_rows(oracle.statement(name), data_dir)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, ordered=name in ORDERED)
