"""Physical plans: pruning, pushdown, single scans and no Python on the rows."""

from __future__ import annotations

from docketlake.operators import quality, reports
from docketlake.plans import feeds
from docketlake.plans import reports as report_jobs
from docketlake.sinks import files as S
from docketlake.sources.dataset import parquet_scan

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_prunes_partitions(spark, small_dir, scratch_dir):
    S.append_partitioned(report_jobs.stored(spark, small_dir), f"{scratch_dir}/ds")
    df = reports.by_year(parquet_scan(spark, f"{scratch_dir}/ds"))
    text = plan(df)
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text


def test_reports_read_only_needed_columns(spark, small_dir):
    text = plan(report_jobs.by_source(spark, small_dir))
    assert "ReadSchema: struct<source:string>" in text
    text = plan(report_jobs.by_year(spark, small_dir))
    assert "ReadSchema: struct<source:string,year:int>" in text
    assert "PushedFilters: [IsNotNull(year), GreaterThan(year,1800)]" in text


def test_completeness_scans_once(spark, small_dir):
    text = plan(quality.completeness(report_jobs.stored(spark, small_dir)))
    assert text.count("FileScan parquet") == 1


def test_no_python_on_rows(spark, small_dir):
    jobs = [
        f for n, f in vars(report_jobs).items()
        if callable(f) and getattr(f, "__module__", "") == report_jobs.__name__
        and not n.startswith("_") and n not in ("stored", "approx_heavy_courts", "volume_breaks")
    ]
    jobs += [feeds.normalize_api, feeds.normalize_bulk, feeds.api_window_select, feeds.bulk_shape_flatten]
    for job in jobs:
        text = plan(job(spark, small_dir))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_partial_aggregation_before_shuffle(spark, small_dir):
    text = plan(report_jobs.by_court(spark, small_dir))
    assert text.index("Exchange") < text.rindex("HashAggregate")
    assert "partial_count" in text


def test_summary_scans_once(spark, small_dir):
    text = plan(quality.basic_summary(report_jobs.stored(spark, small_dir)))
    assert text.count("FileScan parquet") == 1


def test_pages_of_other_courts_are_not_parsed_and_the_rest_once(spark, small_dir):
    text = plan(feeds.api_window_select(spark, small_dir))
    assert text.index("Generate") < text.rindex("LeftSemi")
    parses = [line for line in text.splitlines() if "parse_json" in line.lower() or "parseJson" in line]
    assert len(parses) == 1
