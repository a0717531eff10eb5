"""The ten reports from one summary, and their renewal from changed partitions only."""

from __future__ import annotations

import os

import pytest

from docketlake.operators import summary
from docketlake.plans import renewal, storage
from docketlake.schema import UNIFIED_SCHEMA
from docketlake.sinks.files import append_partitioned, read_report
from docketlake.sources.dataset import parquet_scan
from docketlake.sources.tables import read_table
from helpers import assert_same_rows, spark_rows


def _same_reports(got, rows):
    for name, frame in storage.report_frames(rows).items():
        assert got[name].dtypes == frame.dtypes
        assert_same_rows(spark_rows(got[name]), spark_rows(frame), ordered=True)


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_reports_from_the_summary_equal_those_from_rows(spark, data_root, part):
    rows = read_table(spark, os.path.join(data_root, part), "case_metadata")
    _same_reports(summary.reports_of(summary.summarize(rows)), rows)


def test_only_changed_partitions_are_read_again(spark, scratch_dir, monkeypatch):
    row = lambda i, court, year: (str(i), court, "state", None, "", "n", i % 3, "cap", year, year and 1)
    rows = [row(i, f"c{i % 4}", 1850 + i % 9) for i in range(60)] + [row(70, None, None), row(71, "", 0)]
    dataset, out = f"{scratch_dir}/dataset", f"{scratch_dir}/reports"
    read = []
    real = renewal._rows
    monkeypatch.setattr(renewal, "_rows", lambda spark, dataset, folders: read.append(folders) or real(spark, dataset, folders))

    append_partitioned(spark.createDataFrame(rows, UNIFIED_SCHEMA), dataset)
    _same_reports(renewal.renew_reports(spark, dataset, out), parquet_scan(spark, dataset))
    append_partitioned(spark.createDataFrame([rows[0], row(80, "new", 1999), row(81, "c1", None)], UNIFIED_SCHEMA), dataset)
    os.makedirs(f"{out}/_summaries/2")  # what a renewal stopped half-way leaves
    for _ in range(2):
        _same_reports(renewal.renew_reports(spark, dataset, out), parquet_scan(spark, dataset))
    assert read[0] == [dataset] and len(read) == 2
    assert {f.split("/")[-2] for f in read[1]} == {"year=1850", "year=1999", "year=__HIVE_DEFAULT_PARTITION__"}
    assert read_report(spark, f"{out}/by_source").collect()[0].case_count == "65"
