"""Sinks, ingest jobs, rewrites, restartable and streaming ingests."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from docketlake.operators import api_selection as A
from docketlake.plans import feeds, ingest, reports, resume, storage, streams
from docketlake.schema import UNIFIED_COLUMNS
from docketlake.sources.tables import read_table
from helpers import norm, assert_same_rows, duck_rows, spark_rows


def _tables(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


# Jobs that write many small partitioned files run on the smallest tables only.
@pytest.fixture(params=["sf0.001"])
def data_dir(request, data_root):
    return _tables(data_root, request.param)


# Cheaper jobs also run on the odd tables (nulls, repeated rows and keys).
@pytest.fixture(params=["sf0.001", "odd"])
def any_dir(request, data_root):
    return _tables(data_root, request.param)


def stored_rows(data_dir):
    return duck_rows("SELECT * FROM case_metadata", data_dir)[1]


def test_partitioned_sink_round_trip_and_append(spark, data_dir, scratch_dir):
    got = storage.partitioned_parquet_sink(spark, data_dir, scratch_dir)
    assert got.columns == list(UNIFIED_COLUMNS)
    assert_same_rows(spark_rows(got), stored_rows(data_dir))
    assert any(d.startswith("source=") for d in os.listdir(f"{scratch_dir}/dataset"))
    from docketlake.sinks import files as S

    S.append_partitioned(reports.stored(spark, data_dir), f"{scratch_dir}/dataset")
    assert storage.parquet_scan(spark, f"{scratch_dir}/dataset").count() == 2 * len(stored_rows(data_dir))


def test_csv_sink_round_trip(spark, any_dir, scratch_dir):
    got = storage.csv_sink(spark, any_dir, scratch_dir)
    blank_to_null = [tuple(None if v == "" else v for v in r) for r in stored_rows(any_dir)]
    assert_same_rows(spark_rows(got), blank_to_null)
    (name,) = os.listdir(scratch_dir)
    assert name.startswith("court_metadata_") and len(name) == len("court_metadata_YYYYMMDD_HHMMSS")


def test_sql_table_append_twice(spark, any_dir, scratch_dir):
    from docketlake.plans.ingest import fresh_database
    from docketlake.sinks import files as S

    db = fresh_database(spark, scratch_dir)
    S.append_table(spark, reports.stored(spark, any_dir), f"{db}.court_metadata")
    assert_same_rows(spark_rows(spark.table(f"{db}.court_metadata")), stored_rows(any_dir))
    S.append_table(spark, reports.stored(spark, any_dir), f"{db}.court_metadata")
    assert spark.table(f"{db}.court_metadata").count() == 2 * len(stored_rows(any_dir))


def test_sql_view(spark, any_dir):
    storage.sql_view(spark, any_dir)
    n = spark.sql("SELECT count(*) AS n FROM court_metadata").first().n
    assert n == len(stored_rows(any_dir))


def test_raw_jsonl_sink_keeps_every_record(spark, any_dir, scratch_dir):
    import json

    got = storage.raw_jsonl_sink(spark, any_dir, scratch_dir)
    parsed = sorted((r.feed, json.dumps(json.loads(r.record), sort_keys=True)) for r in got.collect())
    want = sorted(
        [("api", json.dumps(r["rec"], sort_keys=True)) for r in brute.api_records(any_dir)]
        + [("bulk", json.dumps(c["rec"], sort_keys=True)) for c in brute.bulk_cases(any_dir)]
    )
    assert parsed == want
    names = sorted(os.listdir(scratch_dir))
    assert names[0].startswith("api_opinions_") and names[1].startswith("bulk_cases_")


def test_run_analytics_and_export(spark, data_dir, scratch_dir):
    status = {r.report: (r.row_count, r.status) for r in storage.run_analytics(spark, data_dir, scratch_dir).collect()}
    for name, frame in storage.report_frames(reports.stored(spark, data_dir)).items():
        assert status[name] == (frame.count(), "ok")
    again = {r.report: r for r in storage.report_export(spark, data_dir, scratch_dir).collect()}
    for name, r in again.items():
        assert r.written and r.row_count == status[name][0]
    assert again["by_court"].header == ["court", "jurisdiction", "case_count", "avg_docs", "years_active"]


def test_verify_missing_dataset(spark, scratch_dir):
    metrics, preview = storage.verify_stored(spark, f"{scratch_dir}/nothing-here")
    assert [tuple(r) for r in metrics.collect()] == [("missing", None, 0)] and preview is None


def test_replace_partitions_write(spark, data_dir, scratch_dir):
    got = storage.replace_partitions_write(spark, data_dir, scratch_dir)
    batch = [r[2:] for r in brute.normalize_bulk(data_dir)]
    touched = {(r[7], r[8], r[9]) for r in batch}
    kept = [r for r in stored_rows(data_dir) if (r[7], r[8], r[9]) not in touched]
    assert_same_rows(spark_rows(got), kept + batch)
    # A second run with the same batch leaves the same rows.
    again = storage.replace_touched_partitions(spark, spark.createDataFrame(batch, reports.stored(spark, data_dir).schema), f"{scratch_dir}/dataset")
    assert_same_rows(spark_rows(again), kept + batch)


def test_upsert_case_metadata(spark, data_dir, scratch_dir):
    got = storage.upsert_case_metadata(spark, data_dir, scratch_dir)
    rows = spark_rows(got)
    updates = brute.ingest_api(data_dir)
    upd = {(r[7], r[0]) for r in updates if r[0] not in (None, "")}
    keyed = [r for r in rows if r[0] not in (None, "")]
    assert len(keyed) == len({(r[7], r[0]) for r in keyed})
    target = stored_rows(data_dir)
    want_keys = {(r[7], r[0]) for r in target if r[0] not in (None, "")} | upd
    assert {(r[7], r[0]) for r in keyed} == want_keys
    without_id = [Counter(norm(tuple(r)) for r in side if r[0] in (None, "")) for side in (target, updates)]
    assert_same_rows([r for r in rows if r[0] in (None, "")], list((without_id[0] | without_id[1]).elements()))
    by_key = {(r[7], r[0]): r for r in keyed}
    for r in updates:
        if r[0] not in (None, ""):
            assert by_key[(r[7], r[0])] in {tuple(u) for u in updates if (u[7], u[0]) == (r[7], r[0])}
    # Rerunning with the same updates changes nothing.
    again = storage.upsert_rows(spark, spark.createDataFrame(updates, reports.stored(spark, data_dir).schema), f"{scratch_dir}/dataset")
    assert_same_rows(spark_rows(again), rows)


def test_resume_api_matches_uninterrupted(spark, any_dir, scratch_dir):
    courts = A.listed_courts(read_table(spark, any_dir, "feed_courts"))
    pages = read_table(spark, any_dir, "api_pages")
    state = f"{scratch_dir}/state"
    runs = 0
    result = None
    while result is None:
        result = resume.resume_api_pages(spark, pages, courts, state, batch_pages=7, max_batches=1)
        runs += 1
    assert runs > 2
    assert_same_rows(spark_rows(result), brute.ingest_api(any_dir))
    processed = spark.read.parquet(f"{state}/progress")
    assert processed.count() == processed.select("page_id").distinct().count() == pages.count()


def test_resume_bulk_matches_uninterrupted(spark, data_dir, scratch_dir):
    files = read_table(spark, data_dir, "bulk_files")
    state = f"{scratch_dir}/state"
    result = None
    while result is None:
        result = resume.resume_bulk_files(spark, files, state, batch_files=10, max_batches=2)
    assert_same_rows(spark_rows(result), [r[2:] for r in brute.normalize_bulk(data_dir)])
    rejects = [(r.path, r.position) for r in resume.resumed_rejects(spark, state).collect()]
    assert_same_rows(rejects, brute.bulk_skip_malformed(data_dir))


def test_resume_ignores_batches_without_progress(spark, data_dir, scratch_dir):
    files = read_table(spark, data_dir, "bulk_files")
    state = f"{scratch_dir}/state"
    resume.resume_bulk_files(spark, files, state, batch_files=10, max_batches=1)
    # A batch staged but stopped before its progress entry: it must not count.
    files.limit(5).select(F.lit("row").alias("kind")).write.parquet(f"{state}/staging/batch=orphan")
    result = None
    while result is None:
        result = resume.resume_bulk_files(spark, files, state, batch_files=10, max_batches=3)
    assert_same_rows(spark_rows(result), [r[2:] for r in brute.normalize_bulk(data_dir)])


def test_a_large_input_is_cut_into_few_batches(spark, data_dir, scratch_dir):
    files = read_table(spark, data_dir, "bulk_files")
    assert resume.resume_bulk_files(spark, files, scratch_dir, batch_files=1) is not None
    assert 2 < spark.read.parquet(f"{scratch_dir}/progress").select("batch").distinct().count() <= resume.MOST_BATCHES < files.count()


def test_many_saved_pages_are_cut_into_few_batches(spark, data_dir, scratch_dir):
    courts, pages = A.listed_courts(read_table(spark, data_dir, "feed_courts")), read_table(spark, data_dir, "api_pages")
    assert resume.resume_api_pages(spark, pages, courts, scratch_dir, batch_pages=1) is not None
    assert 2 < spark.read.parquet(f"{scratch_dir}/progress").select("batch").distinct().count() <= resume.MOST_BATCHES < pages.count()


def test_stream_api_ingest(spark, any_dir, scratch_dir):
    got = streams.stream_api_ingest(spark, any_dir, scratch_dir)
    assert_same_rows(spark_rows(got), brute.stream_api_ingest(any_dir, brute.listed(any_dir)))
    # A restart over the same input changes nothing.
    again = streams.stream_api_ingest(spark, any_dir, scratch_dir)
    assert_same_rows(spark_rows(again), spark_rows(got))


def test_stream_year_counts(spark, any_dir, scratch_dir):
    assert_same_rows(spark_rows(streams.stream_year_counts(spark, any_dir, scratch_dir)), brute.stream_year_counts(any_dir))


def test_stream_bulk_ingest(spark, any_dir, scratch_dir):
    got = streams.stream_bulk_ingest(spark, any_dir, scratch_dir)
    want = [r[2:] for r in brute.normalize_bulk(any_dir)]
    assert_same_rows(spark_rows(got), want)
    again = streams.stream_bulk_ingest(spark, any_dir, scratch_dir)
    assert_same_rows(spark_rows(again), want)
    from docketlake.streaming import bulk_stream

    rejects = [(r.path, r.position) for r in bulk_stream.stored_rejects(spark, scratch_dir).collect()]
    assert_same_rows(rejects, brute.bulk_skip_malformed(any_dir))


def test_stream_late_pages(spark, any_dir, scratch_dir):
    assert_same_rows(spark_rows(streams.stream_late_pages(spark, any_dir, scratch_dir)), brute.stream_late_pages(any_dir))


def test_duplicate_case_clusters(spark, any_dir):
    assert_same_rows(spark_rows(feeds.duplicate_case_clusters(spark, any_dir)), brute.duplicate_case_clusters(any_dir))


def test_ingest_full_side_outputs(spark, data_dir, scratch_dir):
    got = ingest.ingest_full(spark, data_dir, scratch_dir)
    want = brute.ingest_api(data_dir) + [r[2:] for r in brute.normalize_bulk(data_dir)]
    assert_same_rows(spark_rows(got), want)
    stored = storage.parquet_scan(spark, f"{scratch_dir}/dataset")
    assert_same_rows(spark_rows(stored), want)
    archives = os.listdir(f"{scratch_dir}/api/archive") + os.listdir(f"{scratch_dir}/bulk/archive")
    assert sorted(a.split("_2")[0] for a in archives) == ["api_opinions", "bulk_cases"]


def test_ingest_bulk_clean_rerun_replaces_partitions(spark, data_dir, scratch_dir):
    files = read_table(spark, data_dir, "bulk_files")
    dataset = f"{scratch_dir}/dataset"
    ingest.ingest_bulk_files(spark, files, f"{scratch_dir}/one", dataset=dataset)
    ingest.ingest_bulk_files(spark, files, f"{scratch_dir}/two", dataset=dataset, mode="replace_partitions")
    want = [r[2:] for r in brute.normalize_bulk(data_dir)]
    assert_same_rows(spark_rows(storage.parquet_scan(spark, dataset)), want)
    ingest.ingest_bulk_files(spark, files, f"{scratch_dir}/three", dataset=dataset)
    assert storage.parquet_scan(spark, dataset).count() == 2 * len(want)


def test_ingest_api_one_court(spark, data_dir, scratch_dir):
    got = ingest.ingest_api(spark, data_dir, scratch_dir, court="app9")
    assert_same_rows(spark_rows(got), brute.ingest_api(data_dir, courts={"app9"}))


def test_upsert_empties_a_partition_whose_rows_all_moved(spark, scratch_dir):
    from docketlake.sinks import files as S

    # Made-up rows: key "k1" is alone in (cap, 1850, 1) and the update moves it to (cap, 1851, 2).
    schema = reports.stored(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).schema
    target = [
        ("k1", "c", "state", "1850-01", "1850-01", "old", 1, "cap", 1850, 1),
        ("k2", "c", "state", "1851-02", "1851-02", "x", 1, "cap", 1851, 2),
        ("k2", "c", "state", "1852-03", "1852-03", "y", 1, "cap", 1852, 3),
        ("", "c", "state", "1850-01", "1850-01", "blank id", 1, "cap", 1853, 4),
    ]
    dataset = f"{scratch_dir}/dataset"
    S.append_partitioned(spark.createDataFrame(target, schema), dataset)
    updates = spark.createDataFrame([("k1", "c", "state", "1851-02", "1851-02", "new", 1, "cap", 1851, 2)], schema)
    got = storage.upsert_rows(spark, updates, dataset)
    rows = spark_rows(got)
    assert sorted(r[0] for r in rows) == ["", "k1", "k2"]
    assert [r for r in rows if r[0] == "k1"] == [("k1", "c", "state", "1851-02", "1851-02", "new", 1, "cap", 1851, 2)]
    again = storage.upsert_rows(spark, updates, dataset)
    assert_same_rows(spark_rows(again), rows)


def test_api_ingests_match_sql(spark, data_dir, scratch_dir):
    from docketlake.operators import sql as oracle

    cols, expected = duck_rows(oracle.statement("ingest_api"), data_dir, tables=("api_pages", "feed_courts"))
    for job, folder in ((ingest.ingest_api, "ingest"), (resume.resume_api_ingest, "resume")):
        got = job(spark, data_dir, f"{scratch_dir}/{folder}")
        assert got.columns == cols
        assert_same_rows(spark_rows(got), expected)
