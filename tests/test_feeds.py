"""Feed jobs against the brute-force statements of their rules, on the small and the odd tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

import brute
from docketlake.plans import feeds, ingest
from helpers import assert_same_rows, spark_rows

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(params=SCALES)
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def parsed(text):
    return json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)


def test_api_page_scan(spark, data_dir):
    got = [(r.page_id, r.position, r.court, r.fetch_run, r.fetched_at, parsed(r.record))
           for r in feeds.api_page_scan(spark, data_dir).collect()]
    want = [(r["page_id"], r["position"], r["court"], r["fetch_run"], r["fetched_at"], parsed(json.dumps(r["rec"])))
            for r in brute.api_records(data_dir)]
    assert_same_rows(got, want)


def test_normalize_api(spark, data_dir):
    assert_same_rows(spark_rows(feeds.normalize_api(spark, data_dir)), brute.normalize_api(data_dir))


def test_normalize_bulk(spark, data_dir):
    assert_same_rows(spark_rows(feeds.normalize_bulk(spark, data_dir)), brute.normalize_bulk(data_dir))


def test_api_window_select(spark, data_dir):
    assert_same_rows(spark_rows(feeds.api_window_select(spark, data_dir)), brute.api_window_select(data_dir))


def test_api_window_select_small_cap(spark, data_dir):
    from docketlake.operators import api_selection as A
    from docketlake.sources.tables import read_table

    courts = A.listed_courts(read_table(spark, data_dir, "feed_courts"))
    got = A.api_window_select(feeds.api_records(spark, data_dir), courts, page_size=3, max_pages=1)
    assert_same_rows(spark_rows(got), brute.api_window_select(data_dir, cap=3))


def test_api_record_latest(spark, data_dir):
    assert_same_rows(spark_rows(feeds.api_record_latest(spark, data_dir)), brute.api_record_latest(data_dir))


def test_api_page_gaps(spark, data_dir):
    assert_same_rows(spark_rows(feeds.api_page_gaps(spark, data_dir)), brute.api_page_gaps(data_dir))


def test_api_record_changes(spark, data_dir):
    assert_same_rows(spark_rows(feeds.api_record_changes(spark, data_dir)), brute.api_record_changes(data_dir))


def test_bulk_json_scan(spark, data_dir):
    assert_same_rows(spark_rows(feeds.bulk_json_scan(spark, data_dir)), brute.bulk_json_scan(data_dir))


def test_bulk_shape_flatten(spark, data_dir):
    got = [(r.path, r.position, r.case_id, parsed(r.record)) for r in feeds.bulk_shape_flatten(spark, data_dir).collect()]
    want = [(p, pos, cid, parsed(rec)) for p, pos, cid, rec in brute.bulk_shape_flatten(data_dir)]
    assert_same_rows(got, want)


def test_bulk_skip_malformed(spark, data_dir):
    got = [(r.path, r.position) for r in feeds.bulk_skip_malformed(spark, data_dir).collect()]
    assert_same_rows(got, brute.bulk_skip_malformed(data_dir))


def test_bulk_limit(spark, data_dir):
    assert_same_rows(spark_rows(feeds.bulk_limit(spark, data_dir)), brute.bulk_limit(data_dir), ordered=False)
    assert_same_rows(spark_rows(feeds.bulk_limit(spark, data_dir, 7)), brute.bulk_limit(data_dir, 7))
    assert_same_rows(spark_rows(feeds.bulk_limit(spark, data_dir, 0)), brute.bulk_limit(data_dir, 0))


def test_bulk_volume_stats(spark, data_dir):
    assert_same_rows(spark_rows(feeds.bulk_volume_stats(spark, data_dir)), brute.bulk_volume_stats(data_dir))


def test_bulk_file_inventory(spark, data_dir):
    assert_same_rows(spark_rows(feeds.bulk_file_inventory(spark, data_dir)), brute.bulk_file_inventory(data_dir))


def test_court_resolve_and_document_count(spark, data_dir):
    cases = brute.bulk_cases(data_dir)
    want = [(c["path"], c["position"], *brute.bulk_court(c["rec"])) for c in cases]
    assert_same_rows(spark_rows(feeds.court_resolve(spark, data_dir)), want)
    want = [(c["path"], c["position"], brute.opinions_length(c["rec"]), max(brute.opinions_length(c["rec"]) or 1, 1))
            for c in cases]
    assert_same_rows(spark_rows(feeds.document_count(spark, data_dir)), want)


def test_archive_scan(spark, data_dir):
    assert_same_rows(spark_rows(feeds.archive_scan(spark, data_dir)), brute.archive_scan(data_dir))


def test_archive_integrity(spark, data_dir):
    assert_same_rows(spark_rows(feeds.archive_integrity(spark, data_dir)), brute.archive_integrity(data_dir))


def test_union_sources_counts(spark, data_dir):
    df = feeds.union_sources(spark, data_dir)
    assert df.count() == len(brute.normalize_api(data_dir)) + len(brute.normalize_bulk(data_dir))


def test_tag_provenance_keeps_records(spark, data_dir):
    import datetime as dt

    moment = dt.datetime(2026, 1, 2, 3, 4, 5)
    rows = feeds.tag_provenance(spark, data_dir, moment).collect()
    assert {r.ingested_at for r in rows} == {moment}
    for r in rows[:200]:
        rec = json.loads(r.record)
        assert rec["_ingested_at"] == "2026-01-02T03:04:05.000000"
        if r.feed == "api":
            assert rec["_source_court"] == r.source_court
        else:
            assert rec["_source"] == "cap" and rec["_jurisdiction"] == "vel"


def test_raw_field_profile(spark, data_dir):
    got = {(r.feed, r.field): (r.records, r.present, r.nulls, tuple(r.types)) for r in feeds.raw_field_profile(spark, data_dir).collect()}
    api = [r["rec"] for r in brute.api_records(data_dir) if isinstance(r["rec"], dict)]
    recs = {"api": api, "bulk": [c["rec"] for c in brute.bulk_cases(data_dir)]}
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}
    for (feed, field), (n, present, nulls, types) in got.items():
        rs = recs[feed]
        assert n == len(rs)
        assert present == sum(field in r for r in rs)
        assert nulls == sum(field in r and r[field] is None for r in rs)
        assert types == tuple(sorted({kinds[type(r[field])] for r in rs if field in r and r[field] is not None}))


def test_ingest_api_rows(spark, data_dir, scratch_dir):
    got = ingest.ingest_api(spark, data_dir, f"{scratch_dir}/api")
    assert_same_rows(spark_rows(got), brute.ingest_api(data_dir))


def test_ingest_bulk_rows(spark, data_dir, scratch_dir):
    got = ingest.ingest_bulk(spark, data_dir, f"{scratch_dir}/bulk")
    assert_same_rows(spark_rows(got), [r[2:] for r in brute.normalize_bulk(data_dir)])


@pytest.mark.parametrize(
    "name, table",
    [
        ("archive_scan", "archive_lines"),
        ("archive_integrity", "archive_lines"),
        ("api_page_gaps", "api_pages"),
        ("normalize_api", "api_pages"),
        ("api_record_latest", "api_pages"),
        ("api_window_select", "api_pages"),
    ],
)
def test_feed_job_matches_sql(spark, data_dir, name, table):
    from docketlake.operators import sql as oracle
    from helpers import duck_rows

    cols, expected = duck_rows(oracle.statement(name), data_dir, tables=(table, "feed_courts"))
    got = getattr(feeds, name)(spark, data_dir)
    assert got.columns == cols
    assert_same_rows(spark_rows(got), expected)


def test_feed_decade_volume(spark, data_dir):
    rows = [r[2:] for r in brute.normalize_api(data_dir)] + [r[2:] for r in brute.normalize_bulk(data_dir)]
    counts = {}
    for r in rows:
        year, source = r[8], r[7]
        if year is not None and year > 1800:
            key = (year // 10 * 10, source)
            counts[key] = counts.get(key, 0) + 1
    want = sorted((d, s, n) for (d, s), n in counts.items())
    assert_same_rows(spark_rows(feeds.feed_decade_volume(spark, data_dir)), want, ordered=True)
