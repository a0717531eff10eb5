"""Hand-built records and archive trees covering the absent-versus-null and date rules.

All records, names and paths here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from docketlake.operators import normalize as N
from docketlake.operators import quality, reports
from docketlake.schema import UNIFIED_SCHEMA
from docketlake.session import use_json_rules
from docketlake.sources import api_pages as P
from docketlake.sources import bulk_archive as B

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def pages_of(spark, bodies, court="ct1"):
    rows = [(i + 1, court, "run-a", i + 1, T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id bigint, court string, fetch_run string, page_no int, fetched_at timestamp_ntz, body string")


def api_rows(spark, records):
    use_json_rules(spark)
    body = json.dumps({"next": None, "results": records}) if not isinstance(records, str) else records
    return {r.position: r for r in N.normalize_api(P.page_records(pages_of(spark, [body]))).collect()}


def files_of(spark, tree: dict):
    rows = [(path, T0, len(content), content) for path, content in tree.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def bulk_rows(spark, records):
    use_json_rules(spark)
    tree = {f"json/case{i:03d}.json": (r if isinstance(r, str) else json.dumps(r)).encode() for i, r in enumerate(records)}
    out = {r.path: r for r in N.normalize_bulk(B.bulk_cases(files_of(spark, tree))).collect()}
    return [out.get(f"json/case{i:03d}.json") for i in range(len(records))]


def test_api_absent_and_null(spark):
    got = api_rows(spark, [
        {},
        {"date_created": "2015-12-31T23:30:00-07:00"},
        {"date_created": "unknown"},
        {"case_name": None},
        {"date_filed": None},
        {"id": None},
        {"id": 501, "date_created": "", "date_filed": "2014-09-15", "case_name": "Roe v. Acme"},
        {"id": "x7", "date_created": "1850-13-01T00:00:00Z"},
    ])
    assert (got[0].case_id, got[0].court, got[0].case_name, got[0].filing_date, got[0].year, got[0].month) == ("", "ct1", "", None, None, None)
    assert got[0].document_count == 1 and got[0].jurisdiction == "federal" and got[0].source == "courtlistener"
    assert (got[1].filing_date, got[1].year, got[1].month) == ("2015-12-31", 2015, 12)
    assert (got[2].filing_date, got[2].year, got[2].month) == ("unknown", None, None)
    assert got[3].case_name is None and got[4].decision_date is None and got[5].case_id is None
    assert (got[6].case_id, got[6].filing_date, got[6].decision_date, got[6].case_name) == ("501", None, "2014-09-15", "Roe v. Acme")
    assert (got[7].case_id, got[7].year, got[7].month) == ("x7", 1850, 13)


def test_api_pages_without_results(spark):
    use_json_rules(spark)
    pages = pages_of(spark, ['{"detail": "throttled"}', '{"results": null}', '{"results": [{"id": 1}', "[1, 2]",
                             '{"results": [{"id": 1}, {"id": 2}]}'])
    got = P.page_records(pages).select("page_id", "position").collect()
    assert sorted(tuple(r) for r in got) == [(5, 0), (5, 1)]


def test_bulk_rules(spark):
    got = bulk_rows(spark, [
        {},
        {"decision_date": "1846-11"},
        {"decision_date": 1846},
        {"decision_date": "1850-13-01"},
        {"decision_date": "1850-xx"},
        {"decision_date": "1850-"},
        {"decision_date": "1850/02/03"},
        {"date": "1851-02-03"},
        {"decision_date": None, "date": "1851"},
        {"court": {"slug": "hc", "name": "High Court"}},
        {"court": {"name": "High Court"}},
        {"court": "High Court"},
        {"court": {"slug": None, "name": "High Court"}},
        {"court": None},
        {"opinions": [{}, {}, {}]},
        {"opinions": []},
        {"casebody": {"opinions": [{}, {}]}},
        {"opinions": None},
        {"id": None, "name": None},
        {"decision_date": "  1852-03-04 "},
    ])
    r = got[0]
    assert (r.case_id, r.court, r.filing_date, r.decision_date, r.case_name, r.year, r.month, r.document_count) == ("", "", "", "", "", 0, 0, 1)
    assert (got[1].filing_date, got[1].year, got[1].month) == ("1846-11", 1846, 11)
    assert (got[2].filing_date, got[2].year, got[2].month) == ("1846", 1846, 1)
    assert (got[3].year, got[3].month) == (1850, 13)
    assert [(g.year, g.month) for g in got[4:7]] == [(0, 0)] * 3
    assert got[7].filing_date == "1851-02-03"
    assert (got[8].filing_date, got[8].year, got[8].month) == (None, 0, 0)
    assert [g.court for g in got[9:14]] == ["hc", "High Court", "High Court", None, None]
    assert [g.document_count for g in got[14:18]] == [3, 1, 1, 1]
    assert (got[18].case_id, got[18].case_name) == (None, None)
    assert (got[19].filing_date, got[19].year, got[19].month) == ("  1852-03-", 1852, 3)


def test_padded_partial_dates(spark):
    use_json_rules(spark)
    tree = {f"json/p{i}.json": json.dumps(r).encode() for i, r in enumerate(
        [{"decision_date": "1846-11"}, {"decision_date": "1846"}, {"decision_date": "1846-11-05"}, {"decision_date": "x"}])}
    got = {r.path: r for r in N.normalize_bulk(B.bulk_cases(files_of(spark, tree)), pad_partial_dates=True).collect()}
    assert [got[f"json/p{i}.json"].filing_date for i in range(4)] == ["1846-11-01", "1846-01-01", "1846-11-05", "x"]
    assert [(got[f"json/p{i}.json"].year, got[f"json/p{i}.json"].month) for i in range(4)] == [(1846, 11), (1846, 1), (1846, 11), (0, 0)]


def test_bulk_tree(spark):
    use_json_rules(spark)
    tree = {
        "json/a.json": b'{\n  "id": 1\n}',
        "json/b.json": b'[{"id": 2}, {"id": "x3"}]',
        "vol10/json/a.json": b'{"cases": [{"id": 4}, {"id": 5}]}',
        "vol10/json/b.json": b'{"id": 6,',
        "vol10/json/c.json": b'{"cases": []}',
        "vol10/json/d.json": b"42",
        "vol10/json/e.json": b'{"cases": null}',
        "vol10/json/f.json": b"",
        "vol10/json/g.json": b'{"id": "\xff"}',
        "vol2/json/a.json": b'[{"id": 7}, 8]',
        "vol2/metadata/m.json": b'{"id": 99}',
        "vol2/html/a.html": b"<html></html>",
        "json/deeper/x.json": b'{"id": 98}',
        "vol3/json/dup.json": b'{"id": 9, "id": 10}',
    }
    files = files_of(spark, tree)
    order = [r.case_id for r in B.bulk_limit(files, 0).orderBy("seq").collect()]
    assert order == ["1", "2", "x3", "4", "5", "7", "10"]
    assert [r.case_id for r in B.bulk_limit(files, 4).orderBy("seq").collect()] == ["1", "2", "x3", "4"]
    rejects = {(r.path, r.position) for r in B.bulk_skip_malformed(files).collect()}
    assert rejects == {("vol10/json/b.json", None), ("vol10/json/e.json", None), ("vol10/json/f.json", None),
                       ("vol10/json/g.json", None), ("vol2/json/a.json", 1)}
    inventory = {r.folder: (r.file_count, r.status) for r in B.bulk_file_inventory(files).collect()}
    assert inventory == {"json": (2, "ready"), "vol10": (7, "ready"), "vol2": (1, "ready"), "vol3": (1, "ready")}
    empty = files_of(spark, {"vol1/html/a.html": b"x"})
    assert [tuple(r) for r in B.bulk_file_inventory(empty).collect()] == [(None, 0, [], "missing")]
    assert B.bulk_cases(empty).count() == 0


def test_tags_replace_existing_keys(spark):
    use_json_rules(spark)
    pages = pages_of(spark, [json.dumps({"results": [{"id": 1, "_source_court": "old", "note": None}]})])
    (row,) = N.tag_api(P.page_records(pages), T0).collect()
    rec = json.loads(row.record)
    assert rec == {"id": 1, "_source_court": "ct1", "note": None, "_ingested_at": "2025-03-01T12:00:00.000000"}


def unified(spark, rows):
    return spark.createDataFrame(rows, UNIFIED_SCHEMA)


def test_reports_on_empty_and_odd_tables(spark):
    empty = unified(spark, [])
    assert {r.field: r.completeness_pct for r in quality.completeness(empty).collect()}["court"] == 0.0
    assert {r.field: r.null_rate for r in quality.null_rates(empty).collect()}["court"] is None
    summary = {(r.metric, r.key): r.value for r in quality.basic_summary(empty).collect()}
    assert summary == {("total_records", None): 0, ("courts_represented", None): 0}
    rows = [
        ("1", "Court A", "state", "1850", "1850", "In re, \"X\"\nY", 2, "cap", 1850, 1),
        ("1", "court  a", "state", "1850", "1850", "x", 1, "cap", 1800, 1),
        ("2", "", "state", "", "", "", 1, "cap", 0, 0),
        ("1", None, "federal", None, None, None, 1, "courtlistener", None, None),
    ]
    df = unified(spark, rows)
    assert [tuple(r) for r in reports.by_year(df).collect()] == [(1850, "cap", 1)]
    assert {r.court for r in reports.top_courts(df).collect()} == {"Court A", "court  a"}
    pct = {r.field: r.completeness_pct for r in quality.completeness(df).collect()}
    assert pct["court"] == 50.0 and pct["year"] == 75.0
    no_court = df.drop("court")
    assert [r.field for r in quality.completeness(no_court).collect()].count("court") == 0
    valid = quality.validate_schema(spark, no_court).first()
    assert (valid.valid, valid.missing_required_cols, valid.row_count) == (False, ["court"], 4)


def test_rounding_is_exact(spark):
    from docketlake.functions.rounding import ratio_half_even, ratio_half_up

    df = spark.createDataFrame([(2675, 1000), (2665, 1000), (1, 3), (2, 3), (-2675, 1000)], "n long, d long")
    got = [(r.e, r.u) for r in df.select(ratio_half_even("n", "d").alias("e"), ratio_half_up("n", "d").alias("u")).collect()]
    assert got == [(2.68, 2.68), (2.66, 2.67), (0.33, 0.33), (0.67, 0.67), (-2.68, -2.68)]


def test_court_reconciliation(spark):
    from docketlake.operators import courts

    # Made-up court values, feed courts and archive court objects.
    stored = unified(spark, [
        ("1", "ca1", "federal", None, None, None, 1, "courtlistener", None, None),
        ("2", "First Circuit", "federal", None, None, None, 1, "courtlistener", None, None),
        ("3", "hc-slug", "state", None, None, None, 1, "cap", 1850, 1),
        ("4", "High  Court", "state", None, None, None, 1, "cap", 1850, 1),
        ("5", "Odd Court", "state", None, None, None, 1, "cap", 1850, 1),
        ("6", "odd court ", "state", None, None, None, 1, "cap", 1850, 1),
        ("7", "Odd Court", "state", None, None, None, 1, "cap", 1850, 1),
    ])
    feed = spark.createDataFrame([("ca1", "First Circuit", "appellate", True)],
                                 "court_slug string, court_label string, court_level string, listed boolean")
    names = spark.createDataFrame([("hc-slug", "High Court", 3)], "court_slug string, court_label string, cases long")
    got = {(r.source, r.court): (r.canonical_court, r.matched_by) for r in
           courts.court_name_reconciliation(stored, feed, names).collect()}
    assert got == {
        ("courtlistener", "ca1"): ("ca1", "slug"),
        ("courtlistener", "First Circuit"): ("ca1", "label"),
        ("cap", "hc-slug"): ("hc-slug", "bulk_slug"),
        ("cap", "High  Court"): ("hc-slug", "bulk_name"),
        ("cap", "Odd Court"): ("Odd Court", "self"),
        ("cap", "odd court "): ("Odd Court", "variant"),
    }
