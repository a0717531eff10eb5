"""Repeated ingests, tables stored as folders, and reports that ingests leave behind."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

from pyspark.sql import functions as F

import brute
from docketlake.functions import dates, text
from docketlake.functions import json as J
from docketlake.plans import ingest, storage, streams
from docketlake.schema import UNIFIED_SCHEMA
from docketlake.sources.tables import read_table
from docketlake.streaming.late_pages import late_pages
from helpers import assert_same_rows, spark_rows


def _as_folder(spark, small_dir, scratch_dir, name, parts):
    read_table(spark, small_dir, name).repartition(parts).write.parquet(f"{scratch_dir}/{name}.parquet")


def test_streams_read_folders_and_files_that_arrive_later(spark, small_dir, scratch_dir):
    for name, parts in (("api_pages", 4), ("bulk_files", 3), ("feed_courts", 1)):
        _as_folder(spark, small_dir, scratch_dir, name, parts)
    folder = f"{scratch_dir}/api_pages.parquet"
    late = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))[-1]
    os.makedirs(f"{scratch_dir}/later")
    shutil.copy(f"{folder}/{late}", f"{scratch_dir}/later/{late}")
    early = spark.read.parquet(*[f"{folder}/{f}" for f in os.listdir(folder) if f.endswith(".parquet") and f != late])
    tables = f"{scratch_dir}/tables"
    early.write.parquet(f"{tables}/api_pages.parquet")
    read_table(spark, small_dir, "feed_courts").write.parquet(f"{tables}/feed_courts.parquet")
    states = {job: f"{scratch_dir}/{job.__name__}" for job in (streams.stream_api_ingest, streams.stream_year_counts, streams.stream_late_pages)}
    first = streams.stream_api_ingest(spark, tables, states[streams.stream_api_ingest]).count()
    shutil.copy(f"{scratch_dir}/later/{late}", f"{tables}/api_pages.parquet/{late}")
    got = streams.stream_api_ingest(spark, tables, states[streams.stream_api_ingest])
    assert 0 < first <= got.count()
    assert_same_rows(spark_rows(got), brute.stream_api_ingest(small_dir, brute.listed(small_dir)))
    counts = streams.stream_year_counts(spark, tables, states[streams.stream_year_counts])
    assert_same_rows(spark_rows(counts), brute.stream_year_counts(small_dir))
    flags = streams.stream_late_pages(spark, tables, states[streams.stream_late_pages])
    assert_same_rows(spark_rows(flags), brute.stream_late_pages(small_dir))
    rows = streams.stream_bulk_ingest(spark, scratch_dir, f"{scratch_dir}/bulk")
    assert_same_rows(spark_rows(rows), [r[2:] for r in brute.normalize_bulk(small_dir)])


def test_streams_take_many_small_files_at_once(spark, small_dir, scratch_dir):
    for name, parts in (("api_pages", 4), ("bulk_files", 3), ("feed_courts", 1)):
        _as_folder(spark, small_dir, scratch_dir, name, parts)
    batches = lambda state: sum(name.isdigit() for name in os.listdir(f"{scratch_dir}/{state}/commits"))
    streams.stream_api_ingest(spark, scratch_dir, f"{scratch_dir}/api")
    assert batches("api/checkpoint") == 1
    streams.stream_bulk_ingest(spark, scratch_dir, f"{scratch_dir}/bulk")
    assert batches("bulk/checkpoint/rows") == batches("bulk/checkpoint/rejects") == 1


def test_bulk_stream_adds_one_file_to_a_partition(spark, small_dir, scratch_dir):
    _as_folder(spark, small_dir, scratch_dir, "bulk_files", 8)
    rows = streams.stream_bulk_ingest(spark, scratch_dir, f"{scratch_dir}/bulk")
    assert len(rows.inputFiles()) == rows.select("source", "year", "month").distinct().count() > 1


def test_ingests_repeat_into_one_dataset_and_table_and_report(spark, small_dir, scratch_dir):
    files = read_table(spark, small_dir, "bulk_files")
    runs = [
        ingest.ingest_bulk_files(spark, files, scratch_dir, ingested_at=dt.datetime(2025, 1, day)) for day in (1, 2)
    ]
    n = len(brute.normalize_bulk(small_dir))
    assert runs[0].table == runs[1].table and spark.table(runs[0].table).count() == 2 * n
    assert storage.parquet_scan(spark, runs[0].dataset).count() == 2 * n
    (folder, _) = sorted(os.listdir(f"{scratch_dir}/reports"))
    reports = {name: spark.read.parquet(f"{scratch_dir}/reports/{folder}/{name}") for name in ("validation", "null_rates", "summary")}
    assert reports["validation"].first().valid and reports["validation"].first().row_count == n
    assert reports["null_rates"].count() == 10 and reports["summary"].count() > 0
    courts = read_table(spark, small_dir, "feed_courts").where("listed").select(F.col("court_slug").alias("court"))
    api = ingest.ingest_api_pages(spark, read_table(spark, small_dir, "api_pages"), courts, f"{scratch_dir}/api")
    unread = {r.page_id for r in api.rejects.collect()}
    pages = read_table(spark, small_dir, "api_pages").select("page_id", "body").collect()

    def gives_none(body):
        try:
            found = json.loads(body)
        except ValueError:
            return True
        return not (isinstance(found, dict) and isinstance(found.get("results"), list) and found["results"])

    assert unread == {p.page_id for p in pages if gives_none(p.body)}


def test_many_fetch_runs_are_stored_at_once_and_chosen_from_apart(spark, small_dir, scratch_dir, monkeypatch):
    run = F.concat(F.lit("run-"), (F.col("page_id") % 5).cast("string"))
    read_table(spark, small_dir, "api_pages").withColumn("fetch_run", run).write.parquet(f"{scratch_dir}/api_pages.parquet")
    _as_folder(spark, small_dir, scratch_dir, "feed_courts", 1)
    want = []
    for pages in (read_table(spark, scratch_dir, "api_pages").where(run == f"run-{n}") for n in range(5)):
        tables = f"{scratch_dir}/only-{len(want)}"
        pages.write.parquet(f"{tables}/api_pages.parquet")
        _as_folder(spark, small_dir, tables, "feed_courts", 1)
        want += brute.ingest_api(tables)
    appends, append = [], ingest.S.append_partitioned
    monkeypatch.setattr(ingest.S, "append_partitioned", lambda *a: (appends.append(a), append(*a)))
    out = f"{scratch_dir}/out"
    assert_same_rows(spark_rows(ingest.ingest_runs(spark, scratch_dir, out)), want)
    assert_same_rows(spark_rows(storage.parquet_scan(spark, f"{out}/dataset")), want)
    assert len(appends) == 1
    folders = [f"{out}/run-{n}" for n in range(1, 6)]
    assert sum(spark.read.text(f"{f}/archive/*.jsonl").count() for f in folders) == len(want)
    assert sum(ingest.S.read_csv(spark, f"{f}/csv/*").count() for f in folders) == len(want)
    reports = [spark.read.parquet(f"{f}/reports/*/validation").first() for f in folders]
    assert all(r.valid for r in reports) and sum(r.row_count for r in reports) == len(want)


def test_a_failing_report_leaves_the_others(spark, small_dir, scratch_dir, monkeypatch):
    whole = storage.summary.reports_of

    def broken(rows):
        return whole(rows) | {"by_year": rows.select(F.raise_error(F.lit("no figures")).alias("x"))}

    monkeypatch.setattr(storage.summary, "reports_of", broken)
    got = {r.report: r.written for r in storage.report_export(spark, small_dir, scratch_dir).collect()}
    assert len(got) == 10 and [name for name, written in got.items() if not written] == ["by_year"]


def test_preview_of_a_verified_dataset_is_written(spark, small_dir, scratch_dir):
    storage.verify_dataset(spark, small_dir, scratch_dir)
    assert spark.read.option("header", True).option("multiLine", True).csv(f"{scratch_dir}/preview").count() == 5


def test_upsert_empties_a_partition_without_year(spark, scratch_dir):
    row = lambda i, year: (i, "c", "federal", None, None, "n", 1, "courtlistener", year, year and 1)
    rows = [row("1", None), row("2", 2020), row(None, 2020)]
    storage.copy_to_dataset(spark.createDataFrame(rows, UNIFIED_SCHEMA), f"{scratch_dir}/d")
    updates = spark.createDataFrame([row("1", 2021), row(None, 2020), row(None, 2020), row("", None)], UNIFIED_SCHEMA)
    for run in (1, 2):
        got = storage.upsert_rows(spark, updates, f"{scratch_dir}/d")
        want = [row("1", 2021), row("2", 2020), row(None, 2020), row(None, 2020), row("", None)]
        assert_same_rows(spark_rows(got), want)


def test_text_after_a_json_value_is_no_json(spark):
    texts = ['{"a":1}', ' [1, 2] ', "3", '{"a":1}{"b":2}', "1,2", "1],[2", '{"a":1} x', "", None, "null"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = dict(df.select("i", J.parse(F.col("t")).isNotNull()).collect())
    assert [i for i in got if got[i]] == [0, 1, 2, 9]


def test_dates_names_and_counts_by_their_exact_rules(spark):
    df = spark.createDataFrame([("1850\n", "ΟΔΟΣ"), ("1850", "οδοσ"), ("1850-01-02\n", "οδος")], "d string, n string")
    got = df.select(dates.date_form(F.col("d")), text.loose_key(F.col("n"))).collect()
    assert [r[0] for r in got] == ["other", "year", "other"] and len({r[1] for r in got}) == 1


def test_lag_ignores_the_session_time_zone(spark):
    at = dt.datetime
    rows = [(1, "r", "c", 1, at(2025, 3, 9, 1, 45)), (2, "r", "c", 2, at(2025, 3, 9, 3, 15))]
    log = spark.createDataFrame(rows, "page_id long, fetch_run string, court string, page_no int, fetched_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r.lag_seconds for r in late_pages(log).collect()] == [5400]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
