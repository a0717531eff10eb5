"""Case history, curated rows, the volume cube, compaction, archives read back and feeds on disk."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

from pyspark.sql import functions as F

from docketlake.operators.api_selection import selection_losses
from docketlake.operators.history import case_history
from docketlake.operators.reports import volume_cube
from docketlake.plans import storage
from docketlake.schema import UNIFIED_SCHEMA
from docketlake.session import use_json_rules
from docketlake.sinks import compaction, files
from docketlake.sources import disk
from docketlake.sources.api_pages import page_records
from docketlake.streaming.api_stream import LatestStore
from helpers import assert_same_rows, spark_rows

PAGES = "page_id long, court string, fetch_run string, page_no int, fetched_at timestamp_ntz, body string"


def _page(number, day, *records, court="c1"):
    """A saved page, made up for the tests."""
    return number, court, "r", number, dt.datetime(2025, 1, day), json.dumps({"results": list(records)})


def test_history_has_one_version_per_run_of_equal_rows(spark):
    use_json_rules(spark)
    old, new = ({"id": 1, "case_name": name, "date_filed": "2020-01-01"} for name in ("Old", "New"))
    rows = [_page(5, 5, old), _page(1, 1, old), _page(2, 1, {**old, "judges": "x"}), _page(3, 3, new, new), _page(6, 6, {"id": None}, {})]
    day = {n: dt.datetime(2025, 1, n) for n in (1, 3, 5)}
    got = case_history(spark.createDataFrame(rows, PAGES)).select("case_name", "version", "valid_from", "valid_to")
    assert_same_rows(spark_rows(got), [("Old", 1, day[1], day[3]), ("New", 2, day[3], day[5]), ("Old", 3, day[5], None)])


def test_every_record_is_lost_for_one_reason(spark):
    use_json_rules(spark)
    inside, outside = {"date_filed": "2020-01-01"}, {"date_filed": "1999-01-01"}
    rows = [
        _page(1, 1, {"id": 1, **inside}, {"id": 2, **inside}, inside, inside, {"id": 3}),
        _page(2, 2, {"id": 1, **outside}, {"id": 2, **inside}),
        _page(3, 3, {"id": 1, **inside}, None, court="c2"),
    ]
    courts = spark.createDataFrame([("c1",)], "court string")
    records = page_records(spark.createDataFrame(rows, PAGES))
    assert tuple(selection_losses(records, courts).first()) == (2, 2, 2, 3)
    assert tuple(selection_losses(records.where("false"), courts).first()) == (0, 0, 0, 0)


def test_cube_of_no_rows_is_a_total_of_nothing(spark):
    got = volume_cube(spark.createDataFrame([], UNIFIED_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(False, False, False, None, None, None, 0, 0, 0)]


def test_published_rows_stay_as_they_are(spark, scratch_dir):
    def row(case_id, court="a", date="1850", source="cap", documents=1):
        return case_id, court, "state", date, date, "n", documents, source, 1850, 1

    rows = [row("1"), row("1"), row("2", date="1850-02"), row("3", date="1850-02-30"), row("4", date="1850\n"), row("5"), row("5", "b"),
            row(None, None, ""), row("", source="x", documents=0)]
    first = storage.publish_curated(spark, spark.createDataFrame(rows, UNIFIED_SCHEMA), f"{scratch_dir}/a")
    problems = {(r.case_id, r.court): r.problems for r in first.collect()}
    assert problems == {
        ("1", "a"): [], ("2", "a"): [], ("3", "a"): ["decision_date", "filing_date"], ("4", "a"): ["decision_date", "filing_date"],
        ("5", "a"): ["case_id"], ("5", "b"): ["case_id"], (None, None): ["case_id", "court"],
        ("", "a"): ["case_id", "document_count", "source"],
    }
    published = files.read_dataset(spark, f"{scratch_dir}/a/dataset")
    again = storage.publish_curated(spark, published, f"{scratch_dir}/b")
    assert_same_rows(spark_rows(again.drop("problems")), spark_rows(published))
    assert spark.read.parquet(f"{scratch_dir}/b/quarantine").isEmpty()


def test_compaction_keeps_rows_and_finishes_a_stopped_run(spark, scratch_dir):
    dataset = f"{scratch_dir}/dataset"
    rows = [(str(i % 7), None if i % 3 else "", "state", "", None, "n", 1, "cap", None if i % 2 else 1850, 1) for i in range(40)]
    df = spark.createDataFrame(rows, UNIFIED_SCHEMA)
    for _ in range(2):
        files.append_partitioned(df, dataset)
    expected = Counter(rows * 2)
    found = {r.year: (r.row_count, r.files_after) for r in compaction.compact(spark, dataset).collect()}
    assert found == {None: (40, 1), 1850: (40, 1)}
    assert Counter(map(tuple, files.read_dataset(spark, dataset).collect())) == expected
    (done,) = [f for f in os.listdir(f"{dataset}/_staged") if len(f) == 32]
    os.rename(f"{dataset}/_staged/{done}.done", f"{scratch_dir}/mark")  # as if stopped while files were replaced:
    spark.createDataFrame([], "case_id string").write.mode("overwrite").parquet(f"{dataset}/source=cap/year=1850/month=1")
    assert files.read_dataset(spark, dataset).count() == 40
    assert all(r.files_before == r.files_after == 1 for r in compaction.compact(spark, dataset).collect())
    assert Counter(map(tuple, files.read_dataset(spark, dataset).collect())) == expected


def _stop_half_way(staging, lost, away):
    """Leave a dataset as a run does that is stopped while it replaces folders: one is gone, the note is missing."""
    marks = sorted((f for f in os.listdir(staging) if f.endswith(".done")), key=lambda f: os.path.getmtime(f"{staging}/{f}"))
    os.makedirs(away)
    os.rename(f"{staging}/{marks[-1]}", f"{away}/mark")
    os.rename(lost, f"{away}/lost")


def test_a_stopped_merge_of_latest_copies_loses_nothing(spark, scratch_dir):
    store = LatestStore(spark, f"{scratch_dir}/latest", buckets=2)
    batch = spark.range(30).selectExpr("'c' AS court", "id", "1 AS fetched_at", "id AS page_id", "0 AS position", "'old' AS case_name")
    store.merge(batch)
    store.merge(batch.where("id < 9").selectExpr("court", "id", "2 AS fetched_at", "page_id", "position", "'new' AS case_name"))
    _stop_half_way(f"{scratch_dir}/latest/staging", f"{scratch_dir}/latest/data/bucket=1", f"{scratch_dir}/away")
    assert Counter(r.case_name for r in store.read().collect()) == {"old": 21, "new": 9}


def test_few_new_copies_leave_the_main_table_as_it_is(spark, scratch_dir):
    store = LatestStore(spark, f"{scratch_dir}/latest", buckets=2)
    batch = lambda n, at: spark.range(n).selectExpr("'c' AS court", "id", f"{at} AS fetched_at", "id AS page_id", "0 AS position")
    stored = lambda: {f for _, _, names in os.walk(f"{scratch_dir}/latest/data") for f in names if f.startswith("part")}
    store.merge(batch(30, 1))
    before = stored()
    for at in (2, 3):
        store.merge(batch(9, at))
        assert stored() == before
    assert Counter(r.fetched_at for r in store.read().collect()) == {1: 21, 3: 9}
    store.merge(batch(12, 2))  # as many as the main table holds, so all go there
    assert not stored() & before
    assert Counter(r.fetched_at for r in store.read().collect()) == {1: 18, 2: 3, 3: 9}


def test_a_stopped_upsert_is_finished_by_the_next(spark, scratch_dir):
    row = lambda i, year, name="n": (str(i), "c", "state", None, None, name, 1, "cap", year, 1)
    dataset = storage.copy_to_dataset(spark.createDataFrame([row(i, 1850 + i % 3) for i in range(12)], UNIFIED_SCHEMA), f"{scratch_dir}/d")
    updates = spark.createDataFrame([row(0, 1851, "x"), row(1, 1851, "x")], UNIFIED_SCHEMA)
    storage.upsert_rows(spark, updates, dataset)
    _stop_half_way(f"{dataset}/_staged", f"{dataset}/source=cap/year=1851", f"{scratch_dir}/away")
    expected = [row(0, 1851, "x"), row(1, 1851, "x"), *(row(i, 1850 + i % 3) for i in range(2, 12))]
    assert_same_rows(spark_rows(storage.upsert_rows(spark, updates, dataset)), expected)


def test_files_on_disk_count_whatever_their_name(spark, scratch_dir):
    names = ["json/_a.json", "json/.b.json", "vol1/json/c d%20=é.json", "vol1/json/empty.json"]
    for name in [*names, "other/json/no.json", "vol1/metadata/no.json", "vol1/json/no.txt", "vol1/json/deep/no.json"]:
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/{name}", "w") as out:
            out.write("" if "empty" in name else name)
    got = {r.path: bytes(r.content).decode() for r in disk.bulk_archive_files(spark, scratch_dir).collect()}
    assert got == {n: "" if "empty" in n else n for n in names}
    assert disk.bulk_archive_files(spark, f"{scratch_dir}/missing").isEmpty()


def test_saved_pages_keep_their_columns(spark, scratch_dir):
    page = (7, "a/b +é", "run 1%", 3, dt.datetime(2025, 1, 2, 3, 4, 5, 678901), '{"results": []}')
    df = spark.createDataFrame([page], PAGES)
    path = df.select(disk.page_path(*[F.col(c) for c in ("fetch_run", "court", "page_no", "page_id", "fetched_at")])).first()[0]
    os.makedirs(os.path.dirname(f"{scratch_dir}/{path}"))
    with open(f"{scratch_dir}/{path}", "w") as out:
        out.write(page[-1])
    assert_same_rows(spark_rows(disk.saved_pages(spark, scratch_dir)), [page])
