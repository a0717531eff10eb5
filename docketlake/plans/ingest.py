"""Ingest jobs: raw feeds in, unified rows stored in every sink, quality reported.

An ingest first computes its kept records once and writes them to a staging
table in a folder of the run (the tagged raw record beside its unified row).
All sinks and reports then read that table, and a lost executor costs a re-read
of the staging files, not the whole lineage.  Validation, null rates, summary
and what gave no rows are written beside it.  Every run has folders of its own,
so ingests can be repeated into one dataset and one SQL table.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.functions import json as J
from docketlake.operators import api_selection as A
from docketlake.operators import normalize as N
from docketlake.operators import quality as Q
from docketlake.schema import (
    DEFAULT_STATE,
    MAX_PAGES,
    PAGE_SIZE,
    SQL_NAME,
    UNIFIED_COLUMNS,
    UNIFIED_SCHEMA,
    WINDOW_END,
    WINDOW_START,
)
from docketlake.session import run_stamp, use_json_rules, work_dir
from docketlake.sinks import files as S
from docketlake.sources import api_pages as P
from docketlake.sources import bulk_archive as B
from docketlake.sources import disk
from docketlake.sources import raw_archive as R
from docketlake.sources.tables import read_feed, read_table

API_ARCHIVE_LABEL = "api_opinions"
BULK_ARCHIVE_LABEL = "bulk_cases"
CSV_LABEL = "court_metadata"

EMPTY_RESULTS = "results is empty"

#: Fetch runs whose own outputs are written side by side; each is a few small jobs.
RUNS_AT_ONCE = 8


@dataclass
class IngestResult:
    """What an ingest wrote and measured."""

    rows: DataFrame
    dataset: str
    archive: str | None
    csv: str | None
    table: str | None
    validation: DataFrame
    null_rates: DataFrame
    summary: DataFrame
    rejects: DataFrame


def fresh_database(spark: SparkSession, folder: str) -> str:
    """The catalog database stored under ``folder``, made by the first run that writes there."""
    name = f"docketlake_{uuid.uuid5(uuid.NAMESPACE_URL, folder.rstrip('/')).hex[:16]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder.rstrip('/')}/warehouse/{name}.db'")
    return name


def _run_name(moment: _dt.datetime) -> str:
    return f"{run_stamp(moment)}-{uuid.uuid4().hex[:8]}"


def latest_or_unkeyed(records: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Records collapsed to the latest copy per (court, integer id); records without one kept as they are."""
    return A.latest_copies(records, keep_unkeyed=True, within=within).drop("copies")


def select_api_records(
    records: DataFrame,
    courts: DataFrame,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    page_size: int = PAGE_SIZE,
    max_pages: int = MAX_PAGES,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """The ingest's choice of API records: latest copy, listed courts, filing window, per-court cap.

    The choice is made anew for every value of the columns ``within``.
    """
    latest = latest_or_unkeyed(A.keep_courts(records, courts), within)
    filed = J.field(F.col("rec"), "date_filed")
    in_window = latest.withColumn("date_filed", F.when(J.kind(filed) == "string", J.text(filed))).where(
        A.in_window(start, end)
    )
    return A.rank_by_id(in_window, page_size * max_pages, within=within)


def _stored_columns(moment: _dt.datetime) -> list:
    """The unified row of an API record, and the record with its tags as ``record``."""
    rec, court = F.col("rec"), F.col("court")
    return [*N.api_columns(rec, court), N.api_tagged_json(rec, court, moment).alias("record")]


def empty_pages(pages: DataFrame) -> DataFrame:
    """Pages that give no records, with the reason."""
    doc = F.col("doc")
    results = J.field(doc, "results")
    reason = (
        F.when(doc.isNull(), F.lit("body does not parse"))
        .when(~J.is_object(doc), F.lit("body is not an object"))
        .when(results.isNull(), F.lit("no results key"))
        .when(J.as_array(results).isNull(), F.lit("results is not an array"))
        .when(F.size(J.as_array(results)) == 0, F.lit(EMPTY_RESULTS))
    )
    # A filter on the reason would be pushed below the parsing and parse each body many times.
    return P.parsed_pages(pages).select(
        "page_id", "court", "fetch_run", "page_no", F.explode(F.array_compact(F.array(reason))).alias("reason")
    )


def _store(
    spark: SparkSession,
    staged: DataFrame,
    out_dir: str,
    dataset: str,
    archive_label: str,
    moment: _dt.datetime,
    database: str | None,
    table: str,
    mode: str = "append",
) -> tuple[DataFrame, str | None, str | None, str | None]:
    """Write staged rows to the archive, the partitioned dataset, a CSV and a SQL table.

    ``mode`` is "append" (reruns add their rows again) or
    "replace_partitions" (a clean rerun: the (source, year, month)
    partitions the batch touches are replaced, all others kept).

    The four writes read the same staged table and do not depend on each
    other, so they are submitted as concurrent Spark jobs.
    """
    rows = staged.select(*UNIFIED_COLUMNS)
    if mode not in ("append", "replace_partitions"):
        raise ValueError(f"unknown write mode {mode!r}")
    if staged.isEmpty():
        return rows, None, None, None
    db = database or fresh_database(spark, out_dir)
    qualified = f"{db}.{table}"
    with ThreadPoolExecutor(max_workers=4) as pool:
        archive = pool.submit(S.write_jsonl, staged.select("record"), f"{out_dir}/archive", archive_label, moment)
        write = S.replace_partitions if mode == "replace_partitions" else S.append_partitioned
        stored = pool.submit(write, rows, dataset)
        csv = pool.submit(S.write_csv, rows, f"{out_dir}/csv", CSV_LABEL, moment)
        sql = pool.submit(S.append_table, spark, rows, qualified)
        stored.result()
        sql.result()
        return rows, archive.result(), csv.result(), qualified


def _measure(spark: SparkSession, rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validation, null rates and summary of the rows, each written as a small table in ``folder``."""
    found = {"validation": Q.validate_schema(spark, rows), "null_rates": Q.null_rates(rows), "summary": Q.basic_summary(rows)}
    with ThreadPoolExecutor(max_workers=len(found)) as pool:
        return tuple(pool.map(lambda x: _stage(spark, x[1].coalesce(1), f"{folder}/{x[0]}"), found.items()))


def ingest_api_pages(
    spark: SparkSession,
    pages: DataFrame,
    courts: DataFrame,
    out_dir: str,
    dataset: str | None = None,
    ingested_at: _dt.datetime | None = None,
    database: str | None = None,
    table: str = SQL_NAME,
    mode: str = "append",
    **selection,
) -> IngestResult:
    """Saved API pages to stored unified rows, with the archive, CSV, SQL table and reports.

    ``selection`` passes ``start``, ``end``, ``page_size`` and ``max_pages``
    to :func:`select_api_records`.
    """
    use_json_rules(spark)
    moment = ingested_at or _dt.datetime.now()
    dataset = dataset or f"{out_dir}/dataset"
    run = _run_name(moment)
    # Pages of other courts go before they are parsed.
    chosen = select_api_records(P.page_records(A.keep_courts(pages, courts)), courts, **selection)
    staged = _stage(spark, chosen.select(*_stored_columns(moment)), f"{out_dir}/staging/api-{run}")
    rows, archive, csv, qualified = _store(
        spark, staged, out_dir, dataset, API_ARCHIVE_LABEL, moment, database, table, mode
    )
    reports = f"{out_dir}/reports/api-{run}"
    validation, rates, summary = _measure(spark, rows, reports)
    without_records = _stage(spark, empty_pages(pages), f"{reports}/pages_without_records")
    return IngestResult(rows, dataset, archive, csv, qualified, validation, rates, summary, without_records)


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write once to the run's staging folder and read back: later steps reuse it and lineage stops here."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _stage_by_run(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Like :func:`_stage`, in one folder per value of ``run``: a run's rows are read without the others'."""
    df.hint("rebalance", "run").write.mode("errorifexists").partitionBy("run").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ingest_bulk_files(
    spark: SparkSession,
    files: DataFrame,
    out_dir: str,
    dataset: str | None = None,
    ingested_at: _dt.datetime | None = None,
    state: str = DEFAULT_STATE,
    database: str | None = None,
    table: str = SQL_NAME,
    mode: str = "append",
    pad_partial_dates: bool = False,
) -> IngestResult:
    """Bulk archive files to stored unified rows; malformed files and elements are quarantined.

    With no cases at all nothing is written but the (empty) rejects.
    """
    use_json_rules(spark)
    moment = ingested_at or _dt.datetime.now()
    dataset = dataset or f"{out_dir}/dataset"
    run = _run_name(moment)
    outcomes = _stage(
        spark,
        B.bulk_outcomes(files).select(
            "path",
            "position",
            "reason",
            *N.bulk_columns(F.col("rec"), pad_partial_dates),
            N.bulk_tagged_json(F.col("rec"), moment, state).alias("record"),
        ),
        f"{out_dir}/staging/bulk-{run}",
    )
    rejected = outcomes.where(F.col("reason").isNotNull()).select("path", "position", "reason")
    staged = outcomes.where(F.col("reason").isNull()).select(*UNIFIED_COLUMNS, "record")
    rejects = _stage(spark, rejected, f"{out_dir}/rejects/bulk-{run}")
    rows, archive, csv, qualified = _store(
        spark, staged, out_dir, dataset, BULK_ARCHIVE_LABEL, moment, database, table, mode
    )
    validation, rates, summary = _measure(spark, rows, f"{out_dir}/reports/bulk-{run}")
    return IngestResult(rows, dataset, archive, csv, qualified, validation, rates, summary, rejects)


def rebuild_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unified rows rebuilt from archive lines, and the lines quarantined with a reason.

    Empty lines are skipped; lines that are not a JSON object, or belong to
    neither feed's archive, are quarantined.
    """
    parsed = R.parsed_lines(lines)
    rec = F.col("rec")
    ok = parsed.where(F.col("status") == "ok")
    api = ok.where(F.col("feed") == "api").select(
        *N.api_columns(rec, J.given_text(rec, "_source_court"))
    )
    bulk = ok.where(F.col("feed") == "bulk").select(*N.bulk_columns(rec))
    quarantined = parsed.where(
        (F.col("status") == "invalid") | ((F.col("status") == "ok") & F.col("feed").isNull())
    ).select(
        "archive",
        "line_no",
        F.when(F.col("status") == "invalid", F.lit("not a JSON object"))
        .otherwise(F.lit("archive name names no feed"))
        .alias("reason"),
    )
    return api.unionByName(bulk), quarantined


def rebuild_from_archive_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> IngestResult:
    """Rebuild the stored dataset from the raw JSON Lines archive of earlier ingests."""
    use_json_rules(spark)
    rows, quarantined = rebuild_rows(lines)
    dataset = f"{out_dir}/dataset"
    run = _run_name(_dt.datetime.now())
    rejects = _stage(spark, quarantined, f"{out_dir}/rejects/archive-{run}")
    S.append_partitioned(rows, dataset)
    stored = S.read_dataset(spark, dataset)
    validation, rates, summary = _measure(spark, stored, f"{out_dir}/reports/archive-{run}")
    return IngestResult(stored, dataset, None, None, None, validation, rates, summary, rejects)


def chosen_courts(spark: SparkSession, data_dir: str, court: str | None = None) -> DataFrame:
    """The listed courts of the feed, or just ``court`` when one is named."""
    if court:
        return spark.createDataFrame([(court,)], "court string")
    return A.listed_courts(read_table(spark, data_dir, "feed_courts"))


def ingest_api(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    court: str | None = None,
    page_limit: int | None = None,
) -> DataFrame:
    """API-feed ingest of the saved pages: the listed courts (or one ``court``), default window and cap.

    ``page_limit`` caps the pages per court; None or 0 keeps the default.
    """
    out_dir = out_dir or work_dir(spark, "ingest-api")
    courts = chosen_courts(spark, data_dir, court)
    pages = read_feed(spark, data_dir, "api_pages")
    return ingest_api_pages(spark, pages, courts, out_dir, max_pages=page_limit or MAX_PAGES).rows


def ingest_bulk(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bulk-feed ingest of the archive files."""
    out_dir = out_dir or work_dir(spark, "ingest-bulk")
    return ingest_bulk_files(spark, read_feed(spark, data_dir, "bulk_files"), out_dir).rows


def ingest_full(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both feeds into one stored dataset: the API ingest, then the bulk ingest."""
    out_dir = out_dir or work_dir(spark, "ingest-full")
    dataset = f"{out_dir}/dataset"
    db = fresh_database(spark, out_dir)
    courts = A.listed_courts(read_table(spark, data_dir, "feed_courts"))
    api = ingest_api_pages(
        spark, read_feed(spark, data_dir, "api_pages"), courts, f"{out_dir}/api", dataset=dataset, database=db
    )
    bulk = ingest_bulk_files(
        spark, read_feed(spark, data_dir, "bulk_files"), f"{out_dir}/bulk", dataset=dataset, database=db
    )
    return api.rows.unionByName(bulk.rows)


def rebuild_from_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unified rows rebuilt from the JSON Lines archive, stored partitioned, bad lines quarantined."""
    out_dir = out_dir or work_dir(spark, "rebuild")
    return rebuild_from_archive_lines(spark, read_feed(spark, data_dir, "archive_lines"), out_dir).rows


def ingest_page_runs(
    spark: SparkSession,
    pages: DataFrame,
    courts: DataFrame,
    out_dir: str,
    dataset: str | None = None,
    database: str | None = None,
    table: str = SQL_NAME,
) -> DataFrame:
    """Ingest each fetch run's pages on their own, all into one dataset and SQL table.

    Choosing the latest copy and capping courts happen within a run, so a
    record fetched by two runs is stored twice.  Each run leaves its archive,
    CSV and reports in a folder of its own under ``out_dir``, numbered from the
    oldest run.  Returns the table's rows.

    The pages are read, and the dataset and the table written, once for all
    runs.  What a run leaves in its own folder is written from its staged rows.
    """
    use_json_rules(spark)
    moment = _dt.datetime.now()
    dataset = dataset or f"{out_dir}/dataset"
    database = database or fresh_database(spark, out_dir)
    stored = f"{database}.{table}"
    name = _run_name(moment)
    began = pages.groupBy("fetch_run").agg(F.min("fetched_at").alias("began")).orderBy("began", "fetch_run").collect()
    numbers = spark.createDataFrame([(r.fetch_run, n) for n, r in enumerate(began, 1)], "name string, run int")

    def by_run(df: DataFrame, columns: list, folder: str) -> DataFrame:
        numbered = df.join(F.broadcast(numbers), F.col("fetch_run").eqNullSafe(F.col("name")))
        return _stage_by_run(spark, numbered.select("run", *columns), f"{out_dir}/staging/{folder}-{name}")

    chosen = select_api_records(P.page_records(A.keep_courts(pages, courts)), courts, within=("fetch_run",))
    staged = by_run(chosen, _stored_columns(moment), "api")
    without_records = by_run(empty_pages(pages), ["page_id", "court", "fetch_run", "page_no", "reason"], "pages_without_records")
    rows = staged.select(*UNIFIED_COLUMNS)
    filled = {r.run for r in staged.select("run").distinct().collect()}

    def leave_outputs(run: int) -> None:
        own, folder = staged.where(F.col("run") == run), f"{out_dir}/run-{run}"
        if run in filled:
            S.write_jsonl(own.select("record"), f"{folder}/archive", API_ARCHIVE_LABEL, moment)
            S.write_csv(own, f"{folder}/csv", CSV_LABEL, moment)
        reports = f"{folder}/reports/api-{name}"
        _measure(spark, own.select(*UNIFIED_COLUMNS), reports)
        _stage(spark, without_records.where(F.col("run") == run).drop("run"), f"{reports}/pages_without_records")

    with ThreadPoolExecutor(max_workers=RUNS_AT_ONCE) as pool:
        writes = [pool.submit(S.append_partitioned, rows, dataset), pool.submit(S.append_table, spark, rows, stored)] if filled else []
        for done in [*writes, *(pool.submit(leave_outputs, run) for run in range(1, len(began) + 1))]:
            done.result()
    if not spark.catalog.tableExists(stored):
        return spark.createDataFrame([], UNIFIED_SCHEMA)
    return spark.table(stored).select(*UNIFIED_COLUMNS)


def ingest_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One ingest per fetch run of the saved pages, all adding to the same dataset and SQL table."""
    out_dir = out_dir or work_dir(spark, "ingest-runs")
    return ingest_page_runs(spark, read_feed(spark, data_dir, "api_pages"), chosen_courts(spark, data_dir), out_dir)


def ingest_disk_feeds(
    spark: SparkSession, pages_root: str, archive_root: str, courts: DataFrame, out_dir: str
) -> tuple[IngestResult, IngestResult]:
    """Both feeds from their folders on disk into one dataset: saved page files, then an unpacked bulk archive."""
    common = {"dataset": f"{out_dir}/dataset", "database": fresh_database(spark, out_dir)}
    api = ingest_api_pages(spark, disk.saved_pages(spark, pages_root), courts, f"{out_dir}/api", **common)
    bulk = ingest_bulk_files(spark, disk.bulk_archive_files(spark, archive_root), f"{out_dir}/bulk", **common)
    return api, bulk


def restore_from_archives(spark: SparkSession, lines: DataFrame, out_dir: str) -> IngestResult:
    """Rebuild a lost dataset from all raw archives; of archives that repeat each other one counts."""
    return rebuild_from_archive_lines(spark, R.without_twins(lines), out_dir)


def _items(row: DataFrame, feed: str, section: str) -> DataFrame:
    """A one-row table of measures as (feed, section, item, value) rows."""
    values = row.select(*[F.col(c).cast("double").alias(c) for c in row.columns])
    return values.unpivot([], values.columns, "item", "value").select(
        F.lit(feed).alias("feed"), F.lit(section).alias("section"), "item", "value"
    )


def _stored_items(result: IngestResult, feed: str) -> DataFrame:
    """Null rates and summary of what an ingest stored."""
    rates = result.null_rates.select(
        F.lit(feed).alias("feed"), F.lit("null_rate").alias("section"), F.col("field").alias("item"), F.col("null_rate").alias("value")
    )
    summary = result.rows.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.countDistinct("court").alias("distinct_courts"),
    )
    return rates.unionByName(_items(summary, feed, "summary"))


def ingest_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both ingests' null rates and summaries, and where every record they read has gone."""
    out_dir = out_dir or work_dir(spark, "ingest-report")
    pages, courts = read_feed(spark, data_dir, "api_pages"), chosen_courts(spark, data_dir)
    api = ingest_api_pages(spark, pages, courts, f"{out_dir}/api")
    bulk = ingest_bulk_files(spark, read_feed(spark, data_dir, "bulk_files"), f"{out_dir}/bulk")
    no_results = api.rejects.agg(F.count_if(F.col("reason") != EMPTY_RESULTS).alias("pages_without_records"))
    api_input = (
        A.selection_losses(P.page_records(pages), courts)
        .crossJoin(api.rows.agg(F.count(F.lit(1)).alias("stored")))  # one row each
        .select("court_not_listed", "superseded", "outside_window", (F.col("inside_window") - F.col("stored")).alias("over_cap"), "stored")
    )
    rejected = bulk.rejects.agg(
        F.count_if(F.col("position").isNull()).alias("files_rejected"), F.count("position").alias("elements_rejected")
    )
    bulk_stored = bulk.rows.agg(F.count(F.lit(1)).alias("stored"))
    return (
        _stored_items(api, "api")
        .unionByName(_items(no_results, "api", "input"))
        .unionByName(_items(api_input, "api", "input"))
        .unionByName(_stored_items(bulk, "bulk"))
        .unionByName(_items(rejected, "bulk", "input"))
        .unionByName(_items(bulk_stored, "bulk", "input"))
    )
