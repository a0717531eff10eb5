"""Jobs that write the stored dataset or its exports and read them back."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketlake.operators import curation, quality, reports, summary
from docketlake.operators.difference import difference
from docketlake.plans.ingest import fresh_database, ingest_api_pages, ingest_bulk_files
from docketlake.operators.api_selection import listed_courts
from docketlake.schema import PARTITION_COLUMNS, REPORT_NAMES, SQL_NAME, UNIFIED_COLUMNS
from docketlake.session import use_json_rules, work_dir
from docketlake.sinks import files as S
from docketlake.sinks.clustered import lookups, write_clustered
from docketlake.sinks.replacement import finish_replacements, replace_with_copy
from docketlake.sources import api_pages as P
from docketlake.sources import bulk_archive as B
from docketlake.sources.dataset import conform, parquet_scan, path_exists
from docketlake.sources.tables import read_feed, read_table, table_path


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_metadata")


# ---------------------------------------------------------------- sinks


def parquet_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored dataset with the unified schema in the fixed column order."""
    return parquet_scan(spark, table_path(data_dir, "case_metadata"))


def raw_jsonl_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive raw records of both feeds as JSON Lines (one output per feed) and read them back."""
    use_json_rules(spark)
    out_dir = out_dir or work_dir(spark, "raw-archive")
    moment = _dt.datetime.now()
    api = P.api_page_scan(read_feed(spark, data_dir, "api_pages"))
    bulk = B.bulk_shape_flatten(read_feed(spark, data_dir, "bulk_files"))
    api_path = S.write_jsonl(api, out_dir, "api_opinions", moment)
    bulk_path = S.write_jsonl(bulk, out_dir, "bulk_cases", moment)
    return (
        S.read_jsonl(spark, api_path)
        .select(F.lit("api").alias("feed"), "record")
        .unionByName(S.read_jsonl(spark, bulk_path).select(F.lit("bulk").alias("feed"), "record"))
    )


def partitioned_parquet_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the stored rows to a new source/year/month Parquet dataset and read it back."""
    out_dir = out_dir or work_dir(spark, "parquet-sink")
    dataset = f"{out_dir}/dataset"
    S.append_partitioned(stored(spark, data_dir), dataset)
    return parquet_scan(spark, dataset)


def csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stored rows as a timestamped CSV with header and read it back."""
    out_dir = out_dir or work_dir(spark, "csv-sink")
    path = S.write_csv(stored(spark, data_dir), out_dir, "court_metadata")
    return S.read_csv(spark, path)


def sql_table_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the stored rows to a new catalog table court_metadata and return its contents."""
    out_dir = out_dir or work_dir(spark, "sql-table")
    db = fresh_database(spark, out_dir)
    return S.append_table(spark, stored(spark, data_dir), f"{db}.{SQL_NAME}")


def register_view(df: DataFrame, name: str = SQL_NAME) -> None:
    """Expose unified rows to SQL under ``name``, replacing an earlier registration."""
    conform(df).createOrReplaceTempView(name)


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored rows as court_metadata and select everything from it."""
    register_view(stored(spark, data_dir))
    return spark.sql(f"SELECT * FROM {SQL_NAME}")


# ---------------------------------------------------------------- reports


def report_frames(df: DataFrame) -> dict[str, DataFrame]:
    """The ten standard reports over unified rows, by name, in export order."""
    builders = {
        "by_court": reports.by_court,
        "by_jurisdiction": reports.by_jurisdiction,
        "by_source": reports.by_source,
        "by_year": reports.by_year,
        "completeness": quality.completeness,
        "peak_years": reports.peak_years,
        "year_range": reports.year_range,
        "top_courts": reports.top_courts,
        "coverage_comparison": reports.coverage_comparison,
        "by_decade": reports.by_decade,
    }
    return {name: builders[name](df) for name in REPORT_NAMES}


_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


def export_frames(spark: SparkSession, frames: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> DataFrame:
    """Export each report to ``<out_dir>/<name>``; one failure does not stop the others.

    Reports are independent small aggregates, so up to ``parallel`` of them
    run as concurrent Spark jobs.  Returns (report, row_count, status, header,
    error) with the row count and header read back from the written CSV, or
    the status ``failed`` and why.
    """

    def export(name: str, frame: DataFrame) -> tuple:
        path = f"{out_dir.rstrip('/')}/{name}"
        try:
            S.export_report(frame, path)
            back = S.read_report(spark, path)
            return name, back.count(), "ok", back.columns, None
        except Exception as error:
            return name, None, "failed", None, f"{type(error).__name__}: {error}"[:2000]

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(lambda item: export(*item), frames.items()))
    return spark.createDataFrame(results, _STATUS_SCHEMA)


def export_reports(spark: SparkSession, df: DataFrame, out_dir: str) -> DataFrame:
    """Compute the ten reports from one pass over the rows and export each; see :func:`export_frames`."""
    path = f"{work_dir(spark, 'summary')}/rows"
    summary.summarize(df).write.parquet(path)
    return export_frames(spark, summary.reports_of(spark.read.parquet(path)), out_dir)


def run_analytics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten reports over the stored rows, each exported to its own CSV."""
    out_dir = out_dir or work_dir(spark, "analytics")
    df = stored(spark, data_dir)
    register_view(df)
    return export_reports(spark, df, out_dir).select("report", "row_count", "status")


def report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the ten reports and read each back: header, row count, written."""
    out_dir = out_dir or work_dir(spark, "reports")
    status = export_reports(spark, stored(spark, data_dir), out_dir)
    return status.select("report", "header", "row_count", (F.col("status") == "ok").alias("written"))


# ---------------------------------------------------------------- verification


def verify_stored(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame | None]:
    """Metrics of a stored dataset and a five-row preview; a missing dataset is reported, not raised."""
    schema = "metric string, key string, value bigint"
    if not path_exists(spark, path):
        return spark.createDataFrame([("missing", None, 0)], schema), None
    df = parquet_scan(spark, path)
    totals = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("year").cast("bigint").alias("min_year"),
        F.max("year").cast("bigint").alias("max_year"),
        F.countDistinct("court").alias("distinct_courts"),
    )
    metrics = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value"))
                    for m in ("row_count", "min_year", "max_year", "distinct_courts")
                ]
            )
        ).alias("_e")
    ).select("_e.metric", F.lit(None).cast("string").alias("key"), "_e.value")
    for metric, column in (("by_source", "source"), ("by_jurisdiction", "jurisdiction")):
        metrics = metrics.unionByName(
            df.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("value"))
            .select(F.lit(metric).alias("metric"), F.col(column).alias("key"), "value")
        )
    return metrics, quality.preview(df)


def verify_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report the stored dataset's row count and summary; its first rows go to ``<out_dir>/preview`` as CSV."""
    metrics, preview = verify_stored(spark, table_path(data_dir, "case_metadata"))
    if preview is not None:
        S.export_report(preview, f"{out_dir or work_dir(spark, 'verify')}/preview")
    return metrics


# ---------------------------------------------------------------- rewrites


def copy_to_dataset(df: DataFrame, path: str) -> str:
    """Store unified rows as a source/year/month dataset at ``path``."""
    S.append_partitioned(df, path)
    return path


def replace_touched_partitions(spark: SparkSession, batch: DataFrame, dataset: str) -> DataFrame:
    """Replace the stored partitions the batch has rows for; keep all others; return the dataset.

    Running it twice with the same batch gives the same dataset as once.
    """
    S.replace_partitions(batch, dataset)
    return parquet_scan(spark, dataset)


def replace_partitions_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean rerun of the bulk ingest over a copy of the stored dataset: touched partitions replaced."""
    out_dir = out_dir or work_dir(spark, "replace-partitions")
    dataset = copy_to_dataset(stored(spark, data_dir), f"{out_dir}/dataset")
    batch = ingest_bulk_files(spark, read_feed(spark, data_dir, "bulk_files"), f"{out_dir}/bulk").rows
    return replace_touched_partitions(spark, batch, dataset)


def _in_partitions(df: DataFrame, parts: DataFrame) -> DataFrame:
    """Rows of ``df`` whose (source, year, month) is in ``parts``, NULL matching NULL."""
    renamed = parts.select(*[F.col(c).alias(f"_p_{c}") for c in PARTITION_COLUMNS])
    cond = [df[c].eqNullSafe(renamed[f"_p_{c}"]) for c in PARTITION_COLUMNS]
    return df.join(renamed, cond, "left_semi")


def upsert_rows(spark: SparkSession, updates: DataFrame, dataset: str) -> DataFrame:
    """Merge unified rows into a stored dataset so each (source, case_id) holds one row, updates winning.

    No row replaces one with a NULL or '' case_id: of each such full row the
    dataset has as many copies as the side with more of them.  Only partitions that
    hold an updated key (before or after the update) or a key stored more than
    once are rewritten, by way of a complete copy, so a stopped run loses
    nothing: running it again finishes it.  Rerunning with the same updates
    changes nothing.
    """
    finish_replacements(spark, dataset, PARTITION_COLUMNS)
    target = parquet_scan(spark, dataset)
    keyed = F.coalesce(F.col("case_id").isNotNull() & (F.col("case_id") != ""), F.lit(False))
    every = conform(updates)
    upd = every.where(keyed)
    added = every.where(~keyed).exceptAll(target.where(~keyed).select(*UNIFIED_COLUMNS))
    upd_keys = upd.select("source", "case_id").distinct()
    repeated = (
        target.where(keyed).groupBy("source", "case_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        .select("source", "case_id")
    )
    hit = target.join(upd_keys.unionByName(repeated), ["source", "case_id"], "left_semi")
    touched = hit.select(*PARTITION_COLUMNS).unionByName(upd.select(*PARTITION_COLUMNS))
    touched = touched.unionByName(added.select(*PARTITION_COLUMNS)).distinct()
    in_touched = _in_partitions(target, touched)
    candidates = in_touched.where(keyed).withColumn("_prio", F.lit(1)).unionByName(upd.withColumn("_prio", F.lit(0)))
    winners = (
        candidates.groupBy("source", "case_id")
        .agg(F.min_by(F.struct(*UNIFIED_COLUMNS), F.struct("_prio", *UNIFIED_COLUMNS)).alias("_w"))
        .select("_w.*")
    )
    merged = winners.unionByName(in_touched.where(~keyed).select(*UNIFIED_COLUMNS)).unionByName(added)
    replace_with_copy(spark, merged, dataset, PARTITION_COLUMNS, touched=touched)
    return parquet_scan(spark, dataset)


def upsert_case_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the API ingest's rows into a stored copy of case_metadata, one row per (source, case_id)."""
    out_dir = out_dir or work_dir(spark, "upsert")
    dataset = copy_to_dataset(stored(spark, data_dir), f"{out_dir}/dataset")
    courts = listed_courts(read_table(spark, data_dir, "feed_courts"))
    updates = ingest_api_pages(spark, read_feed(spark, data_dir, "api_pages"), courts, f"{out_dir}/api").rows
    return upsert_rows(spark, updates, dataset)


def publish_curated(spark: SparkSession, df: DataFrame, out_dir: str) -> DataFrame:
    """Publish curated rows under ``out_dir``: sound ones as a partitioned dataset, the others in quarantine."""
    curation.curated(df).write.parquet(f"{out_dir}/staging")
    rows = spark.read.parquet(f"{out_dir}/staging")
    sound = F.size("problems") == 0
    S.append_partitioned(rows.where(sound), f"{out_dir}/dataset")
    rows.where(~sound).write.parquet(f"{out_dir}/quarantine")
    return rows


def curate_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored rows as consumers are promised them, each with the columns that break a constraint."""
    return publish_curated(spark, stored(spark, data_dir), out_dir or work_dir(spark, "curated"))


def diff_datasets(spark: SparkSession, before: str, after: str) -> DataFrame:
    """The rows that two stored datasets don't share, with their copies in each."""
    return difference(parquet_scan(spark, before), parquet_scan(spark, after))


def dataset_diff(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What curation changes: the stored rows against those it publishes."""
    out_dir = out_dir or work_dir(spark, "difference")
    publish_curated(spark, stored(spark, data_dir), out_dir)
    return diff_datasets(spark, table_path(data_dir, "case_metadata"), f"{out_dir}/dataset")


def clustered_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None, files: int = 64) -> DataFrame:
    """The stored rows laid out anew by court and decision date, and how many files a lookup of either reads."""
    path = f"{out_dir or work_dir(spark, 'clustered')}/dataset"
    write_clustered(spark, stored(spark, data_dir), path, files)
    return lookups(spark, path)
