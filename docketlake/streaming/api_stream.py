"""Streaming API ingest: saved pages arrive in any order; each (court, id) keeps its latest copy.

The latest-copy table is the state.  Each micro-batch reduces its own records
to the latest copy per key (a map-side combined aggregate) and adds them to the
recent copies.  Once these are as many as the main table holds, both are merged
into it by way of a complete copy, so all rewriting together stays in proportion
to what arrived.  The main table is Parquet partitioned by a hash bucket of
(court, id).  Reading keeps the newer copy of each key.  Newer means a later
fetched_at, then a larger page_id, then a later position; so the result does
not depend on arrival order, and replaying a micro-batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.functions import json as J
from docketlake.operators import api_selection as A
from docketlake.operators import normalize as N
from docketlake.schema import UNIFIED_COLUMNS, WINDOW_END, WINDOW_START
from docketlake.session import use_json_rules
from docketlake.sinks.replacement import finish_replacements, replace_with_copy
from docketlake.sources import api_pages as P
from docketlake.sources.dataset import path_exists
from docketlake.sources.tables import arriving

PAGE_SCHEMA = "page_id bigint, court string, fetch_run string, page_no int, fetched_at timestamp_ntz, body string"

STORE_KEYS = ("court", "id")


def _latest_in(df: DataFrame) -> DataFrame:
    payload = [c for c in df.columns if c not in STORE_KEYS]
    return (
        df.groupBy(*STORE_KEYS)
        .agg(F.max_by(F.struct(*payload), F.struct("fetched_at", "page_id", "position")).alias("_l"))
        .select(*STORE_KEYS, "_l.*")
    )


def batch_candidates(pages: DataFrame, courts: DataFrame | None) -> DataFrame:
    """Records of a batch of pages with an integer id, reduced to the latest copy per (court, id)."""
    recs = P.page_records(pages)
    if courts is not None:
        recs = A.keep_courts(recs, courts)
    rec = F.col("rec")
    filed = J.field(rec, "date_filed")
    keyed = recs.select(
        "court",
        J.integer_id(rec).alias("id"),
        "fetched_at",
        "page_id",
        "position",
        F.when(J.kind(filed) == "string", J.text(filed)).alias("date_filed"),
        *[c for name, c in zip(UNIFIED_COLUMNS, N.api_columns(rec, F.col("court"))) if name != "court"],
    ).where(F.col("id").isNotNull())
    return _latest_in(keyed)


class LatestStore:
    """The latest copy per (court, id), stored under ``path`` in ``buckets`` hash buckets."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*STORE_KEYS), F.lit(self.buckets)).cast("int")

    def _finish(self) -> None:
        finish_replacements(self.spark, f"{self.path}/data", ["bucket"], f"{self.path}/staging")

    def _recent(self) -> str:
        """The folder of copies that came since the last merge into the main table; merges are numbered by their notes."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/staging/*.done/_SUCCESS")
        merges = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return f"{self.path}/recent/{len(merges or [])}"

    def merge(self, candidates: DataFrame) -> None:
        """Add copies, of which the newest per key counts; a merge that was stopped is finished first."""
        self._finish()
        data, recent = f"{self.path}/data", self._recent()
        candidates.write.mode("append").parquet(recent)
        added = self.spark.read.parquet(recent)
        if path_exists(self.spark, data):
            stored = self.spark.read.parquet(data).drop("bucket")
            if added.count() < stored.count():
                return
            added = stored.unionByName(added)
        elif added.isEmpty():
            return
        replace_with_copy(self.spark, _latest_in(added).withColumn("bucket", self._bucket()), data, ["bucket"], f"{self.path}/staging")

    def read(self) -> DataFrame:
        """The latest copies; empty (with the store's columns) before the first merge."""
        self._finish()
        data, recent = f"{self.path}/data", self._recent()
        if not path_exists(self.spark, data):
            return batch_candidates(self.spark.createDataFrame([], PAGE_SCHEMA), None)
        stored = self.spark.read.parquet(data).drop("bucket")
        if not path_exists(self.spark, recent):
            return stored
        return _latest_in(stored.unionByName(self.spark.read.parquet(recent)))


def run_latest_stream(
    spark: SparkSession,
    path: str,
    state_dir: str,
    courts: DataFrame | None = None,
    files_per_trigger: int | None = None,
    buckets: int = 64,
) -> LatestStore:
    """Run the stream of pages at ``path`` until all present files are processed; the store keeps its state.

    ``buckets`` sets how finely the main table is split (keep it fixed for the
    life of a store).
    """
    use_json_rules(spark)
    store = LatestStore(spark, f"{state_dir}/latest", buckets)
    stream = arriving(spark, path, PAGE_SCHEMA, files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, _: store.merge(batch_candidates(df, courts)))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def stream_api_rows(store: LatestStore, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Unified rows of the stored latest copies whose filing date lies in the window."""
    return store.read().where(A.in_window(start, end)).select(*UNIFIED_COLUMNS)


def year_counts(store: LatestStore) -> DataFrame:
    """Latest copies per (court, filing year) for records whose date_filed starts with four digits."""
    latest = store.read()
    return (
        latest.where(F.col("date_filed").rlike(r"^[0-9]{4}"))
        .groupBy("court", F.substring("date_filed", 1, 4).cast("int").alias("filed_year"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
