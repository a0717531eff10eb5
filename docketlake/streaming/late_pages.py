"""Pages that arrived more than an hour after the page before them in their chain.

The stream appends each arriving page's chain position and fetch time to a
page log through the exactly-once file sink.  A page's predecessor may
arrive before or after it, so lateness is judged over the whole log: the
latest fetch of page n-1 of the same run and court is joined to page n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.sources.tables import arriving
from docketlake.streaming.api_stream import PAGE_SCHEMA


def run_page_log(spark: SparkSession, path: str, state_dir: str, files_per_trigger: int | None = None) -> None:
    """Append every arriving page's chain position and fetch time to the page log."""
    stream = arriving(spark, path, PAGE_SCHEMA, files_per_trigger)
    query = (
        stream.select("page_id", "fetch_run", "court", "page_no", "fetched_at")
        .writeStream.format("parquet")
        .option("path", f"{state_dir}/page_log")
        .option("checkpointLocation", f"{state_dir}/checkpoint/page_log")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def late_pages(log: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Pages whose fetch came more than ``threshold_seconds`` after the latest fetch of the page before."""
    prev = (
        log.groupBy("fetch_run", "court", "page_no")
        .agg(F.max("fetched_at").alias("prev_at"))
        .select("fetch_run", "court", (F.col("page_no") + 1).alias("page_no"), "prev_at")
    )
    # Both times are without a zone; their difference must not pass through the session's.
    lag = F.expr(
        "floor(extract(DAY FROM fetched_at - prev_at) * 86400 + extract(HOUR FROM fetched_at - prev_at) * 3600"
        " + extract(MINUTE FROM fetched_at - prev_at) * 60 + extract(SECOND FROM fetched_at - prev_at))"
    ).cast("bigint")
    return (
        log.where(F.col("page_no") > 1)
        .join(prev, ["fetch_run", "court", "page_no"])
        .select("page_id", "fetch_run", "court", "page_no", lag.alias("lag_seconds"))
        .where(F.col("lag_seconds") > threshold_seconds)
    )


def stream_late_page_flags(spark: SparkSession, state_dir: str) -> DataFrame:
    return late_pages(spark.read.parquet(f"{state_dir}/page_log"))
