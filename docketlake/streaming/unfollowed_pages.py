"""Fetches that broke off: saved pages that name a next page which did not arrive in time.

The stream appends what matters of each arriving page to a log through the
exactly-once file sink.  Pages may arrive in any order and days late, so a page
is judged over the whole log rather than by a watermark, which would drop late
ones: the earliest save of the page after it decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.functions import json as J
from docketlake.session import use_json_rules
from docketlake.sources.tables import arriving
from docketlake.streaming.api_stream import PAGE_SCHEMA

CHAIN = ("fetch_run", "court", "page_no")


def run_next_log(spark: SparkSession, path: str, state_dir: str, files_per_trigger: int | None = None) -> None:
    """Append every arriving page's place, fetch time and whether it names a next page to the log."""
    use_json_rules(spark)
    stream = arriving(spark, path, PAGE_SCHEMA, files_per_trigger)
    following = J.field(J.parse(F.col("body")), "next")
    names_next = F.coalesce((J.kind(following) == "string") & (J.text(following) != ""), F.lit(False))
    query = (
        stream.select("page_id", *CHAIN, "fetched_at", names_next.alias("names_next"))
        .writeStream.format("parquet")
        .option("path", f"{state_dir}/next_log")
        .option("checkpointLocation", f"{state_dir}/checkpoint/next_log")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def unfollowed_pages(log: DataFrame, hours: int = 2) -> DataFrame:
    """Pages that name a next one which wasn't saved within ``hours`` of them, once that time has passed.

    The log's latest fetch is the present.  A next page saved earlier counts,
    whatever it holds; one saved later doesn't take the alert back.  Each save
    of a page is judged by itself.
    """
    wait = F.expr(f"INTERVAL {int(hours)} HOURS")
    saved = log.groupBy(*CHAIN).agg(F.min("fetched_at").alias("next_at"))
    following = saved.select("fetch_run", "court", (F.col("page_no") - 1).alias("page_no"), "next_at")
    now = log.agg(F.max("fetched_at")).first()[0]
    waiting = log.where(F.col("names_next") & (F.col("fetched_at") + wait < F.lit(now).cast("timestamp_ntz")))
    late = F.col("next_at").isNull() | (F.col("next_at") > F.col("fetched_at") + wait)
    return waiting.join(following, list(CHAIN), "left").where(late).select("page_id", *CHAIN, "fetched_at")
