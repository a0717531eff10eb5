"""Profile of the raw records' top-level keys per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.functions import json as J


def raw_field_profile(records: DataFrame) -> DataFrame:
    """Per (feed, key): records of the feed, records with the key, JSON nulls, and value types.

    ``records`` has columns feed and rec (VARIANT).  Each record is exploded
    into its keys once; the type sets hold at most five names, so the
    aggregate stays small whatever the key's frequency.
    """
    per_feed = records.groupBy("feed").agg(F.count(F.lit(1)).alias("records"))
    entries = records.select("feed", F.explode(J.as_object(F.col("rec"))).alias("field", "value"))
    kinds = J.kind(F.col("value"))
    per_key = entries.groupBy("feed", "field").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(J.is_null(F.col("value"))).alias("nulls"),
        F.collect_set(F.when(kinds != "null", kinds)).alias("_types"),
    )
    return per_key.join(per_feed, "feed").select(
        "feed", "field", "records", "present", "nulls", F.sort_array("_types").alias("types")
    )
