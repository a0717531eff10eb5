"""One canonical court for each court spelling the feeds use.

The API feed names courts by slug; the bulk feed by slug or by display name,
in whatever case and spacing the source used.  Each distinct stored court
value is mapped to a canonical court:

1. a value equal, up to case and white space, to a known feed slug maps to that slug;
2. a value equal in the same loose sense to a known court's display name maps to its slug;
3. a value equal to a slug the bulk archive's court objects use maps to that slug,
   labelled with the name those objects give it most often;
4. a value equal to a display name of those objects maps to the slug given
   with that name most often;
5. any other value maps to the most frequent spelling among values with the
   same loose key (ties to the smallest spelling), so case and spacing
   variants collapse into one court.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlake.functions import json as J
from docketlake.functions.text import loose_key
from docketlake.schema import API_SOURCE



def bulk_court_names(cases: DataFrame) -> DataFrame:
    """(court_slug, court_label) of bulk court objects that give both as text, with the cases giving each pair."""
    court = J.field(F.col("rec"), "court")
    slug = J.field(court, "slug")
    name = J.field(court, "name")
    return (
        cases.where((J.kind(slug) == "string") & (J.kind(name) == "string"))
        .select(J.text(slug).alias("court_slug"), J.text(name).alias("court_label"))
        .groupBy("court_slug", "court_label")
        .agg(F.count(F.lit(1)).alias("cases"))
    )


def _known(feed_courts: DataFrame, bulk_names: DataFrame | None = None) -> DataFrame:
    slugs = feed_courts.select(
        loose_key(F.col("court_slug")).alias("loose"), "court_slug", "court_label", F.lit(1).alias("_rule")
    )
    labels = feed_courts.select(
        loose_key(F.col("court_label")).alias("loose"), "court_slug", "court_label", F.lit(2).alias("_rule")
    )
    both = slugs.unionByName(labels)
    if bulk_names is not None:
        by_slug = Window.partitionBy("court_slug").orderBy(F.desc("cases"), "court_label")
        by_name = Window.partitionBy("court_label").orderBy(F.desc("cases"), "court_slug")
        bulk_slugs = (
            bulk_names.withColumn("_r", F.row_number().over(by_slug)).where("_r = 1")
            .select(loose_key(F.col("court_slug")).alias("loose"), "court_slug", "court_label", F.lit(3).alias("_rule"))
        )
        bulk_labels = (
            bulk_names.withColumn("_r", F.row_number().over(by_name)).where("_r = 1")
            .select(
                loose_key(F.col("court_label")).alias("loose"), "court_slug", "court_label", F.lit(4).alias("_rule")
            )
        )
        both = both.unionByName(bulk_slugs).unionByName(bulk_labels)
    best = Window.partitionBy("loose").orderBy("_rule", "court_slug")
    return both.withColumn("_r", F.row_number().over(best)).where("_r = 1").drop("_r")


def court_name_reconciliation(
    df: DataFrame, feed_courts: DataFrame, bulk_names: DataFrame | None = None
) -> DataFrame:
    """Per (source, court value): canonical_court, canonical_label, how it matched, and rows.

    ``bulk_names`` (see :func:`bulk_court_names`) adds the bulk archive's own
    slug and name pairs.
    """
    values = (
        df.where(F.col("court").isNotNull() & (F.col("court") != ""))
        .groupBy("source", "court")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("loose", loose_key(F.col("court")))
    )
    known = _known(feed_courts, bulk_names)
    spelled = values.groupBy("loose", "court").agg(F.sum("rows").alias("_n"))
    w = Window.partitionBy("loose").orderBy(F.desc("_n"), F.asc("court"))
    common = spelled.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "loose", F.col("court").alias("common_spelling")
    )
    matched = values.join(known, "loose", "left").join(common, "loose", "left")
    return matched.select(
        "source",
        "court",
        F.coalesce("court_slug", "common_spelling").alias("canonical_court"),
        F.col("court_label").alias("canonical_label"),
        F.when(F.col("_rule") == 1, F.lit("slug"))
        .when(F.col("_rule") == 2, F.lit("label"))
        .when(F.col("_rule") == 3, F.lit("bulk_slug"))
        .when(F.col("_rule") == 4, F.lit("bulk_name"))
        .when(F.col("court") == F.col("common_spelling"), F.lit("self"))
        .otherwise(F.lit("variant"))
        .alias("matched_by"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def court_level_volume(df: DataFrame, feed_courts: DataFrame, min_year: int = 1800) -> DataFrame:
    """API rows per court level (supreme, appellate, district, ...) and year, with the courts active.

    Courts not in the feed's list get level 'unknown'.
    """
    levels = feed_courts.select(F.col("court_slug").alias("court"), "court_level").dropDuplicates(["court"])
    rows = df.where(
        (F.col("source") == API_SOURCE) & F.col("year").isNotNull() & (F.col("year") > F.lit(min_year))
    ).select("court", "year")
    return (
        rows.join(levels, "court", "left")
        .groupBy(F.coalesce("court_level", F.lit("unknown")).alias("court_level"), "year")
        .agg(F.count(F.lit(1)).alias("case_count"), F.countDistinct("court").alias("courts"))
        .orderBy("court_level", "year")
    )
