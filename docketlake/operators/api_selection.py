"""Choosing API records: court list, filing-date window, per-court cap, latest copy.

The feed was fetched page by page per court, so the same record can arrive on
several pages and in several runs.  These operators restate the feed's
server-side filtering and paging over the saved pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlake.functions import json as J
from docketlake.schema import MAX_PAGES, PAGE_SIZE, WINDOW_END, WINDOW_START


def listed_courts(feed_courts: DataFrame) -> DataFrame:
    """Slugs of the courts in the default ingest list."""
    return feed_courts.where(F.col("listed")).select(F.col("court_slug").alias("court")).distinct()


def keep_courts(records: DataFrame, courts: DataFrame) -> DataFrame:
    """Records whose court is one of ``courts``."""
    return records.join(courts, "court", "left_semi")


def with_record_keys(records: DataFrame) -> DataFrame:
    """Adds ``id`` (integer id or NULL) and ``date_filed`` (text or NULL) of each record."""
    rec = F.col("rec")
    filed = J.field(rec, "date_filed")
    return records.withColumn("id", J.integer_id(rec)).withColumn(
        "date_filed", F.when(J.kind(filed) == "string", J.text(filed))
    )


def in_window(start: str = WINDOW_START, end: str = WINDOW_END):
    """Filing date (first ten characters, compared as text) inside the inclusive window."""
    d10 = F.substring(F.col("date_filed"), 1, 10)
    return F.col("date_filed").isNotNull() & (d10 >= F.lit(start)) & (d10 <= F.lit(end))


def rank_by_id(records: DataFrame, cap: int, salt_buckets: int = 16, within: tuple[str, ...] = ()) -> DataFrame:
    """Ranks 1..cap of each court's records by numeric id, then page_id, then position.

    Each court is ranked anew for every value of the columns ``within``.
    Records without an integer id come after all others.  A court may hold a
    large share of the feed, so the top ``cap`` are first taken per (court,
    salt) and only those candidates are ranked per court: no task ever sorts
    more than ``salt_buckets * cap`` rows of one court.  The session's
    ``spark.sql.optimizer.windowGroupLimitThreshold`` is raised to ``cap`` if it
    is lower and stays so for later queries.
    """
    spark, limit = records.sparkSession, "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(spark.conf.get(limit)) < cap:
        spark.conf.set(limit, cap)  # up to here Spark cuts each group before it shuffles
    order = [F.col("id").asc_nulls_last(), F.col("page_id"), F.col("position")]
    salted = records.withColumn("_salt", F.pmod(F.xxhash64("page_id", "position"), F.lit(salt_buckets)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("court", *within, "_salt").orderBy(*order))
    ).where(F.col("_r") <= cap)
    return (
        first.withColumn("rank", F.row_number().over(Window.partitionBy("court", *within).orderBy(*order)))
        .where(F.col("rank") <= cap)
        .drop("_salt", "_r")
    )


def api_window_select(
    records: DataFrame,
    courts: DataFrame,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    page_size: int = PAGE_SIZE,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Records of the chosen courts in the filing window, at most page_size * max_pages per court."""
    kept = with_record_keys(keep_courts(records, courts)).where(in_window(start, end))
    return rank_by_id(kept, page_size * max_pages).select(
        "page_id", "position", "court", "id", F.col("rank").cast("int").alias("rank")
    )


def selection_losses(
    records: DataFrame, courts: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """One row: records of no chosen court, superseded by another copy, outside the window, and the rest.

    Each record counts under the first that fits.  Copies are combined per
    court and id before the shuffle, and without the records themselves.
    """
    chosen = courts.select("court", F.lit(True).alias("_chosen"))
    own = F.when(F.col("id").isNull(), F.struct("page_id", "position"))
    cases = (
        with_record_keys(records)
        .select("court", "id", own.alias("own"), F.struct("fetched_at", "page_id", "position").alias("saved"),
                in_window(start, end).alias("inside"))
        .groupBy("court", "id", "own")
        .agg(F.count(F.lit(1)).alias("copies"), F.max_by("inside", "saved").alias("inside"))
        .join(chosen, "court", "left")
    )
    listed = F.col("_chosen").isNotNull()
    return cases.agg(
        *[
            F.coalesce(value, F.lit(0)).alias(name)
            for name, value in {
                "court_not_listed": F.sum(F.when(~listed, F.col("copies"))),
                "superseded": F.sum(F.when(listed, F.col("copies") - 1)),
                "outside_window": F.count_if(listed & ~F.col("inside")),
                "inside_window": F.count_if(listed & F.col("inside")),
            }.items()
        ]
    )


def latest_copies(records: DataFrame, keep_unkeyed: bool = False, within: tuple[str, ...] = ()) -> DataFrame:
    """One record per (court, integer id): the copy from the latest fetch, then the largest page_id.

    Records without an integer id are left out, or with ``keep_unkeyed`` all kept.
    Copies that differ in a column of ``within`` are chosen from apart.

    A plain aggregate with ``max_by`` on (fetched_at, page_id, position), so a
    record fetched many times is combined map-side before the shuffle.
    Adds ``copies`` (records with that court and id).
    """
    keyed = records.withColumn("id", J.integer_id(F.col("rec")))
    group = ["court", "id", *within]
    payload = [c for c in keyed.columns if c not in group]
    order = F.struct("fetched_at", "page_id", "position")
    if keep_unkeyed:
        group.append(F.when(F.col("id").isNull(), F.struct("page_id", "position")).alias("_own"))
    else:
        keyed = keyed.where(F.col("id").isNotNull())
    latest = keyed.groupBy(*group).agg(
        F.max_by(F.struct(*payload), order).alias("_latest"), F.count(F.lit(1)).alias("copies")
    )
    return latest.select("court", "id", *within, "copies", "_latest.*")


def api_record_latest(records: DataFrame) -> DataFrame:
    rec = F.col("rec")
    return latest_copies(records).select(
        "court",
        "id",
        "page_id",
        "fetched_at",
        "copies",
        J.text_or_json(J.field(rec, "case_name")).alias("case_name"),
        J.text_or_json(J.field(rec, "date_modified")).alias("date_modified"),
    )


def api_record_changes(records: DataFrame) -> DataFrame:
    """Records fetched more than once whose parsed content changed, with the keys that changed.

    Copies are compared by the SHA-256 of their canonical text, so record texts
    are not shuffled to find the changed groups.  Only these are exploded into
    (key, value) rows; a key changed if some copy lacks it or its values differ.
    """
    keyed = (
        records.withColumn("id", J.integer_id(F.col("rec")))
        .where(F.col("id").isNotNull())
        .withColumn("_digest", F.unhex(F.sha2(J.canonical(F.col("rec")), 256)))
    )
    groups = keyed.groupBy("court", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("_digest").alias("versions"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    ).where(F.col("versions") > 1)
    changed = keyed.join(groups, ["court", "id"], "left_semi")
    entries = changed.select(
        "court", "id", F.explode(J.as_object(F.col("rec"))).alias("key", "value")
    ).withColumn("value", F.unhex(F.sha2(F.to_json(F.col("value")), 256)))
    per_key = entries.groupBy("court", "id", "key").agg(
        F.count(F.lit(1)).alias("present"), F.countDistinct("value").alias("values")
    )
    keys = (
        per_key.join(groups.select("court", "id", "copies"), ["court", "id"])
        .where((F.col("present") < F.col("copies")) | (F.col("values") > 1))
        .groupBy("court", "id")
        .agg(F.sort_array(F.collect_list("key")).alias("changed_keys"))
    )
    return groups.join(keys, ["court", "id"], "left").select(
        "court",
        "id",
        "copies",
        "versions",
        "first_fetched",
        "last_fetched",
        F.coalesce("changed_keys", F.array().cast("array<string>")).alias("changed_keys"),
    )


def api_page_gaps(pages: DataFrame) -> DataFrame:
    """Per (fetch_run, court): pages saved, distinct pages, missing page numbers, last page reached.

    Missing pages are found by anti-joining the expected numbers 1..max with
    the saved ones, so no chain's pages are gathered into one list.
    """
    doc = J.parse(F.col("body"))
    nxt = J.field(doc, "next")
    scanned = pages.select(
        "fetch_run",
        "court",
        "page_no",
        (J.is_object(doc) & J.is_null(nxt)).alias("last_page"),
        (~J.is_object(doc)).alias("unreadable"),
    )
    stats = scanned.groupBy("fetch_run", "court").agg(
        F.count(F.lit(1)).alias("pages_saved"),
        F.countDistinct("page_no").alias("distinct_pages"),
        F.max("page_no").alias("max_page_no"),
        F.bool_or("last_page").alias("last_page_seen"),
        F.count_if("unreadable").alias("unreadable_pages"),
    )
    expected = (
        stats.where(F.col("max_page_no") >= 1)
        .select("fetch_run", "court", F.explode(F.sequence(F.lit(1), F.col("max_page_no"))).alias("page_no"))
    )
    missing = (
        expected.join(scanned.select("fetch_run", "court", "page_no"), ["fetch_run", "court", "page_no"], "left_anti")
        .groupBy("fetch_run", "court")
        .agg(F.sort_array(F.collect_list("page_no")).alias("missing_pages"))
    )
    return stats.join(missing, ["fetch_run", "court"], "left").select(
        "fetch_run",
        "court",
        "pages_saved",
        "distinct_pages",
        F.col("max_page_no").cast("int").alias("max_page_no"),
        F.coalesce("missing_pages", F.array().cast("array<int>")).alias("missing_pages"),
        "last_page_seen",
        "unreadable_pages",
    )
