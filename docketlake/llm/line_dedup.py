"""Removal of boilerplate lines, judged by how much of a site carries them.

A line that stands on a large share of one host's pages is its menu, notice or
slogan, not content.  Pages containing each line are counted per host and set
against the host's page total; lines above the ratio are cut from the host's
pages.  Exact copies of a page count as one page, so that a much copied text
doesn't turn into boilerplate.  Only hashes of lines are shuffled, and a host has at most (lines on an
average page / ratio) such lines, so they fit one array per host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.session import shared_dir

#: Up to this many boilerplate lines in all (8 bytes each), the arrays go to every executor.
BROADCAST_LINES = 1_000_000


def _line_key(line: Column) -> Column:
    """Hash of a line without the white space around it; null for blank lines, which are never boilerplate."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate(pages: DataFrame, host: str, text: str, ratio: float, least_pages: int) -> DataFrame:
    """Per host the array ``_lines`` of hashes of lines on more than ``ratio`` of its pages and on ``least_pages`` at least."""
    keys = F.array_distinct(F.transform(F.split(text, "\n"), _line_key))
    single = pages.select(F.col(host).alias("_host"), F.xxhash64(text).alias("_page"), keys.alias("_keys")).dropDuplicates(
        ["_host", "_page"]
    )
    lines = single.select("_host", F.explode("_keys").alias("_line")).where(F.col("_line").isNotNull())
    counts = lines.groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least_pages)
    totals = (
        pages.select(F.col(host).alias("_of"), F.xxhash64(text).alias("_page"))
        .distinct()
        .groupBy("_of")
        .agg(F.count(F.lit(1)).alias("_pages"))
    )
    return (
        counts.join(totals, F.col("_host").eqNullSafe(F.col("_of")))
        .where(F.col("_n") > ratio * F.col("_pages"))
        .groupBy("_host")
        .agg(F.collect_list("_line").alias("_lines"))
    )


def drop_boilerplate(
    spark: SparkSession, pages: DataFrame, host: str, text: str, ratio: float = 0.08, least_pages: int = 2
) -> DataFrame:
    """``pages`` with boilerplate lines cut from ``text``, and ``lines_dropped``, how many were cut.

    All rows stay: one whose lines all go keeps an empty text, a null text
    stays null with 0 dropped.  Rows without a host form a host of their own.
    A ``lines_dropped`` column in the
    input is replaced.
    """
    shared_dir(spark)
    pages = pages.drop("lines_dropped")
    found = boilerplate(pages, host, text, ratio, least_pages).checkpoint()
    size = found.agg(F.sum(F.size("_lines"))).first()[0] or 0
    if size <= BROADCAST_LINES:
        found = F.broadcast(found)
    rows = pages.select(F.struct("*").alias("row"), F.col(host).alias("host"))
    whole = F.col("row")[text]
    parts = F.split(whole, "\n")
    stays = F.filter(parts, lambda line: ~F.coalesce(F.array_contains("_lines", _line_key(line)), F.lit(False)))
    cut = F.col("_lines").isNotNull() & whole.isNotNull()
    joined = rows.join(found, F.col("host").eqNullSafe(F.col("_host")), "left").withColumn("stays", F.when(cut, stays))
    new = F.when(cut, F.array_join("stays", "\n")).otherwise(whole)
    return joined.select(
        *((new if c == text else F.col("row")[c]).alias(c) for c in pages.columns),
        F.when(cut, F.size(parts) - F.size("stays")).otherwise(0).alias("lines_dropped"),
    )
