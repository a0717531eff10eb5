"""Approximate measures that stay cheap at any scale.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, Apache
DataSketches) and quantiles use Greenwald-Khanna summaries
(``percentile_approx``); both are mergeable partial aggregates, so the
shuffle carries one small binary sketch per group and partition.

Heavy courts come from the frequent-items sketch (``approx_top_k``), which
holds a fixed number of counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.functions.text import named
from docketlake.operators.reports import valid_years
from docketlake.schema import MIN_YEAR


def distinct_estimate(column: str, lg_k: int) -> F.Column:
    """Estimated number of distinct non-NULL values, '' included.

    The sketch skips empty strings, so every value is prefixed with one
    character first: the mapping stays one-to-one and '' is counted.  The
    relative standard error is about 1.04 / sqrt(2 ** lg_k).
    """
    marked = F.concat(F.lit("v"), F.col(column).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_k)).cast("double")


def approx_distinct_courts_by_year(df: DataFrame, min_year: int = MIN_YEAR, lg_k: int = 14) -> DataFrame:
    """Estimated distinct courts per (source, year); lg_k 14 gives about 0.8% standard error."""
    return (
        valid_years(df, min_year)
        .groupBy("source", "year")
        .agg(distinct_estimate("court", lg_k).alias("courts_estimate"))
    )


def approx_distinct_case_ids(df: DataFrame, lg_k: int = 16) -> DataFrame:
    """Rows and estimated distinct case ids per source; lg_k 16 gives about 0.4% standard error."""
    return (
        df.where(named(F.col("case_id")))
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("rows"), distinct_estimate("case_id", lg_k).alias("ids_estimate"))
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_name_length_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of case-name length (code points) per source."""
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    per_source = (
        df.where(F.col("case_name").isNotNull())
        .groupBy("source")
        .agg(F.percentile_approx(F.char_length("case_name"), probs, accuracy).alias("_q"))
    )
    return per_source.select(
        "source", F.posexplode("_q").alias("_i", "length")
    ).select(
        "source",
        F.element_at(probs, F.col("_i") + 1).cast("double").alias("p"),
        F.col("length").cast("int").alias("length"),
    )


def approx_heavy_courts(df: DataFrame, share: float = 0.05, slack: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Named (court, jurisdiction) groups holding at least ``share`` of all rows, with estimated counts.

    One pass with the built-in frequent-items sketch.  With ``tracked``
    counters its estimates are off by far less than ``slack`` of all rows, so a
    limit half the slack below ``share`` finds every group at ``share`` and none
    below ``share - slack``.
    """
    named = df.select(F.when(F.col("court") != "", F.to_json(F.array("court", "jurisdiction"))).alias("pair"))
    most = int(1 / (share - slack)) + 1
    found = named.agg(F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(pair, {most}, {tracked})").alias("top"))
    pair = F.from_json("top.item", "array<string>")
    return (
        found.select("rows", F.explode("top").alias("top"))
        .where(F.col("top.item").isNotNull() & (F.col("top.count") >= (share - slack / 2) * F.col("rows")))
        .select(pair[0].alias("court"), pair[1].alias("jurisdiction"), F.col("top.count").cast("double").alias("est_count"))
    )
