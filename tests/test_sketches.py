"""Approximate measures against exact counts, within their stated error."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from docketlake.operators import sketches
from docketlake.plans import reports


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def stored(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return reports.stored(spark, path)


def test_distinct_courts_by_year(stored):
    est = {(r.source, r.year): r.courts_estimate for r in sketches.approx_distinct_courts_by_year(stored).collect()}
    exact = {
        (r.source, r.year): r.n
        for r in stored.where("year IS NOT NULL AND year > 1800").groupBy("source", "year")
        .agg(F.countDistinct("court").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_distinct_case_ids(stored):
    keyed = stored.where("case_id IS NOT NULL AND case_id <> ''")
    exact = {r.source: (r.rows, r.ids) for r in keyed.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("case_id").alias("ids")).collect()}
    for r in sketches.approx_distinct_case_ids(stored).collect():
        rows, ids = exact[r.source]
        assert r.rows == rows and abs(r.ids_estimate - ids) <= 0.02 * ids


def test_name_length_quantiles(stored):
    lengths = {}
    for r in stored.where("case_name IS NOT NULL").select("source", F.char_length("case_name").alias("n")).collect():
        lengths.setdefault(r.source, []).append(r.n)
    got = sketches.approx_name_length_quantiles(stored).collect()
    assert len(got) == 3 * len(lengths)
    for r in got:
        xs = lengths[r.source]
        n = len(xs)
        assert r.length in xs
        assert sum(x <= r.length for x in xs) >= (r.p - 0.01) * n
        assert sum(x < r.length for x in xs) <= (r.p + 0.01) * n


def check_heavy(df):
    n = df.count()
    exact = {(r.court, r.jurisdiction): r.c for r in df.where("court IS NOT NULL AND court <> ''")
             .groupBy("court", "jurisdiction").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {(r.court, r.jurisdiction): r.est_count for r in sketches.approx_heavy_courts(df).collect()}
    for k, c in exact.items():
        if c >= 0.05 * n:
            assert k in got
        if c < 0.04 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.01 * n


def test_heavy_courts(stored):
    check_heavy(stored)


def test_heavy_courts_with_one_hot_court_and_many_small_ones(spark):
    # Made-up rows: one court holds a third of all rows, 5,000 others share the rest.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        rows = spark.range(60_000).select(
            F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("c"), (F.col("id") % 5000).cast("string"))).alias("court"),
            F.lit("state").alias("jurisdiction"),
        ).repartition(7)
        check_heavy(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
