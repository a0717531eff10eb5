"""Jobs that show what changed or broke off, against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import os
from collections import Counter

import numpy as np
import pytest
import regex

import brute
from docketlake.operators import breaks, dependencies
from docketlake.operators.difference import difference
from docketlake.plans import feeds, reports, storage, streams
from docketlake.schema import UNIFIED_SCHEMA
from docketlake.sources.tables import read_table
from helpers import assert_same_rows, spark_rows


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def _stored(folder):
    return [tuple(r.values()) for r in brute.rows(folder, "case_metadata")]


def test_dataset_diff(spark, folder, scratch_dir):
    got = storage.dataset_diff(spark, folder, scratch_dir)
    before = Counter(_stored(folder))
    after = Counter(map(tuple, storage.parquet_scan(spark, f"{scratch_dir}/dataset").collect()))
    expected = [(*r, before[r], after[r]) for r in before.keys() | after.keys() if before[r] != after[r]]
    assert_same_rows(spark_rows(got), expected)


def test_difference_of_nearly_equal_rows(spark):
    row = lambda i, name=None: (str(i), "c", "state", None, "", name, 1, "cap", 1850, 1)
    a = spark.createDataFrame([row(1), row(1), row(2, ""), row(3)], UNIFIED_SCHEMA)
    b = spark.createDataFrame([row(1), row(2), row(3)], UNIFIED_SCHEMA)
    expected = [(*row(1), 2, 1), (*row(2, ""), 1, 0), (*row(2), 0, 1)]
    assert_same_rows(spark_rows(difference(a, b)), expected)
    assert_same_rows(spark_rows(difference(b, a)), [(*r[:10], r[11], r[10]) for r in expected])
    assert difference(a, a).count() == 0


def test_unfollowed_pages(spark, folder, scratch_dir):
    pages, wait = brute.rows(folder, "api_pages"), dt.timedelta(hours=2)
    saved = {}
    for p in pages:
        saved.setdefault((p["fetch_run"], p["court"], p["page_no"]), []).append(p["fetched_at"])
    now, expected = max(p["fetched_at"] for p in pages), []
    for p in pages:
        doc = brute.loads(p["body"])
        following = doc.get("next") if isinstance(doc, dict) else None
        after = saved.get((p["fetch_run"], p["court"], p["page_no"] + 1), [])
        if isinstance(following, str) and following and min(after, default=dt.datetime.max) > p["fetched_at"] + wait and p["fetched_at"] + wait < now:
            expected.append((p["page_id"], p["fetch_run"], p["court"], p["page_no"], p["fetched_at"]))
    for _ in range(2):  # a restart changes nothing
        assert_same_rows(spark_rows(streams.stream_unfollowed_pages(spark, folder, scratch_dir)), expected)


def _values(value, path=""):
    inside = [(f"{path}.{k}" if path else k, x) for k, x in value.items()] if isinstance(value, dict) else [(f"{path}[]", x) for x in value]
    for at, x in inside:
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(x), "number")
        yield at, kind
        if kind in ("object", "array"):
            yield from _values(x, at)


def test_nested_schema_drift(spark, folder):
    runs = {}
    for r in brute.rows(folder, "archive_lines"):
        feed = {"api": "api", "bulk": "bulk"}.get(r["archive"].split("_")[0])
        if feed and isinstance(brute.loads(r["line"]), dict):
            counts = runs.setdefault(feed, {}).setdefault(r["archive"], {})
            for path, kind in _values(json.loads(r["line"])):
                counts.setdefault(path, Counter())[kind] += 1
    expected = []
    for feed, archives in runs.items():
        before = None
        for archive, now in sorted(archives.items()):
            for path in now.keys() | (before or {}).keys():
                types, old = tuple(sorted(now.get(path, ()))), tuple(sorted((before or {}).get(path, ())))
                change = "first" if before is None else "added" if not old else "removed" if not types else "same" if types == old else "types"
                expected.append((feed, archive, path, sum(now.get(path, Counter()).values()), types, change))
            before = now
    assert_same_rows(spark_rows(feeds.nested_schema_drift(spark, folder)), expected)


def _type(name):
    words = [w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", name or "")]
    if not words:
        return "unnamed"
    if {"v", "vs", "versus"} & set(words[1:-1]):
        return "adversary"
    text = " ".join(words) + " "
    return "matter" if text.startswith(("in re ", "in the matter of ", "ex parte ", "estate of ")) else "other"


def test_case_type_volume(spark, folder):
    found, every = {}, Counter()
    for r in set(_stored(folder)):
        if r[8] is not None and r[8] > 1800:
            group = r[2], r[8] // 10 * 10
            every[group] += 1
            n = found.setdefault((*group, _type(r[5])), [0, 0])
            n[0] += 1
            n[1] += r[6]
    assert_same_rows(spark_rows(reports.case_type_volume(spark, folder)), [(*k, *n, n[0] / every[k[:2]]) for k, n in found.items()])


def _best_cuts(values):
    """Of all ways to cut a short series, the cheapest; ties to fewer, then earlier cuts."""
    n, spread, options = len(values), sum((x - np.mean(values)) ** 2 for x in values), []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = list(zip((0, *cuts), (*cuts, n), strict=True))
            cost = sum(((values[a:b] - np.mean(values[a:b])) ** 2).sum() for a, b in parts) + 3 * spread / n * math.log(n) * k
            options.append((round(cost, 6), k, cuts, parts))
    return min(options)[3]


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(4)
    for n in (1, 2, 3, 7, 10):
        for _ in range(12):
            values = np.concatenate([rng.integers(0, 4, n - n // 2), rng.integers(0, 4, n // 2) + rng.choice([0, 30])]).astype(float)
            assert breaks.segments(values) == _best_cuts(values)
    assert breaks.segments(np.array([1.0, 1, 1, 9, 9, 9] * 1)) == _best_cuts(np.array([1.0, 1, 1, 9, 9, 9]))


def test_volume_breaks_cover_each_court(spark, small_dir):
    series = {}
    for r in set(_stored(small_dir)):
        if r[8] is not None and 1800 < r[8] <= 9999 and r[1]:
            series.setdefault((r[2], r[1]), Counter())[r[8]] += 1
    expected = []
    for key, counts in series.items():
        first = min(counts)
        values = np.array([counts[y] for y in range(first, max(counts) + 1)], float)
        expected += [(*key, first + a, first + b - 1, int(values[a:b].sum()), values[a:b].mean()) for a, b in breaks.segments(values)]
    assert_same_rows(spark_rows(reports.volume_breaks(spark, small_dir)), expected)


def test_field_dependencies(spark, folder):
    rows = set(_stored(folder))
    names, found = [f.name for f in UNIFIED_SCHEMA], {}
    for size in (1, 2, 3):
        for known in itertools.combinations(range(10), size):
            for column in set(range(10)) - set(known):
                if any(column == c and set(smaller) < set(known) for smaller, c in found):
                    continue
                values = {}
                for r in rows:
                    values.setdefault(tuple(r[i] for i in known), Counter())[r[column]] += 1
                broken = len(rows) - sum(max(c.values()) for c in values.values())
                if broken <= 0.01 * len(rows):
                    found[known, column] = broken
    expected = [(",".join(names[i] for i in known), names[c], n, n / len(rows)) for (known, c), n in found.items()]
    assert expected
    assert_same_rows(spark_rows(reports.field_dependencies(spark, folder)), expected)


def test_dependencies_are_counted_inside_tasks(spark):
    rows = spark.range(2000).selectExpr("id AS a", "id % 7 AS b", "id % 40 AS c")
    sets = [(frozenset("a"), "b"), (frozenset("ac"), "b"), (frozenset("b"), "a")]
    counted = dependencies._counts(rows, "a", sets, 2000)
    tasks = counted.rdd.getNumPartitions()
    assert counted.where("set < 2").count() <= 2 * tasks and counted.where("set = 2").count() <= 7 * tasks
    assert dependencies._violations(rows, sets, 2000, {"a": 1 / 2000, "b": 1 / 7, "c": 1 / 40}) == {sets[0]: 0, sets[1]: 0, sets[2]: 1993}
