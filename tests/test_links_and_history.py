"""Links between the feeds' case names, and case volume as it was known over time, against plain Python."""

from __future__ import annotations

import calendar
import datetime as dt
import os
import re

import pytest
import regex
from docketlake.plans import feeds, reports
from docketlake.session import use_json_rules
from docketlake.sources.tables import read_table
from helpers import assert_same_rows, spark_rows


def _links(rows):
    """All pairs compared one by one."""
    sides = {"federal": {}, "state": {}}
    for case, jurisdiction, name in rows:
        if name is not None and jurisdiction in sides:
            ids = sides[jurisdiction].setdefault(name, set())
            if case:
                ids.add(case)
    words = {n: frozenset(w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", n)) for side in sides.values() for n in side}
    return [
        (a, b, len(words[a] & words[b]) / len(words[a] | words[b]), tuple(sorted(x)), tuple(sorted(y)))
        for a, x in sides["federal"].items()
        for b, y in sides["state"].items()
        if words[a] and words[b] and 5 * len(words[a] & words[b]) >= 4 * len(words[a] | words[b])
    ]


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_links_of_stored_cases(spark, data_root, part):
    folder = os.path.join(data_root, part)
    rows = read_table(spark, folder, "case_metadata").select("case_id", "jurisdiction", "case_name").collect()
    assert_same_rows(spark_rows(reports.cross_feed_case_links(spark, folder)), _links(rows))


def test_volume_as_of_every_month(spark, small_dir):
    use_json_rules(spark)
    versions = feeds.case_history(spark, small_dir).select("court", "year", "valid_from", "valid_to").collect()
    last = max(r.fetched_at for r in read_table(spark, small_dir, "api_pages").select("fetched_at").collect())
    month, expected = min(v.valid_from for v in versions).replace(day=1), {}
    while month <= last:
        end = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        after = dt.datetime(end.year, end.month, end.day) + dt.timedelta(1)
        for v in versions:
            if v.valid_from < after and (v.valid_to is None or v.valid_to >= after):
                key = (end.date(), v.court, v.year)
                expected[key] = expected.get(key, 0) + 1
        month = after
    got = feeds.volume_as_of(spark, small_dir)
    assert got.columns == ["month_end", "court", "year", "cases"]
    assert_same_rows(spark_rows(got), [(*k, n) for k, n in expected.items()])
