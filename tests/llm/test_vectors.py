import math
import random
import tracemalloc

import numpy as np
import pytest

from docketlake.llm import vector_search

ODD = [(900, None), (901, []), (902, [float("nan")] * 8), (903, [None, *[1.0] * 7]), (904, [0.0] * 8), (905, [1.0, 2.0])]


def _search_plain(rows, asked, k):
    best = {}
    for q, a in asked:
        scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), v) for v, b in rows if v != q and len(a) == len(b))
        best[q] = [(q, i, v, -s) for i, (s, v) in enumerate(scores[:k], 1)]
    return sorted(r for x in best.values() for r in x)


def test_top_k_equals_a_full_comparison_with_many_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "FAN_IN", 2)
    rng = random.Random(8)
    rows = [(i, [rng.randrange(-2, 3) for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 340)] + [(340, [1, 2]), (341, [3, 4])]
    df = spark.createDataFrame([*rows, (342, None), (343, []), (344, [None, 1])], "id long, v array<long>")
    asked = [r for r in rows if r[0] % 17 == 0]
    got = vector_search.top_k(df, df.where("id % 17 = 0"), "id", "v", 5, tile=60).collect()
    assert sorted((r.query_id, r.rank, r.near_id, r.score) for r in got) == _search_plain(rows, asked, 5)
    assert vector_search.top_k(df.limit(0), df.limit(0), "id", "v").count() == 0


def test_top_k_is_exact_for_large_components(spark):
    rng = random.Random(18)
    rows = [(i, [rng.randrange(-(10**9), 10**9) for _ in range(8)]) for i in range(30)]
    rows += [(30 + i, [10**9 + 1] * 7 + [10**9 + i % 3]) for i in range(6)]
    df = spark.createDataFrame(rows, "id long, v array<long>")
    got = vector_search.top_k(df, df, "id", "v", 5).collect()
    assert sorted((r.query_id, r.rank, r.near_id, r.score) for r in got) == _search_plain(rows, rows, 5)
