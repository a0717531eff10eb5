"""Components against plain Python on small built rows."""

import random

from docketlake.operators.components import connected_components


def _smallest_reachable(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        root[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in root}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    pairs = [(i, i + 1) for i in range(1000, 1090)]
    pairs += [(5000, 5000 + i) for i in range(1, 60)]
    pairs += [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    pairs += [(7, 7), *pairs[:20]]
    rng.shuffle(pairs)
    got = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = {x: c for x, c in _smallest_reachable(pairs).items() if x != c}
    assert got == want


def test_no_links_and_null_ends_give_no_rows(spark):
    edges = spark.createDataFrame([(None, 1), (3, 3)], "a long, b long")
    assert connected_components(spark, edges).count() == 0
