import random

import numpy as np
import pytest

from docketlake.llm import conversation_trie as C


def _plain(turns, extra=()):
    """The trie from sets of members, one prefix at a time."""
    talks = {c: [] for c in extra} | {t[0]: [] for t in turns if t[0] is not None}
    for conv, _, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks[conv].append((role or "", text or ""))
    members = {}
    for conv, said in talks.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[:-1] == n for m in below if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children), leaves, saved))
    return sorted(out, key=repr), sorted((c, min(members[tuple(s)]), len(s)) for c, s in talks.items())


def _found(trie):
    nodes = trie.nodes.collect()
    names = {r.prefix: (r.conv_id, r.depth) for r in nodes}
    assert len(names) == len(nodes)
    return sorted((tuple(r)[:7] for r in nodes), key=repr), sorted((r[0], *names[r.prefix]) for r in trie.ends.collect())


def _turns(rng):
    """Chat turns made up for the test: shared openings, copies, one long talk."""
    rows = [(7, i, "user", rng.choice("ab")) for i in range(40)] + [(8, i, "user", "a") for i in range(25)] + [(3, i, "user", "a") for i in range(30)]
    for conv in range(10, 70):
        rows += [(conv, i, rng.choice(["user", "bot"]), rng.choice(["hé", "", "b"])) for i in range(rng.randrange(1, 5))]
    return [*rows, *((c, None, None, None) for c in (80, 81)), (80, 2, "", "x"), (None, 1, "user", "lost")]


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_trie_equals_sets_of_members(spark, block):
    turns = _turns(random.Random(block))
    df = spark.createDataFrame(turns, "talk long, nr int, conv string, a string").repartition(5)
    silent = spark.createDataFrame([(1,), (7,), (500,), (None,)], "talk long")
    assert _found(C.prefix_trie(spark, df, "talk", ["nr"], "conv", "a", silent, block)) == _plain(turns, (1, 500))


def test_no_conversations(spark):
    df = spark.createDataFrame([], "id long, nr int, role string, body string")
    trie = C.prefix_trie(spark, df, "id", ["nr"], "role", "body")
    assert trie.nodes.count() == trie.ends.count() == 0


def test_slots_are_dense_and_checked():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**62), 2**62, (2, 5000))
    a[:50] = 4  # equal first halves
    table = C.SlotTable(a, b)
    assert sorted(table.slots(a, b)) == list(range(5000))
    assert (table.slots(a, b + 1) == -1).all()
