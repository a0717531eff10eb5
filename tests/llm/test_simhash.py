import random

import xxhash

from docketlake.llm import simhash as S


def _plain_print(text, k=3):
    small = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in small).split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice((3, 40, 400)))]
        for _ in range(rng.choice((1, 2, 12))):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice((" ", "\n", "\t ")).join(copy).upper())
    texts += [None, "", " \n", "one", "One", "one two", "a b É é", "x " * 5000]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    rows += [(1000, texts[0]), (5, texts[1])]
    df = spark.createDataFrame(rows, "id long, body string").selectExpr("*", "1 AS fp", "2 AS component_id")
    got = S.near_duplicates(spark, df, "id", "body").collect()
    prints = [(i, _plain_print(t)) for i, t in rows]
    assert sorted((r.id, r.fingerprint % (1 << 64)) for r in got) == sorted(prints)
    root = {i: i for i, _ in prints}
    for _ in range(len(prints)):
        before = dict(root)
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    assert {r.id: r.component_id for r in got} == root
    kept = S.keep_one_of_each(spark, df, "id", "body")
    assert kept.columns == df.columns
    assert sorted(r.id for r in kept.collect()) == sorted(set(root.values()))


def test_every_pair_within_the_budget_is_linked(spark):
    rng = random.Random(6)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    for base in (0, rng.getrandbits(64)):
        near = {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(80)} | {base}
        far = {rng.getrandbits(64) for _ in range(50)}
        df = spark.createDataFrame([(signed(x),) for x in near | far], "fp long")
        linked = {v % (1 << 64) for r in S.near_links(df).collect() for v in r}
        assert near - {base} <= linked | {base} and not linked & far


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, body string")
    assert S.near_duplicates(spark, df, "id", "body").count() == 0


def test_texts_under_a_shared_or_null_key_are_judged_on_their_own(spark):
    one, two, three, four = ("alpha beta gamma delta", "red green blue cyan", "north south east west", "iron gold zinc lead")
    rows = [(1, one, "a"), (1, two, "b"), (1, two, "b"), (2, one, "c"), (None, three, "d"), (None, four, "e"), (None, four, "e"), (7, three, "f")]
    df = spark.createDataFrame(rows, "id long, body string, row string")
    kept = S.keep_one_of_each(spark, df, "id", "body")
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[0], rows[1], rows[5], rows[7]], key=repr)
