import random

import numpy as np

from docketlake.llm import language_id as L

WORDS = {"aa": ["babo", "tubo", "lami", "ola"], "bb": ["zrek", "krez", "tzik", "rz"], "cc": ["éna", "né", "ané", "ou"]}


def _text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def _plain_bits(texts, symbols, size, deep_uses, text):
    """Code length of one text, context by context, straight from counts."""
    train = np.concatenate([symbols[np.frombuffer(b"\n\n\n" + b"\n\n\n".join(texts), np.uint8)]]).tolist()
    counts = {}
    for i in range(3, len(train)):
        for k in range(4):
            own = counts.setdefault(tuple(train[i - k : i]), {})
            own[train[i]] = own.get(train[i], 0) + 1

    def p(context, s, allowed):
        if context is None:
            return 1 / len(allowed)
        shorter = context[1:] if context else None
        own = counts.get(context, {})
        if not own or (len(context) == 3 and context not in deep_uses):
            return p(shorter, s, allowed)
        total = sum(own.values()) + (len(own) if len(own) < size else 0)
        if s in own:
            return own[s] / total
        full = set(range(size))
        rest = sum(p(shorter, u, full) for u in full - set(own))
        return len(own) / total * p(shorter, s, full) / rest

    codes = [0, 0, 0, *symbols[np.frombuffer(text, np.uint8)].tolist()]
    return sum(-np.log2(p(tuple(codes[i - 3 : i]), codes[i], set(range(size)))) for i in range(3, len(codes)))


def test_code_lengths_equal_a_plain_walk_through_the_contexts():
    rng = random.Random(1)
    texts = {k: [_text(rng, k, 12).encode() for _ in range(6)] for k in WORDS}
    trees = L.build_trees(texts, least_uses=5)
    deep = set()
    for group in texts.values():
        train = trees.symbols[np.frombuffer(b"\n\n\n" + b"\n\n\n".join(group), np.uint8)].tolist()
        grams = [tuple(train[i - 3 : i]) for i in range(3, len(train))]
        deep |= {g for g in set(grams) if grams.count(g) >= 5}
    probes = [b"ola tubo", b"", b"krez!", "né x".encode(), b"q", b"ol"]
    data = np.frombuffer(b"".join(probes), np.uint8)
    starts = np.cumsum([0, *map(len, probes)])
    got = trees.code_lengths(data, starts)
    for i, probe in enumerate(probes):
        for j, k in enumerate(trees.languages):
            assert abs(got[i, j] - _plain_bits(texts[k], trees.symbols, trees.size, deep, probe)) < 1e-3


def test_slices_of_long_texts_add_up(monkeypatch):
    rng = random.Random(2)
    trees = L.build_trees({k: [_text(rng, k, 50).encode()] for k in WORDS}, least_uses=3)
    probes = [_text(rng, "aa", n).encode() for n in (40, 0, 1, 3, 200)]
    data, starts = np.frombuffer(b"".join(probes), np.uint8), np.cumsum([0, *map(len, probes)])
    whole = trees.code_lengths(data, starts)
    monkeypatch.setattr(L, "_SLICE", 7)
    assert np.allclose(whole, trees.code_lengths(data, starts), rtol=1e-5)


def test_held_out_texts_are_told_and_odd_ones_are_unknown(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, k, 30), k) for i, k in enumerate(sorted(WORDS) * 20)]
    train = spark.createDataFrame([*rows, (100, None, "aa"), (101, "ola", None)], "id long, body string, l string")
    trees = L.train(train, "body", "l", "id", least_uses=5)
    held = [(i, _text(rng, k, 4), k) for i, k in enumerate(sorted(WORDS) * 10)]
    odd = [(1000, None, "und"), (1001, "", "und"), (1002, "12 !? \n", "und"), (1000, None, "und")]
    df = spark.createDataFrame([*held, *odd], "id long, body string, score string")
    got = df.select("id", "score", L.identify(spark, trees, "body").alias("f")).collect()
    assert len(got) == 34 and all(r.f.language == r.score for r in got)
    assert all(0 <= r.f.score <= 1 for r in got)
    assert df.limit(0).select(L.identify(spark, trees, "body")).count() == 0


def test_without_labelled_texts_all_are_unknown(spark):
    df = spark.createDataFrame([(1, "ola", None)], "id long, body string, l string")
    trees = L.train(df, "body", "l", "id")
    assert trees is None and tuple(df.select(L.identify(spark, trees, "body").alias("f")).first().f) == ("und", 0.0, None)
