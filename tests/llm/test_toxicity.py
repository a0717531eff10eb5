import math
import random

import pyarrow as pa

from docketlake.llm import toxicity as T

# Insults made up for the test; every word ends differently, so only stems tell the unseen ones.
STEMS, WORDS = ["grobb", "fiesk"], [f"wort{i}" for i in range(40)]


def _text(rng, toxic, n=30):
    words = [rng.choice(WORDS) for _ in range(n)]
    for _ in range(2 * toxic):
        words.insert(rng.randrange(n), rng.choice(STEMS) + "".join(rng.choices("abcdefgh", k=3)))
    return " ".join(words)


def _plain_weights(examples, rate, l1, l2):
    """The same rule, feature by feature."""
    z, n = {}, {}

    def weight(i):
        pull = z.get(i, 0.0)
        return 0.0 if abs(pull) <= l1 else -(pull - math.copysign(l1, pull)) / ((1 + math.sqrt(n[i])) / rate + l2)

    for found, label in examples:
        found = [*found, T.BUCKETS]
        before = {i: weight(i) for i in found}
        g = 1 / (1 + math.exp(-sum(before.values()))) - label
        for i in found:
            old = n.get(i, 0.0)
            z[i] = z.get(i, 0.0) + g - (math.sqrt(old + g * g) - math.sqrt(old)) / rate * before[i]
            n[i] = old + g * g
    return {i: weight(i) for i in z if weight(i)}


def test_weights_equal_the_plain_rule(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, i % 3 == 0), int(i % 3 == 0)) for i in range(60)]
    df = spark.createDataFrame([*rows, (60, "no label", None), (61, "odd label", 7)], "id long, body string, bad int")
    got = T.train(df, "body", "bad", "id", passes=2, l1=0.5)
    order = [r.id for r in df.where("id < 60").selectExpr("id", "pmod(xxhash64(11, id), 1073741824) AS place").orderBy("place").collect()]
    found = T.text_features(pa.array([r[1] for r in rows]))
    expected = _plain_weights([(found[i].tolist(), rows[i][2]) for i in order] * 2, 1.0, 0.5, 1.0)
    assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_features_ignore_case_punctuation_repeats_and_slices(monkeypatch):
    texts = pa.array(["You there, YOU!", "you there you you", None, "", " ?! ", "one", "a b c d " * 500])
    whole = T.text_features(texts)
    assert set(whole[0]) < set(whole[1]) and [len(x) for x in whole[2:5]] == [0, 0, 0]
    assert len(whole[6]) == 3 * 4 + 4 + 4  # words and both stems, pairs, pairs with a gap
    monkeypatch.setattr("docketlake.llm.text.slices.__defaults__", (10,))
    assert all((a == b).all() for a, b in zip(whole, T.text_features(texts), strict=True))


def test_held_out_texts_are_told_by_a_few_weights(spark):
    rng = random.Random(6)
    rows = [(i, _text(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(1500)]
    weights = T.train(spark.createDataFrame(rows, "id long, body string, bad int"), "body", "bad", "id")
    assert len(weights) < 50
    held = [(i, _text(rng, i % 2, 30 if i % 10 else 20_000), i % 2) for i in range(100)] + [(100, None, 0), (101, "", 0), (100, None, 0)]
    df = spark.createDataFrame(held, "id long, body string, score int")
    got = df.select("score", T.toxicity(spark, weights, "body").alias("p")).collect()
    assert len(got) == 103 and all(0 <= r.p <= 1 and (r.p >= 0.5) == r.score for r in got)


def test_nothing_learned_leaves_it_open(spark):
    df = spark.createDataFrame([(1, "a", None)], "id long, body string, bad int")
    weights = T.train(df, "body", "bad", "id")
    assert weights == {} and df.select(T.toxicity(spark, weights, "body")).first()[0] == 0.5
    assert df.limit(0).select(T.toxicity(spark, weights, "body")).count() == 0
