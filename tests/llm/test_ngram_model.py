import math
import random
from collections import Counter

import numpy as np

from docketlake.llm import elias_fano, ngram_model
from docketlake.llm.text import word_hashes


def test_elias_fano_gives_back_every_number():
    rng = np.random.default_rng(11)
    for n, top in ((1, 1), (5, 3), (1000, 40), (1000, 10**6), (300, 10**12)):
        values = np.sort(rng.integers(0, top, n))
        assert (elias_fano.read(elias_fano.encode(values), np.arange(n)) == values).all()


def test_word_hashes_tell_words_apart_and_keep_texts_apart():
    texts = [b"The cat", b"", b"the", b" \n", b"cat\tCAT dog", b"x"]
    data, starts = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    codes, first = word_hashes(data, starts)
    assert first.tolist() == [0, 2, 2, 3, 3, 6, 7]
    the, cat, the2, cat2, cat3, dog, x = codes.tolist()
    assert the == the2 and cat == cat2 == cat3 and len({the, cat, dog, x}) == 4


def _plain(training, text, least):
    tokens = [t for d in training for t in [*(d or "").split(), None]]
    c, v = Counter(tokens), len(set(tokens))
    one = lambda w: (c[w] + 1) / (len(tokens) + v + 1)
    runs = Counter()
    for d in training:
        whole = [None, *(d or "").split(), None]
        runs.update(tuple(whole[i : i + n]) for n in (2, 3) for i in range(len(whole) - n + 1))
    kept = {r: n for r, n in runs.items() if n >= least and all(c[w] >= least for w in r)}
    uses = kept | {(w,): n for w, n in c.items() if n >= least}
    taken = Counter()
    for r, n in kept.items():
        taken[r[:-1]] += (n - ngram_model.DISCOUNT) / uses[r[:-1]]
    words = [*(text or "").split(), None]
    base, score, whole = sum(math.log10(one(w)) for w in words), 0, [None, *words]
    for i, w in enumerate(words, 1):
        p = one(w)
        for context in (tuple(whole[i - n : i]) for n in (1, 2) if n <= i):
            if context in uses:
                share = (kept[*context, w] - ngram_model.DISCOUNT) / uses[context] if (*context, w) in kept else 0
                p = share + (1 - taken[context]) * p
        score += math.log10(p)
    return len(words), sum(c[w] > 0 for w in words), len(tokens), base, score


def test_scores_equal_plain_counting(spark):
    rng = random.Random(12)
    words = ["a", "of", "the", "cat", "é", *(f"w{i}" for i in range(40))]
    draw = lambda n: " ".join(words[min(int(rng.expovariate(0.2)), len(words) - 1)] for _ in range(n))
    training = [draw(rng.randrange(30)) for _ in range(80)] + [None, "", "once only"]
    probes = [*training[:9], None, "", "never seen", "once never", draw(500), draw(9), draw(9)]
    docs = spark.createDataFrame([(i % 14, t) for i, t in enumerate(probes)], "id long, body string")
    train = spark.createDataFrame([(t,) for t in training], "body string")
    for least in (2, 12):
        got = ngram_model.score(spark, docs, train, "id", "body", least).collect()
        want = sorted((i % 14, *_plain(training, t, least)) for i, t in enumerate(probes))
        for a, b in zip(sorted(map(tuple, got)), want, strict=True):
            assert a[:4] == b[:4] and abs(a[4] - b[4]) < 1e-6
            assert abs(a[5] - b[5]) <= b[1] * 1.1 / ngram_model.LOG_STEPS
    assert ngram_model.score(spark, docs.limit(0), train.limit(0), "id", "body").count() == 0


def test_rare_pairs_count_in_a_corpus_of_any_size(spark):
    rare = spark.createDataFrame([("left right",)] * 2, "body string")
    many = spark.range(0, 310, 1, 16).selectExpr("repeat('x ', 1000000) AS body")
    docs = spark.createDataFrame([(1, "left right")], "id long, body string")
    got = ngram_model.score(spark, docs, rare.union(many), "id", "body").first()
    assert got.train_tokens > 3e8
    assert got.score > got.base_score + 14


def test_a_word_depends_on_the_two_before_it(spark):
    training = spark.createDataFrame([("a b c",), ("d b e",)] * 50, "body string")
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b e")], "id long, body string")
    got = {r.id: r.score for r in ngram_model.score(spark, docs, training, "id", "body").collect()}
    assert got[1] > got[2] + 1
