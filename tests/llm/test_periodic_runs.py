import random
import re

import pyarrow as pa

from docketlake.llm import periodic_runs as P


def _plain(text, least_length, least_repeats):
    """All runs by trying every period, the longer ones only where no shorter period holds."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = []
    for q in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            n = j + q - i
            if j > i and n >= max(least_length, least_repeats * q) and not any(s <= i and i + n <= s + m and q % p == 0 for s, m, p in runs):
                runs.append((i, n, q))
            i = j + 1
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts(rng):
    for size in (1, 2, 3, 50):
        for _ in range(60):
            words = [rng.choice("abcdefghij")[: size and 1] + str(rng.randrange(size)) for _ in range(rng.randrange(30))]
            unit = [str(rng.randrange(size)) for _ in range(rng.randrange(1, 9))]
            words += (unit * 9)[: rng.randrange(60)] + (unit[::-1] * 9)[: rng.randrange(40)]
            yield rng.choice(["", " "]) + rng.choice([" ", "\n", " \t "]).join(words)


def _compare(texts, least_length=6, least_repeats=4):
    got = P.collapse(pa.array(texts, pa.string()), least_length, least_repeats).to_pylist()
    for text, row in zip(texts, got, strict=True):
        runs = [(r["start"], r["length"], r["period"]) for r in row["runs"]]
        assert (runs, row["collapsed"]) == _plain(text, least_length, least_repeats), text


def test_runs_equal_trying_every_period(monkeypatch):
    texts = [None, "", " ", "a " * 7, "A a " * 8, "\x1fé x\x00 " * 5, *_texts(random.Random(3)), None]
    _compare(texts)
    _compare(texts, 3, 3)
    monkeypatch.setattr("docketlake.llm.text.slices.__defaults__", (40,))
    _compare(texts)


def test_long_texts_and_long_periods():
    words = [str(i) for i in range(300)]
    _compare([" ".join(words * 5 + ["end"]), " ".join(["x"] * 1_000), " ".join(words)])


def test_rows_stay_as_they_are(spark):
    rows = [(1, "na " * 8 + "batman"), (1, "na " * 8 + "batman"), (2, None)]
    df = spark.createDataFrame(rows, "id long, runs string")
    got = [(r.id, len(r.f.runs), r.f.collapsed) for r in df.select("id", P.periodic_runs("runs").alias("f")).collect()]
    assert sorted(got) == [(1, 1, "na batman"), (1, 1, "na batman"), (2, 0, "")]
    assert df.limit(0).select(P.periodic_runs("runs")).count() == 0
