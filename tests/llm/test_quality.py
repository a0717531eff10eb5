import random

from docketlake.llm import quality


def test_texts_like_the_target_are_drawn(spark):
    rng = random.Random(13)
    good, bad = [f"g{i}" for i in range(60)], [f"b{i}" for i in range(60)]
    text = lambda words: " ".join(rng.choice(words) for _ in range(30))
    rows = [(i, text(good if i % 4 else bad)) for i in range(400)]
    docs = spark.createDataFrame(rows, "id long, body string").selectExpr("*", "1 AS kept", "2 AS part")
    got = quality.resample(spark, docs, docs.where("id < 100 AND id % 4 > 0"), "id", "body", 0.75).collect()
    assert sorted(r.id for r in got) == list(range(400))
    assert sum(r.kept for r in got) == 300
    assert sum(r.kept and r.id % 4 > 0 for r in got) >= 290


def test_noise_draws_in_proportion_and_odd_rows_take_part(spark):
    rows = [(i, None if i % 2 else " ") for i in range(1000)] + [(5, "again")] * 2
    docs = spark.createDataFrame(rows, "id long, body string")
    for share, low, high in ((0.0, 0, 0), (0.3, 280, 320), (1.0, 1002, 1002)):
        got = quality.resample(spark, docs, docs.limit(0), "id", "body", share).collect()
        assert len(got) == 1002 and low <= sum(r.kept for r in got) <= high
    assert quality.resample(spark, docs.limit(0), docs, "id", "body", 0.5).count() == 0
