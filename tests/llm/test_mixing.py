import pytest

from docketlake.llm import mixing as M


def test_every_source_stays_within_one_block_of_its_share():
    slots = M.quotas({"a": 0.5, "b": 0.3, None: 0.15, "d": 0.05, "tiny": 1e-9}, 1000)
    assert sum(slots.values()) == 1000 and min(slots.values()) == 1
    done = dict.fromkeys(slots, 0)
    for t, s in enumerate(M.one_period(slots), 1):
        done[s] += 1
        assert all(abs(done[k] - slots[k] * t / 1000) < 1 for k in slots)
    assert done == slots


def test_mixture_keeps_all_rows_and_holds_weights_while_sources_last(spark):
    rows = [("hot", i) for i in range(900)] + [("b", i) for i in range(400)] + [(None, i) for i in range(200)] + [("b", 1)]
    df = spark.createDataFrame(rows, "s string, id long").selectExpr("*", "0 AS position", "1 AS _n")
    weights = {"hot": 0.5, "b": 0.3, None: 0.2}
    got = M.mix(spark, df, "s", "id", weights, block=5, period=100).orderBy("position").collect()
    assert sorted(((r.s, r.id) for r in got), key=repr) == sorted(rows, key=repr)
    assert len({r.position for r in got}) == len(rows)
    done = dict.fromkeys(weights, 0)
    for n, r in enumerate(got[:900], 1):
        done[r.s] += 1
        if n % 5 == 0:
            assert all(abs(done[s] - w * n) < 5 for s, w in weights.items())


def test_empty_table_and_missing_weight(spark):
    df = spark.createDataFrame([("a", 1)], "s string, id long")
    assert M.mix(spark, df.limit(0), "s", "id").count() == 0
    with pytest.raises(ValueError):
        M.mix(spark, df, "s", "id", {"b": 1.0})
