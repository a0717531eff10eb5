"""Mixing sources to target weights by Pfair scheduling.

Every source's documents are cut into blocks.  A source of weight w must have
put its block k into the mixture between slots k / w (release) and (k + 1) / w
(deadline); taking the released block with the earliest deadline for each slot
keeps every source within one block of its share at every point.  Weights are
whole shares of a period, after which the schedule repeats, so one period is
planned and the position of every block follows from it.

No document is dropped or repeated.  When a source has run out its slots stay
empty and the others go on in the same proportion.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.llm.ranking import number_within


def quotas(weights: dict, period: int) -> dict:
    """Whole slots of each source in a period, in proportion to its weight, one at least."""
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    slots = {s: max(1, int(x)) for s, x in exact.items()}
    spare = period - sum(slots.values())
    by_need = sorted(exact, key=lambda s: (slots[s] - exact[s], str(s)))
    for s in by_need[: max(spare, 0)]:
        slots[s] += 1
    while sum(slots.values()) > period:  # ones given to tiny weights come off the largest
        slots[max(slots, key=lambda s: (slots[s], str(s)))] -= 1
    return slots


def one_period(slots: dict) -> list:
    """The source of each slot of a period, by earliest deadline among released blocks."""
    period = sum(slots.values())
    waiting = [(0, -(-period // n), str(s), 0, s) for s, n in slots.items()]
    heapq.heapify(waiting)
    ready: list = []
    order = []
    for t in range(period):
        while waiting and waiting[0][0] <= t:
            _, deadline, name, k, s = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, k, s))
        _, name, k, s = heapq.heappop(ready)
        order.append(s)
        if k + 1 < slots[s]:
            heapq.heappush(waiting, ((k + 1) * period // slots[s], -(-(k + 2) * period // slots[s]), name, k + 1, s))
    return order


def tempered_weights(docs: DataFrame, source: str, power: float = 0.7) -> dict:
    """Weights in proportion to each source's row count raised to ``power``; below 1 this lifts small sources."""
    return {r[0]: float(r[1]) ** power for r in docs.groupBy(source).count().collect()}


def mix(
    spark: SparkSession, docs: DataFrame, source: str, key: str, weights: dict | None = None, block: int = 16, period: int = 1000
) -> DataFrame:
    """``docs`` with ``position``, which orders the rows into the mixture; it has gaps once a source runs out.

    ``weights`` names every source; by default they are tempered row counts.
    A source without a weight is an error.  Null is a source like any other.
    Within a source rows come in the order of a hash of ``key``.  The planned
    period has ``period`` slots, or ten for each source if that is more.
    """
    found = tempered_weights(docs, source)
    if not found:
        return docs.drop("position").withColumn("position", F.lit(None).cast("long"))
    weights = found if weights is None else weights
    if missing := set(found) - set(weights):
        raise ValueError(f"no weight for sources {sorted(map(str, missing))}")
    weights = {s: weights[s] for s in found}
    slots = quotas(weights, max(period, 10 * len(weights)))
    period = sum(slots.values())
    turn = dict.fromkeys(slots, 0)
    plan = []
    for t, s in enumerate(one_period(slots)):
        plan.append((s, turn[s], slots[s], t))
        turn[s] += 1
    kind = docs.schema[source].dataType.simpleString()
    table = spark.createDataFrame(plan, f"of {kind}, turn long, share long, slot long")
    shares = table.select(F.col("of").alias("owner"), F.col("share").alias("blocks")).distinct()
    rows = docs.drop("position")
    rows = rows.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.col(key).alias("key"))
    ranked = number_within(rows, ["source"], ["key"], "rank").withColumn("block", F.floor(F.col("rank") / block))
    shared = ranked.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("owner")))
    placed = shared.join(
        F.broadcast(table), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") % F.col("blocks") == F.col("turn"))
    )
    slot = F.floor(F.col("block") / F.col("blocks")) * period + F.col("slot")
    return placed.select("row.*", (slot * block + F.col("rank") % block).alias("position"))
