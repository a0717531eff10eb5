"""A prefix trie of conversations: which openings many of them share, and what sharing would save.

A conversation's prefixes are told apart by 128-bit digests of their turns.
They come from running sums over all turns in order, so even one conversation
with much of the table is spread over many tasks.

The distinct prefixes are the trie's nodes.  A node belongs to its member with
the smallest id, so every node has exactly one owner and an owner's nodes are
the lower end of its path.  Owners are dealt to tasks with their paths.  A task
gives the nodes it holds slots by a minimal perfect hash, checked against the
digests, puts the owned nodes' counts into flat arrays and adds them up along
parent slots, deepest level first.  The tasks' sums for a shared node add up to
its subtree's total.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketlake.llm.text import mixed
from docketlake.session import work_dir

_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_PREFIX = "conv long, part int, depth long, a long, b long, up_a long, up_b long, bytes long"


def _raised(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each power, modulo 2^64."""
    out, square = np.ones(len(exponents), np.uint64), base
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        out = np.where(exponents >> bit & 1, out * np.uint64(square), out)
        square = square * square % (1 << 64)
    return out


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth and digests after each turn, counted from where the conversation begins in this sorted part."""
    conv, depth, sums = None, 0, [0, 0]
    for batch in batches:
        ids, part, h1, h2, size = (c.to_numpy() for c in batch.columns)
        if not len(ids):
            continue
        begins = np.append(True, ids[1:] != ids[:-1])
        at = np.maximum.accumulate(np.where(begins, np.arange(len(ids)), 0))
        goes_on = (at == 0) & (ids == conv) if conv is not None else np.zeros(len(ids), bool)
        index = np.arange(len(ids)) - at + np.where(goes_on, depth, 0)
        columns = []
        for k, hashes in enumerate((h1, h2)):
            term = hashes.view(np.uint64) * _raised(_BASES[k], index)
            total = np.cumsum(term)
            before = total - term
            now = total - before[at] + np.where(goes_on, np.uint64(sums[k]), np.uint64(0))
            sums[k] = int(now[-1])
            columns.append((now.view(np.int64), (now - term).view(np.int64)))
        conv, depth = ids[-1], int(index[-1]) + 1
        (a, up_a), (b, up_b) = columns
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, part, index + 1, a, b, up_a, up_b, size)], _PREFIX.replace(",", "").split()[::2])


def _carried(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The prefixes with what earlier parts hold of the same conversation added; only a part's first can begin earlier."""
    last = F.max_by(F.struct("conv", "depth", "a", "b"), F.struct("conv", "depth")).alias("last")
    carry, before = {}, None
    for part, first, (conv, depth, a, b) in rows.groupBy("part").agg(F.min("conv"), last).orderBy("part").toLocalIterator():
        a, b = a % (1 << 64), b % (1 << 64)
        if before and before[0] == first:
            carry[part] = before
            if conv == first:
                a, b = ((old + new * pow(base, before[1], 1 << 64)) % (1 << 64) for old, new, base in zip(before[2:], (a, b), _BASES, strict=True))
                depth += before[1]
        before = (conv, depth, a, b)
    if not carry:
        return rows
    shared = spark.sparkContext.broadcast(carry)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name).to_numpy().copy() for name in batch.schema.names}
            for part in np.intersect1d(columns["part"], list(shared.value)):
                conv, depth, *sums = shared.value[part]
                own = (columns["part"] == part) & (columns["conv"] == conv)
                columns["depth"][own] += depth
                for k, (base, old) in enumerate(zip(_BASES, sums, strict=True)):
                    for name in ("ab"[k], "up_" + "ab"[k]):
                        new = columns[name][own].view(np.uint64) * np.uint64(pow(base, depth, 1 << 64)) + np.uint64(old)
                        columns[name][own] = new.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], list(columns))

    return rows.mapInArrow(add, _PREFIX)


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests: each has a slot of its own, from 0 up without gaps.

    Digests that fall on a place alone take it; those that collide try again in
    the next, smaller table.  A digest's slot is the number of taken places
    before its own.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, base = np.arange(len(a)), 0
        while len(left):
            place = self._place(a[left], b[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((alone, base + np.cumsum(alone) - 1))
            base += int(alone.sum())
            left = left[~alone[place]]
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        slot = self._find(a, b)
        self.a[slot], self.b[slot] = a, b

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(a.view(np.uint64) + mixed(b.view(np.uint64) + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        slot, left = np.full(len(a), -1), np.arange(len(a))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._place(a[left], b[left], level, len(alone))
            hit = alone[place]
            slot[left[hit]] = rank[place[hit]]
            left = left[~hit]
        return slot

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The digests' slots; -1 for those not in the table."""
        slot = self._find(a, b)
        slot[slot >= 0] = np.where((self.a[slot] == a) & (self.b[slot] == b), slot, -1)[slot >= 0]
        return slot


def _sum_up(rows: dict[str, np.ndarray], block_turns: int) -> pa.RecordBatch:
    """For paths of owners: the leaves and saved bytes below each node, counting owned nodes only."""
    order = np.lexsort((rows["b"], rows["a"]))
    new = np.append(True, (np.diff(rows["a"][order]) != 0) | (np.diff(rows["b"][order]) != 0))[: len(order)]
    one = order[new]
    table = SlotTable(rows["a"][one], rows["b"][one])
    slot = table.slots(rows["a"], rows["b"])
    parent, depth = np.full(len(one), -1), np.zeros(len(one), np.int64)
    parent[slot], depth[slot] = table.slots(rows["up_a"], rows["up_b"]), rows["depth"]
    sums = np.zeros((2, len(one)), np.int64)
    for total, name in zip(sums, ("leaves", "saved"), strict=True):
        np.add.at(total, slot, rows[name])
    parent[depth % block_turns == 0] = -1  # blocks are joined up by _later_blocks
    deepest = np.argsort(-depth, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1):
        level = level[parent[level] >= 0]
        for total in sums:
            np.add.at(total, parent[level], total[level])
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (table.a, table.b, *sums)], ["a", "b", "leaves", "saved"])


def _subtree_sums(block_turns: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a part's rows, sorted by conversation and block; about ``block_turns`` at a time, blocks whole."""
    held: list[dict[str, np.ndarray]] = []
    for batch in batches:
        rows = {name: batch.column(name).to_numpy() for name in batch.schema.names}
        if sum(len(x["a"]) for x in held) >= block_turns:
            same = (rows["conv"] == held[-1]["conv"][-1]) & (rows["block"] == held[-1]["block"][-1])
            cut = len(same) if same.all() else int(same.argmin())
            held.append({k: x[:cut] for k, x in rows.items()})
            if cut == len(same):
                continue
            yield _sum_up({k: np.concatenate([x[k] for x in held]) for k in rows}, block_turns)
            held, rows = [], {k: x[cut:] for k, x in rows.items()}
        if len(rows["a"]):
            held.append(rows)
    if held:
        yield _sum_up({k: np.concatenate([x[k] for x in held]) for k in held[0]}, block_turns)


def _later_blocks(path: DataFrame, block_turns: int) -> DataFrame:
    """For paths longer than a block: what later blocks own, as rows at the end of each earlier block."""
    block_end = F.col("depth") % block_turns == block_turns - 1
    long = path.where(block_end).select("conv").distinct()
    owned = path.join(long, "conv", "left_semi").groupBy("conv", "block").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    after = Window.partitionBy("conv").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    later = owned.select("conv", "block", *(F.coalesce(F.sum(c).over(after), F.lit(0)).alias(c) for c in ("leaves", "saved")))
    return path.where(block_end).drop("leaves", "saved").join(later, ["conv", "block"])


def _with_parents(table: DataFrame) -> DataFrame:
    """Add ``parent_conv``, the owner of each node's parent.

    At most a thousand nodes have more than a thousandth of all nodes as
    children; these go to every task, and all other parents have few.
    """
    bound = table.count() / 1000
    parents = table.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("parent_conv"), "n_children")
    busy = F.broadcast(parents.where(F.col("n_children") > bound).drop("n_children"))
    below = table.where(F.col("depth") > 0)
    rest = parents.where((F.col("n_children") > 0) & (F.col("n_children") <= bound)).drop("n_children")
    up = ["up_a", "up_b"]
    root = table.where(F.col("depth") == 0).withColumn("parent_conv", F.lit(None).cast("long"))
    return root.unionByName(below.join(busy, up)).unionByName(below.join(rest, up))


@dataclass
class Trie:
    """``nodes`` has one row per distinct prefix, ``ends`` one per conversation with the ``prefix`` that is all of it."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(
    spark: SparkSession,
    turns: DataFrame,
    conversation: str,
    order: list[str],
    role: str,
    text: str,
    conversations: DataFrame | None = None,
    block_turns: int = 1 << 20,
) -> Trie:
    """The trie of all conversations' prefixes, from the empty one down.

    ``conversation`` is an integer id.  Its turns follow by ``order``, nulls
    first, turns with equal order in a repeatable one.  Turns are equal if role
    and text are, null counting as empty.  ``conversations`` may name further
    ids that have no turns.  Turns without an id belong to no conversation and
    are left out; no conversations give no nodes.  A task holds up to twice
    ``block_turns`` rows at once; longer conversations are cut into blocks.

    Nodes have: ``conv_id``, the smallest member, and ``depth``, which together
    name the node; ``parent_conv_id``; ``n_convs``, the conversations that begin
    so; ``n_children``; ``n_leaves``, the childless nodes in its subtree, itself
    included; ``saved_bytes``, the UTF-8 bytes of text in its subtree that need
    not be repeated if each prefix is kept once; and ``prefix``, its digest.
    """
    folder = work_dir(spark, "trie")
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    keys = [F.col(conversation).cast("long").alias("conv"), *(F.col(c).alias(f"o{i}") for i, c in enumerate(order))]
    hashes = [F.xxhash64(F.lit(k), *said).alias(f"h{k}") for k in (1, 2)]
    slim = turns.where(F.col(conversation).isNotNull()).select(*keys, *hashes, F.octet_length(said[1]).cast("long").alias("bytes"))
    by = ["conv", *(f"o{i}" for i in range(len(order))), "h1", "h2"]
    parts = slim.repartitionByRange(*by).sortWithinPartitions(*by)
    parts = parts.select("conv", F.spark_partition_id().alias("part"), "h1", "h2", "bytes")
    parts.mapInArrow(_prefixes, _PREFIX).write.parquet(f"{folder}/parts")
    paths = _carried(spark, spark.read.parquet(f"{folder}/parts")).drop("part")

    nowhere = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "up_a", "up_b", "bytes")]
    roots = paths.where(F.col("depth") == 1).select("conv", *nowhere)
    if conversations is not None:
        ids = conversations.select(F.col(conversation).cast("long").alias("conv")).where(F.col("conv").isNotNull())
        roots = roots.unionByName(ids.select("conv", *nowhere)).distinct()
    paths = roots.unionByName(paths)
    last = paths.groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select("conv", "last.*")
    last.write.parquet(f"{folder}/ends")
    ends = spark.read.parquet(f"{folder}/ends")

    one, none = F.lit(1).cast("long"), F.lit(None).cast("long")
    seen = paths.select("*", one.alias("convs"), (one * 0).alias("ended"))
    whole = ends.select("*", *(none.alias(c) for c in ("up_a", "up_b", "bytes")), (one * 0).alias("convs"), one.alias("ended"))
    same = [F.max(c).alias(c) for c in ("depth", "up_a", "up_b", "bytes")]
    totals = [F.min("conv").alias("conv"), F.sum("convs").alias("n_convs"), F.sum("ended").alias("n_ends")]
    seen.unionByName(whole).groupBy("a", "b").agg(*same, *totals).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    place = ["conv", "depth", "a", "b", "up_a", "up_b"]
    leaf, spared = F.col("n_ends") == F.col("n_convs"), (F.col("n_convs") - 1) * F.col("bytes")
    owned = nodes.select(*place, leaf.cast("long").alias("leaves"), spared.alias("saved"))
    top = nodes.groupBy("conv").agg(F.min("depth").alias("top"))
    above = paths.join(top, "conv").where(F.col("depth") < F.col("top")).select(*place, (one * 0).alias("leaves"), (one * 0).alias("saved"))
    path = owned.unionByName(above).withColumn("block", F.floor(F.col("depth") / block_turns))
    if (nodes.agg(F.max("depth")).first()[0] or 0) >= block_turns:
        path = path.unionByName(_later_blocks(path, block_turns))
    dealt = path.repartition("conv", "block").sortWithinPartitions("conv", "block")
    sums = dealt.mapInArrow(partial(_subtree_sums, block_turns), "a long, b long, leaves long, saved long")

    children = nodes.where(F.col("depth") > 0).select(F.col("up_a").alias("a"), F.col("up_b").alias("b"), one.alias("children"))
    counts = sums.unionByName(children, allowMissingColumns=True).groupBy("a", "b")
    counts = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (("leaves", "n_leaves"), ("saved", "saved_bytes"), ("children", "n_children"))))
    nodes.drop("bytes", "n_ends").join(counts, ["a", "b"]).write.parquet(f"{folder}/counted")
    found = _with_parents(spark.read.parquet(f"{folder}/counted"))

    prefix = F.lower(F.concat(*(F.lpad(F.hex(c), 16, "0") for c in ("a", "b")))).alias("prefix")
    named = [F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id")]
    return Trie(
        found.select(*named, "n_convs", "n_children", "n_leaves", "saved_bytes", prefix),
        ends.select(F.col("conv").alias(conversation), prefix),
    )
