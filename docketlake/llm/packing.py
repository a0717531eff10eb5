"""Best-fit packing of tokenised documents into fixed-length sequences.

Documents are tokenised and those too long are cut into full pieces.  Which
lengths share a sequence is planned on the histogram of piece lengths, which
has no more entries than a sequence has tokens: from the longest length down,
all pieces of a length go at once to the sequences with the least room that
still holds them.  The plan says where the n-th piece of a length goes, and
each piece finds its slot by its rank within its length.
"""

from __future__ import annotations

import base64
import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketlake.llm.ranking import number_within

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a .tiktoken rank file on the machine that starts the job, one token a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_special(path: str) -> dict[str, int]:
    """Names and ids of the special tokens in a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def _pieces(n: int, longest: int) -> Iterator[tuple[int, int]]:
    """Start and length of the pieces of n tokens: all but the first are of the full length."""
    start, first = 0, n % longest or min(n, longest)
    while start < n:
        yield start, first if start == 0 else longest
        start += first if start == 0 else longest


def token_pieces(
    spark: SparkSession, docs: DataFrame, key: str, text: str, ranks: dict[bytes, int], special: dict[str, int], end: int, longest: int = 1024
) -> DataFrame:
    """Pieces of at most ``longest`` tokens: ``key``, ``piece`` (from 0), ``start``, ``length`` and the token ``ids``.

    Each text is followed by the id ``end``; a null text counts as empty, so
    it has that one token.  ``ids`` are little-endian unsigned 32-bit numbers
    in a binary.  The name of a ``special`` token in a text is that one token.
    """
    shared = spark.sparkContext.broadcast((ranks, special))
    out = T.StructType(
        [
            T.StructField(key, docs.schema[key].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks, special = shared.value
        ranks = {token: rank for token, rank in ranks.items() if rank not in special.values()}
        coder = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                rows: list[list] = [[], [], [], [], []]
                for i, value in enumerate(part.column(1)):
                    ids = np.array([*coder.encode(value.as_py() or "", allowed_special="all"), end], "<u4")
                    for k, (start, length) in enumerate(_pieces(len(ids), longest)):
                        for column, x in zip(rows, (i, k, start, length, ids[start : start + length].tobytes()), strict=True):
                            column.append(x)
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows[0], pa.int64())), *map(pa.array, rows[1:], types)],
                    [key, "piece", "start", "length", "ids"],
                )

    return docs.select(key, text).mapInArrow(cut, out)


def plan_sequences(histogram: dict[int, int], longest: int) -> list[tuple[int, int, int, int]]:
    """Runs (length, first rank, first sequence, offset) that say where the pieces of each length go.

    From its first rank on, each next piece of a run goes to the next
    sequence, at the same offset, up to the first rank of the length's next run.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # tokens free -> runs (first sequence, count)
    plan, opened = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            free = min((r for r in room if r >= length and room[r]), default=None)
            if free is None:
                free, fits = longest, longest // length
                room[free].append((opened, -(-left // fits)))
                opened += -(-left // fits)
            first, count = room[free].pop()
            taken = min(count, left)
            plan.append((length, rank, first, longest - free))
            room[free - length].append((first, taken))
            if count > taken:
                room[free].append((first + taken, count - taken))
            rank, left = rank + taken, left - taken
    return plan


def place(spark: SparkSession, pieces: DataFrame, key: list[str], longest: int = 1024, order: str | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; they need ``length``, from 1 to ``longest``.

    Pieces of one length fill the sequences in the order of the column
    ``order``, whole numbers from 0, so those of a sequence come from about the
    same part of the corpus; without it they are shuffled.

    ``pieces`` is read more than once, so an expensive one should be written
    first.  Every row gets a slot, repeated ones too.
    """
    pieces = pieces.drop("sequence_id", "offset")
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    if not histogram:
        return pieces.select("*", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"))
    runs = np.array(sorted(plan_sequences(histogram, longest)), np.int64)
    shared = spark.sparkContext.broadcast(runs)

    @F.arrow_udf("sequence_id long, offset long")
    def slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        runs = shared.value
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        widest = max(rank.max(initial=0), runs[:, 1].max()) + 1
        at = np.searchsorted(runs[:, 0] * widest + runs[:, 1], length * widest + rank, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(runs[at, 2] + rank - runs[at, 1]), pa.array(runs[at, 3])], ["sequence_id", "offset"]
        )

    rows = pieces.select(F.struct("*").alias("row"), "length", F.struct(*key).alias("key"), *([F.col(order).alias("order")] if order else []))
    ranked = number_within(rows, ["length"], ["key"], "rank", order="order" if order else None)
    return ranked.select("row", slot.asNondeterministic()("length", "rank").alias("slot")).select("row.*", "slot.*")
