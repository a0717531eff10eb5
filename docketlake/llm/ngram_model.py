"""Scoring texts with an n-gram language model kept in an Elias-Fano trie.

The first level of the trie holds the words, each further level the words that
follow each entry of the level below.  Monotone Elias-Fano pointers say where
an entry's successors start; a word is looked up among the successors of its
context, and its discounted share of them is a single byte.

Counts cover all training texts, and whatever occurs twice is in the trie,
however large the corpus.  Every level is cut into ranges of contexts.  A task
counts, encodes and writes one range as a file of the shared folder, and
executors map these files into memory.  Words that occur once are joined to
their counts instead; no key of that join is frequent.

The probability of a word after a context is its discounted share among the
context's successors, plus the discounted remainder times the probability after
the context without its first word.  After no context it is
(count + 1) / (tokens + words + 1).
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.llm import elias_fano
from docketlake.llm.text import slices, text_bytes, word_hashes
from docketlake.session import work_dir

DISCOUNT = 0.75
#: Occurrences that bring a word or a sequence of words into the trie.
LEAST = 2
#: Words in the longest sequences of the trie.
LONGEST = 3
#: A probability p is stored as the byte round(-log10(p) * LOG_STEPS).
LOG_STEPS = 24
_POWERS = 10 ** (-np.arange(256) / LOG_STEPS)
#: The end of a text as a token; it is also what the first word follows.
END = np.uint64(0)
#: Distinct entries a task gathers before it passes their counts on.
_HELD = 6_000_000


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges of texts: all tokens, each text's followed by an end, and where each text starts."""
    data, starts = text_bytes(column)
    for low, high in slices(starts):
        codes, first = word_hashes(data[starts[low] : starts[high]], starts[low : high + 1] - starts[low])
        yield low, high, np.insert(codes, first[1:], END), first + np.arange(high - low + 1)


def _count(df: DataFrame, keys, code: str) -> DataFrame:
    """Exact counts of the 64-bit codes that ``keys`` draws from each batch, summed in the task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def pass_on() -> Iterator[pa.RecordBatch]:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            for i in range(0, len(found), 1 << 18):
                part = slice(i, i + (1 << 18))
                yield pa.RecordBatch.from_arrays([pa.array(found[part].view(np.int64)), pa.array(n[part])], [code, "n"])

        for batch in batches:
            for found in keys(batch.column(0)):
                held.append(found)
                if sum(map(len, held)) > _HELD:
                    yield from pass_on()
        if held:
            yield from pass_on()

    return df.mapInArrow(count, f"{code} long, n long").groupBy(code).agg(F.sum("n").alias("n"))


def _packed(first: int, arrays: dict[str, np.ndarray]) -> bytes:
    """A shard as one run of bytes: a description, then the arrays, each starting at a multiple of eight."""
    padded = [x.tobytes() + bytes(-x.nbytes % 8) for x in arrays.values()]
    about = json.dumps([first, [(name, x.dtype.str, len(x)) for name, x in arrays.items()]]).encode()
    about += b" " * (-len(about) % 8)
    return b"".join([np.int64(len(about)).tobytes(), about, *padded])


def _mapped(path: str) -> tuple[int, dict[str, np.ndarray]]:
    """First key and arrays of a shard file, mapped into memory."""
    raw = np.memmap(path, np.uint8, "r")
    at = 8 + int(raw[:8].view(np.int64)[0])
    first, described = json.loads(raw[8:at].tobytes())
    arrays = {}
    for name, kind, n in described:
        size = n * np.dtype(kind).itemsize
        arrays[name] = raw[at : at + size].view(kind)
        at += size + -size % 8
    return first, arrays


class _Level:
    """One level of the trie; an entry's place is its number over all shards."""

    def __init__(self, files: list[str]):
        paths = map(SparkFiles.get, files)
        shards = sorted((_mapped(x) for x in paths if os.path.getsize(x) > 8), key=lambda x: x[0])
        self.firsts, self.shards = np.array([x for x, _ in shards], np.int64), [x for _, x in shards]
        self.offsets = np.cumsum([0, *(len(x["word"]) for x in self.shards)])

    def _runs(self, keys: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, dict, slice]]:
        """The shards that sorted keys fall into, and which keys these are."""
        cuts = [*np.searchsorted(keys, firsts), len(keys)]
        for i, shard in enumerate(self.shards):
            if cuts[i] < cuts[i + 1]:
                yield i, shard, slice(cuts[i], cuts[i + 1])

    def counts(self, places: np.ndarray) -> np.ndarray:
        """How often the entries at sorted places occur."""
        out = np.zeros(len(places))
        for i, shard, run in self._runs(places, self.offsets[:-1]):
            out[run] = shard["n"][places[run] - self.offsets[i]]
        return out

    def words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and counts of sorted words in the first level, -1 and 0 if they aren't there."""
        place, n = np.full(len(codes), -1), np.zeros(len(codes))
        for i, shard, run in self._runs(codes, self.firsts):
            at = np.minimum(np.searchsorted(shard["word"], codes[run]), len(shard["word"]) - 1)
            hit = shard["word"][at] == codes[run]
            place[run], n[run] = np.where(hit, at + self.offsets[i], -1), np.where(hit, shard["n"][at], 0)
        return place, n

    def successors(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of words after sorted contexts, -1 if they aren't there, their shares, and the contexts' remainders."""
        place, share, rest = np.full(len(context), -1), np.zeros(len(context)), np.ones(len(context))
        for i, shard, run in self._runs(context, self.firsts):
            local = context[run] - self.firsts[i]
            at = np.flatnonzero(local < len(shard["rest"]))
            local, at = local[at], at + run.start
            rest[at] = _POWERS[shard["rest"][local]]
            low, end = elias_fano.read(shard, local), elias_fano.read(shard, local + 1)
            high, following, wanted = end.copy(), shard["word"], word[at]
            while (open_ := low < high).any():
                middle = (low + high) >> 1
                less = open_ & (following[np.minimum(middle, len(following) - 1)] < wanted)
                low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
            hit = low < end
            hit[hit] = following[low[hit]] == wanted[hit]
            place[at[hit]], share[at[hit]] = low[hit] + self.offsets[i], _POWERS[shard["share"][low[hit]]]
        return place, share, rest


@dataclass
class Trie:
    """Names of each level's files, and the counts that the single-word probabilities need."""

    levels: list[list[str]]
    tokens: int
    words: int

    @property
    def bits(self) -> int:
        """Bits that hold a word's place, or all ones for a word that has none."""
        return (self.words + 1).bit_length()

    def open(self) -> list[_Level]:
        return [_Level(files) for files in self.levels]

    def follow(self, levels: list[_Level], tokens: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Each token's count, its share and its context's remainder on each further level, and its code for the next level.

        A code joins the places of context and word; it is -1 if either the
        context or the token's sequence on the last level isn't in the trie.
        """
        if self.bits > 32 or int(max(level.offsets[-1] for level in levels)) >> (63 - self.bits):
            raise OverflowError("the trie has more entries than its codes can number; raise the least count")
        none = (1 << self.bits) - 1
        starts = np.concatenate([[True], tokens[:-1] == END])
        found, back = np.unique(tokens.view(np.int64), return_inverse=True)
        word, n = (x[back] for x in levels[0].words(found))
        place, before = word, levels[0].words(np.array([END]).view(np.int64))[0][0]
        steps = []
        for level in [*levels[1:], None]:
            context = np.where(starts, before, np.concatenate([[before], place[:-1]]))
            code = np.where(context < 0, -1, (context << self.bits) | np.where(word < 0, none, word))
            if level is None:
                return n, steps, np.where(place < 0, -1, code)
            found, back = np.unique(code, return_inverse=True)
            place, share, rest = (x[back] for x in level.successors(found >> self.bits, found & none))
            steps.append((share, rest))
            before = -1


def _publish(spark: SparkSession, entries: DataFrame, by: Column, folder: str, encode: Callable) -> list[str]:
    """Write ``entries`` (a key and ``n``) in shards, each a range of ``by`` and a file, and hand the files to all executors."""

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if len(b)]
        if parts:
            data = encode(*(np.concatenate(x) for x in zip(*parts, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["data"])

    ordered = entries.repartitionByRange(by).sortWithinPartitions(entries.columns[0])
    # A binary cast to a string keeps its bytes, so each file is the shard itself and a line end.
    ordered.mapInArrow(shard, "data binary").select(F.col("data").cast("string")).write.text(folder)
    files = [unquote(x) for x in spark.read.text(folder).inputFiles()]
    for file in files:
        spark.sparkContext.addFile(file)
    return [file.rsplit("/", 1)[-1] for file in files]


def _quantised(p: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(p) * LOG_STEPS), 0, 255).astype(np.uint8)


def build(spark: SparkSession, texts: DataFrame, text: str, folder: str, least: int = LEAST) -> tuple[Trie, DataFrame]:
    """The trie of the training texts, and the exact counts (``code``, ``n``) of the words too rare for it."""
    _count(texts.select(text), lambda c: (codes for _, _, codes, _ in _tokens(c)), "code").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    words, tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    first = _publish(
        spark, counts.where(F.col("n") >= least), F.col("code"), f"{folder}/1", lambda word, n: _packed(int(word[0]), {"word": word, "n": n})
    )
    trie = Trie([first], tokens, words)
    for length in range(2, LONGEST + 1):
        trie = Trie([*trie.levels, _next_level(spark, texts.select(text), trie, f"{folder}/{length}", least)], tokens, words)
    return trie, counts.where(F.col("n") < least)


def _next_level(spark: SparkSession, texts: DataFrame, trie: Trie, folder: str, least: int) -> list[str]:
    """Files of the level above those of ``trie``."""
    bits, last = trie.bits, len(trie.levels) + 1 == LONGEST

    def sequences(column: pa.Array) -> Iterator[np.ndarray]:
        levels = trie.open()
        for _, _, tokens, _ in _tokens(column):
            code = trie.follow(levels, tokens)[2]
            yield code[code >= 0]

    def encode(code: np.ndarray, n: np.ndarray) -> bytes:
        context = code >> bits
        local = context - context[0]
        contexts, back = np.unique(context, return_inverse=True)
        share = (n - DISCOUNT) / _Level(trie.levels[-1]).counts(contexts)[back]
        starts = np.concatenate([[0], np.cumsum(np.bincount(local))])
        arrays = {
            "word": (code & ((1 << bits) - 1)).astype("<u4"),
            "share": _quantised(share),
            "rest": _quantised(np.maximum(1 - np.bincount(local, share), 1e-9)),
        }
        return _packed(int(context[0]), arrays | elias_fano.encode(starts) | ({} if last else {"n": n.astype(np.min_scalar_type(int(n.max())))}))

    _count(texts, sequences, "code").where(F.col("n") >= least).write.parquet(f"{folder}-counts")
    return _publish(spark, spark.read.parquet(f"{folder}-counts"), F.shiftright("code", bits), folder, encode)


def score(spark: SparkSession, docs: DataFrame, training: DataFrame, key: str, text: str, least: int = LEAST) -> DataFrame:
    """Log10 probabilities of whole texts under the model of the ``training`` texts and under its single words.

    Per row: ``key``, ``n_tokens`` (its words and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` from single words and
    ``score`` from the model.  A null text counts as empty.  Repeated rows are
    scored each.  Without training texts every token has probability 1.
    """
    folder = work_dir(spark, "ngrams")
    trie, rare = build(spark, training, text, folder, least)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = trie.open()
        whole = np.log10(trie.tokens + trie.words + 1)
        for batch in batches:
            for low, high, codes, first in _tokens(batch.column(1)):
                n, steps, _ = trie.follow(levels, codes)
                known = n > 0
                base = np.log10(n + 1) - whole  # a rare word's count is added later
                p = 10**base
                for share, rest in steps:
                    p = share + rest * p
                found = np.log10(p)
                begin, length = first[:-1], np.diff(first)
                unknown = np.flatnonzero(~known)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, high - low),
                        pa.array(length),
                        pa.array(np.add.reduceat(known.astype(np.int64), begin)),
                        pa.array(np.add.reduceat(base, begin)),
                        pa.array(np.add.reduceat(found, begin)),
                        pa.ListArray.from_arrays(
                            pa.array(np.searchsorted(unknown, first), pa.int32()), pa.array(codes[unknown].view(np.int64))
                        ),
                    ],
                    ["key", "n_tokens", "n_known", "base_score", "score", "rare"],
                )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    scored = docs.select(key, text).mapInArrow(look_up, schema).withColumn("row", F.monotonically_increasing_id())
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    missing = scored.select("row", F.explode("rare").alias("code")).join(rare, "code")
    added = missing.groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.join(added, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(trie.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + gain).alias("base_score"),
        (F.col("score") + gain).alias("score"),
    )
