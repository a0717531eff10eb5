"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts: up to three bytes before a symbol,
a context being in the tree only if the training texts hold it often enough.
A symbol seen after the longest known context costs its share there; one not
seen pays the escape probability and is looked up in the next shorter context,
over the symbols not yet excluded.  The statistics are frozen after training,
so all of a tree's costs fit one table, and a text's exact code length under
every language is a sum of table rows.  The language with the shortest code
wins.

Letters are compared without case, and everything that is not a letter is one
separator symbol.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.llm.text import text_bytes

UNKNOWN = "und"
RESULT = "language string, score double, bits_per_symbol double"
_SLICE = 1 << 20


def _folded() -> np.ndarray:
    """Byte to symbol: small letters a-z, one separator for other ASCII, all other bytes as they are.

    Two-byte capitals of Latin-1 and Cyrillic end 0x20 below their small letters.
    """
    symbol = np.arange(256)
    symbol[:128] = 0
    for letter in b"abcdefghijklmnopqrstuvwxyz":
        symbol[letter] = symbol[letter - 32] = letter
    symbol[0x80:0x9F] += 0x20
    return symbol


@dataclass
class ContextTrees:
    """Frozen trees of all languages, flattened into one cost table."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol number
    size: int  # symbols
    contexts: np.ndarray  # three symbols -> row of the longest known context
    bits: np.ndarray  # context row x symbol -> bits under each language

    @property
    def chance_bits(self) -> float:
        """Bits of a symbol if all were equally likely."""
        return float(np.log2(self.size))

    def code_lengths(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bits of each text (rows) under each language (columns)."""
        total = np.zeros((len(starts) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(starts))
        first = starts[filled]
        for low in range(0, len(data), _SLICE):
            high = min(low + _SLICE, len(data))
            near = self.symbols[data[max(low - 3, 0) : high]]
            near = np.concatenate([np.zeros(max(3 - low, 0), near.dtype), near])
            n = high - low
            a, b, c, s = (near[i : i + n].copy() for i in range(4))
            inside = first[(first > low - 3) & (first < high)] - low
            for back, column in ((0, c), (1, b), (2, a)):  # a text starts after separators
                for step in range(back + 1):
                    at = inside + step
                    column[at[(at >= 0) & (at < n)]] = 0
            row = self.contexts[(a * self.size + b) * self.size + c]
            cost = self.bits[row * self.size + s]
            k = np.searchsorted(first, low, "right") - 1
            own = np.arange(k, np.searchsorted(first, high, "left"))
            total[filled[own]] += np.add.reduceat(cost, np.maximum(first[own] - low, 0), axis=0, dtype=np.float64)
        return total


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after each context (rows) from its counts, escaping to the next shorter context."""
    seen = counts > 0
    total, kinds = counts.sum(1, keepdims=True), seen.sum(1, keepdims=True)
    rest = np.where(seen, 0, shorter)
    left = rest.sum(1, keepdims=True)
    whole = np.where(left > 0, total + kinds, np.maximum(total, 1))
    escape = np.where(total > 0, kinds / np.maximum(whole, 1), 1.0)
    return np.where(seen, counts / np.maximum(whole, 1), escape * rest / np.maximum(left, 1e-300))


def build_trees(texts: dict[str, list[bytes]], least_uses: int = 24) -> ContextTrees:
    """Trees from training texts per language; a three-byte context needs ``least_uses`` occurrences in one language."""
    fold = _folded()
    languages = sorted(texts)
    joined = {k: fold[np.frombuffer(b"\n\n\n" + b"\n\n\n".join(texts[k]), np.uint8)] for k in languages}
    known = np.unique(np.concatenate([np.zeros(1, fold.dtype), *(np.unique(x) for x in joined.values())]))
    size = len(known) + 1  # the last stands for bytes that no training text has
    number = np.full(256, size - 1)
    number[known] = np.arange(len(known))
    symbols = number[fold].astype(np.int32)
    square, cube = size**2, size**3
    grams, kept = {}, np.zeros(cube, bool)
    for k, x in joined.items():
        x = number[x]
        grams[k] = np.unique(((x[:-3] * size + x[1:-2]) * size + x[2:-1]) * size + x[3:], return_counts=True)
        kept |= np.bincount(grams[k][0] // size, grams[k][1], cube) >= least_uses
    long = np.flatnonzero(kept)
    contexts = np.tile(np.arange(square, dtype=np.int32), size)
    contexts[long] = square + np.arange(len(long), dtype=np.int32)
    bits = np.empty(((square + len(long)) * size, len(languages)), np.float32)
    for j, k in enumerate(languages):
        code, n = grams[k]
        pairs = np.bincount(code % cube, n, cube).reshape(square, size)
        single = pairs.reshape(size, size, size).sum(0)
        p = _blend(single.sum(0, keepdims=True), np.full((1, size), 1 / size))
        p = _blend(single, np.repeat(p, size, 0))
        p = _blend(pairs, np.tile(p, (size, 1)))
        at = np.searchsorted(long, code // size)
        own = (at < len(long)) & (long[np.minimum(at, len(long) - 1)] == code // size) if len(long) else np.zeros(len(code), bool)
        deep = np.bincount(at[own] * size + code[own] % size, n[own], len(long) * size).reshape(len(long), size)
        p = np.concatenate([p, _blend(deep, p[long % square])])
        bits[:, j] = -np.log2(np.maximum(p, 1e-12)).ravel()
    return ContextTrees(languages, symbols, size, contexts, bits)


def train(labelled: DataFrame, text: str, language: str, key: str, sample: int = 400, least_uses: int = 24) -> ContextTrees | None:
    """Fit trees on about ``sample`` whole texts of each language, chosen by a hash of ``key``.

    Rows without text or language teach nothing; with none left there are no trees (None).
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    shares = {r[0]: min(1.0, sample / r[1]) for r in rows.groupBy(language).count().collect()}
    if not shares:
        return None
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    chosen = F.lit(False)
    for value, share in shares.items():
        chosen = chosen | ((F.col(language) == value) & (place < F.lit(int(share * (1 << 30)) + 1)))
    texts: dict[str, list[bytes]] = {}
    for r in rows.where(chosen).select(language, F.col(text).cast("binary")).toLocalIterator():
        texts.setdefault(r[0], []).append(bytes(r[1]))
    for value in shares:
        texts.setdefault(value, [])
    return build_trees(texts, least_uses)


def identify(spark: SparkSession, trees: ContextTrees | None, text: str | Column) -> Column:
    """A struct column: ``language``, ``score`` (its probability, from the code lengths) and ``bits_per_symbol``.

    A null text or one without a letter is ``und`` with score 0 and no bits, as
    is every text if there are no trees.  Texts are coded whole, a slice at a
    time, so very long ones need no more memory.
    """
    none = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_symbol"))
    if trees is None:
        return none
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf(RESULT)
    def longest_match(column: pa.Array) -> pa.Array:
        model = shared.value
        data, starts = text_bytes(column)
        bits = model.code_lengths(data, starts)
        best = bits.argmin(1) if len(bits) else np.zeros(0, int)
        least = bits.min(1) if len(bits) else np.zeros(0)
        score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
        return pa.StructArray.from_arrays(
            [pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(score), pa.array(least / np.maximum(np.diff(starts), 1))],
            ["language", "score", "bits_per_symbol"],
        )

    column = F.col(text) if isinstance(text, str) else text
    has_letter = F.coalesce(column.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, longest_match.asNondeterministic()(column)).otherwise(none)
