"""Toxicity scores by logistic regression, learned online with the FTRL-proximal rule.

A text's features are the hashed words, word pairs and pairs with one word
between them, and stems, the first letters of words, so that inflected forms
share what they learn.  A feature counts once a text.
Every feature has its own learning rate, which falls as it is seen, and an L1
penalty keeps the weights of all but telling features at zero.  What is left is
small enough to send to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.llm.text import mixed, slices, span_hashes, text_bytes, word_spans

BUCKETS = 1 << 20
STEM_BYTES = (4, 5)
#: Set pairs and pairs with a gap apart.
_PAIR, _GAP = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
#: ASCII characters that are neither letters nor digits separate words.
_PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For ranges of texts, the buckets of all features, repeats included, and the number of the text each is in."""
    data, starts = text_bytes(column)
    for low, high in slices(starts):
        part, own = _PLAIN[data[starts[low] : starts[high]]], starts[low : high + 1] - starts[low]
        first, last, count = word_spans(part, own)
        text = np.repeat(np.arange(low, high), np.diff(count))
        stems = [(first, np.minimum(last, first + n)) for n in STEM_BYTES]
        words, *stemmed = span_hashes(part, (first, last), *stems)
        buckets, owners = [words, *(code + np.uint64(n) for n, code in zip(STEM_BYTES, stemmed, strict=True))], [text] * 3
        for gap, sign in ((1, _PAIR), (2, _GAP)):
            same = text[gap:] == text[:-gap]
            buckets.append((mixed(words[:-gap] * sign) + words[gap:])[same])
            owners.append(text[gap:][same])
        yield (mixed(np.concatenate(buckets)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


class Learner:
    """Weights of a logistic regression under FTRL-proximal updates, one example at a time; the last is the bias."""

    def __init__(self, rate: float, l1: float, l2: float) -> None:
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.pull, self.squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        pull, squares = self.pull[at], self.squares[at]
        free = np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0)
        return -free / ((1 + np.sqrt(squares)) / self.rate + self.l2)

    def learn(self, buckets: np.ndarray, label: int) -> None:
        """Take in one text, given by its distinct buckets."""
        at = np.append(buckets, BUCKETS)
        weights = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -50, 50))) - label
        squares = self.squares[at]
        self.pull[at] += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / self.rate * weights
        self.squares[at] = squares + slope**2


def text_features(column: pa.Array) -> list[np.ndarray]:
    """The distinct buckets of every text, sorted."""
    found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(len(column))]
    for buckets, owners in features(column):
        code = np.sort(owners * BUCKETS + buckets)
        code = code[np.append(True, code[1:] != code[:-1])[: len(code)]]
        inside = np.unique(owners)
        for i, part in zip(inside, np.split(code % BUCKETS, np.searchsorted(code, inside[1:] * BUCKETS)), strict=True):
            found[i].append(part)
    return [np.concatenate(parts) for parts in found]


def train(
    labelled: DataFrame, text: str, label: str, key: str, examples: int = 6_000, passes: int = 5, rate: float = 1.0, l1: float = 5.0, l2: float = 1.0
) -> dict[int, float]:
    """The weights other than zero, by bucket, learned from about ``examples`` texts with label 0 or 1.

    The examples are chosen and ordered by a hash of ``key``, repeated rows by
    their label.  Their features are found in parallel; then one task takes them
    in one by one, ``passes`` times over, so their number bounds its work at any
    size of the table.  Rows without a label teach nothing, null texts count as
    empty.  Without any labelled row there are no weights.
    """
    rows = labelled.where(F.col(label).isin(0, 1))
    known = rows.count()
    if not known:
        return {}
    place = F.pmod(F.xxhash64(F.lit(11), key), F.lit(1 << 30))
    chosen = rows.where(place < int(min(1.0, examples / known) * (1 << 30)) + 1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = pa.array([x.astype(np.int32) for x in text_features(batch.column(2))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), buckets], ["place", "label", "buckets"])

    described = chosen.select(place, F.col(label).cast("int"), text).mapInArrow(describe, "place long, label int, buckets array<int>")
    turns = described.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(passes))))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Learner(rate, l1, l2)
        for batch in batches:
            for buckets, one in zip(batch.column(1), batch.column(0).to_pylist(), strict=True):
                model.learn(buckets.values.to_numpy(), one)
        weights = model.weights(slice(None))
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["bucket", "weight"])

    ordered = turns.repartition(1).sortWithinPartitions("pass", "place", "label").select("label", "buckets")
    return dict(map(tuple, ordered.mapInArrow(learn, "bucket long, weight double").collect()))


def toxicity(spark: SparkSession, weights: dict[int, float], text: str) -> Column:
    """Probability that a text is toxic, from its whole length; a null or empty text has that of the bias alone."""
    order = sorted(weights.items())
    compact = spark.sparkContext.broadcast((np.array([b for b, _ in order], np.int64), np.array([w for _, w in order])))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        dense = np.zeros(BUCKETS + 1, np.float32)
        dense[compact.value[0]] = compact.value[1]
        total = np.full(len(column), float(dense[BUCKETS]))
        for buckets, owners in features(column):
            told = dense[buckets] != 0
            hits = np.unique(owners[told] * BUCKETS + buckets[told])
            total += np.bincount(hits // BUCKETS, dense[hits % BUCKETS], len(column))
        return pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))

    return score.asNondeterministic()(F.col(text))
