"""Passages that repeat the same words over and over, found through a dictionary of basic factors.

For every power of two 2^k, equal stretches of 2^k words of a text get equal
names; a stretch's name is the pair of its halves' names.  Where a stretch
occurs again p words further on and p is at most its length, the words in
between repeat with period p, and places next to each other that do so form one
run.  A run is read off at the smallest power that holds its period, where the
next occurrence of a stretch is exactly one period away, so each run is found
once, in full length and with its smallest period.  Stretches that occur once in
their text can't be part of longer ones that recur and leave the search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from docketlake.llm.text import slices, span_hashes, text_bytes, word_spans

RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _names(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal numbers from 0 for equal codes, and the places in order of these numbers."""
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    new = np.append(False, ranked[1:] != ranked[:-1])[: len(codes)]
    names = np.empty(len(codes), np.int64)
    names[order] = np.cumsum(new)
    return names, order


def find_runs(words: np.ndarray, starts: np.ndarray, least_length: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in the texts, in order of start, then period.

    ``words`` are the words' codes, equal for equal words, and ``starts`` says
    where each text begins, with the total at the end.  Runs of fewer than
    ``least_length`` words or ``least_repeats`` (3 or more) periods don't count.
    """
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    name, _ = _names(words)
    name, order = _names(text * (len(words) + 1) + name)
    place, span = np.arange(len(words)), 1
    found = [np.zeros((3, 0), np.int64)]
    while len(place):
        same = name[order[1:]] == name[order[:-1]]
        step = np.zeros(len(place), np.int64)  # words to the next occurrence, 0 if there is none
        step[order[:-1]] = np.where(same, place[order[1:]] - place[order[:-1]], 0)
        near = np.flatnonzero((step > span // 2) & (step <= span))
        at, period = place[near], step[near]
        begins = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(period) != 0))[: len(at)])
        ends = np.append(begins[1:], len(at))[: len(begins)] - 1
        runs = np.stack([at[begins], at[ends] - at[begins] + span + period[begins], period[begins]])
        found.append(runs[:, runs[1] >= np.maximum(least_length, least_repeats * runs[2])])

        recurs = step > 0
        recurs[order[1:]] |= same
        place, name = place[recurs], name[recurs]
        half = np.searchsorted(place, place + span)
        whole = half < len(place)
        whole[whole] = place[half[whole]] == place[whole] + span
        name, order = _names(name[whole] * (len(words) + 1) + name[half[whole]])
        place, span = place[whole], 2 * span
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _without_repeats(data: np.ndarray, first: np.ndarray, last: np.ndarray, count: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each text's ``kept`` words with one space between them, and where each text starts."""
    kept = np.flatnonzero(kept)
    text = np.searchsorted(count, kept, "right") - 1
    followed = np.append(text[1:] == text[:-1], False)[: len(kept)]
    joined = np.append(data, 32).astype(np.uint8)
    joined[last[kept[followed]]] = 32  # white space of any kind follows these words
    edges = np.zeros(len(data) + 2, np.int8)
    edges[first[kept]] += 1
    edges[last[kept] + followed] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    sizes = np.bincount(text, last[kept] + followed - first[kept], len(count) - 1).astype(np.int64)
    return joined[inside], np.append(0, np.cumsum(sizes))


def collapse(column: pa.Array, least_length: int, least_repeats: int) -> pa.StructArray:
    """The runs of every text of the column, and the text without their repeats."""
    data, starts = text_bytes(column)
    counts, runs, pieces, sizes = [], [np.zeros((3, 0), np.int64)], [np.zeros(0, np.uint8)], []
    for low, high in slices(starts):
        part, own = data[starts[low] : starts[high]], starts[low : high + 1] - starts[low]
        first, last, count = word_spans(part, own)
        start, length, period = find_runs(span_hashes(part, (first, last), folded=False)[0], count, least_length, least_repeats)
        again = np.zeros(len(first) + 1, np.int64)
        np.add.at(again, start + period, 1)
        np.add.at(again, start + length, -1)
        text, offsets = _without_repeats(part, first, last, count, np.cumsum(again[:-1]) == 0)
        owner = np.searchsorted(count, start, "right") - 1
        counts.append(np.bincount(owner, minlength=high - low))
        runs.append(np.stack([start - count[owner], length, period]))
        pieces.append(text)
        sizes.append(np.diff(offsets))
    fields = [pa.array(x) for x in np.concatenate(runs, axis=1)]
    ends = [np.cumsum(np.concatenate([np.zeros(1, np.int64), *x])) for x in (counts, sizes)]
    listed = pa.ListArray.from_arrays(pa.array(ends[0], pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    texts = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(ends[1]), pa.py_buffer(np.concatenate(pieces)))
    return pa.StructArray.from_arrays([listed, texts.cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(text: str, least_length: int = 6, least_repeats: int = 4) -> Column:
    """A struct column: ``runs`` in order of start, then period, and ``collapsed``, the text with each run cut to its first period.

    A run is a stretch of at least ``least_length`` words, and at least
    ``least_repeats`` times its smallest period, that no neighbouring word
    extends; ``start`` counts words from 0.  Words are runs of characters other
    than ASCII white space, compared exactly.  Runs may overlap; a word goes if
    any run repeats it.  The words left are joined by one space.  A null or
    empty text has no runs and collapses to an empty one.
    """
    if least_repeats < 3:
        raise ValueError("runs of fewer than 3 periods can't be told by the next occurrence alone")

    @F.arrow_udf(RESULT)
    def found(column: pa.Array) -> pa.Array:
        return collapse(column, least_length, least_repeats)

    return found.asNondeterministic()(F.col(text))
