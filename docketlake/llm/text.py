"""Texts of an Arrow column as one run of bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and each text's start, with the total at the end; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    if not len(column) or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters(folded: bool) -> np.ndarray:
    """A random 64-bit number for each byte; capitals A-Z the same as small letters if ``folded``."""
    byte = np.arange(256, dtype=np.uint64)
    byte[65:91] += 32 if folded else 0
    return mixed((byte + np.uint64(1)) * _STEP)


_FOLDED, _EXACT = _letters(True), _letters(False)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of the texts begins and ends, and where each text's words start, with the total at the end.

    Words are runs without ASCII white space.
    """
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    first = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    last = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    return first, last, np.searchsorted(first, starts)


def span_hashes(data: np.ndarray, *ends: tuple[np.ndarray, np.ndarray], folded: bool = True) -> list[np.ndarray]:
    """64-bit hashes of the bytes of each (first, last) range, A-Z as small letters if ``folded``.

    A hash is a polynomial of its bytes, so all of them come from one running sum.
    """
    n, base = len(data), int(_STEP)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if folded else _EXACT)[data] * _powers(base, n), out=total[1:])
    back = _powers(pow(base, -1, 1 << 64), n + 1)
    return [mixed((total[last] - total[first]) * back[first]) for first, last in ends]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, in order, A-Z as small letters, and where each text's words start."""
    first, last, own = word_spans(data, starts)
    return span_hashes(data, (first, last))[0], own


def slices(starts: np.ndarray, most: int = 1 << 21):
    """Ranges of texts with about ``most`` bytes together; a longer text is a range of its own."""
    low = 0
    while low < len(starts) - 1:
        high = max(int(np.searchsorted(starts, starts[low] + most, "right")) - 1, low + 1)
        yield low, high
        low = high
