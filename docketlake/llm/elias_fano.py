"""Elias-Fano coding of monotone numbers, read in place from plain arrays."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Code non-decreasing whole numbers: low bits as they are, high bits in unary, and ones counted before each word."""
    n, top = len(values), int(values[-1]) if len(values) else 0
    width = next(w for w in (8, 16, 32) if w == 32 or top >> w <= 2 * n)
    ones = (values >> width) + np.arange(n)
    bits = np.zeros(-(-(int(ones[-1]) + 1 if n else 1) // 64) * 64, np.uint8)
    bits[ones] = 1
    high = np.packbits(bits, bitorder="little").view("<u8")
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
    return {"low": (values & ((1 << width) - 1)).astype(f"<u{width // 8}"), "high": high, "before": before}


def read(code: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The numbers at these indexes."""
    word = np.searchsorted(code["before"], at, "right") - 1
    left = (at - code["before"][word]).astype(np.uint64)  # ones to pass within the word
    bits, place = code["high"][word], np.zeros(len(at), np.uint64)
    for step in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.uint64)
        skip = ones <= left
        left = np.where(skip, left - ones, left)
        bits = np.where(skip, bits >> np.uint64(step), bits)
        place += np.where(skip, np.uint64(step), np.uint64(0))
    high = word * 64 + place.astype(np.int64) - at
    return (high << (code["low"].dtype.itemsize * 8)) | code["low"][at].astype(np.int64)
