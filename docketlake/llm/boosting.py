"""Gradient-boosted decision trees for a yes-or-no question, for training rows that fit one machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete trees of one depth: the feature and threshold of each inner node, the value of each leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.features.shape[1]
        depth = (inner + 1).bit_length() - 1
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - inner]
        return out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 4, rate: float = 0.3, smoothing: float = 1.0) -> BoostedTrees:
    """Trees for P(y = 1), each fitted to the last ones' errors; splits fall on quantiles of each feature."""
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower")
    binned = np.stack([np.searchsorted(edges[:, j], x[:, j], "left") for j in range(x.shape[1])], 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, inner = np.full(len(y), start), 2**depth - 1
    trees = []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            gains = []
            for j in range(x.shape[1]):
                at = (node - first) * BINS + binned[:, j]
                g, h = (np.bincount(at, w, n * BINS).reshape(n, BINS).cumsum(1) for w in (slope, bend))
                left, right = g**2 / (h + smoothing), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smoothing)
                gains.append((left + right)[:, :-1])
            gains = np.stack(gains, 1).reshape(n, -1)
            best = gains.argmax(1)
            j, cut = best // (BINS - 1), best % (BINS - 1)
            feature[first : first + n], threshold[first : first + n] = j, edges[cut, j]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, bend))
        leaf = rate * g / (h + smoothing)
        score += leaf[node - inner]
        trees.append((feature, threshold, leaf))
    return BoostedTrees(*(np.array(part) for part in zip(*trees, strict=True)), start)
