"""Gradient-boosted decision trees for small numeric tables, in numpy.

The trees are complete binary trees of one depth, stored as flat arrays
(feature, threshold and leaf value by node), so a whole batch is scored with a
few array look-ups per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeEnsemble:
    """``feature`` and ``threshold`` have a row per tree and a column per inner
    node; node k's children are 2k+1 (value below the threshold) and 2k+2.
    ``leaf`` has the log-odds that each leaf adds to ``base``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        trees, inner = self.feature.shape
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for t in range(trees):
            node = np.zeros(len(x), np.int64)
            while inner and node.min(initial=inner) < inner:
                node = 2 * node + 1 + (x[rows, self.feature[t, node]] >= self.threshold[t, node])
            total += self.leaf[t, node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.log_odds(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3,
        rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> TreeEnsemble:
    """Fit log-odds of ``y`` (0 or 1).

    ``monotone`` has one entry per feature: 1 if the score may never fall as
    the feature grows, -1 if it may never rise, 0 if it is free. A split that
    would break its feature's direction is not considered, and the children of
    an accepted one are held on their own side of its middle value.
    """
    rows, features = x.shape
    inner, leaves = 2 ** depth - 1, 2 ** depth
    share = (y.sum() + 1.0) / (rows + 2.0)
    base = float(np.log(share / (1 - share)))
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    if len(np.unique(y)) < 2:  # nothing to tell apart
        return TreeEnsemble(0.0, feature[:0], threshold[:0], leaf[:0])

    cuts = np.full((features, bins), np.inf)
    code = np.zeros((rows, features), np.int64)
    for f in range(features):
        own = np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins)))[1:]
        cuts[f, :len(own)] = own
        code[:, f] = np.searchsorted(own, x[:, f], side="right")
    slots = code + np.arange(features) * bins
    odds = np.full(rows, base)
    for t in range(trees):
        p = 1.0 / (1.0 + np.exp(-odds))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(rows, np.int64)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        for k in range(inner):
            own = np.flatnonzero(node == k)
            split = _best_split(slots[own], slope[own], bend[own], monotone, bins, ridge,
                                low[k], high[k]) if len(own) else None
            low[2 * k + 1:2 * k + 3], high[2 * k + 1:2 * k + 3] = low[k], high[k]
            if split is None:
                node[own] = 2 * k + 1
                continue
            f, cut, middle = split
            feature[t, k], threshold[t, k] = f, cuts[f, cut]
            node[own] = 2 * k + 1 + (code[own, f] > cut)
            if monotone[f] > 0:
                high[2 * k + 1] = low[2 * k + 2] = middle
            elif monotone[f] < 0:
                low[2 * k + 1] = high[2 * k + 2] = middle
        at = node - inner
        value = np.bincount(at, slope, leaves) / (np.bincount(at, bend, leaves) + ridge)
        leaf[t] = rate * np.clip(value, low[inner:], high[inner:])
        odds += leaf[t, at]
    return TreeEnsemble(base, feature, threshold, leaf)


def _best_split(slots, slope, bend, monotone, bins, ridge, low, high):
    """(feature, bin, middle of the children's values) of the split that gains
    most, or None if none gains."""
    size = len(monotone) * bins
    g = np.bincount(slots.ravel(), np.repeat(slope, slots.shape[1]), size).reshape(-1, bins)
    h = np.bincount(slots.ravel(), np.repeat(bend, slots.shape[1]), size).reshape(-1, bins)
    g_left, h_left = g.cumsum(1), h.cumsum(1)
    g_all, h_all = slope.sum(), bend.sum()
    left = np.clip(g_left / (h_left + ridge), low, high)
    right = np.clip((g_all - g_left) / (h_all - h_left + ridge), low, high)
    own = np.clip(g_all / (h_all + ridge), low, high)

    def fitted(grad, curve, value):
        return value * grad - 0.5 * (curve + ridge) * value ** 2

    gain = (fitted(g_left, h_left, left) + fitted(g_all - g_left, h_all - h_left, right)
            - fitted(g_all, h_all, own))
    gain[(right - left) * monotone[:, None] < 0] = -np.inf
    gain[(h_left < 1e-3) | (h_all - h_left < 1e-3)] = -np.inf
    best = int(gain.argmax())
    f, cut = divmod(best, bins)
    if not gain[f, cut] > 1e-6:
        return None
    return f, cut, (left[f, cut] + right[f, cut]) / 2
