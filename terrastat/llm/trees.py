"""Gradient-boosted trees for yes-or-no labels, as numpy arrays, with monotonic features.

Trees are complete: node ``i`` has the children ``2i + 1`` and ``2i + 2``, so a
row finds its leaf by as many vectorised steps as a tree is deep.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

BINS = 64
#: Shares of the rows between which a feature is split.
SHARES = np.linspace(0, 1, BINS + 1)[1:-1]


@dataclass
class Trees:
    """``feature`` and ``limit`` by tree and inner node, ``value`` by tree and leaf."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of yes for each row of features."""
        total, each = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            at = np.zeros(len(rows), int)
            while len(rows) and at[0] < len(feature):
                at = 2 * at + 1 + (rows[each, feature[at]] > limit[at])
            total += value[at - len(feature)] if len(rows) else 0
        return total


def in_bins(rows: np.ndarray, limits: list[np.ndarray]) -> np.ndarray:
    """For each row and feature, how many of the limits of the feature are smaller."""
    return np.stack([np.searchsorted(cut, column) for cut, column in zip(limits, rows.T)], axis=1).astype(np.uint8)


def sums(binned: np.ndarray, labels: np.ndarray, grown: Trees, feature: np.ndarray, cut: np.ndarray, level: int) -> np.ndarray:
    """Slope and weight of the loss, summed by node of a level, feature and bin.

    ``grown`` has the trees before this one and ``feature`` and ``cut`` its upper levels,
    with bins for limits. Each row counts in steps of 2**-20, so that the sums of any parts
    of the rows add up to the same in any order.
    """
    chance, at, each = 1 / (1 + np.exp(-grown.score(binned))), np.zeros(len(binned), int), np.arange(len(binned))
    for _ in range(level):
        at = 2 * at + 1 + (binned[each, feature[at]] > cut[at])
    at, nodes = at - (2**level - 1), 2**level
    total = np.empty((2, nodes, binned.shape[1], BINS + 1))
    for kind, part in enumerate((labels - chance, chance * (1 - chance))):
        part = np.round(part * 2**20) / 2**20
        for f in range(binned.shape[1]):
            total[kind, :, f] = np.bincount(at * (BINS + 1) + binned[:, f], part, nodes * (BINS + 1)).reshape(nodes, -1)
    return total


def fit(rows: np.ndarray, labels: np.ndarray, rises: tuple[int, ...], **settings) -> Trees:
    """Fit to rows of features and their labels (0 or 1); see :func:`boosted`."""
    limits = [np.unique(np.quantile(column, SHARES)) if len(rows) else np.zeros(0) for column in rows.T]
    binned = in_bins(rows, limits)
    return boosted(lambda *grown: sums(binned, labels, *grown), labels.mean() if len(labels) else 0.5, limits, rises, **settings)


def boosted(total: Callable[..., np.ndarray], share: float, limits: list[np.ndarray], rises: tuple[int, ...],
            trees: int = 60, depth: int = 3, rate: float = 0.15, least: float = 5.0) -> Trees:
    """Trees grown from ``total``, which gives the :func:`sums` over all rows, wherever these are.

    ``share`` of the rows have the label 1. ``limits`` are where each feature may be split.
    ``rises`` has for each feature 1 if the score may only rise with it, -1 if it
    may only fall, 0 if it is free. ``least`` is the least weight of a leaf. With one
    kind of label, or no rows, all rows get the same score.
    """
    known, inner = float(np.clip(share, 1e-3, 1 - 1e-3)), 2**depth - 1
    grown = Trees(float(np.log(known / (1 - known))), np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    for _ in range(trees if 0 < share < 1 and limits else 0):
        feature, cut, value = _tree(lambda *upper: total(grown, *upper), limits, np.array(rises), depth, least)
        grown = Trees(grown.start, np.vstack([grown.feature, feature]), np.vstack([grown.limit, cut]), np.vstack([grown.value, rate * value]))
    at = lambda f, cut: limits[f][int(cut)] if cut < len(limits[f]) else np.inf
    limit = [[at(f, cut) for f, cut in zip(*tree)] for tree in zip(grown.feature, grown.limit)]
    return Trees(grown.start, grown.feature, np.array(limit).reshape(-1, inner), grown.value)


def _tree(total, limits, rises, depth, least):
    """One tree: features, bins after which they are split, and leaf values."""
    inner = 2**depth - 1
    feature, cut, value = np.zeros(inner, int), np.full(inner, float(BINS)), np.zeros(inner + 1)
    bounds = {0: (-np.inf, np.inf)}  # what values below a node may be, so that rises hold across the tree
    splits = np.arange(BINS + 1) < np.array([len(cuts) for cuts in limits])[:, None]
    for level in range(depth):
        for node, (g, h) in enumerate(zip(*total(feature, cut, level).cumsum(axis=-1)), 2**level - 1):
            low, high = bounds[node]
            all_g, all_h = g[:, -1:], h[:, -1:]
            left, right = np.clip(g / (h + 1), low, high), np.clip((all_g - g) / (all_h - h + 1), low, high)
            gain = _gain(g, h, left) + _gain(all_g - g, all_h - h, right) - _gain(all_g, all_h, np.clip(all_g / (all_h + 1), low, high))
            gain[~splits | (h < least) | (all_h - h < least) | ((right - left) * rises[:, None] < 0)] = 0
            best = np.unravel_index(gain.argmax(), gain.shape)
            below = above = bounds[node]
            halves = np.clip(all_g[0, 0] / (all_h[0, 0] + 1), low, high), 0.0  # without a split all rows go left
            if gain[best] > 1e-6:
                (feature[node], cut[node]), halves = best, (left[best], right[best])
                if way := rises[best[0]]:
                    middle = sum(halves) / 2
                    below, above = ((low, middle), (middle, high))[::way]
            bounds[2 * node + 1], bounds[2 * node + 2] = below, above
            if level == depth - 1:
                value[2 * node + 1 - inner : 2 * node + 3 - inner] = np.clip(halves[0], *below), np.clip(halves[1], *above)
    return feature, cut, value


def _gain(g, h, value):
    return 2 * g * value - (h + 1) * value**2
