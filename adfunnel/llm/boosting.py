"""Small gradient-boosted trees and isotonic calibration in numpy, for models that every task can carry."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth stored as arrays: node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    start: float
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray
    leaves: np.ndarray  # trees x leaves
    depth: int

    def margins(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - (2 ** self.depth - 1)]
        return out

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -40, 40)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
              bins: int = 32, ridge: float = 1.0, weights: np.ndarray | None = None) -> BoostedTrees:
    """Logistic loss, histogram splits at quantiles.  With no rows or one class, a constant model."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    w = np.ones(len(y)) if weights is None else np.asarray(weights, float)
    share = (w @ y + 0.5) / (w.sum() + 1)
    inner, ends = 2 ** depth - 1, 2 ** depth
    start = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return BoostedTrees(start, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, ends)), depth)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    codes = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], 1)
    margin = np.full(len(y), start)
    out = [np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, ends))]
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = w * (y - p), w * np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(y), int)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            cut = np.full(width, bins)
            for f, e in enumerate(edges):
                cell = (node - first) * (bins + 1) + codes[:, f]
                g = np.bincount(cell, gradient, width * (bins + 1)).reshape(width, -1)
                h = np.bincount(cell, curvature, width * (bins + 1)).reshape(width, -1)
                left_g, left_h = g.cumsum(1), h.cumsum(1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                gain = (left_g ** 2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge)
                        - all_g ** 2 / (all_h + ridge))[:, :len(e)]
                if gain.shape[1]:
                    at = gain.argmax(1)
                    top = gain[np.arange(width), at]
                    for k in np.flatnonzero(top > best):
                        best[k], cut[k] = top[k], at[k]
                        out[0][t, first + k], out[1][t, first + k] = f, e[at[k]]
            chosen = out[0][t, node]
            node = 2 * node + 1 + (codes[np.arange(len(y)), chosen] > cut[node - first])
        g = np.bincount(node - inner, gradient, ends)
        h = np.bincount(node - inner, curvature, ends)
        out[2][t] = rate * g / (h + ridge)
        margin += out[2][t, node - inner]
    return BoostedTrees(start, *out, depth)


@dataclass
class Isotonic:
    """A non-decreasing map from raw scores to probabilities, linear between its knots."""

    scores: np.ndarray
    values: np.ndarray

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.scores, self.values)


def fit_isotonic(raw: np.ndarray, y: np.ndarray) -> Isotonic:
    """Pool adjacent violators; equal raw scores are one point.  Without rows the map is the identity on 0..1."""
    if len(raw) == 0:
        return Isotonic(np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    points, inverse = np.unique(np.asarray(raw, float), return_inverse=True)
    size = np.bincount(inverse).astype(float)
    total = np.bincount(inverse, np.asarray(y, float))
    blocks: list[list[float]] = []  # sum, size, first point, last point
    for i in range(len(points)):
        blocks.append([total[i], size[i], i, i])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            s, n, _, last = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += n
            blocks[-1][3] = last
    knots = [(points[int(i)], s / n) for s, n, first, last in blocks for i in sorted({first, last})]
    return Isotonic(np.array([k for k, _ in knots]), np.array([v for _, v in knots]))
