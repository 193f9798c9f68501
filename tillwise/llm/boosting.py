"""Histogram gradient-boosted trees for two classes.

Values are binned once by quantiles; each level of a tree is found from
histograms of gradients. The fitted trees are complete binary trees of one
depth, flattened into arrays, so a whole batch of rows descends all trees
together in a few numpy steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class FlatTrees:
    """Trees side by side: inner nodes level by level, then the leaves."""

    column: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray  # trees x leaves
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row; NaN values go left."""
        score = np.full(len(x), self.start)
        rows = np.arange(len(x))[:, None]
        trees = np.arange(len(self.leaf))
        inner = self.column.shape[1]
        node = np.zeros((len(x), len(trees)), np.int64)
        while inner and len(trees) and node.size and node[0, 0] < inner:
            right = x[rows, self.column[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        if len(trees):
            score += self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 5, rate: float = 0.15, shrink: float = 5.0) -> FlatTrees:
    """Fit logistic loss. Without rows every probability is 0.5; one class gives a constant near it."""
    n, width = x.shape
    start = float(np.log((y.sum() + 0.5) / (n - y.sum() + 0.5)))
    inner = 2**depth - 1
    if n == 0 or y.min() == y.max():
        return FlatTrees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    cuts = np.quantile(x, np.arange(1, BINS) / BINS, axis=0)  # (BINS - 1) x columns
    binned = np.stack([np.searchsorted(cuts[:, c], x[:, c], side="left") for c in range(width)], axis=1)
    slot = np.arange(width) * BINS + binned
    column, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, score = np.zeros((trees, inner + 1)), np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * BINS) + slot).ravel()
            g, h = (np.bincount(at, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2) for v in (slope, weight))
            g_all, h_all = g[..., -1:], h[..., -1:]
            gain = (g**2 / (h + shrink) + (g_all - g) ** 2 / (h_all - h + shrink) - g_all**2 / (h_all + shrink))[..., :-1]
            best = gain.reshape(nodes, -1).argmax(axis=1)
            split = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-6
            c, b = best // (BINS - 1), best % (BINS - 1)
            column[t, first : first + nodes] = c
            threshold[t, first : first + nodes] = np.where(split, cuts[b, c], np.inf)
            own = node - first
            node = 2 * node + 1 + ((binned[np.arange(n), c[own]] > b[own]) & split[own])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, weight))
        leaf[t] = rate * g / (h + shrink)
        score += leaf[t, node - inner]
    return FlatTrees(column, threshold, leaf, start)
