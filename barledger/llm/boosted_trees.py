"""Histogram gradient-boosted trees for two classes, in numpy.

Values are cut into a few bins per column; every level of a tree is grown from
sums of gradients per node, column and bin. Fitted trees are complete and lie in
three flat arrays, so all rows step down all trees by indexing alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from barledger.llm.crf import logistic

BINS = 32


@dataclass
class Trees:
    """Node k of a tree has the children 2k + 1 (value <= limit) and 2k + 2."""

    base: float
    column: np.ndarray  # (trees, inner nodes)
    limit: np.ndarray  # (trees, inner nodes)
    leaf: np.ndarray  # (trees, leaves)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row."""
        total = np.full(len(x), self.base)
        row = np.arange(len(x))
        inner = self.column.shape[1]
        for column, limit, leaf in zip(self.column, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[row, column[node]] > limit[node])
            total += leaf[node - inner]
        return logistic(total)


def fit_trees(
    x: np.ndarray, y: np.ndarray, prior: float | None = None,
    trees: int = 60, depth: int = 3, rate: float = 0.15, ridge: float = 2.0, least: int = 8,
) -> Trees:
    """Boost ``trees`` trees on rows ``x`` with labels ``y``.

    ``prior`` is the share of class 1 where the model is used, if ``y`` holds
    another share. A split leaves at least ``least`` rows on either side.
    """
    n, columns = x.shape
    inner, leaves = 2**depth - 1, 2**depth
    if not n or y.min() == y.max():
        share = float(np.clip(y.mean(), 0.01, 0.99)) if n else 0.5
        return Trees(float(np.log(share / (1 - share))), np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, c], x[:, c], side="left") for c in range(columns)])
    share = y.mean()
    base = float(np.log(share / (1 - share)))
    total = np.full(n, base)
    found = Trees(base, np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    for t in range(trees):
        p = logistic(total)
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = (((node - first)[:, None] * columns + np.arange(columns)) * BINS + binned).reshape(-1)
            sums = lambda v: np.bincount(cell, np.repeat(v, columns), width * columns * BINS).reshape(width, columns, BINS).cumsum(axis=2)
            g, h, k = sums(gradient), sums(weight), sums(np.ones(n))
            gain = g**2 / (h + ridge) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + ridge) - g[..., -1:] ** 2 / (h[..., -1:] + ridge)
            gain[(k < least) | (k[..., -1:] - k < least)] = 0
            gain = gain[..., :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(width), best] > 1e-9
            column, cut = best // (BINS - 1), best % (BINS - 1)
            found.column[t, first : first + width] = column
            found.limit[t, first : first + width] = np.where(split, edges[cut, column], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), found.column[t, node]] > found.limit[t, node])
        leaf = node - inner
        found.leaf[t] = rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + ridge)
        total += found.leaf[t, leaf]
    if prior is not None and 0 < prior < 1:
        found.base += float(np.log(prior / (1 - prior))) - base
    return found
