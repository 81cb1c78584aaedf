"""Gradient-boosted trees with monotonic constraints, kept as flat node arrays.

Trees are complete and of one depth, so node k has the children 2k+1 and 2k+2
and a whole table is scored by ``DEPTH`` array look-ups per tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 3
TREES = 40
RATE = 0.2
BINS = 64
RIDGE = 1.0


@dataclass
class Trees:
    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # trees x inner nodes; rows above it go right
    value: np.ndarray  # trees x leaves, log-odds
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, direction: np.ndarray) -> Trees:
    """Fit to 0/1 labels. ``direction`` is 1 or -1 where the score may only rise or fall with a feature, else 0."""
    inner = 2**DEPTH - 1
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    trees = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), float(np.log(share / (1 - share))))
    if not 0 < labels.sum() < len(labels):
        trees.base = 20.0 if labels.sum() or not len(labels) else -20.0
        return trees
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    total = np.full(len(rows), trees.base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for k in range(inner):
            mine = np.flatnonzero(node == k)
            left, right = 2 * k + 1, 2 * k + 2
            low[[left, right]], high[[left, right]] = low[k], high[k]
            best = _best_split(binned[mine], slope[mine], curve[mine], direction, low[k], high[k])
            if best is not None and best[1] < len(edges[best[0]]):
                f, cut, a, b = best
                trees.feature[t, k], trees.limit[t, k] = f, edges[f][cut]
                # Leaves on either side of a constrained split may not cross its middle.
                middle = (a + b) / 2
                if direction[f] > 0:
                    high[left], low[right] = middle, middle
                elif direction[f] < 0:
                    low[left], high[right] = middle, middle
            node[mine] = left + (rows[mine, trees.feature[t, k]] > trees.limit[t, k])
        leaf = node - inner
        value = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + RIDGE)
        trees.value[t] = RATE * np.clip(value, low[inner:], high[inner:])
        total += trees.value[t, leaf]
    return trees


def _best_split(binned, slope, curve, direction, low, high) -> tuple[int, int, float, float] | None:
    """Feature, bin, and the values left and right of the split that gains most."""
    best, most = None, 1e-6
    if not len(binned):
        return None
    for f in range(binned.shape[1]):
        g, h = (np.cumsum(np.bincount(binned[:, f], x, BINS)) for x in (slope, curve))
        left = np.clip(g / (h + RIDGE), low, high)
        right = np.clip((g[-1] - g) / (h[-1] - h + RIDGE), low, high)
        whole = np.clip(g[-1] / (h[-1] + RIDGE), low, high)
        gain = sum(v * a - v * v * (b + RIDGE) / 2 for v, a, b in ((left, g, h), (right, g[-1] - g, h[-1] - h)))
        gain -= whole * g[-1] - whole**2 * (h[-1] + RIDGE) / 2
        gain[(direction[f] * (right - left) < 0) | (h == 0) | (h >= h[-1] - 1e-9)] = 0
        if gain.max() > most:
            cut, most = int(gain.argmax()), gain.max()
            best = f, cut, float(left[cut]), float(right[cut])
    return best
