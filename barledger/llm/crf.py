"""A linear-chain conditional random field with two labels, in numpy.

Items (words, lines or page blocks) of many sequences stand one after another.
Each item has a row of feature numbers; the sum of their weights is the item's
score for label 1 over label 0. Items with different numbers of features have
them in ``FeatureLists`` instead of a matrix. Long and short sequences cost the same: the
chain is cut into equal lanes that are advanced together, and an item that
starts a sequence forgets what came before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _scan(steps: np.ndarray, join: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward vectors of every item, each scaled to sum to one.

    ``steps[t]`` is the 2x2 matrix that leads from item t - 1 to item t. ``join``
    is addition for marginals and the maximum for the best path.
    """
    n = len(steps)
    lanes = max(1, min(2048, n // 16))
    length = -(-n // lanes)
    padded = np.broadcast_to(np.full((2, 2), 0.5), (lanes * length, 2, 2)).copy()
    padded[:n] = steps
    m = np.ascontiguousarray(padded.reshape(lanes, length, 2, 2).transpose(1, 2, 3, 0))

    def right(v: np.ndarray, step: np.ndarray) -> np.ndarray:
        out = join(v[..., 0, :] * step[0, 0], v[..., 1, :] * step[1, 0]), join(v[..., 0, :] * step[0, 1], v[..., 1, :] * step[1, 1])
        return np.stack(out, axis=-2)

    # What a whole lane does, from either label at its start.
    whole = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, lanes)).copy()
    for t in range(length):
        whole = right(whole, m[t])
        whole /= whole.sum(axis=(0, 1))
    into, out_of = np.full((2, lanes), 0.5), np.full((2, lanes), 0.5)
    for k in range(1, lanes):
        v = join(into[0, k - 1] * whole[0, :, k - 1], into[1, k - 1] * whole[1, :, k - 1])
        into[:, k] = v / v.sum()
        j = lanes - k
        v = join(whole[:, 0, j] * out_of[0, j], whole[:, 1, j] * out_of[1, j])
        out_of[:, j - 1] = v / v.sum()

    forward, backward = np.empty((length, 2, lanes)), np.empty((length, 2, lanes))
    v = into
    for t in range(length):
        v = right(v, m[t])
        v /= v.sum(axis=0)
        forward[t] = v
    v = out_of
    for t in range(length - 1, -1, -1):
        backward[t] = v
        v = np.stack([join(m[t, 0, 0] * v[0], m[t, 0, 1] * v[1]), join(m[t, 1, 0] * v[0], m[t, 1, 1] * v[1])])
        v /= v.sum(axis=0)
    order = lambda x: x.transpose(2, 0, 1).reshape(-1, 2)[:n]
    return order(forward), order(backward)


@dataclass
class FeatureLists:
    """Item i has the feature numbers ``numbers[bounds[i]:bounds[i + 1]]``, at least one."""

    numbers: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class ChainModel:
    """Weights of features, of label pairs and of the first label."""

    weights: np.ndarray
    pairs: np.ndarray
    first: np.ndarray

    def _steps(self, features: np.ndarray | FeatureLists, starts: np.ndarray) -> np.ndarray:
        if isinstance(features, FeatureLists):
            score = np.add.reduceat(self.weights[features.numbers], features.bounds[:-1])
        else:
            score = self.weights[features].sum(axis=1)
        score = np.clip(score, -30, 30)
        steps = np.broadcast_to(self.pairs, (len(score), 2, 2)).copy()
        steps[starts] = self.first
        steps[:, :, 1] += score[:, None]
        steps -= steps.max(axis=(1, 2), keepdims=True)
        return np.exp(steps)

    def marginals(self, features: np.ndarray | FeatureLists, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every item; ``starts`` lists first items."""
        if not len(features):
            return np.zeros(0)
        forward, backward = _scan(self._steps(features, starts), np.add)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1)

    def best_path(self, features: np.ndarray | FeatureLists, starts: np.ndarray) -> np.ndarray:
        """Viterbi labels: for every item, the label of the best whole path."""
        if not len(features):
            return np.zeros(0, bool)
        forward, backward = _scan(self._steps(features, starts), np.maximum)
        both = forward * backward
        return both[:, 1] > both[:, 0]


def fit(
    features: np.ndarray | FeatureLists, starts: np.ndarray, labels: np.ndarray, size: int,
    rounds: int = 80, rate: float = 0.3, decay: float = 1e-5,
) -> ChainModel:
    """Maximum-likelihood weights by full-batch gradient steps (Adam).

    ``size`` is the number of features, ``decay`` the strength of the pull of
    all weights towards zero.
    """
    model = ChainModel(np.zeros(size), np.zeros((2, 2)), np.zeros(2))
    n = len(labels)
    if not n:
        return model
    labels = labels.astype(np.int64)
    if isinstance(features, FeatureLists):
        numbers, widths = features.numbers, np.diff(features.bounds)
    else:
        numbers, widths = features.reshape(-1), features.shape[1]
    inner = np.ones(n, bool)
    inner[starts] = False
    t = np.flatnonzero(inner)
    seen_pairs = np.bincount(labels[t - 1] * 2 + labels[t], minlength=4).reshape(2, 2)
    seen_first = np.bincount(labels[starts], minlength=2)
    values = np.zeros(size + 6)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for i in range(1, rounds + 1):
        steps = model._steps(features, starts)
        forward, backward = _scan(steps, np.add)
        both = forward * backward
        p = both / both.sum(axis=1, keepdims=True)
        pair = forward[t - 1][:, :, None] * steps[t] * backward[t][:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        short = np.repeat(labels - p[:, 1], widths)
        gradient = np.concatenate(
            [
                np.bincount(numbers, weights=short, minlength=size),
                (seen_pairs - pair.sum(axis=0)).reshape(-1),
                seen_first - p[starts].sum(axis=0),
            ]
        ) / n - decay * values
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        values += rate * (mean / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-8)
        model = ChainModel(values[:size], values[size : size + 4].reshape(2, 2), values[size + 4 :])
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 25, ridge: float = 1e-2) -> np.ndarray:
    """Weights (the last is the constant) of a logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = logistic(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
