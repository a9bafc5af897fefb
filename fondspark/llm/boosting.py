"""Gradient-boosted trees over a bounded table of numbers: small models that tasks can carry."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 3
ROUNDS = 60
RATE = 0.2
BINS = 32
SMOOTHING = 1.0


@dataclass
class Tree:
    """A complete binary tree of tests ``feature > cut``, and the value of each leaf."""

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), dtype=np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), self.features[node]] > self.cuts[node])
        return node - len(self.features)


@dataclass
class Booster:
    """Trees whose sum, scaled and shifted by what held-out rows show, is the log odds of a row."""

    trees: list[Tree]
    scale: float = 1.0
    shift: float = 0.0

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return sum((tree.values[tree.leaves(rows)] for tree in self.trees), np.zeros(len(rows)))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * self.margins(rows) + self.shift)))


def _gain(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return slope**2 / (curve + SMOOTHING)


def _grow(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray]) -> Tree:
    inner = 2**DEPTH - 1
    features, at = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
    node = np.zeros(len(rows), dtype=np.int64)
    for place in range(inner):
        here = np.flatnonzero(node == place)
        best = 1e-9
        for feature, options in enumerate(cuts):
            if not len(here) or not len(options):
                continue
            bins = np.searchsorted(options, rows[here, feature], side="left")
            slopes = np.bincount(bins, slope[here], len(options) + 1)
            curves = np.bincount(bins, curve[here], len(options) + 1)
            left, weight = np.cumsum(slopes)[:-1], np.cumsum(curves)[:-1]
            total, whole = slopes.sum(), curves.sum()
            gains = _gain(left, weight) + _gain(total - left, whole - weight) - _gain(total, whole)
            if gains.max() > best:
                best, features[place], at[place] = gains.max(), feature, options[gains.argmax()]
        node[here] = 2 * place + 1 + (rows[here, features[place]] > at[place])
    leaf = node - inner
    steps = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + SMOOTHING)
    return Tree(features, at, RATE * steps)


def boost(rows: np.ndarray, labels: np.ndarray) -> Booster:
    """Trees for the log odds of a label of 1, each grown on what the ones before it leave unexplained."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="lower"))[:-1] for column in rows.T]
    margin, model = np.zeros(len(rows)), Booster([])
    for _ in range(ROUNDS):
        chance = 1 / (1 + np.exp(-margin))
        tree = _grow(rows, labels - chance, chance * (1 - chance), cuts)
        model.trees.append(tree)
        margin += tree.values[tree.leaves(rows)]
    return model


def calibrate(model: Booster, rows: np.ndarray, labels: np.ndarray) -> None:
    """Fit the scale and shift of a model to rows that it wasn't trained on."""
    margin = model.margins(rows)
    scale, shift = 1.0, 0.0
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2))
    for _ in range(50):
        chance = 1 / (1 + np.exp(-(scale * margin + shift)))
        error, weight = chance - target, chance * (1 - chance) + 1e-9
        slope = np.array([error @ margin, error.sum()])
        curve = np.array([[weight @ margin**2 + 1e-3, weight @ margin], [weight @ margin, weight.sum() + 1e-3]])
        change = np.linalg.solve(curve, slope)
        scale, shift = scale - change[0], shift - change[1]
        if np.abs(change).max() < 1e-6:
            break
    if np.isfinite([scale, shift]).all() and scale > 0:
        model.scale, model.shift = float(scale), float(shift)
