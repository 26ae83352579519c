"""Linear-chain conditional random fields over items with categorical features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Crf:
    """Scores of a trained chain: ``weights[feature, label]``, ``steps[label,
    next label]`` and ``starts[label]``."""

    weights: np.ndarray
    steps: np.ndarray
    starts: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Label scores of each item, from its active features (one per column)."""
        return self.weights[features].sum(axis=1)

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The best label sequence of each chain (Viterbi).

        Items ``bounds[i]:bounds[i + 1]`` are chain ``i``.  All chains advance
        together, longest first, so the number of steps is the longest length.
        """
        labels = np.zeros(len(features), dtype=np.int8)
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")
        length, first = length[order], bounds[:-1][order]
        if not len(length) or length[0] == 0:
            return labels
        score = self.emissions(features)
        came_from = np.zeros(score.shape, dtype=np.int8)
        running = np.searchsorted(-length, -np.arange(length[0]), side="left")
        at = first[: running[0]]
        score[at] += self.starts
        for t in range(1, length[0]):
            at = first[: running[t]] + t
            paths = score[at - 1][:, :, None] + self.steps
            came_from[at] = paths.argmax(axis=1)
            score[at] += paths.max(axis=1)
        last = first + length - 1
        filled = length > 0
        labels[last[filled]] = score[last[filled]].argmax(axis=1)
        for t in range(length[0] - 1, 0, -1):
            at = first[: running[t]] + t
            labels[at - 1] = came_from[at, labels[at]]
        return labels


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    n_features: int,
    n_labels: int = 2,
    rounds: int = 80,
    penalty: float = 1e-3,
    longest: int = 16,
) -> Crf:
    """Fit by gradient ascent on the likelihood of whole label sequences.

    Chains longer than ``longest`` items are trained on in parts of that length.
    """
    cuts = [np.arange(a, b, longest) for a, b in zip(bounds[:-1], bounds[1:]) if b > a]
    starts = np.concatenate(cuts) if cuts else np.zeros(0, dtype=np.int64)
    if not len(starts):
        return Crf(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)), np.zeros(n_labels))
    size = np.diff(np.append(starts, len(features)))
    steps_n = int(size.max())
    place = np.minimum(starts[:, None] + np.arange(steps_n), len(features) - 1)
    real = np.arange(steps_n) < size[:, None]
    x, y = features[place], np.eye(n_labels)[labels[place]] * real[..., None]
    pairs_seen = np.einsum("sti,stj->ij", y[:, :-1], y[:, 1:])
    parameters = [np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)), np.zeros(n_labels)]
    mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for round_ in range(1, rounds + 1):
        weights, steps, first = parameters
        score = weights[x].sum(axis=2)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0] + first
        for t in range(1, steps_n):
            onward = _log_sum(forward[:, t - 1, :, None] + steps, 1) + score[:, t]
            forward[:, t] = np.where(real[:, t, None], onward, forward[:, t - 1])
        total = _log_sum(forward[:, -1], 1)[:, None]
        for t in range(steps_n - 2, -1, -1):
            onward = _log_sum(steps + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], onward, 0)
        marginal = np.exp(forward + backward - total[..., None]) * real[..., None]
        pairs = np.exp(
            forward[:, :-1, :, None] + steps + (score + backward)[:, 1:, None, :] - total[..., None, None]
        ) * real[:, 1:, None, None]
        wrong = (y - marginal).reshape(-1, n_labels)
        slope = np.stack(
            [
                sum(np.bincount(x[..., g].ravel(), wrong[:, k], n_features) for g in range(x.shape[2]))
                for k in range(n_labels)
            ],
            axis=1,
        )
        slopes = [slope, pairs_seen - pairs.sum(axis=(0, 1)), (y - marginal)[:, 0].sum(axis=0)]
        for i, g in enumerate(slopes):
            g = g / len(features) - penalty * parameters[i]
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.99 * square[i] + 0.01 * g * g
            scale = np.sqrt(square[i] / (1 - 0.99**round_)) + 1e-8
            parameters[i] = parameters[i] + 0.1 * mean[i] / (1 - 0.9**round_) / scale
    return Crf(*parameters)
