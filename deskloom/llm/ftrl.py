"""Sparse multinomial logistic regression trained with FTRL-Proximal (McMahan et al., KDD 2013)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    """A sparse training example: distinct feature indices (`features`), their `values` and the class `label`."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-Regularized-Leader optimizer with elastic-net penalties `l1` and `l2`.

    The per-coordinate learning rate is `alpha` / (`beta` + sqrt(sum of squared gradients)).
    Training stops when an epoch improves the mean log loss by less than `tolerance`.
    """

    alpha: float = 0.2
    beta: float = 0.02
    l1: float = 1e-3
    l2: float = 0.05
    tolerance: float = 1e-3
    seed: int = 42

    def fit(
        self, examples: Sequence[Example], features: int, classes: int
    ) -> np.ndarray:
        """Fit and return the weights, features x classes. The L1 penalty keeps uninformative ones exactly zero."""
        return self.fit_in_batches(lambda: [examples], features, classes)

    def fit_in_batches(
        self,
        load_batches: Callable[[], Iterable[Sequence[Example]]],
        features: int,
        classes: int,
    ) -> np.ndarray:
        """Like `fit`, but stream the examples one batch at a time, calling `load_batches` once per epoch."""
        rng = np.random.default_rng(self.seed)
        z, sqrt_n = np.zeros((2, features, classes), np.float32)
        prev_loss = math.inf
        while True:
            losses = []
            for indices, values, label in (
                batch[i]
                for batch in load_batches()
                for i in rng.permutation(len(batch))
            ):
                active_z = z.take(indices, axis=0)
                active_sqrt_n = sqrt_n.take(indices, axis=0)
                weights = self._leader(active_z, active_sqrt_n)
                log_probs = log_softmax(values @ weights)
                losses.append(-float(log_probs[label]))
                gradient = np.outer(
                    values, np.exp(log_probs) - (np.arange(classes) == label)
                )
                sqrt_n[indices] = new_sqrt_n = np.sqrt(active_sqrt_n**2 + gradient**2)
                z[indices] = (
                    active_z
                    + gradient
                    - (new_sqrt_n - active_sqrt_n) / self.alpha * weights
                )
            loss = sum(losses) / max(len(losses), 1)
            if prev_loss - loss < self.tolerance:
                break
            prev_loss = loss
        for label in range(classes):
            z[:, label] = self._leader(z[:, label], sqrt_n[:, label])
        return z

    def _leader(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative linearized loss plus the penalties.

        As in the paper, `z` is the sum of adjusted gradients and n is the sum of squared gradients.
        """
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out `logits` (Guo et al., ICML 2017), or 1 if empty.

    As in Platt scaling, the targets are smoothed with a pseudocount of one error, so that an error-free
    sample does not make the model overconfident.
    """
    n_rows, n_classes = logits.shape
    if not n_rows or n_classes < 2:
        return 1.0
    smoothing = 1 / (n_rows + 2)
    targets = np.where(
        np.arange(n_classes) == labels[:, None],
        1 - smoothing,
        smoothing / (n_classes - 1),
    )
    temperatures = np.geomspace(0.02, 50, 400)
    return float(
        min(
            temperatures,
            key=lambda temperature: -(
                targets * log_softmax(logits / temperature)
            ).sum(),
        )
    )
