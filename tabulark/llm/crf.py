"""A linear-chain conditional random field with binary tags (Lafferty et al. 2001).

The score of a tag sequence is the sum of the ``emission`` of each tagged token, plus ``coupling``
for each pair of adjacent tagged tokens. With binary tags, this can express any transition weights.
Chains are concatenated in one array, with a mask marking the tokens that continue the previous
token's chain (``is_continuation``, stored as ``TaggedChains.follows``).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MESSAGE_TOLERANCE = 1e-10
_LOSS_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 8


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


@dataclass(frozen=True)
class Posterior:
    """Each token's forward log-odds and its probability of being tagged given the whole chain."""

    forward: np.ndarray
    marginals: np.ndarray


def forward_backward(
    emissions: np.ndarray, is_continuation: np.ndarray, coupling: float
) -> Posterior:
    """Compute the posterior marginals for every token in every chain."""
    forward = _forward_messages(emissions, is_continuation, coupling)
    backward = _forward_messages(
        emissions[::-1], np.roll(is_continuation, -1)[::-1], coupling
    )[::-1]
    return Posterior(forward, sigmoid(forward + backward - emissions))


def _forward_messages(
    emissions: np.ndarray, is_continuation: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute each token's log-odds given its chain up to and including that token.

    The recurrence is vectorized over all tokens and reapplied wherever its input has changed. A
    token's influence decays geometrically, so a few iterations suffice for any chain length.
    """
    log_odds = emissions.copy()
    is_continuation = np.append(is_continuation, False)
    stale = np.flatnonzero(is_continuation)
    while len(stale):
        updated = emissions[stale] + np.log1p(
            np.expm1(coupling) * sigmoid(log_odds[stale - 1])
        )
        has_changed = np.abs(updated - log_odds[stale]) > _MESSAGE_TOLERANCE
        log_odds[stale] = updated
        stale = stale[has_changed] + 1
        stale = stale[is_continuation[stale]]
    return log_odds


@dataclass(frozen=True)
class TaggedChains:
    """Training data. Token ``t`` has ``features[words[t]]`` and sample weight ``weights[t]``."""

    features: np.ndarray
    words: np.ndarray
    follows: np.ndarray
    tags: np.ndarray
    weights: np.ndarray

    def loss(
        self, parameters: np.ndarray, l2_penalty: float
    ) -> tuple[float, np.ndarray]:
        """Return the L2-regularized negative log-likelihood and its gradient.

        ``parameters`` holds the feature weights, followed by the bias and the coupling.
        """
        bias, coupling = parameters[-2:]
        emissions = parameters[self.features].sum(axis=1)[self.words] + bias
        posterior = forward_backward(emissions, self.follows, coupling)
        pairs = self.tags & np.roll(self.tags, 1) & self.follows
        token_nll = (
            np.logaddexp(0, posterior.forward)
            - self.tags * emissions
            - pairs * coupling
        )

        errors = self.weights * (posterior.marginals - self.tags)
        word_errors = np.bincount(self.words, errors, len(self.features))
        gradient = l2_penalty * parameters
        gradient += np.bincount(
            self.features.ravel(),
            np.repeat(word_errors, self.features.shape[1]),
            len(parameters),
        )
        prev_tagged_prob = (
            sigmoid(np.roll(posterior.forward, 1) + coupling) * self.follows
        )
        gradient[-2:] += errors.sum(), self.weights @ (
            posterior.marginals * prev_tagged_prob - pairs
        )
        return (
            self.weights @ token_nll + l2_penalty * parameters @ parameters / 2,
            gradient,
        )


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int
) -> np.ndarray:
    """Return the minimizer of a strictly convex loss, running L-BFGS until the loss converges."""
    parameters = np.zeros(size)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_fn(parameters)
    while gradient.any():
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= np.dot(*history[-1]) / (history[-1][1] @ history[-1][1])
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        step = direction / max(1, np.abs(direction).max())
        while (trial := loss_fn(parameters + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        parameters = parameters + step
        if loss - trial[0] <= _LOSS_TOLERANCE * max(loss, 1):
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return parameters
