"""The scaled forward-backward algorithm, vectorised over a batch of variable-length Markov chains."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wattloom.llm.batches import lengths_to_offsets, ranges


@dataclass(frozen=True)
class Posteriors:
    """State posteriors (states x elements, time-major), expected transition counts and the log of the total weight."""

    states: np.ndarray
    transitions: np.ndarray
    log_total: float


class ChainBatch:
    """Chains packed in time-major order: all first elements, then all second elements, and so on, longest chain first.

    Each time step is then a single matrix product over a contiguous slice. ``values[chains.order]`` permutes
    elements from chain-major to time-major order, and ``values[chains.place]`` is the inverse.
    """

    def __init__(self, lengths: np.ndarray):
        length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
        step_offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        self.steps = list(pairwise(step_offsets.tolist()))
        self.place = step_offsets[ranges(0, lengths)] + np.repeat(length_rank, lengths)
        self.order = np.empty_like(self.place)
        self.order[self.place] = np.arange(len(self.place))

    def forward(
        self, start: np.ndarray, transition: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward vectors, normalised to sum to 1, and their scaling factors.

        The product of the scaling factors along a chain is its total weight.
        """
        alpha = np.empty(weights.shape)
        scale = np.empty(weights.shape[1])
        prior = start[:, None]
        for begin, end in self.steps:
            joint = prior[:, : end - begin] * weights[:, begin:end]
            scale[begin:end] = total = joint.sum(axis=0)
            joint /= total
            alpha[:, begin:end] = joint
            prior = transition.T @ joint
        return alpha, scale

    def posteriors(
        self, start: np.ndarray, transition: np.ndarray, weights: np.ndarray
    ) -> Posteriors:
        state_probs, scale = self.forward(start, transition, weights)
        pair_weights = np.zeros_like(transition)
        backward_message = np.empty((len(start), 0))
        for begin, end in reversed(self.steps):
            continuing_probs = state_probs[:, begin : begin + backward_message.shape[1]]
            pair_weights += continuing_probs @ backward_message.T
            beta = transition @ backward_message
            continuing_probs *= beta
            backward_message = weights[:, begin:end] / scale[begin:end]
            backward_message[:, : beta.shape[1]] *= beta
        return Posteriors(
            state_probs, pair_weights * transition, float(np.log(scale).sum())
        )
