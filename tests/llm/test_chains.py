from itertools import product

import numpy as np
import pytest

from wattloom.llm.chains import ChainBatch


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    start = rng.random(3)
    transition = rng.random((3, 3))
    weights = rng.random((3, lengths.sum()))
    state_posteriors = np.zeros_like(weights)
    transition_counts = np.zeros((3, 3))
    log_total = 0.0
    for positions in filter(
        len, np.split(np.arange(lengths.sum()), np.cumsum(lengths))
    ):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        path_weights = (
            start[paths[:, 0]]
            * transition[paths[:, :-1], paths[:, 1:]].prod(1)
            * weights[paths, positions].prod(1)
        )
        log_total += np.log(path_weights.sum())
        np.add.at(
            state_posteriors,
            (paths, positions),
            path_weights[:, None] / path_weights.sum(),
        )
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            path_weights[:, None] / path_weights.sum(),
        )

    chains = ChainBatch(lengths)
    actual = chains.posteriors(start, transition, weights[:, chains.order])
    assert actual.states[:, chains.place] == pytest.approx(state_posteriors)
    assert actual.transitions == pytest.approx(
        transition_counts
    ) and actual.log_total == pytest.approx(log_total)
