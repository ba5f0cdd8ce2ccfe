"""Marginals of word tags against sums over all tag sequences of short texts."""

import itertools

import numpy as np

from tripgraph.llm.toxicity import marginals


def test_marginals_equal_sums_over_all_tag_sequences():
    rng = np.random.default_rng(5)
    lengths = np.array([3, 1, 6, 2])
    emission, transition = rng.normal(0, 2, lengths.sum()), rng.normal(0, 1, (2, 2))
    toxic, same = marginals(emission, lengths, transition)
    first = 0
    for n in lengths:
        weights = {
            tags: np.exp(
                sum(emission[first + i] for i in range(n) if tags[i])
                + sum(transition[a, b] for a, b in itertools.pairwise(tags))
            )
            for tags in itertools.product((0, 1), repeat=int(n))
        }
        total = sum(weights.values())
        for i in range(n):
            assert np.isclose(toxic[first + i], sum(w for t, w in weights.items() if t[i]) / total)
            if i:
                assert np.isclose(same[first + i], sum(w for t, w in weights.items() if t[i] == t[i - 1]) / total)
        first += n
    assert [len(x) for x in marginals(np.empty(0), np.empty(0, int), transition)] == [0, 0]
