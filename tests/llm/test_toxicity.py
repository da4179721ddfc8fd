"""The chain field's marginals against sums over all state sequences, and across long texts."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from faultline.llm import toxicity


def plain_marginals(field: toxicity.Field, emission: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    chance, pairs, total = np.zeros(len(emission)), np.zeros((2, 2)), 0.0
    for states in itertools.product((0, 1), repeat=len(emission)):
        steps = list(zip(states, states[1:]))
        weight = np.exp(emission @ np.array(states) + sum(field.steps[s] for s in steps))
        total += weight
        chance += weight * np.array(states)
        for s in steps:
            pairs[s] += weight
    return chance / total, pairs / total


@pytest.mark.parametrize("piece", [2, 3, 64])
def test_marginals_equal_sums_over_all_sequences(monkeypatch, piece):
    monkeypatch.setattr(toxicity, "PIECE", piece)
    rng = np.random.default_rng(1)
    field = toxicity.Field(steps=rng.normal(size=(2, 2)))
    sizes = np.array([0, 1, 7, 3, 0, 10, 6])
    emission = rng.normal(size=sizes.sum())
    chance, pairs = field.marginals(emission, sizes)
    want = [plain_marginals(field, part) for part in np.split(emission, np.cumsum(sizes)[:-1]) if len(part)]
    assert np.allclose(chance, np.concatenate([c for c, _ in want]))
    assert np.allclose(pairs, sum(p for _, p in want))


def test_long_texts_have_no_breaks():
    field = toxicity.Field(steps=np.array([[1.0, -3.0], [-3.0, 1.0]]))
    emission = np.full(1000, -1.0)
    emission[500:520] = 1.0  # around a multiple of the piece's length, 512
    chance = field.marginals(emission, [1000])[0]
    shifted = field.marginals(np.roll(emission, 17), [1000])[0]
    assert np.allclose(np.roll(chance, 17)[100:900], shifted[100:900]) and chance[505:515].min() > 0.9


def test_one_kind_of_label_teaches_nothing():
    for is_toxic in (True, False):
        assert not toxicity.fit([("a b c", is_toxic)] * 5).weights.any()
    assert not toxicity.fit([]).weights.any()
