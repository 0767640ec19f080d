"""The field of mentions against sums over all labellings, and what it learns."""

from itertools import product

import numpy as np
import pytest

from lakehold.llm.personal_data import KINDS, MentionField, MentionModel, fit

LABELS = len(KINDS) + 1


def _enumerated(model, looks, chain, skips, known):
    """Label chances, followers and agreeing skip edges, by every labelling of the mentions."""
    chance, follow = np.zeros((len(looks), LABELS)), np.zeros((LABELS, LABELS))
    same = total = 0.0
    own = looks @ model.looks
    for labels in product(range(LABELS), repeat=len(looks)):
        if any(k not in (-1, y) for k, y in zip(known, labels, strict=True)):
            continue
        alike = sum(labels[a] == labels[b] for a, b in skips)
        weight = np.exp(sum(own[i, y] for i, y in enumerate(labels)) + model.skip * alike
                        + sum(model.chain[labels[a], labels[b]] for a, b in chain))
        total, same = total + weight, same + weight * alike
        chance[range(len(looks)), labels] += weight
        for a, b in chain:
            follow[labels[a], labels[b]] += weight
    return chance / total, follow / total, same / total


@pytest.mark.parametrize("chain, skips, close", [
    ([(0, 1), (1, 2), (2, 3)], [], 1e-4),
    ([(0, 1), (2, 3)], [(1, 3)], 1e-4),              # two documents' worth of chain, no circle
    ([(0, 1), (1, 2), (2, 3)], [(0, 3)], 0.05),      # a circle: message passing is approximate
])
@pytest.mark.parametrize("known", [[-1, -1, -1, -1], [-1, 4, -1, -1]])
def test_chances_match_enumeration(chain, skips, close, known):
    rng = np.random.default_rng(3)
    model = MentionModel(rng.normal(size=(3, LABELS)), rng.normal(size=(LABELS, LABELS)) / 2, 1.5)
    looks = rng.normal(size=(4, 3))
    field = MentionField(looks, chain, skips)
    chance = field.settle(model, np.array(known), rounds=60)
    follow, same = field.agreement(model)
    want = _enumerated(model, looks, chain, skips, known)
    assert np.abs(chance - want[0]).max() < close
    assert np.abs(follow - want[1]).max() < close
    assert abs(same - want[2]) < close


def test_all_weights_are_learned_from_labels():
    """Pairs of distant mentions share a label that only one of them shows."""
    rng = np.random.default_rng(4)
    labels, looks, chain, skips = [], [], [], []
    for at in range(0, 1200, 3):
        kind = int(rng.integers(1, 3))
        labels += [kind, 0, kind]
        looks += [[1, kind == 1, kind == 2, 0], [1, 0, 0, 1], [1, 0, 0, 0]]
        chain += [(at, at + 1), (at + 1, at + 2)]
        skips.append((at, at + 2))
    labels, looks = np.array(labels), np.array(looks, float)
    model = fit(labels, MentionField(looks, chain, skips))
    assert model.skip > 1
    unknown = np.full(len(labels), -1)
    assert (MentionField(looks, chain, skips).settle(model, unknown).argmax(1) == labels).mean() > 0.99
    alone = MentionField(looks, chain, []).settle(model, unknown).argmax(1)
    assert (alone == labels).mean() < 0.9


def test_without_examples_only_repetition_counts():
    model = fit(np.zeros(0, np.int64), MentionField(np.zeros((0, 3)), [], []))
    assert not model.looks.any() and not model.chain.any() and model.skip > 0
