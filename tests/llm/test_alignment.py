"""Edited copies whose changes lie close together."""

import numpy as np

from sessionlake.llm.alignment import matched_words


def test_words_beyond_a_changed_stretch_count():
    item, around = np.arange(1, 26), np.arange(100, 140)
    for first in range(22):
        copy = item.copy()
        copy[first:first + 4] = 99
        assert matched_words(item, np.concatenate((around, copy, around)), 20) == 21


def test_random_changes_keep_the_other_words():
    rng = np.random.default_rng(3)
    for size in rng.integers(15, 60, 300):
        item = np.arange(1, size + 1)
        copy = item.copy()
        copy[rng.choice(size, size // 5, replace=False)] = 99
        assert matched_words(item, np.concatenate(([0] * 70, copy, [0] * 70)), 0.8 * size) == size - size // 5
