"""Find the edited copy of a word sequence in another with Smith-Waterman alignment, and count the words it keeps."""

from __future__ import annotations

import numpy as np

_MATCH, _OTHER = 2, 1
#: The score stands above the diagonal on which the alignment begins in one number, so one maximum carries both.
_SCORE = 1 << 32


def _best_place(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Score of the best local alignment, and where in the passage the whole item would begin and end by it.

    A match gains 2; a changed, missing or added word costs 1.  A whole row of
    the table is filled at once: gaps along it come from a running maximum.
    """
    places = np.arange(len(passage) + 1, dtype=np.int64)
    slope = _OTHER * _SCORE * places
    row = places + len(item)
    best = (0, 0, 0)
    for i, word in enumerate(item, 1):
        step = np.where(passage == word, _MATCH * _SCORE, -_OTHER * _SCORE)
        new = np.maximum(row - _OTHER * _SCORE, 0)
        np.maximum(new[1:], row[:-1] + step, out=new[1:])
        row = np.maximum.accumulate(new + slope) - slope
        row = np.where(row < _SCORE, places + (len(item) - i), row)
        end = int(row.argmax())
        score, begin = divmod(int(row[end]), _SCORE)
        if score > best[0]:
            best = (score, begin - len(item), end + len(item) - i)
    return best


def _common_words(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    row = np.zeros(len(passage) + 1, np.int64)
    for word in item:
        new = row.copy()
        np.maximum(new[1:], row[:-1] + (passage == word), out=new[1:])
        row = np.maximum.accumulate(new)
    return int(row[-1])


def matched_words(item: np.ndarray, passage: np.ndarray, least: float = 1) -> int:
    """Words of the item that its copy in the passage keeps in order; 0 if the passage holds fewer than ``least``.

    The best local alignment tells where the copy lies.  All of the item's words
    count there, also those beyond a changed stretch at which the alignment ends;
    a fifth of the item's length may have been added on each side.
    """
    if np.isin(item, passage).sum() < max(least - 1e-6, 1):
        return 0
    _, begin, end = _best_place(item, passage)
    spare = len(item) // 5
    return _common_words(item, passage[max(begin - spare, 0):end + spare])
