"""Different words keep different counts in a large vocabulary."""

import numpy as np

from sessionlake.llm.backoff_scores import _pair_keys, _word_keys
from sessionlake.llm.text import plain_words


def test_words_and_pairs_do_not_share_keys():
    words = plain_words([" ".join(f"w{i}" for i in range(400_000)).encode()])
    ids, before = _word_keys(words)
    assert len(np.unique(ids)) == len(np.unique(_pair_keys(ids, before))) == 400_000
