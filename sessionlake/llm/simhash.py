"""SimHash fingerprints of whole texts, as a vectorised function over word shingles."""

from __future__ import annotations

import numpy as np
import xxhash

from sessionlake.llm.text import Words

#: Rows whose byte counters are added before they could overflow.
_RUN = 255
_ONES = np.uint64(0x0101010101010101)


def fingerprints(texts: list[bytes], shingle_words: int, seed: int = 42) -> np.ndarray:
    """64-bit SimHash of each text; zero for a text without words.

    Bit ``b`` is 1 if it is set in more than half of the XXH64 hashes of the
    text's shingles.  A text with fewer words than a shingle is one shingle.
    """
    words = Words(texts, lower=True)
    counts = words.counts
    sizes = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    before = np.concatenate(([0], np.cumsum(sizes)))
    if not before[-1]:
        return np.zeros(len(texts), np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    head = words.first[owner] + np.arange(before[-1]) - before[owner]
    tail = np.minimum(head + shingle_words, words.first[owner + 1]) - 1
    data, digest = words.data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], seed) for a, b in
                          zip(words.starts[head].tolist(), words.ends[tail].tolist())), np.uint64, len(head))
    return _majority(hashes, before, sizes)


def _majority(hashes: np.ndarray, before: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each text, the bits set in over half of ``hashes[before[t]:before[t + 1]]``.

    Eight bits are counted at once in the bytes of a 64-bit sum.
    """
    filled = np.flatnonzero(sizes)
    runs = -(-sizes[filled] // _RUN)
    text_of_run = np.repeat(np.arange(len(filled)), runs)
    first_run = np.cumsum(runs) - runs
    cuts = before[filled][text_of_run] + _RUN * (np.arange(len(text_of_run)) - first_run[text_of_run])
    out = np.zeros(len(sizes), np.uint64)
    for bit in range(8):
        partial = np.add.reduceat((hashes >> np.uint64(bit)) & _ONES, cuts)
        ones = np.add.reduceat(partial.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        over = (2 * ones > sizes[filled][:, None]).astype(np.uint8)
        out[filled] |= np.ascontiguousarray(over).view(np.uint64).ravel() << np.uint64(bit)
    return out
