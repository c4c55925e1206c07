"""Vectorised access to the words of Arrow text columns, used inside tasks.

A word is a maximal run of characters other than the ASCII white space
``\\x20`` and ``\\x09`` to ``\\x0D``.  These bytes never occur inside a longer
UTF-8 sequence, so words are found on the raw bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one numpy pass handles; temporary arrays take about 40 times as much.
PASS_BYTES = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C13  # odd, 3 modulo 8: its powers keep nearly all 64 bits apart
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def text_passes(batches: Iterator[pa.RecordBatch], column: str = "text",
                pass_bytes: int = PASS_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about ``pass_bytes`` of text; a longer text comes alone.

    Yields each slice with the UTF-8 bytes of its texts (null: empty).
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]) \
            if len(texts) else np.zeros(0, np.int64)
        start = size = 0
        for i, n in enumerate(sizes.tolist()):
            if i > start and size + n > pass_bytes:
                yield batch.slice(start, i - start), texts.slice(start, i - start).to_pylist()
                start, size = i, 0
            size += n
        if len(texts) > start:
            yield batch.slice(start), texts.slice(start).to_pylist()


class Words:
    """The words of several texts in one buffer, each followed by exactly one space.

    ``data`` holds the bytes (``A`` to ``Z`` in lower case if asked), word ``i``
    is ``data[starts[i]:ends[i]]``, and text ``t`` owns the words
    ``first[t]`` to ``first[t + 1] - 1``.  A run of words is therefore one slice.
    """

    def __init__(self, texts: list[bytes], lower: bool = False):
        raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        inside = ~_SPACE[raw]
        keep = inside.copy()
        keep[1:] |= inside[:-1]
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        space = keep & ~inside
        spaces_before = np.concatenate(([0], np.cumsum(space)))
        data = raw[keep]
        gaps = ~inside[keep]
        data = _LOWER[data] if lower else data.copy()
        data[gaps] = 0x20
        self.data = data
        self.ends = np.flatnonzero(gaps)
        self.starts = np.concatenate(([0], self.ends[:-1] + 1)) if len(self.ends) else self.ends
        self.first = spaces_before[bounds]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal for equal words in any task."""
        return slice_hashes(self.data, self.starts, self.ends)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base & (2**64 - 1)))
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of ``data[start:end]`` for all slices at once, from running sums."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 2**64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` word hashes; run ``i`` starts at word ``i``."""
    m = len(words) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    h = words[:m].copy()
    for k in range(1, n):
        h = mix(h * np.uint64(0x9DDFEA08EB382D69) + words[k:k + m])
    return h


_MARKS = bytes(c if c > 127 or chr(c).isalnum() else 0x20 for c in range(256))


def plain_words(texts: list[bytes]) -> Words:
    """Words in lower case without ASCII punctuation, which separates them like white space."""
    return Words([t.decode().lower().encode().translate(_MARKS) for t in texts])
