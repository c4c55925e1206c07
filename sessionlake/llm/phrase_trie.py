"""Counting phrases of up to three words in a HAT-trie that spills sorted runs, and merging those runs.

A trie starts as one hash container.  One that grows too large bursts into two,
each for a range of first words.  When all containers of a task together hold
too many phrases, the largest are written out as sorted runs and forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sessionlake.llm.text import mix, slice_hashes

#: Words in a phrase at most, as a phrase is three word ids of 21 bits in one number.
MAX_WORDS = 3
BITS = 21
#: Phrases in a container before it bursts, and in all containers of a task before it spills.
BURST = 125_000
HELD = 1_000_000
#: Different words that a trie knows before it spills everything and starts anew.
WORDS = 250_000
#: Bytes of text counted at a time.
WINDOW = 1_000_000
#: Partitions over which the phrases that start with the same two words are spread.
SPREAD = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_GAP, _CUT = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _GAP
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _CUT


class Container:
    """Phrases and their counts; new ones wait until they are worth hashing together with the old."""

    def __init__(self, low: int, keys: np.ndarray, counts: np.ndarray):
        self.low, self.keys, self.counts = low, [keys], [counts]
        self.hashed = self.size = len(keys)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        self.size += len(keys)
        if self.size > 2 * max(self.hashed, BURST // 8):
            self.merge()

    def merge(self) -> None:
        if len(self.keys) > 1:
            keys = np.concatenate(self.keys)
            # with a hash of our own, as Arrow's has many collisions for such numbers
            table = pa.table({"hash": mix(keys.view(np.uint64)), "key": keys, "n": np.concatenate(self.counts)})
            table = table.group_by(["hash", "key"], use_threads=False).aggregate([("n", "sum")])
            self.keys, self.counts = [table["key"].to_numpy()], [table["n_sum"].to_numpy()]
        self.hashed = self.size = len(self.keys[0])

    def burst(self) -> list[Container]:
        """Two containers in place of this one, cut between two first words; itself if it has only one."""
        keys, counts = self.keys[0], self.counts[0]
        first = keys >> 2 * BITS
        cut = int(np.median(first))
        cut += cut == first.min()
        upper = first >= cut
        if not upper.any():
            return [self]
        return [Container(self.low, keys[~upper], counts[~upper]), Container(cut, keys[upper], counts[upper])]


class PhraseTrie:
    """Counts of the phrases of one language."""

    def __init__(self) -> None:
        self.reset()

    def reset(self) -> None:
        self.ids: dict[bytes, int] = {}
        self.hashes = [np.zeros(1, np.uint64)]
        self.containers = [Container(0, np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def _ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Numbers of words from 1; each different word of the window is looked up once."""
        hashes, first, which = np.unique(slice_hashes(data, starts, ends), return_index=True, return_inverse=True)
        text, ids, known = data.tobytes(), self.ids, len(self.ids)
        numbers = np.fromiter((ids.setdefault(text[a:b], len(ids) + 1) for a, b in
                               zip(starts[first].tolist(), ends[first].tolist())), np.int64, len(first))
        new = hashes[numbers > known]
        self.hashes.append(new[np.argsort(numbers[numbers > known])])
        return numbers[which]

    def add(self, text: bytes) -> None:
        """Count the phrases of ``text``, a window at a time; it must end with a cut."""
        data = _LOWER[np.frombuffer(text, np.uint8)]
        kind = _KIND[data]
        start = piece = 0
        last_ids = last_pieces = np.zeros(0, np.int64)
        while start < len(data):
            end = min(start + WINDOW, len(data))
            while kind[end - 1] == 0:  # not inside a word
                end += 1
            inside = np.concatenate(([False], kind[start:end] == 0))
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            starts, ends = edges[::2], edges[1::2]
            pieces = piece + np.cumsum(kind[start:end] == _CUT)
            ids = np.concatenate((last_ids, self._ids(data[start:end], starts, ends)))
            pieces_of = np.concatenate((last_pieces, pieces[starts]))
            self._count(ids, pieces_of, len(last_ids))
            last_ids, last_pieces = ids[1 - MAX_WORDS:], pieces_of[1 - MAX_WORDS:]
            start, piece = end, int(pieces[-1])

    def _count(self, ids: np.ndarray, pieces: np.ndarray, old: int) -> None:
        """Count the phrases that lie in one piece and end after the first ``old`` words."""
        found = []
        for n in range(1, MAX_WORDS + 1):
            first = max(0, old - n + 1)
            size = max(0, len(ids) - n + 1 - first)
            keys = np.zeros(size, np.int64)
            for k in range(n):
                keys |= ids[first + k:first + k + size] << (MAX_WORDS - 1 - k) * BITS
            found.append(keys[pieces[first:first + size] == pieces[first + n - 1:first + n - 1 + size]])
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        cuts = np.searchsorted(keys, [c.low << 2 * BITS for c in self.containers[1:]])
        grown = []
        for container, k, n in zip(self.containers, np.split(keys, cuts), np.split(counts, cuts)):
            container.add(k, n)
            grown += container.burst() if container.size == container.hashed > BURST else [container]
        self.containers = grown

    def spill(self, containers: list[Container], parts: int) -> Iterator[tuple[int, bytes]]:
        """Write containers out as runs: a partition's number and its phrases in the order of their words.

        Neighbours in that order start alike, so that runs compress well.
        """
        words = pa.array([None, *self.ids], pa.binary()).cast(pa.string())
        rank = np.zeros(len(words), np.int64)
        rank[pc.sort_indices(words, null_placement="at_start").to_numpy()] = np.arange(len(words))
        hashes = np.concatenate(self.hashes)
        self.hashes = [hashes]
        for container in containers:
            container.merge()
            keys, counts = container.keys[0], container.counts[0]
            ids = [keys >> (MAX_WORDS - 1 - k) * BITS & (1 << BITS) - 1 for k in range(MAX_WORDS)]
            part = (mix(hashes[ids[0]] + mix(hashes[ids[1]])) + hashes[ids[2]] % np.uint64(SPREAD)) % np.uint64(parts)
            order = np.lexsort((rank[ids[0]] << 2 * BITS | rank[ids[1]] << BITS | rank[ids[2]], part))
            phrase = pc.binary_join_element_wise(*[words.take(pa.array(i[order])) for i in ids], " ", null_handling="skip")
            size = pa.array(np.sum([i[order] > 0 for i in ids], axis=0).astype(np.int8))
            run = pa.record_batch({"phrase": phrase, "words": size, "n": pa.array(counts[order])})
            part = part[order]
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    yield int(part[a]), _packed(run.slice(a, b - a))
            container.__init__(container.low, np.zeros(0, np.int64), np.zeros(0, np.int64))


def _packed(run: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, run.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(run)
    return sink.getvalue().to_pybytes()


def phrase_runs(texts: Iterator[tuple[str, bytes]], parts: int) -> Iterator[tuple[int, str, bytes]]:
    """Count phrases of ``(language, text)`` pairs; yields runs as ``(partition, language, run)``."""
    tries: dict[str, PhraseTrie] = {}
    for lang, text in texts:
        trie = tries.setdefault(lang, PhraseTrie())
        trie.add(text)
        if len(trie.ids) > WORDS:
            yield from ((part, lang, run) for part, run in trie.spill(trie.containers, parts))
            trie.reset()
        held = sum(c.size for t in tries.values() for c in t.containers)
        if held > HELD:
            largest = sorted((c.size for t in tries.values() for c in t.containers), reverse=True)
            least = largest[int(np.searchsorted(np.cumsum(largest), held / 2))]
            for name, t in tries.items():
                yield from ((part, name, run) for part, run in
                            t.spill([c for c in t.containers if c.size >= least], parts))
    for lang, trie in tries.items():
        yield from ((part, lang, run) for part, run in trie.spill(trie.containers, parts))


def merge_runs(runs: pa.Table, least: int) -> pa.Table:
    """Add up the runs of one partition and language; keeps phrases that occur ``least`` times.

    A row without a phrase holds the number of all words.
    """
    tables = [pa.ipc.open_stream(run.as_buffer()).read_all() for run in runs["run"]]
    total = pa.concat_tables(tables).group_by(["phrase", "words"], use_threads=False).aggregate([("n", "sum")])
    all_words = pc.sum(total.filter(pc.field("words") == 1)["n_sum"]).as_py() or 0
    kept = total.filter(pc.field("n_sum") >= least)
    return pa.table({
        "lang": pa.array([runs["lang"][0].as_py()] * (len(kept) + 1), pa.string()),
        "phrase": pa.chunked_array([*kept["phrase"].chunks, pa.array([None], pa.string())]),
        "words": pa.chunked_array([*kept["words"].cast(pa.int32()).chunks, pa.array([0], pa.int32())]),
        "n": pa.chunked_array([*kept["n_sum"].chunks, pa.array([all_words])]),
    })
