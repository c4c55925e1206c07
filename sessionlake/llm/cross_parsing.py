"""Cross-parsing: cut a text into the longest phrases that occur in a sample of each language.

The suffix automaton of a sample recognises exactly the substrings of the
sample.  It is kept as one table from state and letter to the next state; where
a phrase can't go on, the table leads to the start of the next phrase and marks
the break.  So a text costs one look-up for each letter and language, done for
many pieces of text at a time.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

#: Letters after which a parse starts anew, so that a long text fills many lanes.
PIECE = 256
_BREAK = np.uint32(1 << 31)


def suffix_automaton(codes: list[int], letters: int) -> np.ndarray:
    """Table of the automaton of ``codes``: next state times ``letters``, with the top bit set at a phrase break."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for c in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] != length[p] + 1:
                twin = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = twin
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
                q = twin
            link[new] = q
        last = new
    # one more state follows a letter that the sample lacks: such a letter is a phrase by itself
    lone = len(moves) * letters
    table = np.full((len(moves) + 1, letters), lone, np.uint32)
    for c, to in moves[0].items():
        table[:, c] = to * letters
    table[1:] |= _BREAK
    for state, row in enumerate(moves):
        for c, to in row.items():
            table[state, c] = to * letters
    return table.ravel()


class LetterCodes:
    """Codes from 1 to ``CODES`` for the letters of the samples; 0 is a gap between words, the last an unknown letter.

    If there are more letters than codes, the rarer ones take two codes each, a
    leading one that no other letter has by itself and any second one.  So up to
    ``CODES`` squared letters are told apart, and tables stay narrow.
    """

    CODES = 253

    def __init__(self, samples: list[str]):
        counts = Counter(c for s in samples for c in s.lower() if c.isalpha())
        known = sorted(sorted(counts), key=counts.get, reverse=True)[:self.CODES**2]
        leading = max(0, -(-(len(known) - self.CODES) // (self.CODES - 1)))
        single = min(len(known), self.CODES - leading)
        self.count = min(len(known), self.CODES) + 2
        self.table = np.fromiter((self.count - 1 if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint8, 0x110000)
        self.table[[ord(c) for c in known[:single]]] = range(1, single + 1)
        self.second = np.zeros(0x110000 if leading else 0, np.uint8)
        for i, c in enumerate(known[single:]):
            self.table[ord(c)] = single + 1 + i // self.CODES
            self.second[ord(c)] = 1 + i % self.CODES

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all texts in lower case, with one gap for each run of other characters, and where texts begin."""
        lower = [t.lower() + "\n" for t in texts]
        letters = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.table[letters]
        begins = np.concatenate(([0], np.cumsum([len(t) for t in lower])))
        if len(self.second):
            second = self.second[letters]
            places = np.concatenate(([0], np.cumsum(1 + (second > 0))))
            codes = np.repeat(codes, np.diff(places))
            codes[places[1:][second > 0] - 1] = second[second > 0]
            begins = places[begins]
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0
        return codes[keep], np.concatenate(([0], np.cumsum(keep)))[begins]


class LanguageModel:
    """Suffix automata of one text sample for each language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.codes = LetterCodes(list(samples.values()))
        sample_codes = [self.codes.encode([samples[name]])[0].tolist() for name in self.languages]
        # each language's table has a column for each code of its own sample, and one for all others
        self.columns, self.tables = [], []
        for c in sample_codes:
            own = np.unique(c)
            column = np.full(self.codes.count, len(own), np.uint8)
            column[own] = range(len(own))
            self.columns.append(column)
            self.tables.append(suffix_automaton(column[c].tolist(), len(own) + 1))
        self.phrase_bits = np.array([np.log2(max(len(c), 2)) for c in sample_codes])

    def parts(self) -> dict:
        """The model as plain values, to send to tasks."""
        return vars(self) | {"codes": vars(self.codes)}

    @classmethod
    def from_parts(cls, parts: dict) -> LanguageModel:
        model, model_codes = cls.__new__(cls), LetterCodes.__new__(LetterCodes)
        vars(model_codes).update(parts["codes"])
        vars(model).update(parts | {"codes": model_codes})
        return model

    def costs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text's phrases in each language, and the number of letters and gaps in each text."""
        codes, begins = self.codes.encode(texts)
        sizes = np.diff(begins)
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        start = begins[owner] + PIECE * (np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner])
        length = np.minimum(PIECE, begins[owner + 1] - start)
        order = np.argsort(-length, kind="stable")
        start, owner = start[order], owner[order]
        active = np.searchsorted(-length[order], -np.arange(PIECE))  # pieces that have a letter at each place
        phrases = np.zeros((len(texts), len(self.languages)))
        for k, (table, column) in enumerate(zip(self.tables, self.columns)):
            own = column.astype(np.uint32)[codes]
            state, breaks = np.zeros(len(start), np.uint32), np.ones(len(start), np.uint32)
            for place in range(PIECE):
                n = active[place]
                if not n:
                    break
                step = table[state[:n] + own[start[:n] + place]]
                breaks[:n] += step >> np.uint32(31)
                np.bitwise_and(step, ~_BREAK, out=state[:n])
            phrases[:, k] = np.bincount(owner, breaks, len(texts))
        return phrases * self.phrase_bits, sizes

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Cheapest language and confidence of each text; ``und`` and 0 for a text without a letter, or without languages."""
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        bits, sizes = self.costs(texts)
        ranked = np.sort(bits, axis=1)
        second = ranked[:, 1] if bits.shape[1] > 1 else sizes * self.phrase_bits[0]
        with np.errstate(divide="ignore", invalid="ignore"):
            score = np.where(sizes > 0, np.clip(1 - ranked[:, 0] / second, 0, 1), 0.0)
        best = bits.argmin(axis=1)
        return [self.languages[b] if n else "und" for b, n in zip(best, sizes)], score
