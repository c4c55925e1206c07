"""Encode whole texts with a public tokenizer, one distinct word at a time."""

from __future__ import annotations

import re
import string
import sys
from array import array
from types import ModuleType
from unicodedata import normalize

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Words whose ids a Python worker remembers.  When half of them are new, the older half goes, so common words stay.
REMEMBERED_WORDS = 800_000

#: Words that show how a tokenizer treats letters: ASCII alone, and with Latin, Greek and Cyrillic ones.
_PROBES = ["A", "the", "Zyxwvut", "unbelievableness", "QqQ"]
_FAR_PROBES = ["É", "ñandú", "Straße", "ΛΌΓΟΣ", "Щёлочь", "œuvrÆ"]
#: Punctuation, which often ends a word.
_MARKS = string.punctuation.encode()


def _letter_forms(last: int) -> dict[int, str]:
    """Each letter up to a code point, in lower case as byte-level models spell it.

    Left out are letters that Unicode's composed form replaces, and those with a mark of their own in lower case.
    """
    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    return {ord(c): spell(c.lower())[0][0] for c in map(chr, range(last + 1))
            if c.isalpha() and len(c.lower()) == 1 and normalize("NFC", c) == c}


class _Ids(dict):
    """Ids of words, which are looked for when a word is first asked for."""

    def __init__(self, find):
        self._find = find

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self._find(word)
        return ids


class WordEncoder:
    """Encode texts with a tokenizer that drops white space and treats words apart.

    Such a tokenizer gives a text the ids of its white-space separated words, so
    each distinct word is encoded once and remembered.  Words of letters go
    straight to the tokenizer's model if it takes them in lower case.  If it
    cuts punctuation off, such a word with punctuation at its end is the word
    without it, which is often known already.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._whole("a  b\n") != self._whole("a") + self._whole("b"):
            raise ValueError("the tokenizer keeps white space; its texts can't be encoded word by word")
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._code = "H" if self.dtype is np.uint16 else "I"
        self._tokenize = self.tokenizer.model.tokenize
        self._forms = _letter_forms(0x52F)
        direct, far = (all(self._whole(w) == self._model(w) for w in probes) for probes in (_PROBES, _FAR_PROBES))
        letters = "".join(map(chr, self._forms)) if far else string.ascii_letters
        self._of_letters = re.compile(f"[{letters}]+" if direct else "(?!)").fullmatch
        ends = [chr(mark) for mark in _MARKS] + [_MARKS.decode()]
        apart = all(self._whole(w + e) == self._whole(w) + self._whole(e) for w in _PROBES for e in ends)
        self._marks = _MARKS if apart else b""
        self._known, self._older = _Ids(self._find), {}

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model(self, word: str) -> list[int]:
        return [t.id for t in self._tokenize(word.translate(self._forms))]

    def _find(self, word: bytes) -> bytes:
        """The ids of a word that isn't among the newer ones."""
        ids = self._older.get(word)
        if ids is None:
            core = word.rstrip(self._marks)
            letters = core.decode()
            if not self._of_letters(letters):
                ids = array(self._code, self._whole(word.decode())).tobytes()
            elif len(core) < len(word):
                ids = self._known[core] + self._known[word[len(core):]]
            else:
                ids = array(self._code, self._model(letters)).tobytes()
        return ids

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as bytes of ``dtype``."""
        if len(self._known) > REMEMBERED_WORDS // 2:
            self._older, self._known = self._known, _Ids(self._find)
        ids = self._known.__getitem__
        return [b"".join(map(ids, t.split())) for t in texts]


def encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer definition, kept by the Python worker from task to task."""
    kept = sys.modules.setdefault("sessionlake_encoders", ModuleType("sessionlake_encoders")).__dict__
    if definition not in kept:
        kept[definition] = WordEncoder(definition)
    return kept[definition]
