"""Words with punctuation at their ends get the tokenizer's own ids."""

import os

import numpy as np
from tokenizers import Tokenizer

from sessionlake.llm import encode


def test_punctuation_is_encoded_as_the_tokenizer_does(monkeypatch):
    monkeypatch.setattr(encode, "REMEMBERED_WORDS", 30)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, encoder = Tokenizer.from_str(definition), encode.WordEncoder(definition)
    words = ["word", "Don't", "it's", "x", "café", "é", "12", "a1", "…", "«q»", "A-B", "", "(see", "'s"]
    ends = ["", ".", ",", "...", "?!", ").", ".)́", ":;", "…", "'s.", "!!"]
    texts = [w + e for w in words for e in ends] + [" ".join(w + e for e in ends) for w in words]
    for _ in range(2):
        found = [np.frombuffer(ids, encoder.dtype).tolist() for i in range(0, len(texts), 7)
                 for ids in encoder.encode([t.encode() for t in texts[i:i + 7]])]
        assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_letters_need_the_model_alone():
    """Words of Latin, Greek and Cyrillic letters, also before punctuation, skip the tokenizer's slower steps."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, encoder = Tokenizer.from_str(definition), encode.WordEncoder(definition)
    words = [f"a{chr(c)}{chr(c)}b{chr(c)}" for c in range(0xC0, 0x530) if chr(c).isalpha() and chr(c) not in "\u0130\u0374"]
    encoder.encode([b"&& , ."])
    encoder.tokenizer = None
    texts = [*words, "Ñandú, straße.", "ΛΌΓΟΣ &&", "Ёлка, &&"]
    found = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode([t.encode() for t in texts])]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_letters_that_change_into_several_are_encoded_whole():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, encoder = Tokenizer.from_str(definition), encode.WordEncoder(definition)
    texts = ["İstanbul", "a\u0374b", "e\u0301te\u0301", "\u212bngstrom", "中文 と 한국어", "x^2_", "'s 's' don't'", "<|endoftext|> a<|endoftext|>."]
    found = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode([t.encode() for t in texts])]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
