"""Languages with thousands of letters are told apart, and phrases are the longest that the samples hold."""

import random

from sessionlake.llm.cross_parsing import PIECE, LanguageModel
from sessionlake.llm.language import document_languages, identify_languages, train_languages


def _plain_phrases(sample, codes):
    """Phrases of ``codes`` by trying ever longer ones, anew for each piece."""
    sample, count = bytes(sample), 0
    for start in range(0, len(codes), PIECE):
        piece, at = bytes(codes[start:start + PIECE]), 0
        while at < len(piece):
            end = at + 1
            while end < len(piece) and piece[at:end + 1] in sample:
                end += 1
            at, count = end, count + 1
    return count


def _texts(rng, letters, n):
    words = ["".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(300)]
    return [" ".join(rng.choices(words, k=60)) for _ in range(n)]


def test_scripts_with_many_letters():
    rng = random.Random(5)
    # made-up words of the letters that each language has: Han of two kinds, Hangul, Latin
    kinds = {"zh": [chr(c) for c in range(0x4E00, 0x5400)], "ja": [chr(c) for c in range(0x5200, 0x5600)] + [chr(c) for c in range(0x3042, 0x3090)],
             "ko": [chr(c) for c in range(0xAC00, 0xB000)], "en": list("abcdefghijklmnopqrstuvwxyz")}
    texts = {name: _texts(rng, letters, 40) for name, letters in kinds.items()}
    model = LanguageModel({name: "\n".join(t[:30]) for name, t in texts.items()})
    letters = sorted({c for t in texts.values() for s in t[:30] for c in s if c != " "})
    codes = {model.codes.encode([c])[0].tobytes() for c in letters}
    assert len(letters) > 1000 and len(codes) == len(letters)
    for name, t in texts.items():
        assert model.predict(t[30:])[0] == [name] * 10
        for text in t[30:33]:
            bits, _ = model.costs([text])
            for k, other in enumerate(model.languages):
                sample = model.codes.encode(["\n".join(texts[other][:30])])[0]
                assert round(bits[0, k] / model.phrase_bits[k]) == _plain_phrases(sample, model.codes.encode([text])[0])


def test_without_labels_every_text_is_undetermined(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_languages(docs, train_languages(docs)).collect()] == ["und", "und"]
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_languages(spark, str(tmp_path)).count() == 0
