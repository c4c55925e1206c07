"""Language-model scores against plain counting, through backoff, rare words and repeated rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from sessionlake.llm import backoff_scores
from sessionlake.llm.backoff_scores import score_documents


def _words(text):
    marks = bytes(c if c > 127 or chr(c).isalnum() else 0x20 for c in range(256))
    return (text or "").lower().encode().translate(marks).split()


def _plain_score(words, i):
    """Mean log score of document ``i`` by counting the words of all others."""
    single, pairs, starts = Counter(), Counter(), 0
    for j, other in enumerate(words):
        if j != i and other:
            single.update(other)
            pairs.update(zip([None, *other], other))
            starts += 1
    single[None], total, known, score = starts, sum(single.values()), 0, 0.0
    for u, w in zip([None, *words[i]], words[i]):
        if pairs[u, w]:
            known, score = known + 1, score + math.log(pairs[u, w] / single[u])
        else:
            score += math.log(0.4 * (single[w] or 0.4) / max(total, 1))
    return known, score / len(words[i])


@pytest.mark.parametrize("common_words", [1_000_000, 20])
def test_scores_equal_plain_counting(spark, common_words):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(60)]
    texts += [None, "", " . ", "lone", "Ünïcode ünïcode, a", texts[0], texts[0], "x " * 3000]
    docs = spark.createDataFrame([(i, t, i, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n long, key string")
    words = [_words(t) for t in texts]
    got = score_documents(docs, common_words=common_words).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        assert r.n_words == len(words[r.doc_id])
        if r.n_words:
            known, score = _plain_score(words, r.doc_id)
            assert r.n_known_pairs == known and r.log_score == pytest.approx(score, rel=1e-5, abs=1e-6)
        else:
            assert r.log_score is None and r.perplexity is None
    assert 0 < sum(r.n_known_pairs for r in got) < sum(r.n_words for r in got)


def test_nonsense_scores_worst(spark):
    rng = random.Random(1)
    words = "the a old new dog cat bird sees hears likes red blue house tree near under".split()
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(80)]
    texts.append(" ".join("".join(rng.choices("bcdfghjkqxz", k=6)) for _ in range(40)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert score_documents(docs).orderBy("log_score").first().doc_id == 80
    assert score_documents(docs.limit(0)).count() == 0


def test_blocks_of_documents_get_the_counts_of_all(spark, monkeypatch):
    """Many small blocks and ranges of keys, with pairs more common than a byte can count, change no score."""
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(rng.choices("a b c d e f g".split(), k=40)) + f" only{i}")
                                  for i in range(500)], "doc_id long, text string")
    whole = {r.doc_id: r for r in score_documents(docs).collect()}
    monkeypatch.setattr(backoff_scores, "BLOCK_WORDS", 1000)
    monkeypatch.setattr(backoff_scores, "RANGE_WORDS", 3000)
    parts = score_documents(docs, common_words=3).collect()
    assert len(parts) == len(whole) == 500
    for r in parts:
        assert r.n_known_pairs == whole[r.doc_id].n_known_pairs > 0
        assert r.log_score == pytest.approx(whole[r.doc_id].log_score, rel=1e-12)


def test_pairs_reach_disk_in_few_bytes(spark):
    """What a block gives and gets back takes little more than the eight bytes of each different pair's key."""
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(300)}" for _ in range(400))) for i in range(50)],
                                 "doc_id long, text string").selectExpr("*", "doc_id % 2 AS block")
    none = spark.sparkContext.broadcast((np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    sums = backoff_scores._key_sums(docs, none, 3).collect()
    texts = [(r.block, r.text.split()) for r in docs.collect()]
    different = [len({p for b, t in texts if b == k for p in zip([None, *t], t)} | {w for b, t in texts if b == k for w in t})
                 for k in (0, 1)]
    assert len(sums) == 6 and sum(len(r.n) for r in sums) <= 2 * sum(different)
