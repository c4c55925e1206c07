"""Collocations against plain counting, and phrase counts that spill and span windows."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from sessionlake.llm import phrase_trie
from sessionlake.llm.collocations import collocations


def _counts(texts):
    """Occurrences of every phrase of one to three words."""
    found = Counter()
    for text in texts:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                found.update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    return found


def _texts(n, seed=5):
    rng = random.Random(seed)
    words = ["New", "york", "É té", "the", "of", "a b", "x", "stock", "exchange", "ÀB", "😀", "in"]
    return [rng.choice(["", " "]).join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\r\n"])
                                       for _ in range(rng.randint(0, 60))) for _ in range(n)]


def _best(counts, least, top):
    n = sum(v for p, v in counts.items() if " " not in p)
    phrases = {p: v for p, v in counts.items() if " " in p and v >= least}
    rows = []
    for phrase, a in phrases.items():
        words = phrase.split(" ")
        if any(f" {phrase} " in f" {p} " and 2 * v >= a for p, v in phrases.items() if len(p) > len(phrase)):
            continue
        cuts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        rows.append((-score, -a, phrase.encode(), left, right))
    return [(i, p.decode(), -a, x, y, n, -s) for i, (s, a, p, x, y) in enumerate(sorted(rows)[:top], 1)]


def test_collocations_equal_plain_counting(spark):
    texts = [*_texts(300), None, "", "...", "one", "one two " * 30_000, *["repeated row here"] * 12]
    langs = ["en", None, "fr"]
    rows = [(langs[i % 3], t, "clash", i) for i, t in enumerate(texts)]
    by_lang = defaultdict(list)
    for lang, text, *_ in rows:
        by_lang[lang or "und"].append(text)
    want = [(lang, *row) for lang, own in by_lang.items() for row in _best(_counts(own), 4, 40)]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase string, n long").repartition(4)
    found = collocations(docs, least=4, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want) and len(want) > 60
    assert collocations(docs.limit(0)).count() == 0


def test_bursts_spills_and_windows_change_no_count(monkeypatch):
    for name, value in {"BURST": 60, "HELD": 300, "WORDS": 150, "WINDOW": 97}.items():
        monkeypatch.setattr(phrase_trie, name, value)
    texts = [*_texts(60, seed=8), "w" * 500, " ".join(f"w{i % 170}" for i in range(900))]
    by_part = defaultdict(list)
    for part, lang, run in phrase_trie.phrase_runs((("en", t.encode() + b"\n") for t in texts), parts=5):
        by_part[part].append(run)
    found, words = {}, 0
    for runs in by_part.values():
        merged = phrase_trie.merge_runs(pa.table({"lang": ["en"] * len(runs), "run": pa.array(runs, pa.binary())}), 1).to_pylist()
        words += merged[-1]["n"]
        assert not found.keys() & {r["phrase"] for r in merged[:-1]}
        found |= {r["phrase"]: r["n"] for r in merged[:-1]}
    want = _counts(texts)
    assert found == dict(want) and words == sum(v for p, v in want.items() if " " not in p)
    assert sum(map(len, by_part.values())) > 50
