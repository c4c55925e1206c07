"""Score documents by a word-pair language model of all other documents, with stupid backoff.

A word ``w`` after ``u`` scores ``c(u, w) / c(u)``, or ``0.4 * c(w) / N`` if no
other document has the pair.  A document's own words are taken off the counts
first: otherwise it would have foretold itself, and rare nonsense best of all.

Words and pairs are known by 64-bit hashes: among ten billion different ones,
about one in two billion shares its counts with another.  Documents are gathered
in blocks of bounded size.  Each block gives every pair it has once, with how
often it has it.  These lists are cut by ranges of keys, the blocks' counts are
added up within each range, and every block gets the sums of its own keys back,
in the order in which it gave them.  So a pair takes some nine bytes on its way
out and one or two on its way back, however many documents there are.  Tasks know the
counts of the most common words; those of rarer words travel with the pairs.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm import text
from sessionlake.runtime import cut_lineage, scratch
from sessionlake.sources.tables import read_table

#: Factor of each step back to a shorter history.
BACKOFF = 0.4
#: Most common words whose counts every task holds, 16 bytes each.
COMMON_WORDS = 1_000_000
#: Words in a block of documents, on average.
BLOCK_WORDS = 500_000
#: Words of the whole table for each range of keys; a task holds the keys of one range.
RANGE_WORDS = 2_000_000
#: Text whose words a task counts before it passes them on.
COUNT_BYTES = 4_000_000
#: Odd factor that tells the first word of a pair from the second.
_SPREAD = np.uint64(0x9DDFEA08EB382D69)
#: Spark's setting that drops shuffle files as soon as the query that wrote them ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

for _module in (text, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)


def _word_keys(words) -> tuple[np.ndarray, np.ndarray]:
    """Key of each word, and of the word before it: 0 for the first word of a text."""
    ids = words.hashes()
    before = np.concatenate((np.zeros(1, np.uint64), ids[:-1]))[:len(ids)]
    before[words.first[:-1][words.counts > 0]] = 0
    return ids, before


def _pair_keys(ids: np.ndarray, before: np.ndarray) -> np.ndarray:
    return text.mix(before * _SPREAD + ids)


def _word_counts(docs: DataFrame) -> DataFrame:
    """``key`` and ``n`` of all words; key 0 counts the texts that have any."""

    def run(batches):
        for _, texts in text.text_passes(batches, pass_bytes=COUNT_BYTES):
            ids, before = _word_keys(text.plain_words(texts))
            found, n = np.unique(np.concatenate((ids, before[before == 0])), return_counts=True)
            for at in range(0, len(found), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(found[at:at + 100_000].view(np.int64)),
                                                  pa.array(n[at:at + 100_000])], ["key", "n"])

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _look_up(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Counts of ``keys`` in a table of sorted keys and their counts; 0 for others."""
    known, n = table
    if not len(known):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, n[at], 0)


def _block_keys(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a block's pairs, then of its words; whether each word begins a text; and how many words each text has."""
    ids, before, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, texts in text.text_passes(docs.select(["text"]).to_batches()):
        words = text.plain_words(texts)
        for all_, some in zip((ids, before, counts), (*_word_keys(words), words.counts)):
            all_.append(some)
    ids, before, counts = map(np.concatenate, (ids, before, counts))
    return np.concatenate((_pair_keys(ids, before), ids)), before == 0, counts


def _packed(n: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return n.astype(np.min_scalar_type(n.max())).tobytes()


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // size}")


def _cuts(keys: np.ndarray, ranges: int) -> list[int]:
    """Where each of ``ranges`` equal ranges of keys begins in sorted keys, and the end."""
    starts = np.arange(1, ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges)
    return [0, *np.searchsorted(keys, starts).tolist(), len(keys)]


def _key_sums(docs: DataFrame, common, ranges: int) -> DataFrame:
    """For each ``block`` and range of keys (``part``), how often all documents have each of the block's keys.

    The counts are packed in ``n`` in ascending order of the keys, without the common words.
    """

    def give(docs: pa.Table) -> pa.Table:
        keys, n = np.unique(_block_keys(docs)[0], return_counts=True)
        asked = _look_up(keys, common.value) == 0
        keys, n = keys[asked], n[asked]
        cuts = _cuts(keys, ranges)
        rows = [(part, keys[a:b].tobytes(), _packed(n[a:b])) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        parts, keys, n = zip(*rows) if rows else ((), (), ())
        return pa.table({"block": pa.array([docs["block"][0].as_py()] * len(rows), pa.int64()), "part": pa.array(parts, pa.int32()),
                         "keys": pa.array(keys, pa.binary()), "n": pa.array(n, pa.binary())})

    def add_up(given: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in given["keys"].to_pylist()]
        n = np.concatenate([_unpacked(p, len(k)) for p, k in zip(given["n"].to_pylist(), keys)])
        _, same = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(same, n).astype(np.int64)[same]
        back = [_packed(s) for s in np.split(sums, np.cumsum([len(k) for k in keys])[:-1])]
        return pa.table({"block": given["block"], "part": given["part"], "n": pa.array(back, pa.binary())})

    return docs.groupBy("block").applyInArrow(give, "block long, part int, keys binary, n binary") \
        .groupBy("part").applyInArrow(add_up, "block long, part int, n binary")


def _block_scores(docs: DataFrame, sums: DataFrame, common, ranges: int, total: int, texts_with_words: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_known_pairs`` and ``score``, the sum of its words' log scores, of each document."""

    def run(docs: pa.Table, sums: pa.Table) -> pa.Table:
        keys, first, counts = _block_keys(docs)
        found, place = np.unique(keys, return_inverse=True)
        n = _look_up(found, common.value)
        asked = np.flatnonzero(n == 0)
        cuts = _cuts(found[asked], ranges)
        for part, packed in zip(sums["part"].to_pylist(), sums["n"].to_pylist()):
            at = asked[cuts[part]:cuts[part + 1]]
            n[at] = _unpacked(packed, len(at))
        owner = np.repeat(np.arange(len(counts)), counts)
        _, same, own = np.unique(np.tile(owner, 2) * len(found) + place, return_inverse=True, return_counts=True)
        pair, word = np.split(np.maximum(n[place] - own[same], 0), 2)
        history = np.where(first, texts_with_words - 1, np.roll(word, 1))
        known = (pair > 0) & (history > 0)
        alone = np.log(BACKOFF) + np.log(np.maximum(word, BACKOFF)) - np.log(np.maximum(total - counts, 1))[owner]
        # In single precision, as scores have always been, so that they agree with those of earlier runs.
        instead = (np.log(np.maximum(history, 1)) + alone).astype(np.float32)
        gain = np.where(known, np.log(np.maximum(pair, 1)) - instead, 0)
        score = np.bincount(owner, alone, len(counts)).astype(np.float32) + np.bincount(owner, gain, len(counts))
        return pa.table({"doc_id": docs["doc_id"], "n_words": counts,
                         "n_known_pairs": np.bincount(owner, known, len(counts)).astype(np.int64),
                         "score": score})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.groupBy("block").cogroup(sums.groupBy("block")) \
        .applyInArrow(run, f"doc_id {kind}, n_words long, n_known_pairs long, score double")


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    common_words: int = COMMON_WORDS) -> DataFrame:
    """Mean log score of each document's words under the counts of all other documents.

    Returns ``doc_id``, ``n_words``, ``n_known_pairs`` (that another document
    has), ``log_score`` (natural logarithm, a mean over the words) and
    ``perplexity``.  A word that no other document has counts as 0.4 of one.  A
    text without words, or null, has no words and null scores.  Every row is a
    document of its own, so a repeated one is foretold by its copies; the scores
    of rows with the same id are averaged over all their words.
    """
    spark = docs.sparkSession
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        with scratch(spark):
            words = cut_lineage(_word_counts(chosen), "word-counts")
            total, texts = (n or 0 for n in words.agg(F.sum(F.when(F.col("key") != 0, F.col("n"))),
                                                      F.max(F.when(F.col("key") == 0, F.col("n")))).first())
            top = words.where("key != 0 AND n > 1").orderBy(F.desc("n"), "key").limit(common_words).toArrow()
            keys = top["key"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            common = spark.sparkContext.broadcast((keys[order], top["n"].to_numpy()[order]))
            blocks, ranges = total // BLOCK_WORDS + 1, total // RANGE_WORDS + 1
            chosen = chosen.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
            sums = cut_lineage(_key_sums(chosen, common, ranges), "key-sums")
            scored = _block_scores(chosen, sums, common, ranges, total, texts).groupBy("doc_id") \
                .agg(*[F.sum(c).alias(c) for c in ("n_words", "n_known_pairs", "score")])
            mean = F.when(F.col("n_words") > 0, F.col("score") / F.col("n_words"))
            return cut_lineage(scored.select("doc_id", "n_words", "n_known_pairs", mean.alias("log_score"),
                                             F.exp(-mean).alias("perplexity")), "backoff-scores", keep=True)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of each of ``documents`` under the word pairs of all others."""
    return score_documents(read_table(spark, tables_dir, "documents"))
