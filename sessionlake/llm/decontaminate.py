"""Find copies of benchmark items in documents, edited ones too.

Short runs of words that are rare in the corpus join passages to items, and a
Smith-Waterman alignment decides.  A copy that keeps a share ``similarity`` of an
item's ``L`` words breaks at most three runs of three words for each word it
changes.  So it still holds one of the item's rarest runs, if all but the
``L - 3 - 3 * (1 - similarity) * L`` most frequent are looked for.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.llm import alignment, text
from sessionlake.runtime import cut_lineage, scratch
from sessionlake.sources.tables import read_table

RUN_WORDS = 3
SIMILARITY = 0.8
#: Bits of the filter that drops most runs before any join; its size doesn't depend on the data.
FILTER_BITS = 24

for _module in (alignment, text, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)


def _item_runs(benchmark: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``item_id``, ``words`` and ``runs`` (hashes) of each item that has words."""
    plain, run_hashes, passes = text.plain_words, text.ngram_hashes, text.text_passes

    def run(batches):
        for batch, texts in passes(batches):
            words = plain(texts)
            hashes = words.hashes()
            cut = [hashes[a:b] for a, b in zip(words.first, words.first[1:])]
            runs = [run_hashes(h, min(RUN_WORDS, len(h))) if len(h) else h for h in cut]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array([h.view(np.int64) for h in cut], pa.list_(pa.int64())),
                 pa.array([h.view(np.int64) for h in runs], pa.list_(pa.int64()))], ["item_id", "words", "runs"])

    chosen = benchmark.select(F.col(id_column).alias("item_id"), F.col(text_column).cast("string").alias("text"))
    kind = chosen.schema["item_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"item_id {kind}, words array<long>, runs array<long>").where(F.size("words") > 0)


def _filter(runs: DataFrame) -> np.ndarray:
    """One bit for each possible start of a run's hash, set if a run has it."""
    places = runs.select(F.shiftrightunsigned("run", 64 - FILTER_BITS).cast("int").alias("place")).distinct().toPandas()
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[places["place"].to_numpy(np.int64)] = True
    return np.packbits(bits)


def _runs_in(texts: list[bytes], bits: np.ndarray, short: list[int]):
    """Word hashes of the texts, their words' bounds, and text, place and hash of each run that the filter lets pass."""
    words = text.plain_words(texts)
    hashes, counts = words.hashes(), words.counts
    owner = np.repeat(np.arange(len(texts)), counts)
    found = []
    for n in short:
        runs = text.ngram_hashes(hashes, n)
        inside = owner[:len(runs)] == owner[n - 1:] if len(runs) else np.zeros(0, bool)
        place = (runs >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        at = np.flatnonzero(inside & (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool))
        found.append((owner[at], at, runs[at]))
    doc, at, run = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((at, doc))
    return hashes, words.first, doc[order], at[order], run[order]


def _frequencies(docs: DataFrame, bits: np.ndarray, short: list[int]) -> DataFrame:
    """In how many documents each run that passes the filter occurs."""
    passes, runs_in = text.text_passes, _runs_in

    def run(batches):
        for _, texts in passes(batches):
            _, _, doc, _, runs = runs_in(texts, bits, short)
            pairs = np.unique(np.rec.fromarrays([runs, doc]))
            found, n = np.unique(pairs["f0"], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["run", "n"])

    return docs.select("text").mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def _passages(docs: DataFrame, bits: np.ndarray, short: list[int], margin: int) -> DataFrame:
    """Stretches of documents around runs that pass the filter, ``margin`` words to each side."""
    passes, runs_in = text.text_passes, _runs_in

    def run(batches):
        for batch, texts in passes(batches):
            hashes, first, doc, at, runs = runs_in(texts, bits, short)
            if not len(doc):
                continue
            new = np.flatnonzero(np.concatenate(([True], (np.diff(doc) > 0) | (np.diff(at) > 2 * margin))))
            last = np.append(new[1:], len(doc)) - 1
            low = np.maximum(at[new] - margin, first[doc[new]])
            high = np.minimum(at[last] + margin + max(short), first[doc[new] + 1])
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc[new])), pa.array(low - first[doc[new]]),
                 pa.array([hashes[a:b].view(np.int64) for a, b in zip(low, high)], lists),
                 pa.array([np.unique(runs[a:b + 1]).view(np.int64) for a, b in zip(new, last)], lists)],
                ["doc_id", "start", "passage", "runs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, start long, passage array<long>, runs array<long>")


def _aligned(pairs: DataFrame, similarity: float) -> DataFrame:
    matched = alignment.matched_words

    def run(batches):
        for batch in batches:
            n = [matched(np.array(a, np.int64), np.array(b, np.int64), similarity * len(a)) for a, b in
                 zip(batch.column("words").to_pylist(), batch.column("passage").to_pylist())]
            kept = batch.select(["doc_id", "item_id", "start", "item_words"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(n, pa.int64())], [*kept.schema.names, "matched"])

    kinds = {f.name: f.dataType.simpleString() for f in pairs.schema}
    return pairs.mapInArrow(run, f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, start long, item_words long, matched long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id",
               text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, or an edited copy that keeps ``similarity`` of its words in order.

    Returns a row for each document and item: ``doc_id``, ``item_id``,
    ``similarity`` (words kept in order by words of the item) and ``start`` (word
    at which the passage around the copy begins).  Case and ASCII punctuation
    don't count.  Null texts and texts without words match nothing.  Rows that
    share an id count as one document or item, with its best match.
    """
    spark = docs.sparkSession
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    with scratch(spark):
        items = cut_lineage(_item_runs(benchmark, item_id_column, item_text_column), "items")
        sizes = items.agg(F.max(F.size("words")), F.collect_set(F.least(F.size("words"), F.lit(RUN_WORDS)))).first()
        margin, short = int(sizes[0] or 0), sorted(sizes[1]) or [RUN_WORDS]
        runs = items.select("item_id", F.size("words").alias("length"), F.explode(F.array_distinct("runs")).alias("run"))
        often = cut_lineage(_frequencies(chosen, _filter(runs), short), "run-frequencies")
        # the frequent runs that a copy can do without; an item's repeated runs count once
        every = Window.partitionBy("item_id", "length")
        spare = F.count("*").over(every) - 1 - F.ceil(RUN_WORDS * F.round((1 - similarity) * F.col("length"), 6))
        rare = runs.join(often, "run").withColumn("spare", spare) \
            .withColumn("place", F.row_number().over(every.orderBy(F.desc("n"), "run"))) \
            .where(F.col("place") > F.col("spare")).select("item_id", "run")
        rare = cut_lineage(rare, "rare-runs")
        passages = cut_lineage(_passages(chosen, _filter(rare), short, margin)
                               .withColumn("key", F.xxhash64("doc_id", "start", "passage")), "passages")
        met = passages.select("key", F.explode("runs").alias("run")).join(rare, "run").select("key", "item_id").distinct()
        pairs = passages.drop("runs").join(met, "key").join(items.drop("runs"), "item_id") \
            .withColumn("item_words", F.size("words").cast("long"))
        share = F.col("matched") / F.col("item_words")
        leaks = _aligned(pairs, similarity).withColumn("similarity", share).where(F.col("similarity") >= similarity) \
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"),
                                              F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"))
        return cut_lineage(leaks, "leaks", keep=True)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of ``benchmark`` items in ``documents`` that keep four fifths of an item's words."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
