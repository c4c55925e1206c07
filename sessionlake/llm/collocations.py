"""Collocations: word pairs and triples that occur together more often than their parts would suggest."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.llm import phrase_trie, text
from sessionlake.runtime import cut_lineage, scratch
from sessionlake.sources.tables import read_table

#: Text whose phrases one task merges, in bytes.
PART_BYTES = 8_000_000
#: Text that a task sorts by language at a time, in bytes.
PASS_BYTES = 4_000_000

for _module in (text, phrase_trie):
    cloudpickle.register_pickle_by_value(_module)


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases of one to three words that occur ``least`` times.

    ``docs`` has ``lang`` and ``text`` without nulls.  A row without a phrase holds
    some of the language's words; these rows add up to all of them.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    parts = max(1, math.ceil(size / PART_BYTES))
    passes, phrase_runs, merge_runs = text.text_passes, phrase_trie.phrase_runs, phrase_trie.merge_runs

    def by_language(batches):
        for batch, texts in passes(batches, pass_bytes=PASS_BYTES):
            found: dict[str, list[bytes]] = {}
            for lang, one in zip(batch.column("lang").to_pylist(), texts):
                found.setdefault(lang, []).append(one)
            for lang, ones in found.items():
                yield lang, b"\n".join([*ones, b""])

    def count(batches):
        for part, lang, run in phrase_runs(by_language(batches), parts):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([lang]), pa.array([run], pa.binary())],
                                             ["part", "lang", "run"])

    runs = docs.select("lang", "text").mapInArrow(count, "part int, lang string, run binary")
    return runs.groupBy("part", "lang").applyInArrow(lambda table: merge_runs(table, least),
                                                     "lang string, phrase string, words int, n long")


def _cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase cut in two after its first ``k`` words, for every ``k``."""
    words = F.split("phrase", " ")
    return phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest"))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50, lang_column: str = "lang",
                 text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how far they exceed chance.

    Letters ``A`` to ``Z`` count as lower case, and phrases don't reach over
    punctuation or line ends.  With ``a`` occurrences of a phrase, ``l`` of its first part
    and ``r`` of the rest, its score is ``a * a / (l * r)`` in millionths, rounded
    down, at the cut where that is lowest.  A phrase that occurs inside a longer
    one in at least ``covered`` percent of its places is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``; equal scores go to the more frequent phrase, then by
    byte order.  Null texts count as empty and a null language as ``und``.
    Repeated rows count one by one, and other columns play no part.
    """
    with scratch(docs.sparkSession):
        chosen = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
        counted = cut_lineage(count_phrases(chosen, least), "phrases")
        known = counted.where("phrase IS NOT NULL")
        phrases = known.where("words > 1")
        cuts = _cuts(phrases)
        part = known.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
        heads, rests = part.toDF("lang", "head", "l"), part.toDF("lang", "rest", "r")
        exact = {c: F.col(c).cast("decimal(15,0)") for c in ("n", "l", "r")}
        score = F.expr("1000000 * a * a div (l * r)")
        scored = cuts.join(heads, ["lang", "head"]).join(rests, ["lang", "rest"]) \
            .select("lang", "phrase", "k", *[exact[c].alias("a" if c == "n" else c) for c in exact]) \
            .withColumn("score", score) \
            .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
        inside = cuts.where("words > 2").select("lang", F.explode(F.array(
            F.when(F.col("k") == F.col("words") - 1, F.col("head")), F.when(F.col("k") == 1, F.col("rest")))).alias("phrase"), "n") \
            .where("phrase IS NOT NULL").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
        free = scored.join(inside, ["lang", "phrase"], "left") \
            .where(F.coalesce(100 * F.col("longer") < covered * F.col("cut.a"), F.lit(True)))
        order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
        best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        total = counted.where("phrase IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
        result = best.join(total, "lang").select("lang", "rank", "phrase", *[F.col(f"cut.{c}").cast("long").alias(c)
                                                                            for c in ("a", "l", "r")], "n", "cut.score")
        return cut_lineage(result, "collocations", keep=True)


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
