"""Identify the language of texts by cross-parsing them against labelled text."""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sessionlake.llm import cross_parsing, text
from sessionlake.sources.tables import read_table

#: Labelled texts of each language that the model learns from at most, and characters from each.
SAMPLE_TEXTS = 128
SAMPLE_CHARS = 400

for _module in (cross_parsing, text):
    cloudpickle.register_pickle_by_value(_module)


def train_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                    sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> cross_parsing.LanguageModel:
    """Learn from ``sample_texts`` excerpts for each language, spread over all labelled rows.

    Rows are dealt to as many bins by a hash of their text, and each bin gives
    the text with the smallest hash, so copies of one text count once.  Rows
    without a language or text teach nothing; a model that learnt from no row
    finds every text ``und``.
    """
    body = F.col(text_column).cast("string")
    rows = labelled.select(F.col(language_column).cast("string").alias("lang"), body.alias("text"),
                           F.xxhash64(body, F.lit(11)).alias("hash")) \
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")) \
        .withColumn("bin", F.pmod("hash", F.lit(sample_texts)))
    chosen = rows.groupBy("lang", "bin").agg(F.min("hash").alias("hash")).select("lang", "hash")
    room = F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1
    excerpts = rows.join(F.broadcast(chosen), ["lang", "hash"]) \
        .select("lang", "hash", F.substring("text", (F.pmod(F.col("hash"), room) + 1).cast("int"), F.lit(sample_chars))
                .alias("excerpt")).dropDuplicates(["lang", "hash"])
    samples: dict[str, list[str]] = {}
    for row in excerpts.orderBy("lang", "hash").collect():
        samples.setdefault(row.lang, []).append(row.excerpt)
    return cross_parsing.LanguageModel({name: "\n".join(parts) for name, parts in samples.items()})


def identify_languages(docs: DataFrame, model: cross_parsing.LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text", whole_rows: bool = False) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text; with ``whole_rows`` also all of ``row``.

    The score is how much fewer bits the phrases of the best language take than
    those of the second.  Null texts and texts without a letter give ``und`` and
    0; of equally good languages the first by name wins, with score 0.
    """
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                         *([F.struct("*").alias("row")] if whole_rows else []))
    shared = docs.sparkSession.sparkContext.broadcast(model.parts())
    passes, restore = text.text_passes, cross_parsing.LanguageModel.from_parts

    def run(batches):
        languages = restore(shared.value)
        for batch, texts in passes(batches):
            names, scores = languages.predict([t.decode() for t in texts])
            given = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, given), pa.array(names, pa.string()), pa.array(scores)],
                                             [*given, "lang_pred", "score"])

    given = [f for f in chosen.schema.fields if f.name != "text"]
    return chosen.mapInArrow(run, StructType([*given, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each of ``documents``, learnt from three quarters of them; ``held_out`` marks the last quarter."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
