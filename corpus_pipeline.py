"""From raw documents to token files for training, in five stages.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, tables_dir)`` and
returns the documents that go on, with the columns that they came with; the
last one returns the place of each document in the token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm.decontaminate import find_leaks
from sessionlake.llm.language import identify_languages, train_languages
from sessionlake.llm.mixing import mix_sources
from sessionlake.llm.near_duplicates import near_duplicates
from sessionlake.llm.token_files import encode_documents
from sessionlake.runtime import cut_lineage, scratch
from sessionlake.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Leave out the documents whose ids are listed; the short list is written first, so Spark knows its size."""
    return docs.join(cut_lineage(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name the language of documents that come without one, and drop those that have none.

    A document has none if its text is null, empty or without a letter.  Without
    any labelled document there is nothing to tell languages by: all documents
    that have a letter stay as they are.
    """
    model = train_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model, whole_rows=True).where(F.col("lang_pred") != "und")
    named = F.coalesce(F.col("row.lang"), F.col("lang_pred"))
    return found.select(*[named.alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that share an id count as one document and stay or go together.
    """
    groups = near_duplicates(docs, shingle_words=4, max_bits=4)
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or an edited copy of one."""
    return _without(docs, find_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gives its share of the words, in the order of training.

    A document that the mix takes twice comes out as two equal rows, each at its
    own position.  The rows' order is that of the files they are written to.
    Rows that share an id, or have none, are taken together.
    """
    taken = mix_sources(docs).where(F.col("position").isNotNull()) \
        .groupBy(F.col("doc_id").alias("_taken"), "copy").agg(F.min("position").alias("_position"))
    placed = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken")))
    return placed.repartitionByRange("_position", "doc_id").sortWithinPartitions("_position", "doc_id").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents into token files, in the order of the files and rows that they are read from.

    Returns each document's place and checksum there.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs, tokenizer, order=("_metadata.file_name", "_metadata.row_index"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    with scratch(spark):
        for number, (name, stage) in enumerate(STAGES, 1):
            docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"), keep=number == len(STAGES))
    return docs
