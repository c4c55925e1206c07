"""The document collection: scans, JSON-lines exports and bulk appends.

Documents are schemaless at the source.  Declared fields are read with
:data:`sessionlake.schemas.DOCUMENT_SCHEMA`; every other top-level field is
kept, as JSON object text, in ``extra``.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.functions.typed_json import id_text, long_number, wall_clock_text
from sessionlake.operators.documents import stringify_id
from sessionlake.schemas import DOCUMENT_FIELDS, DOCUMENT_SCHEMA
from sessionlake.sources.commit import ConflictError, live_folders, new_run_id, publish, run_dir, version


def scan_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every document at ``path``, with the declared schema; no filter, no sort.

    ``json`` and ``jsonl`` both mean one JSON object a line, as exports have it.
    """
    if fmt in ("json", "jsonl"):
        return read_json_lines(spark, path).drop("_raw")
    return stringify_id(spark.read.schema(DOCUMENT_SCHEMA).format(fmt).load(path))


#: How each declared field is read from a line; the other fields hold text or lists of text.
_TYPED = {"_id": id_text, "user_id": long_number, "start_time": wall_clock_text, "end_time": wall_clock_text}


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON-lines document export with the declared schema, never inferred.

    Ids, long numbers and dates may be wrapped in type objects, as document
    stores write them; see :mod:`sessionlake.functions.typed_json`.  Each line is
    kept as ``_raw`` next to the parsed fields.  ``extra`` is the JSON object text
    of the line's top-level fields outside the schema, as they are, NULL when
    there are none.  A line that is not a JSON object gives NULL fields.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("_raw"), F.expr("try_cast(try_parse_json(value) as map<string, variant>)").alias("_fields"))
    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in DOCUMENT_SCHEMA.fields
                      if f.name in DOCUMENT_FIELDS and f.name not in _TYPED)
    parsed = F.from_json(F.col("_raw"), plain, {"mode": "PERMISSIVE"})
    declared = F.array(*[F.lit(n) for n in DOCUMENT_FIELDS])
    outside = F.map_filter("_fields", lambda k, v: ~F.array_contains(declared, k))
    return lines.select(
        *[_TYPED[n](f"_fields['{n}']").alias(n) if n in _TYPED else parsed[n].alias(n) for n in DOCUMENT_FIELDS],
        F.when(F.size(outside) > 0, F.to_json(outside)).alias("extra"),
        F.col("_raw"),
    )


def append_documents(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Bulk-append documents to the folder at ``path``; existing files are never rewritten."""
    df.select(*[f.name for f in DOCUMENT_SCHEMA.fields]).write.mode("append").format(fmt).save(path)


def append_once(df: DataFrame, path: str, token: str) -> bool:
    """Append a batch of documents to the table at ``path`` unless one with this token is there; whether it was.

    The batch and its token appear together once all rows are written, so a
    stopped append shows nothing and can be sent again.  Only the token decides:
    equal rows within a batch, or in batches with other tokens, all stay.  Read the
    table with :func:`scan_appended`.
    """
    spark, name = df.sparkSession, f"token={quote(token, safe='')}"
    seen = version(spark, path)
    if name in live_folders(spark, path):
        return False
    run = new_run_id()
    df.select(*[f.name for f in DOCUMENT_SCHEMA.fields]).write.parquet(f"{run_dir(path, run)}/{name}")
    try:
        publish(spark, path, run, replaced=[name], seen=seen)
    except ConflictError:
        return False
    return True


def scan_appended(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the completed appends at ``path``."""
    folders = [folder for paths in live_folders(spark, path).values() for folder in paths]
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], DOCUMENT_SCHEMA)
