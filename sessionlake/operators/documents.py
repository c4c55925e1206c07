"""Document preparation: first-wins dedup, dating, payload packing, replica rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.functions.labels import month_label
from sessionlake.functions.timeparse import parse_time
from sessionlake.schemas import DOCUMENT_FIELDS


def stringify_id(docs: DataFrame) -> DataFrame:
    """``_id`` as plain text: an extended-JSON ``{"$oid": "..."}`` value is unwrapped."""
    oid = F.get_json_object(F.col("_id"), "$.$oid")
    return docs.withColumn(
        "_id", F.when(F.col("_id").startswith("{") & oid.isNotNull(), oid).otherwise(F.col("_id").cast("string"))
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per ``_id``: repeated export lines of a document count once.

    Copies are identical, so any one of them will do; the per-key limit is
    applied on both sides of the shuffle, which keeps a heavily repeated id
    cheap.
    """
    w = Window.partitionBy("_id").orderBy(F.col("session_id").asc_nulls_first())
    return docs.withColumn("_copy", F.row_number().over(w)).where("_copy = 1").drop("_copy")


def first_per_session(docs: DataFrame, key: str = "session_id", order_by: str = "_id") -> DataFrame:
    """Keep the first document of each key, first meaning smallest ``order_by``.

    All documents without a key form one group, as they do at the source.
    Keys compare exactly.  Ranking is limited to one row per key before and
    after the shuffle, so a key holding most of the rows costs no more than
    any other.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_by).asc_nulls_last())
    return docs.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def with_start_date(docs: DataFrame, col: str = "start_time") -> DataFrame:
    """Add ``start_ts`` (the parsed start) and ``partition_date`` (its date)."""
    ts = parse_time(F.col(col))
    return docs.withColumn("start_ts", ts).withColumn("partition_date", F.col("start_ts").cast("date"))


def is_json_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object, by a strict parse.

    The parser ignores what follows a complete value, so the text is tried
    inside an array and inside an object: nothing can follow it in both.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast("array<variant>")
    named = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    is_object = F.schema_of_variant(F.get(listed, F.lit(0))).startswith("OBJECT")
    return F.coalesce((F.size(listed) == 1) & is_object & named.isNotNull(), F.lit(False))


def payload(docs: DataFrame, date_col: str = "partition_date") -> Column:
    """JSON object text of a document, the payload the replica stores.

    Holds every declared field (JSON null where null, none omitted), the
    partition date as ``yyyy-MM-dd``, and every top-level field of ``extra``
    when ``extra`` is a JSON object; declared fields win a name clash.  When
    there is no clash the extra text is spliced in as written, so numbers and
    strings keep their exact spelling; on a clash the extra object is parsed
    and the clashing names are dropped.
    """
    fields = [F.col(n) for n in DOCUMENT_FIELDS] + [F.date_format(F.col(date_col), "yyyy-MM-dd").alias("partition_date")]
    base = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    names = DOCUMENT_FIELDS + ["partition_date"]
    declared = F.array(*[F.lit(n) for n in names])
    extra = F.col("extra")
    keys = F.when(is_json_object(extra), F.json_object_keys(extra))
    body = F.regexp_replace(F.regexp_replace(extra, r"^\s*\{", ""), r"\}\s*$", "")
    parsed = F.expr("try_cast(try_parse_json(extra) as map<string, variant>)")
    kept = F.map_filter(parsed, lambda k, v: ~F.array_contains(declared, k))
    kept_body = F.regexp_replace(F.regexp_replace(F.to_json(kept), r"^\{", ""), r"\}$", "")
    base_open = F.regexp_replace(base, r"\}$", "")
    return (
        F.when(keys.isNull() | (F.size(keys) == 0), base)
        .when(~F.arrays_overlap(keys, declared), F.concat(base_open, F.lit(","), body, F.lit("}")))
        .when(F.size(kept) > 0, F.concat(base_open, F.lit(","), kept_body, F.lit("}")))
        .otherwise(base)
    )


def replica_rows(dated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replica-shaped rows for dated, keyed documents (no ``id`` yet).

    Keeps ``_id`` for ordering new rows, plus any ``keep`` columns;
    ``user_id`` becomes decimal text.
    """
    return dated.select(
        *keep,
        "_id",
        "session_id",
        "partition_date",
        payload(dated).alias("data"),
        F.col("user_id").cast("string").alias("user_id"),
        "start_time",
        "end_time",
        "device",
        month_label("partition_date").alias("partition_month"),
    )
