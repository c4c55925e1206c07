"""Reports over the document collection: counts, quarantines and data-shape monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.functions.labels import month_label, object_id_time
from sessionlake.functions.timeparse import parse_time, time_shape
from sessionlake.operators.documents import distinct_documents, first_per_session, is_json_object, with_start_date


def _blank(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "") == ""


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates column-wise without a join."""
    cols = [c for f in frames for c in f.columns]
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in cols])


def stage_counts(docs: DataFrame) -> DataFrame:
    """extracted, deduplicated, dated, loaded and keyless counts of a replication run."""
    source = docs.agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(F.col("session_id").isNull()).alias("keyless"),
    )
    winners = with_start_date(first_per_session(docs)).agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(F.col("partition_date").isNotNull()).alias("dated"),
        F.count_if(F.col("partition_date").isNotNull() & F.col("session_id").isNotNull()).alias("loaded"),
    )
    return _one_row(source, winners).select("extracted", "deduplicated", "dated", "loaded", "keyless")


def undated_documents(docs: DataFrame) -> DataFrame:
    """First-wins documents whose start gives no date, with why (null, empty, unparsed)."""
    w = with_start_date(first_per_session(docs)).where(F.col("partition_date").isNull())
    reason = (
        F.when(F.col("start_time").isNull(), F.lit("null"))
        .when(_blank(F.col("start_time")), F.lit("empty"))
        .otherwise(F.lit("unparsed"))
    )
    return w.select("session_id", "_id", "start_time", reason.alias("reason"))


def hidden_session_losses(docs: DataFrame) -> DataFrame:
    """Sessions whose first document is undated while a later copy has a date.

    One aggregation per session: the winner is the smallest ``_id``; the
    winner is dated exactly when the smallest dated ``_id`` equals it.
    """
    dated = F.when(parse_time(F.col("start_time")).isNotNull(), F.col("_id"))
    per = (
        docs.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("_id").alias("winner_id"),
            F.min(dated).alias("dated_id"),
            F.count_distinct(dated).alias("dated_copies"),
        )
    )
    return per.where(F.col("dated_id").isNotNull() & (F.col("dated_id") != F.col("winner_id")))


def keyless_documents(docs: DataFrame) -> DataFrame:
    """Documents whose session key is missing or blank, for review."""
    d = distinct_documents(docs).where(F.col("session_id").isNull() | _blank(F.col("session_id")))
    return d.select(
        "_id", "session_id", "user_id", "start_time",
        parse_time(F.col("start_time")).cast("date").alias("partition_date"),
    )


# Validation codes, in the order they are reported.
PROBLEM_CODES = ["bad_end", "bad_extra", "bad_start", "end_before_start", "no_device", "no_pages",
                 "no_session_id", "no_user"]


def document_problems(docs: DataFrame) -> DataFrame:
    """Every row with the sorted list of problems it has; an empty list means clean."""
    start = parse_time(F.col("start_time"))
    end = parse_time(F.col("end_time"))
    checks = {
        "no_session_id": F.col("session_id").isNull() | _blank(F.col("session_id")),
        "bad_start": start.isNull(),
        "bad_end": end.isNull(),
        "end_before_start": start.isNotNull() & end.isNotNull() & (end < start),
        "no_user": F.col("user_id").isNull(),
        "no_device": F.col("device").isNull() | (F.col("device") == ""),
        "no_pages": F.col("pages_visited").isNull() | (F.size("pages_visited") == 0),
        "bad_extra": F.col("extra").isNotNull() & ~is_json_object(F.col("extra")),
    }
    flags = F.array(*[F.when(checks[c], F.lit(c)) for c in PROBLEM_CODES])
    return docs.select("_id", F.filter(flags, lambda x: x.isNotNull()).alias("problems"))


def problem_counts(problems: DataFrame) -> DataFrame:
    """Rows per problem code."""
    return problems.select(F.explode("problems").alias("problem")).groupBy("problem").agg(
        F.count(F.lit(1)).alias("rows")
    )


def date_format_census(docs: DataFrame) -> DataFrame:
    """Distinct documents per shape of start time text, with the least example."""
    d = distinct_documents(docs).select("_id", "start_time", time_shape(F.col("start_time")).alias("shape"))
    return d.groupBy("shape").agg(
        F.count_distinct("_id").alias("documents"),
        F.min("start_time").alias("example"),
    )


def _json_type(variant_schema):
    s = F.upper(variant_schema)
    return (
        F.when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s.isNotNull(), F.lit("number"))
    )


def document_field_census(docs: DataFrame) -> DataFrame:
    """Fields documents carry outside the schema, how many documents have each, their JSON types."""
    d = distinct_documents(docs).where(F.col("extra").isNotNull()).select("_id", "extra")
    keys = F.when(is_json_object(F.col("extra")), F.json_object_keys(F.col("extra")))
    values = F.expr("try_cast(try_parse_json(extra) as map<string, variant>)")
    objects = (
        d.where(keys.isNotNull())
        .select("_id", values.alias("_m"), F.explode(keys).alias("field"))
        .select("_id", "field", _json_type(F.expr("schema_of_variant(element_at(_m, field))")).alias("_type"))
    )
    fields = objects.groupBy("field").agg(
        F.count_distinct("_id").alias("documents"),
        F.sort_array(F.collect_set("_type")).alias("value_types"),
    )
    other = (
        d.where(keys.isNull())
        .agg(F.count_distinct("_id").alias("documents"))
        .where(F.col("documents") > 0)
        .select(F.lit("<not_object>").alias("field"), "documents", F.array().cast("array<string>").alias("value_types"))
    )
    return fields.unionByName(other)


def late_arriving_documents(docs: DataFrame, hours: int = 24) -> DataFrame:
    """Documents stored more than ``hours`` after their session ended."""
    d = distinct_documents(docs).select(
        "_id", "session_id",
        parse_time(F.col("end_time")).alias("end_ts"),
        object_id_time(F.col("_id")).alias("inserted_at"),
    )
    late = d.where(
        F.col("end_ts").isNotNull() & F.col("inserted_at").isNotNull()
        & (F.col("inserted_at") > F.timestamp_add("HOUR", F.lit(hours), F.col("end_ts")))
    )
    return late.withColumn(
        "lateness_hours",
        F.timestamp_diff("MICROSECOND", F.col("end_ts"), F.col("inserted_at")).cast("double") / F.lit(3.6e9),
    )


def late_arrivals_by_month(docs: DataFrame) -> DataFrame:
    """Documents stored in a later month than their session date, by the two months."""
    d = with_start_date(distinct_documents(docs)).select(
        "_id",
        month_label("partition_date").alias("start_month"),
        F.date_format(object_id_time(F.col("_id")), "yyyy-MM").alias("insert_month"),
    )
    return (
        d.where(F.col("start_month").isNotNull() & F.col("insert_month").isNotNull()
                & (F.col("start_month") < F.col("insert_month")))
        .groupBy("start_month", "insert_month")
        .agg(F.count_distinct("_id").alias("documents"))
    )


def session_id_case_variants(docs: DataFrame) -> DataFrame:
    """Keys that differ only by case or surrounding white space."""
    normal = F.lower(F.regexp_replace(F.col("session_id"), r"^\s+|\s+$", ""))
    g = (
        docs.where(F.col("session_id").isNotNull())
        .withColumn("normal_id", normal)
        .groupBy("normal_id")
        .agg(
            F.sort_array(F.collect_set("session_id")).alias("variants"),
            F.count_distinct("_id").alias("documents"),
        )
    )
    return g.where(F.size("variants") >= 2)
