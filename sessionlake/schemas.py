"""Declared schemas of every table the library reads or writes.

Sources are always read with these schemas, never inferred.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The fields a session document declares; anything else travels in `extra`.
DOCUMENT_FIELDS = [
    "_id",
    "session_id",
    "user_id",
    "start_time",
    "end_time",
    "pages_visited",
    "device",
    "actions",
]

DOCUMENT_SCHEMA = StructType(
    [
        StructField("_id", StringType()),
        StructField("session_id", StringType()),
        StructField("user_id", LongType()),
        StructField("start_time", StringType()),
        StructField("end_time", StringType()),
        StructField("pages_visited", ArrayType(StringType())),
        StructField("device", StringType()),
        StructField("actions", ArrayType(StringType())),
        StructField("extra", StringType()),
    ]
)

# One event of the document change feed: the whole document after the change.
CHANGE_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("op", StringType()),
        StructField("op_time", TimestampNTZType()),
        StructField("doc_id", StringType()),
    ]
    + [f for f in DOCUMENT_SCHEMA.fields if f.name != "_id"]
)

REPLICA_COLUMNS = [
    "id",
    "session_id",
    "partition_date",
    "data",
    "user_id",
    "start_time",
    "end_time",
    "device",
    "partition_month",
]

REPLICA_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("session_id", StringType()),
        StructField("partition_date", DateType()),
        StructField("data", StringType()),
        StructField("user_id", StringType()),
        StructField("start_time", StringType()),
        StructField("end_time", StringType()),
        StructField("device", StringType()),
        StructField("partition_month", StringType()),
    ]
)

DAILY_SUMMARY_SCHEMA = StructType(
    [
        StructField("summary_date", DateType()),
        StructField("total_sessions", LongType()),
        StructField("unique_users", LongType()),
        StructField("avg_duration_seconds", DoubleType()),
    ]
)

DEVICE_USAGE_SCHEMA = StructType(
    [
        StructField("device_type", StringType()),
        StructField("browser", StringType()),
        StructField("sessions_count", LongType()),
    ]
)

QUALITY_REPORT_SCHEMA = StructType(
    [
        StructField("duplicate_keys", LongType()),
        StructField("misplaced_rows", LongType()),
        StructField("passed", BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "session_docs": DOCUMENT_SCHEMA,
    "session_doc_changes": CHANGE_SCHEMA,
    "session_replica": REPLICA_SCHEMA,
    "daily_summary_prev": DAILY_SUMMARY_SCHEMA,
    "device_usage_prev": DEVICE_USAGE_SCHEMA,
}
