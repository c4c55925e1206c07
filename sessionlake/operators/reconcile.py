"""Source-versus-replica comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = ["partition_date", "user_id", "start_time", "end_time", "device"]


def stale_replica_rows(docs: DataFrame, replica: DataFrame) -> DataFrame:
    """Replica rows whose session no longer exists in the source in any copy."""
    keys = docs.where(F.col("session_id").isNotNull()).select("session_id").distinct()
    return replica.join(keys, "session_id", "left_anti").select(
        "id", "session_id", "partition_date", "partition_month"
    )


def reconcile(batch: DataFrame, replica: DataFrame) -> DataFrame:
    """Per session in the load batch or the replica: new, stale, moved, changed or same.

    ``batch`` is replica-shaped (one row per session).  Replica rows are the
    left side of the join, so a session with many replica rows can be split
    across tasks; the batch-only sessions come from an anti join.
    """
    src = batch.select(
        "session_id", F.col("partition_month").alias("_s_month"),
        *[F.col(c).alias(f"_s_{c}") for c in COMPARED], F.lit(True).alias("_in_source"),
    )
    rep = replica.select("session_id", "partition_month", *COMPARED)
    same_month = F.col("partition_month") == F.col("_s_month")
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    per_row = rep.join(src, "session_id", "left").select(
        "session_id",
        F.coalesce(F.col("_in_source"), F.lit(False)).alias("in_source"),
        F.coalesce(same_month, F.lit(False)).alias("in_month"),
        F.coalesce(same_month & differs, F.lit(False)).alias("differs"),
    )
    seen = per_row.groupBy("session_id").agg(
        F.max("in_source").alias("in_source"), F.max("in_month").alias("in_month"), F.max("differs").alias("differs")
    )
    status = (
        F.when(~F.col("in_source"), F.lit("stale"))
        .when(~F.col("in_month"), F.lit("moved"))
        .when(F.col("differs"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    known = seen.select("session_id", status.alias("status"))
    new = src.join(rep.select("session_id").distinct(), "session_id", "left_anti").select(
        "session_id", F.lit("new").alias("status")
    )
    return known.unionByName(new)
