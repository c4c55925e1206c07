"""What changed in the replica between two of its stored versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.operators.merge import KEYS, value_hash
from sessionlake.runtime import cut_lineage
from sessionlake.schemas import REPLICA_COLUMNS
from sessionlake.sources.replica import empty_replica, month_folders, scan_replica

ROW = [*KEYS, "id"]


def _same(left: DataFrame, right: DataFrame, columns: list[str]):
    same = F.lit(True)
    for c in columns:
        same = same & left[c].eqNullSafe(right[c])
    return same


def changed_rows(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Rows of ``newer`` that ``older`` lacks, with ``change``: ``added`` or ``changed``.

    A row is known by month, session and id; it is ``added`` if the older rows
    have nothing under its month and session.  Payloads are compared as parsed
    JSON.  Repeated rows count one by one, and a null key equals a null key.
    Only keys and hashes of unchanged rows are shuffled.
    """
    counted = newer.select(*ROW, value_hash().alias("_value"), F.lit(1).alias("_n")) \
        .unionByName(older.select(*ROW, value_hash().alias("_value"), F.lit(-1).alias("_n"))) \
        .groupBy(*ROW, "_value").agg(F.sum("_n").alias("_more")).where("_more > 0")
    known = older.select(*KEYS).distinct().withColumn("_known", F.lit(True))
    fresh = counted.join(known, _same(counted, known, KEYS), "left") \
        .select(*[counted[c] for c in (*ROW, "_value", "_more")],
                F.when(F.col("_known"), "changed").otherwise("added").alias("change"))
    rows = newer.withColumn("_value", value_hash())
    copy = F.row_number().over(Window.partitionBy(*ROW, "_value").orderBy("data"))
    return rows.join(fresh, _same(rows, fresh, [*ROW, "_value"])) \
        .select("change", *[rows[c] for c in (*REPLICA_COLUMNS, "_value")], "_more") \
        .withColumn("_copy", copy).where("_copy <= _more").select("change", *REPLICA_COLUMNS)


def version_changes(spark: SparkSession, path: str, older: int, newer: int) -> DataFrame:
    """Rows that the replica at ``path`` gained or changed from version ``older`` to ``newer``.

    Only sessions that have rows in files new since ``older`` are compared: every
    other row of ``newer`` lies in a file that ``older`` has too.
    """
    before, after = month_folders(spark, path, older), month_folders(spark, path, newer)
    new = [p for m, folders in after.items() for p in folders if p not in before.get(m, [])]
    if not new:
        return changed_rows(empty_replica(spark), empty_replica(spark))
    months = [m for m, folders in after.items() if before.get(m) != folders]
    sessions = cut_lineage(spark.read.schema("session_id string").parquet(*new).distinct(), "sessions", keep=True)
    return changed_rows(scan_replica(spark, path, months, older, sessions), scan_replica(spark, path, months, newer, sessions))
