"""Repair of a replica that fails its quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.functions.labels import month_label
from sessionlake.operators.merge import KEYS
from sessionlake.operators.numbering import number_within
from sessionlake.operators.quality import is_misfiled
from sessionlake.runtime import cut_lineage
from sessionlake.schemas import REPLICA_COLUMNS

# Which of several rows of a session stays: the greatest by these, in turn.
PREFERENCE = ["id", "data", "partition_date", "user_id", "start_time", "end_time", "device"]


def repair_replica(replica: DataFrame) -> tuple[DataFrame, DataFrame]:
    """File misplaced rows under the month of their date and keep one row per session and month.

    Returns the repaired replica and the rows removed from it, with the label
    that they had.  A row that was in its place wins over one that moved
    there, then the greatest by :data:`PREFERENCE`.  Rows that did not move
    keep their id; moved ones continue their new month's ids in order of
    ``session_id``.
    """
    moved = F.coalesce(is_misfiled(), F.lit(False))
    placed = replica.withColumn("_moved", moved).withColumn("_label", F.col("partition_month")).withColumn(
        "partition_month", F.when(F.col("_moved"), month_label("partition_date")).otherwise(F.col("partition_month")))
    best = Window.partitionBy(*KEYS).orderBy("_moved", *[F.col(c).desc_nulls_last() for c in PREFERENCE])
    ranked = cut_lineage(placed.withColumn("_rank", F.row_number().over(best)), "ranked")
    removed = ranked.where("_rank > 1").withColumn("partition_month", F.col("_label")).select(*REPLICA_COLUMNS)

    kept = ranked.where("_rank = 1")
    # One row per month label.
    top = F.broadcast(replica.groupBy("partition_month").agg(F.max("id").alias("_top")))
    numbered = number_within(kept.where("_moved"), by=["partition_month"], order=["session_id"], out="_n")
    refiled = numbered.join(top, "partition_month", "left").withColumn("id", F.coalesce("_top", F.lit(0)) + F.col("_n"))
    repaired = kept.where("NOT _moved").select(*REPLICA_COLUMNS).unionByName(refiled.select(*REPLICA_COLUMNS))
    return repaired, removed
