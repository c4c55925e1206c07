"""Repair of a stored replica, ended by the quality gate."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sessionlake.operators.quality import run_quality_gate
from sessionlake.operators.repair import repair_replica
from sessionlake.runtime import scratch
from sessionlake.sources.commit import new_run_id
from sessionlake.sources.replica import existing_months, scan_replica, write_months


def repair_in_place(spark: SparkSession, replica_path: str, quarantine_path: str) -> None:
    """Replace the replica by its repaired form, all months at once.

    Removed rows are written below ``quarantine_path`` first.  A month whose
    rows all moved away is gone.  Raises if the gate does not pass afterwards.
    """
    with scratch(spark):
        repaired, removed = repair_replica(scan_replica(spark, replica_path))
        removed.write.parquet(f"{quarantine_path.rstrip('/')}/run={new_run_id()}")
        write_months(repaired, replica_path, drop_others=True)
    run_quality_gate(scan_replica(spark, replica_path), labels=existing_months(spark, replica_path))
