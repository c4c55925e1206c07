"""Replica quality checks: repeated keys and misfiled rows."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.functions.labels import label_parts
from sessionlake.operators.keylog import log_repeated_keys

log = logging.getLogger("sessionlake")


class QualityGateError(ValueError):
    """The replica failed its quality gate."""


def parse_labels(replica: DataFrame) -> DataFrame:
    """Each distinct month label with the year and month it claims and whether it parses."""
    labels = replica.select("partition_month").distinct()
    return labels.select("partition_month", label_parts("partition_month").alias("p")).select(
        "partition_month", "p.year", "p.month", "p.valid"
    )


def duplicate_keys(replica: DataFrame, scope: str = "partition") -> DataFrame:
    """Session keys held by more than one row.

    ``scope="partition"``: per month label (how the replica's uniqueness is
    defined); columns partition_month, session_id, rows.
    ``scope="global"``: across labels, exposing sessions whose date moved and
    left their old row behind; columns session_id, rows, months.
    """
    if scope == "partition":
        return (
            replica.groupBy("partition_month", "session_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
        )
    if scope == "global":
        return (
            replica.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("partition_month").alias("months"))
            .where(F.col("rows") > 1)
        )
    raise ValueError(f"unknown scope {scope!r}")


def is_misfiled(label: str = "partition_month", date: str = "partition_date") -> Column:
    """Whether a row's date lies in another month than its label claims; false under labels that are not months."""
    p = label_parts(label)
    return p.valid & ((F.year(date) != p.year) | (F.month(date) != p.month))


def misplaced_rows(replica: DataFrame) -> DataFrame:
    """Rows whose date's year or month differs from the month their label claims.

    Rows under labels that do not parse (``backup``) are never checked.  The
    label test is a per-row expression, so this is a single filtered scan.
    """
    return replica.where(is_misfiled()).select("id", "session_id", "partition_date", "partition_month")


def misplaced_rows_by_month(replica: DataFrame) -> DataFrame:
    """Misplaced rows per month label, for the labels that hold any."""
    return replica.where(is_misfiled()).groupBy("partition_month").agg(F.count(F.lit(1)).alias("misplaced_rows"))


def gate_by_month(replica: DataFrame) -> DataFrame:
    """Per month label: duplicate_keys (keys held by several of its rows) and misplaced_rows.

    Both come from one scan and one aggregation by (month, session): a key in
    three rows counts once, while misfiled rows count one by one.
    """
    per_key = replica.groupBy("partition_month", "session_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_misfiled()).alias("misfiled")
    )
    return per_key.groupBy("partition_month").agg(
        F.count_if(F.col("rows") > 1).alias("duplicate_keys"), F.sum("misfiled").alias("misplaced_rows"))


def report_of_months(months: DataFrame) -> DataFrame:
    """One row: duplicate_keys, misplaced_rows and passed, from :func:`gate_by_month`, kept or fresh."""
    totals = months.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("duplicate_keys", "misplaced_rows")])
    return totals.withColumn("passed", (F.col("duplicate_keys") == 0) & (F.col("misplaced_rows") == 0))


def quality_report(replica: DataFrame) -> DataFrame:
    """The gate's one-row report over the whole replica."""
    return report_of_months(gate_by_month(replica))


def _label_is_month(label: str | None) -> bool:
    """The label rule of :func:`label_parts`, for labels already on the driver (folder names)."""
    import re

    if label is None:
        return False
    pieces = re.split("[-_]", label)
    return len(pieces) >= 2 and all(re.fullmatch(r"[+-]?\d+", p) for p in pieces[-2:])


def run_quality_gate(replica: DataFrame, fail: bool = True, log_details: bool = True,
                     labels: list[str] | None = None) -> dict:
    """Evaluate the gate, log what it found, and raise if it does not pass.

    Logs each repeated key with its month and count and each label that does
    not parse (both lists are bounded by what they report), then the totals.
    Repairs and deletes nothing.
    """
    report = quality_report(replica).first().asDict()
    if log_details and report["duplicate_keys"]:
        # Logged by the executors that hold the keys; the list never passes through the driver.
        duplicate_keys(replica).foreachPartition(log_repeated_keys)
    if log_details:
        if labels is None:
            labels = [r.partition_month for r in replica.select("partition_month").distinct().collect()]
        for label in labels:
            if not _label_is_month(label):
                log.warning("label %r does not name a month; placement not checked", label)
    log.info("quality gate: %s", report)
    if fail:
        require_passed(report)
    return report


def require_passed(report: dict) -> None:
    """Raise if the gate's report says that it did not pass."""
    if not report["passed"]:
        raise QualityGateError(
            f"replica quality gate failed: {report['duplicate_keys']} repeated keys, "
            f"{report['misplaced_rows']} misplaced rows"
        )
