"""Daily replication runs replayed over the change feed.

Run 0 replicates the exported collection; run ``n`` replicates the
collection with every change stamped on or before day ``n`` applied in feed
order, into the replica the previous run left.  The replica is persisted
after every run, and a run log records the months and row counts of each, so
a stopped sequence resumes after its last completed run.

A full replication re-merges every winner, but a winner that did not change
since the previous run merges to the same row.  So after run 0 each run only
merges the winners of the sessions its day's changes can affect: the
sessions the changed documents belonged to before the day and after it.
The collection is rebuilt for the documents of those sessions only, which
are picked out where the tables are read.  This gives the same replica as a
full run, and shuffles and writes only the changed part.  A day without
changes is skipped for the same reason.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.operators.changes import apply_document_changes
from sessionlake.operators.few_keys import rows_with_keys
from sessionlake.plans.replication import loadable, merge_batch, prepared_winners, replicate
from sessionlake.runtime import Files, cut_lineage, scratch
from sessionlake.sources.commit import version

log = logging.getLogger("sessionlake")


def _before(changes: DataFrame, day: dt.date) -> DataFrame:
    return changes.where(F.col("op_time") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz"))


def affected_sessions(docs: DataFrame, changes: DataFrame, day: dt.date) -> DataFrame:
    """Session keys whose winner the changes stamped on ``day`` can alter."""
    ids = cut_lineage(changes.where(F.to_date("op_time") == F.lit(day)).select(F.col("doc_id").alias("_id")).distinct(), "ids")
    own_docs, own_changes = _of_documents(docs, changes, ids)
    before = apply_document_changes(own_docs, _before(own_changes, day - dt.timedelta(days=1)))
    after = apply_document_changes(own_docs, _before(own_changes, day))
    return (
        before.select("session_id").unionByName(after.select("session_id"))
        .where(F.col("session_id").isNotNull()).distinct()
    )


def _of_documents(docs: DataFrame, changes: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents, and their changes, whose ``_id`` is in the stored table ``ids``."""
    return rows_with_keys(docs, ids, "_id"), rows_with_keys(changes, ids.withColumnRenamed("_id", "doc_id"), "doc_id")


RUN_LOG_SCHEMA = "run int, run_date date, partition_month string, rows_added bigint, rows_changed bigint"


def run_log(spark: SparkSession, state_path: str) -> DataFrame:
    """The months that each completed run added rows to or changed rows in, with both counts."""
    folder = f"{state_path.rstrip('/')}/runs"
    files = Files(spark, folder)
    rows = []
    for name in files.list_files(folder):
        entry = json.loads(files.read_text(f"{folder}/{name}"))
        day = entry["run_date"] and dt.date.fromisoformat(entry["run_date"])
        rows += [(entry["run"], day, c["partition_month"], c["rows_added"], c["rows_changed"])
                 for c in entry["changes"] if c["rows_added"] or c["rows_changed"]]
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def run_versions(spark: SparkSession, state_path: str) -> dict[int, int]:
    """The version of the replica that each completed run left, by the run's number."""
    folder = f"{state_path.rstrip('/')}/runs"
    files = Files(spark, folder)
    entries = [json.loads(files.read_text(f"{folder}/{name}")) for name in files.list_files(folder)]
    return {e["run"]: e["version"] for e in sorted(entries, key=lambda e: e["run"])}


def replay_daily_runs(spark: SparkSession, docs: DataFrame, changes: DataFrame, replica_path: str,
                      state_path: str, after_run: Callable[[int, dt.date | None], None] = lambda run, day: None) -> list[str]:
    """Run the daily sequence into ``replica_path``; returns the labels of the runs performed.

    ``after_run`` is called with each run's number and day before the run counts as completed.
    """
    files = Files(spark, state_path)
    done_dir = f"{state_path.rstrip('/')}/runs"

    def finished(label: str) -> bool:
        return files.exists(f"{done_dir}/{label}")

    def mark(label: str, run: int, day: dt.date | None, changes: list[dict]) -> None:
        after_run(run, day)
        entry = {"run": run, "run_date": day and day.isoformat(), "changes": changes,
                 "version": version(spark, replica_path)}
        files.write_text(f"{done_dir}/{label}", json.dumps(entry))

    performed = []
    if not finished("run-0"):
        mark("run-0", 0, None, replicate(spark, docs, replica_path, strict=False, fail_on_gate=False).changes)
        performed.append("run-0")
    days = changes.select(F.to_date("op_time").alias("day")).where(F.col("day").isNotNull())
    active = sorted(r.day for r in days.distinct().collect())
    for day in active:
        label = f"run-{day.isoformat()}"
        if finished(label):
            continue
        with scratch(spark):
            scope = cut_lineage(affected_sessions(docs, changes, day), "affected")
            upto = _before(changes, day)
            # Only documents that some version up to this day placed in an affected session can be there now.
            placed = docs.select("_id", "session_id").unionByName(upto.select(F.col("doc_id").alias("_id"), "session_id"))
            ids = cut_lineage(rows_with_keys(placed, scope, "session_id").select("_id").distinct(), "ids")
            collection = apply_document_changes(*_of_documents(docs, upto, ids))
            winners = prepared_winners(collection.join(scope, "session_id", "left_semi"))
            written = [r.asDict() for r in merge_batch(spark, loadable(winners), replica_path)]
        mark(label, (day - active[0]).days + 1, day, written)
        performed.append(label)
        log.info("daily run %s: %s", label, written)
    return performed
