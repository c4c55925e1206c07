"""Named jobs over a data folder holding the session tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``session_docs``, ``session_doc_changes``, ``session_replica``,
``daily_summary_prev`` and ``device_usage_prev`` as Parquet, and returns a
DataFrame.  Jobs that write (replication, mart refresh, quarantines) work on
copies under a fresh folder below ``spark.checkpoint.dir`` and return what
they left there; the input folder is only read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.operators import changes as ch
from sessionlake.operators import diagnostics as dg
from sessionlake.operators import journeys as jn
from sessionlake.operators import marts as mt
from sessionlake.operators.documents import distinct_documents, first_per_session, payload, with_start_date
from sessionlake.operators.merge import KEYS, new_rows_with_ids
from sessionlake.operators.payload import extract_payload_fields as _extract_fields
from sessionlake.operators.payload import payload_mismatches
from sessionlake.operators.quality import duplicate_keys, misplaced_rows, parse_labels, run_quality_gate
from sessionlake.operators.quality import misplaced_rows_by_month as _misplaced_by_month
from sessionlake.operators.reconcile import reconcile, stale_replica_rows
from sessionlake.plans.marts import DAILY, DEVICES, refresh_daily_summary as _refresh_daily
from sessionlake.plans.marts import refresh_device_usage as _refresh_devices
from sessionlake.plans.marts import refresh_each, touched_dates_summary
from sessionlake.plans.replication import load_batch, replicate, report_frame
from sessionlake.plans.repair import repair_in_place
from sessionlake.plans.restatements import replay_with_restatements
from sessionlake.plans.sequence import replay_daily_runs, run_log, run_versions
from sessionlake.plans.versions import version_changes
from sessionlake.runtime import cut_lineage, new_work_dir
from sessionlake.schemas import DAILY_SUMMARY_SCHEMA, DEVICE_USAGE_SCHEMA, DOCUMENT_SCHEMA, QUALITY_REPORT_SCHEMA
from sessionlake.sources.documents import append_documents, scan_documents
from sessionlake.sources.marts import read_mart, replace_mart
from sessionlake.sources.replica import list_months, scan_replica, write_months
from sessionlake.sources.tables import read_table

log = logging.getLogger("sessionlake")

DOC_COLUMNS = [f.name for f in DOCUMENT_SCHEMA.fields]


def _docs(spark, tables_dir):
    return read_table(spark, tables_dir, "session_docs")


def _changes(spark, tables_dir):
    return read_table(spark, tables_dir, "session_doc_changes")


def _replica(spark, tables_dir):
    return read_table(spark, tables_dir, "session_replica")


def import_replica(spark: SparkSession, tables_dir: str, replica_path: str) -> None:
    """Lay the replica table out as month folders at ``replica_path``."""
    write_months(_replica(spark, tables_dir), replica_path, rebalance=False)


# --- documents -----------------------------------------------------------------

def derive_partition_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's start text parsed under the time rule, with its date."""
    return with_start_date(_docs(spark, tables_dir)).select("_id", "start_time", "start_ts", "partition_date")


def dedup_sessions_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first document (smallest _id) of each session key, keyless documents as one key."""
    return first_per_session(_docs(spark, tables_dir)).select(*DOC_COLUMNS)


def pack_session_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct document with its date and the JSON payload the replica stores."""
    d = with_start_date(distinct_documents(_docs(spark, tables_dir)))
    return d.select("_id", "partition_date", payload(d).alias("data"))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts after extract, dedup, dating and load."""
    return dg.stage_counts(_docs(spark, tables_dir))


def undated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-wins documents replication skips for lack of a date; also written to a quarantine folder."""
    out = dg.undated_documents(_docs(spark, tables_dir))
    path = new_work_dir(spark, "quarantine-undated")
    out.write.parquet(path)
    return spark.read.parquet(path)


def keyless_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a missing or blank session key; also written to a quarantine folder."""
    out = dg.keyless_documents(_docs(spark, tables_dir))
    path = new_work_dir(spark, "quarantine-keyless")
    out.write.parquet(path)
    return spark.read.parquet(path)


def validate_session_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its sorted problem codes; rows with problems go to a quarantine folder."""
    docs = scan_documents(spark, f"{tables_dir.rstrip('/')}/session_docs.parquet")
    problems = cut_lineage(dg.document_problems(docs))
    path = new_work_dir(spark, "quarantine-invalid")
    docs.join(problems.where(F.size("problems") > 0), "_id", "left_semi").write.parquet(path)
    for row in dg.problem_counts(problems).collect():
        log.info("documents with %s: %d", row.problem, row.rows)
    return problems


def hidden_session_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions never loaded because their first document is undated while a later copy is dated."""
    return dg.hidden_session_losses(_docs(spark, tables_dir))


def date_format_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per shape of start time text."""
    return dg.date_format_census(_docs(spark, tables_dir))


def document_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields documents carry outside the schema."""
    return dg.document_field_census(_docs(spark, tables_dir))


def late_arriving_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents stored more than a day after their session ended."""
    return dg.late_arriving_documents(_docs(spark, tables_dir))


def late_arrivals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents stored in a later month than their session, by session and arrival month."""
    return dg.late_arrivals_by_month(_docs(spark, tables_dir))


def session_id_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session keys differing only by case or surrounding white space."""
    return dg.session_id_case_variants(_docs(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps from page to page, and out, over all sessions."""
    return jn.page_transitions(_docs(spark, tables_dir))


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: the most sessions open at once and when that was first reached."""
    return jn.peak_concurrent_sessions(_docs(spark, tables_dir))


def classify_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct agent text of the documents with its count and classification."""
    return mt.classify_user_agents(_docs(spark, tables_dir))


def append_session_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the documents of the feed's insert events to a document folder; return the folder."""
    folder = new_work_dir(spark, "documents")
    _docs(spark, tables_dir).write.parquet(folder)
    append_documents(ch.events_as_documents(_changes(spark, tables_dir), ops=["insert"]), folder)
    return scan_documents(spark, folder)


# --- change feed ---------------------------------------------------------------

def apply_document_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection as it stands after the change feed."""
    return ch.apply_document_changes(_docs(spark, tables_dir), _changes(spark, tables_dir))


def redelivered_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered more than once, and whether the copies agree."""
    return ch.redelivered_events(_changes(spark, tables_dir))


def out_of_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events stamped earlier than an event before them in the feed."""
    return ch.out_of_order_events(_changes(spark, tables_dir))


# --- replica reports -----------------------------------------------------------

def list_replica_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month labels present in the replica with their row counts."""
    return list_months(_replica(spark, tables_dir))


def scan_replica_months(spark: SparkSession, tables_dir: str,
                        months: list[str] | None = ("2025-03", "2025-04", "backup", "2031-01")) -> DataFrame:
    """Replica rows under the given month folders; absent folders add nothing."""
    replica = _replica(spark, tables_dir)
    return replica if months is None else replica.where(F.col("partition_month").isin(list(months)))


def write_replica_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the replica as one folder per month label and read it back."""
    path = new_work_dir(spark, "replica")
    import_replica(spark, tables_dir, path)
    return scan_replica(spark, path)


def extract_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart fields read out of each replica row's payload."""
    return _extract_fields(_replica(spark, tables_dir))


def replica_payload_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica rows whose text columns disagree with their payload."""
    return payload_mismatches(_replica(spark, tables_dir))


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each replica row's duration in seconds."""
    return mt.session_durations(_replica(spark, tables_dir))


def parse_partition_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month each replica label claims."""
    return parse_labels(_replica(spark, tables_dir))


def daily_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label and date partial aggregates of the daily mart."""
    return mt.daily_partials(_replica(spark, tables_dir))


def merge_daily_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partials added up by date."""
    return mt.merge_daily_partials(_replica(spark, tables_dir))


def daily_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart's values; fails when a date has no duration at all."""
    return mt.daily_summary(_replica(spark, tables_dir), strict=True)


def daily_summary_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart's values with a NULL mean where a date has no duration."""
    return mt.daily_summary(_replica(spark, tables_dir), strict=False)


def sessions_by_user_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica rows per exact agent text."""
    return mt.sessions_by_user_agent(_replica(spark, tables_dir))


def device_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device mart's values; fails on a NULL agent."""
    return mt.device_usage(_replica(spark, tables_dir), strict=True)


def device_usage_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device mart's values with NULL agents counted as Unknown."""
    return mt.device_usage(_replica(spark, tables_dir), strict=False)


def daily_device_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per date, device type and browser."""
    return mt.daily_device_usage(_replica(spark, tables_dir))


def monthly_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, exact unique users and mean duration per calendar month."""
    return mt.monthly_session_summary(_replica(spark, tables_dir))


def user_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: sessions, date range, total time, distinct devices."""
    return mt.user_session_summary(_replica(spark, tables_dir))


def top_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent agent texts, classified."""
    return mt.top_user_agents(_replica(spark, tables_dir), 20)


def session_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica rows per month and session-length bucket."""
    return mt.session_length_histogram(_replica(spark, tables_dir))


def replica_month_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month label: rows, sessions, users, date range, highest id."""
    return mt.replica_month_stats(_replica(spark, tables_dir))


def approx_daily_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per date, within a few percent."""
    return mt.approx_daily_unique_users(_replica(spark, tables_dir))


def invalid_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica rows with a missing, negative or over-long duration."""
    return mt.invalid_durations(_replica(spark, tables_dir))


def duplicate_session_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by several rows of one month folder."""
    return duplicate_keys(_replica(spark, tables_dir), scope="partition")


def duplicate_session_keys_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by several rows across all folders."""
    return duplicate_keys(_replica(spark, tables_dir), scope="global")


def misplaced_replica_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows filed under a month that does not match their date."""
    return misplaced_rows(_replica(spark, tables_dir))


def misplaced_rows_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misplaced rows per month folder; each such folder is logged with its count."""
    found = _misplaced_by_month(_replica(spark, tables_dir))
    for row in found.collect():
        log.warning("%d rows under %r are not dated in that month", row.misplaced_rows, row.partition_month)
    return found


def repair_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of the replica after its repair; removed rows go to a quarantine folder, and the gate must pass."""
    root = new_work_dir(spark, "repair")
    import_replica(spark, tables_dir, f"{root}/replica")
    repair_in_place(spark, f"{root}/replica", f"{root}/quarantine")
    return scan_replica(spark, f"{root}/replica")


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen in a month, how many return in each later month."""
    return jn.user_retention_cohorts(_replica(spark, tables_dir))


def replica_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's one-row report, after logging each repeated key and each label that is not a month.

    The scheduled replication job raises when the gate does not pass; this
    report returns the row instead.
    """
    replica = _replica(spark, tables_dir)
    report = run_quality_gate(replica, fail=False)
    return spark.createDataFrame(
        [(report["duplicate_keys"], report["misplaced_rows"], report["passed"])], QUALITY_REPORT_SCHEMA
    )


def stale_replica_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica rows whose session is gone from the source."""
    return stale_replica_rows(_docs(spark, tables_dir), _replica(spark, tables_dir))


def _batch(docs: DataFrame) -> DataFrame:
    return load_batch(with_start_date(first_per_session(docs)).withColumn(
        "partition_month", F.date_format("partition_date", "yyyy-MM")))


def replica_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: new, stale, moved, changed or same between source and replica."""
    return reconcile(_batch(_docs(spark, tables_dir)), _replica(spark, tables_dir))


def assign_replica_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids the next load gives its new rows, continuing each month's sequence."""
    rows = new_rows_with_ids(_replica(spark, tables_dir), _batch(_docs(spark, tables_dir)))
    return rows.select(*KEYS, "_id", "id")


# --- replication jobs ----------------------------------------------------------

def _replicate_into_copy(spark, tables_dir, docs, strict, label):
    root = new_work_dir(spark, label)
    replica_path = f"{root}/replica"
    import_replica(spark, tables_dir, replica_path)
    report = replicate(spark, docs, replica_path, strict=strict,
                       quarantine_path=None if strict else f"{root}/quarantine", fail_on_gate=False)
    return report, replica_path


def replicate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run report of replicating the documents into a copy of the replica (strict keyless rule)."""
    report, _ = _replicate_into_copy(spark, tables_dir, _docs(spark, tables_dir), True, "replicate")
    return report_frame(spark, report, lenient=False)


def replicate_sessions_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run report of replicating with keyless documents set aside."""
    report, _ = _replicate_into_copy(spark, tables_dir, _docs(spark, tables_dir), False, "replicate")
    return report_frame(spark, report, lenient=True)


def upsert_replica_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole replica after merging the dated first-wins documents."""
    _, path = _replicate_into_copy(spark, tables_dir, _docs(spark, tables_dir), False, "upsert")
    return scan_replica(spark, path)


def replicate_sessions_first_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A replica built from scratch out of the documents."""
    path = f"{new_work_dir(spark, 'first-load')}/replica"
    replicate(spark, _docs(spark, tables_dir), path, strict=False, fail_on_gate=False)
    return scan_replica(spark, path)


def replicate_next_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replica after replicating the collection as it stands after the change feed."""
    collection = cut_lineage(ch.apply_document_changes(_docs(spark, tables_dir), _changes(spark, tables_dir)))
    _, path = _replicate_into_copy(spark, tables_dir, collection, False, "next-snapshot")
    return scan_replica(spark, path)


def _daily_runs(spark, tables_dir):
    root = new_work_dir(spark, "daily-runs")
    replica_path, state_path = f"{root}/replica", f"{root}/state"
    import_replica(spark, tables_dir, replica_path)
    replay_daily_runs(spark, _docs(spark, tables_dir), _changes(spark, tables_dir), replica_path, state_path)
    return replica_path, state_path


def replicate_snapshot_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replica left by a daily sequence of runs over the change feed, on a copy of the replica."""
    replica_path, _ = _daily_runs(spark, tables_dir)
    return scan_replica(spark, replica_path)


def replica_month_rewrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which months each run of the daily sequence wrote to, and how many rows each gained or changed."""
    _, state_path = _daily_runs(spark, tables_dir)
    return run_log(spark, state_path)


def replica_version_changes(spark: SparkSession, tables_dir: str, older_run: int = 0, newer_run: int | None = None) -> DataFrame:
    """Rows that the replica gained or changed between two runs of the daily sequence (by default the first and last)."""
    replica_path, state_path = _daily_runs(spark, tables_dir)
    versions = run_versions(spark, state_path)
    return version_changes(spark, replica_path, versions[older_run], versions[max(versions) if newer_run is None else newer_run])


def daily_summary_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dates whose daily figures each run of the daily sequence changed, with the figures before and after."""
    root = new_work_dir(spark, "restatements")
    import_replica(spark, tables_dir, f"{root}/replica")
    return replay_with_restatements(spark, _docs(spark, tables_dir), _changes(spark, tables_dir), root)


# --- marts ---------------------------------------------------------------------

def _marts_copy(spark, tables_dir):
    marts_path = new_work_dir(spark, "marts")
    replace_mart(read_table(spark, tables_dir, "daily_summary_prev"), marts_path, DAILY)
    replace_mart(read_table(spark, tables_dir, "device_usage_prev"), marts_path, DEVICES)
    return marts_path


def refresh_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart after a strict refresh from the replica."""
    return _refresh_daily(spark, _replica(spark, tables_dir), _marts_copy(spark, tables_dir), strict=True)


def refresh_device_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device mart after a strict refresh from the replica."""
    return _refresh_devices(spark, _replica(spark, tables_dir), _marts_copy(spark, tables_dir), strict=True)


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh both marts, each on its own; one row per mart: whether it failed, its rows and sessions now."""
    marts_path = _marts_copy(spark, tables_dir)
    failures = refresh_each(spark, _replica(spark, tables_dir), marts_path)
    rows = []
    for name, schema, sessions in ((DAILY, DAILY_SUMMARY_SCHEMA, "total_sessions"),
                                   (DEVICES, DEVICE_USAGE_SCHEMA, "sessions_count")):
        total = read_mart(spark, marts_path, name, schema).agg(F.count(F.lit(1)), F.coalesce(F.sum(sessions), F.lit(0)))
        rows.append((name, name in failures, *total.first()))
    return spark.createDataFrame(rows, "mart string, failed boolean, rows bigint, sessions bigint")


def daily_summary_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate, then refresh the daily mart for the dates that run touched only.

    Touched dates: the date of every loaded row and the former date of every
    replica row it replaced.  Computed before the load rewrites the replica.
    """
    marts_path = _marts_copy(spark, tables_dir)
    replica_path = f"{new_work_dir(spark, 'incremental')}/replica"
    import_replica(spark, tables_dir, replica_path)
    docs = _docs(spark, tables_dir)
    batch = cut_lineage(_batch(docs).select(*KEYS, "partition_date"), "touched")
    before = scan_replica(spark, replica_path)
    former = before.join(batch.select(*KEYS), KEYS, "left_semi").select("partition_date")
    touched = cut_lineage(batch.select("partition_date").unionByName(former).distinct())
    replicate(spark, docs, replica_path, strict=False, fail_on_gate=False)
    return touched_dates_summary(spark, replica_path, marts_path, touched)

