"""Marts and quality gate refreshed from the months that changed.

Sums of each month are kept in three small tables, with the replica folders they
were taken from.  A refresh reads only months whose folders are others now, and
adds all months up; the result is that of reading the whole replica.  If a month
has only gained files, its sums are changed by what the sessions in those files
were and are now, so no more than their rows is shuffled.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.operators.marts import classified, daily_sums, summary_of_sums
from sessionlake.operators.merge import merge_by_key
from sessionlake.operators.quality import gate_by_month, report_of_months
from sessionlake.plans.marts import DAILY, DEVICES
from sessionlake.runtime import cut_lineage, scratch
from sessionlake.schemas import DAILY_SUMMARY_SCHEMA, DEVICE_USAGE_SCHEMA
from sessionlake.sources.commit import has_version, live_folders, new_run_id, publish, run_dir, version
from sessionlake.sources.marts import read_mart, replace_mart
from sessionlake.sources.replica import month_folders, scan_replica

log = logging.getLogger("sessionlake")

#: The kept tables.  ``months`` has a row for every month, with the gate's counts and the replica's version.
TABLES = {
    "months": "partition_month string, source string, version bigint, duplicate_keys bigint, misplaced_rows bigint",
    "days": "partition_month string, partition_date date, sessions bigint, users bigint, _total_micros decimal(38,0), timed bigint",
    "devices": "partition_month string, device_type string, browser string, sessions_count bigint",
}


#: What each kept table has one row for.
_KEYS = {"months": ["partition_month"], "days": ["partition_month", "partition_date"],
         "devices": ["partition_month", "device_type", "browser"]}


def _sums_of(replica: DataFrame) -> dict[str, DataFrame]:
    """The kept tables' counts and sums over the rows of ``replica``."""
    devices = classified(replica).groupBy(*_KEYS["devices"]).agg(F.count(F.lit(1)).alias("sessions_count"))
    return {"months": gate_by_month(replica), "days": daily_sums(replica), "devices": devices}


def _less(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.select(*keys, *[(-F.col(c)).alias(c) for c in sums.columns if c not in keys])


def _added_up(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """Sums of several parts, some of them negative, added up; a column that a part lacks adds nothing."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in rows.columns if c not in keys])


class MonthSums:
    """The kept sums at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self, table: str) -> DataFrame:
        folders = live_folders(self.spark, self.path).get(table)
        return self.spark.read.schema(TABLES[table]).parquet(*folders) if folders \
            else self.spark.createDataFrame([], TABLES[table])

    def refresh(self, replica_path: str) -> list[str]:
        """Bring the sums in line with the replica; returns the labels of the months that were read."""
        now = version(self.spark, replica_path)
        folders = month_folders(self.spark, replica_path, now)
        live = {label: " ".join(sorted(paths)) for label, paths in folders.items()}
        known = {r.partition_month: r for r in self.read("months").collect()}
        changed = [label for label, source in live.items() if label not in known or known[label].source != source]
        if not changed and known.keys() == live.keys():
            return []
        then = next((r.version for r in known.values()), None)
        before = month_folders(self.spark, replica_path, then) if then and has_version(self.spark, replica_path, then) else {}
        grown = [m for m in changed if m in known and m in before and set(before[m]) < set(folders[m])]
        anew = [m for m in changed if m not in grown]
        same = [m for m in known if m in live and m not in changed]
        run = new_run_id()
        with scratch(self.spark):
            parts = [{table: self._kept(table, same) for table in TABLES}]
            if anew:
                parts.append(_sums_of(scan_replica(self.spark, replica_path, anew, now)))
            if grown:
                added = [p for m in grown for p in folders[m] if p not in before[m]]
                parts.append(self._changed_sums(replica_path, grown, added, then, now))
            source = self.spark.createDataFrame([(m, s, now) for m, s in live.items()],
                                                "partition_month string, source string, version bigint")
            for table, schema in TABLES.items():
                rows = reduce(DataFrame.unionByName, [p[table] for p in parts])
                if table == "months":
                    rows = source.join(rows, "partition_month", "left").na.fill(0)
                columns = self.spark.createDataFrame([], schema).columns
                rows.select(*columns).coalesce(1).write.parquet(f"{run_dir(self.path, run)}/{table}")
        publish(self.spark, self.path, run, list(TABLES))
        log.info("sums of %d month(s) taken anew, %d changed, %d kept", len(anew), len(grown), len(same))
        return sorted(changed)

    def _kept(self, table: str, months: list[str]) -> DataFrame:
        rows = self.read(table).where(F.col("partition_month").isin(months))
        return rows.drop("source", "version")

    def _changed_sums(self, replica_path: str, months: list[str], added: list[str], then: int, now: int) -> dict[str, DataFrame]:
        """Sums of ``months``, which have gained the folders ``added`` from version ``then`` to ``now``.

        A row that was added, changed or left out belongs to a session in those
        folders.  A user counts once a day, so the users of these sessions are
        counted over all their rows of the day.
        """
        def rows(at: int, keys: DataFrame, *by: str) -> DataFrame:
            return scan_replica(self.spark, replica_path, months, at, keys, by).drop("data")

        sessions = cut_lineage(self.spark.read.schema("session_id string").parquet(*added).distinct(), "sessions")
        old, new = [cut_lineage(rows(at, sessions, "session_id"), "touched") for at in (then, now)]
        day_users = ["partition_date", "user_id"]
        users = cut_lineage(old.unionByName(new).where("user_id IS NOT NULL").select(*day_users).distinct(), "users")
        old_users, new_users = [rows(at, users, *day_users).groupBy(*_KEYS["days"]).agg(F.count_distinct("user_id").alias("users"))
                                for at in (then, now)]
        less, more = _sums_of(old), _sums_of(new)
        out = {}
        for table, keys in _KEYS.items():
            parts = [self._kept(table, months), _less(less[table].drop("users"), keys), more[table].drop("users")]
            if table == "days":
                parts += [_less(old_users, keys), new_users]
            out[table] = _added_up(parts, keys)
        timed = F.when(F.col("timed") > 0, F.col("_total_micros"))
        out["days"] = out["days"].where("sessions > 0").withColumn("_total_micros", timed.cast("decimal(38,0)"))
        out["devices"] = out["devices"].where("sessions_count > 0")
        return out

    def gate(self) -> dict:
        """The quality gate's report over all months."""
        return report_of_months(self.read("months")).first().asDict()

    def daily_summary(self, strict: bool = True) -> DataFrame:
        return summary_of_sums(self.read("days"), strict)

    def device_usage(self, strict: bool = True) -> DataFrame:
        """Sessions per device type and browser; ``strict`` fails if an agent is missing."""
        counts = self.read("devices")
        if strict:
            missing = F.raise_error(F.lit("a session has no user agent")).cast("boolean")
            counts = counts.where(F.when(F.col("device_type") == "Unknown", missing).otherwise(F.lit(True)))
        return counts.groupBy("device_type", "browser").agg(F.sum("sessions_count").alias("sessions_count"))


def refresh_marts_by_month(spark: SparkSession, replica_path: str, sums_path: str, marts_path: str,
                           strict: bool = True) -> dict:
    """Refresh both marts as a full refresh would, reading only changed months; returns the gate's report.

    Each mart is refreshed whether or not the other fails; failures are raised
    once both were tried.
    """
    sums = MonthSums(spark, sums_path)
    sums.refresh(replica_path)
    failures = []
    for name, schema, keys, fresh in ((DAILY, DAILY_SUMMARY_SCHEMA, ["summary_date"], sums.daily_summary),
                                      (DEVICES, DEVICE_USAGE_SCHEMA, ["device_type", "browser"], sums.device_usage)):
        current = read_mart(spark, marts_path, name, schema)
        base = current if current is not None else spark.createDataFrame([], schema)
        try:
            replace_mart(merge_by_key(base, fresh(strict), keys), marts_path, name)
        except Exception as failure:
            log.error("refresh of %s failed: %s", name, failure)
            failures.append(failure)
    if failures:
        raise ExceptionGroup("mart refresh failed", failures)
    return sums.gate()
