"""Replication on small hand-built collections: dedup, dating, upserts, commits."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sessionlake.operators.documents import first_per_session, with_start_date
from sessionlake.operators.marts import daily_summary, device_usage
from sessionlake.operators.numbering import number_within
from sessionlake.runtime import Files, new_work_dir
from sessionlake.schemas import DOCUMENT_SCHEMA, REPLICA_SCHEMA
from sessionlake.sources.commit import publish, run_dir
from sessionlake.sources.replica import scan_replica, write_months

D = dt.date


def docs(spark, rows):
    """Documents made up for the test: (_id, session_id, start_time[, end_time, extra, user_id])."""
    full = []
    for r in rows:
        _id, sid, start = r[:3]
        end = r[3] if len(r) > 3 else None
        extra = r[4] if len(r) > 4 else None
        user = r[5] if len(r) > 5 else 7
        full.append((_id, sid, user, start, end, ["https://example.test/p"], "agent", ["view"], extra))
    return spark.createDataFrame(full, DOCUMENT_SCHEMA)


EDGE_ROWS = [
    ("01", "a", "2025-01-31 23:50:00"),
    ("02", "a", "2025-02-01 10:00:00"),
    ("03", "b", "not a date"),
    ("04", "b", "2025-01-10 09:00:00"),
    ("05", "c", None),
    ("06", "d", ""),
    ("07", "e", "2025-01-31T23:30:00-05:00"),
    ("08", "f", "01/02/2025"),
    ("09", "g", "20250131"),
    ("10", "h", "2025-02-30"),
]


def test_first_wins_then_dating(spark):
    df = docs(spark, EDGE_ROWS)
    winners = with_start_date(first_per_session(df)).collect()
    assert len(winners) == 8
    loaded = {r.session_id: r.partition_date for r in winners if r.partition_date is not None}
    assert loaded == {"a": D(2025, 1, 31), "e": D(2025, 1, 31), "f": D(2025, 1, 2), "g": D(2025, 1, 31)}


def test_readers_see_all_of_a_write_or_nothing(spark, monkeypatch):
    path = new_work_dir(spark, "t") + "/replica"
    base = spark.createDataFrame(
        [(1, "a", D(2025, 1, 5), "{}", None, None, None, None, "2025-01"),
         (1, "b", D(2025, 2, 5), "{}", None, None, None, None, "2025-02")], REPLICA_SCHEMA)
    write_months(base, path)
    before = scan_replica(spark, path)
    newer = base.withColumn("data", F.lit('{"v": 2}'))

    def payloads(df):
        return [r.data for r in df.collect()]

    # stopped once its folders were written, and again while it published them
    newer.write.partitionBy("partition_month").parquet(run_dir(path, "stopped"))
    assert payloads(scan_replica(spark, path)) == ["{}"] * 2
    names = ["partition_month=2025-01", "partition_month=2025-02"]
    with monkeypatch.context() as m:
        m.setattr(Files, "rename_new", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            publish(spark, path, "stopped", names)
    assert payloads(scan_replica(spark, path)) == ["{}"] * 2
    publish(spark, path, "stopped", names)
    assert payloads(scan_replica(spark, path)) == ['{"v": 2}'] * 2
    assert payloads(before) == ["{}"] * 2


def test_daily_mart_edges(spark):
    rows = [
        (1, "s1", D(2025, 1, 10), "{}", "7", "2025-01-10 10:00:00", "2025-01-10 10:10:00", "x", "2025-01"),
        (2, "s2", D(2025, 1, 10), "{}", "7", "2025-01-10 11:00:00", "2025-01-10 11:20:00", "x", "2025-01"),
        (3, "s3", D(2025, 1, 10), "{}", None, "2025-01-10 12:00:00", None, "x", "2025-01"),
        (4, "s4", D(2025, 1, 31), "{}", "1", "2025-01-31 23:50:00", "2025-02-01 00:20:00", "x", "2025-01"),
        (5, "s5", D(2025, 2, 1), "{}", "2", "2025-02-01 10:00:00.25", "2025-02-01 10:00:01", "x", "2025-02"),
        (6, "s6", D(2025, 2, 1), "{}", "3", "2025-02-01 10:00:00", "2025-02-01 09:59:00", "x", "2025-02"),
        (7, "s7", D(2025, 1, 10), "{}", "7", "2025-01-10 13:00:00", "2025-01-10 13:10:00", "x", "2025-02"),
    ]
    rep = spark.createDataFrame(rows, REPLICA_SCHEMA)
    got = {r.summary_date: (r.total_sessions, r.unique_users, r.avg_duration_seconds)
           for r in daily_summary(rep, strict=True).collect()}
    assert got[D(2025, 1, 10)] == (4, 2, 600.0)
    assert got[D(2025, 1, 31)] == (1, 1, 1800.0)
    assert got[D(2025, 2, 1)] == (2, 2, -29.625)
    undated = rep.unionByName(spark.createDataFrame(
        [(8, "s8", D(2025, 2, 2), "{}", "4", "2025-02-02 10:00:00", None, None, "2025-02")], REPLICA_SCHEMA))
    with pytest.raises(Exception):
        daily_summary(undated, strict=True).collect()
    lenient = {r.summary_date: r.avg_duration_seconds for r in daily_summary(undated, strict=False).collect()}
    assert lenient[D(2025, 2, 2)] is None
    with pytest.raises(Exception):
        device_usage(undated, strict=True).collect()
    assert ("Unknown", "Unknown", 1) in [tuple(r) for r in device_usage(undated, strict=False).collect()]


def test_number_within_matches_row_number(spark):
    rows = [("hot", f"{i:06d}") for i in range(3000)] + [(f"g{i % 7}", f"{i:06d}") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k string")
    got = {(r.g, r.k): r.seq for r in number_within(df, ["g"], ["k"], partitions=8).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        for n, k in enumerate(sorted(k for gg, k in rows if gg == g), start=1):
            expected[(g, k)] = n
    assert got == expected
