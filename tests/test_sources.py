"""Generated documents, extended-JSON ids, required fields, month folders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionlake.operators.documents import stringify_id
from sessionlake.runtime import new_work_dir
from sessionlake.sources.replica import existing_months, list_months, scan_replica, write_months
from sessionlake.sources.synthetic import generate_sessions


def test_generated_sessions_shape(spark):
    df = generate_sessions(spark, 5000, seed=7, year=2025, users=100)
    row = df.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("session_id").alias("s"), F.count_distinct("_id").alias("i"),
        F.min("user_id").alias("u0"), F.max("user_id").alias("u1"),
        F.min("start_time").alias("t0"), F.max("start_time").alias("t1"),
        F.min(F.size("pages_visited")).alias("p0"), F.max(F.size("pages_visited")).alias("p1"),
        F.min(F.size("actions")).alias("a0"), F.max(F.size("actions")).alias("a1"),
        F.min(F.timestamp_diff("MINUTE", F.col("start_time").cast("timestamp_ntz"),
                               F.col("end_time").cast("timestamp_ntz"))).alias("m0"),
        F.max(F.timestamp_diff("MINUTE", F.col("start_time").cast("timestamp_ntz"),
                               F.col("end_time").cast("timestamp_ntz"))).alias("m1"),
    ).first()
    assert (row.n, row.s, row.i) == (5000, 5000, 5000)
    assert 1 <= row.u0 and row.u1 <= 100
    assert row.t0 >= "2025-01-01" and row.t1 < "2026-01-01"
    assert (row.p0, row.a0, row.m0) == (1, 1, 1) and row.p1 <= 5 and row.a1 <= 5 and row.m1 <= 120
    ids = [r._id for r in df.orderBy("_id").limit(3).collect()]
    assert ids == sorted(ids)
    assert generate_sessions(spark, 50, seed=7).collect() == generate_sessions(spark, 50, seed=7).collect()


def test_extended_json_ids(spark):
    df = spark.createDataFrame([('{"$oid": "67a2af9c6d000000000008f4"}',), ("67a2af9c6d000000000008f5",)], "_id string")
    assert [r._id for r in stringify_id(df).collect()] == ["67a2af9c6d000000000008f4", "67a2af9c6d000000000008f5"]


def test_month_folders_replace_only_written_months(spark):
    path = new_work_dir(spark, "months")
    schema = "id bigint, session_id string, partition_date date, data string, user_id string, start_time string, " \
             "end_time string, device string, partition_month string"
    first = spark.createDataFrame([(1, "a", dt.date(2025, 1, 1), "{}", None, None, None, None, "2025-01"),
                                   (1, "b", dt.date(2025, 2, 1), "{}", None, None, None, None, "2025-02"),
                                   (1, "c", dt.date(2025, 2, 1), "{}", None, None, None, None, "backup")], schema)
    write_months(first, path)
    assert sorted(existing_months(spark, path)) == ["2025-01", "2025-02", "backup"]
    second = spark.createDataFrame([(2, "z", dt.date(2025, 2, 2), "{}", None, None, None, None, "2025-02")], schema)
    assert write_months(second, path) == ["2025-02"]
    got = sorted((r.partition_month, r.session_id) for r in scan_replica(spark, path).collect())
    assert got == [("2025-01", "a"), ("2025-02", "z"), ("backup", "c")]
    assert sorted(tuple(r) for r in list_months(scan_replica(spark, path)).collect()) == [
        ("2025-01", 1), ("2025-02", 1), ("backup", 1)]
    assert scan_replica(spark, path, ["2031-01"]).count() == 0
    assert scan_replica(spark, new_work_dir(spark, "absent")).count() == 0
