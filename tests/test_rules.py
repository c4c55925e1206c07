"""The time rule, the user-agent rule and folder labels on hand-picked text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionlake.functions.labels import label_parts, object_id_time
from sessionlake.functions.timeparse import parse_time, time_shape
from sessionlake.functions.useragent import browser, device_type

T = dt.datetime

TIME_CASES = [
    ("2025-01-31 23:50:00", T(2025, 1, 31, 23, 50), "iso"),
    ("2025-01-31T23:30:00-05:00", T(2025, 1, 31, 23, 30), "iso_offset"),
    ("2025-01-31T23:30:00+05:30", T(2025, 1, 31, 23, 30), "iso_offset"),
    ("2024-12-10T10:21:09Z", T(2024, 12, 10, 10, 21, 9), "iso_offset"),
    ("2025-02-01T10:00:00.25", T(2025, 2, 1, 10, 0, 0, 250000), "iso"),
    ("2025-02-01 10:00:00.123456", T(2025, 2, 1, 10, 0, 0, 123456), "iso"),
    ("2025-01-05 7:05", T(2025, 1, 5, 7, 5), "iso"),
    ("2025-01-05", T(2025, 1, 5), "iso"),
    (" 2025-04-01 ", T(2025, 4, 1), "iso"),
    ("20250131", T(2025, 1, 31), "compact"),
    ("01/02/2025", T(2025, 1, 2), "slash"),
    ("1/10/2025 03:01", T(2025, 1, 10, 3, 1), "slash"),
    ("12/31/2025 23:59:58", T(2025, 12, 31, 23, 59, 58), "slash"),
    ("2025/3/7", T(2025, 3, 7), "slash"),
    ("2025/3/7 8:09:10", T(2025, 3, 7, 8, 9, 10), "slash"),
    ("Apr 11 2025 06:38:06", T(2025, 4, 11, 6, 38, 6), "month_name"),
    ("apr 2 2025", T(2025, 4, 2), "month_name"),
    ("DEC 2 2025 16:11", T(2025, 12, 2, 16, 11), "month_name"),
    ("2025-02-30 10:00:00", None, "unparsed"),
    ("2025-13-01", None, "unparsed"),
    ("0000-00-00 00:00:00", None, "unparsed"),
    ("0000-01-01", None, "unparsed"),
    ("2025-01-01 24:00:00", None, "unparsed"),
    ("2025-01-01 10:60", None, "unparsed"),
    ("2025-01-01 10:00:60", None, "unparsed"),
    ("2025-1-5", None, "unparsed"),
    ("2025", None, "unparsed"),
    ("1735689600", None, "unparsed"),
    ("31.12.2025 23:59", None, "unparsed"),
    ("not a date", None, "unparsed"),
    ("N/A", None, "unparsed"),
    ("yesterday", None, "unparsed"),
    ("Foo 2 2025", None, "unparsed"),
    ("13/01/2025", None, "unparsed"),
    ("", None, "empty"),
    ("   ", None, "empty"),
    (None, None, "null"),
]


def test_time_rule(spark):
    df = spark.createDataFrame([(c[0],) for c in TIME_CASES], "t string")
    got = {r.t: (r.ts, r.shape) for r in df.select("t", parse_time("t").alias("ts"), time_shape("t").alias("shape")).collect()}
    for text, ts, shape in TIME_CASES:
        assert got[text] == (ts, shape), text


# Agents written for the test, one per rule branch.
AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36", "Desktop", "Chrome"),
    ("Mozilla/5.0 (Linux; Android 13) Chrome/120.0 Mobile Safari/537.36", "Mobile", "Chrome"),
    ("Mozilla/5.0 (X11; Linux x86_64) Firefox/121.0", "Desktop", "Firefox"),
    ("Mozilla/5.0 (Android 13; Tablet) Firefox/121.0", "Mobile", "Firefox"),
    ("Mozilla/5.0 (Macintosh) Version/17.0 Safari/605.1", "Desktop", "Safari"),
    ("Mozilla/5.0 (iPhone) CriOS/120.0 Mobile/15E148 Safari/604.1", "Mobile", "Safari"),
    ("Opera/9.80 (Windows NT 6.1) Presto/2.12", "Desktop", "Opera"),
    ("Opera/9.80 (Android; Opera Mini/36.2) Presto/2.12", "Mobile", "Opera"),
    ("Mozilla/5.0 (compatible; MSIE 9.0; Trident/5.0)", "Desktop", "Other"),
    ("ExampleApp/2.1 (iPhone; iOS 17.0)", "Mobile", "Other"),
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36 OPR/105.0", "Desktop", "Chrome"),
    ("mozilla/5.0 (android) chrome/120.0 mobile", "Desktop", "Other"),
    ("", "Desktop", "Other"),
    (None, "Unknown", "Unknown"),
]


def test_user_agent_rule(spark):
    df = spark.createDataFrame([(a[0],) for a in AGENTS], "ua string")
    got = {r.ua: (r.t, r.b) for r in df.select("ua", device_type("ua").alias("t"), browser("ua").alias("b")).collect()}
    for ua, t, b in AGENTS:
        assert got[ua] == (t, b), ua


@pytest.mark.parametrize(
    "label,expected",
    [
        ("2025-03", (2025, 3, True)),
        ("rep_2025_03", (2025, 3, True)),
        ("2025-13", (2025, 13, True)),
        ("backup", (None, None, False)),
        ("2025-", (None, None, False)),
        ("x-y", (None, None, False)),
    ],
)
def test_label_parts(spark, label, expected):
    row = spark.createDataFrame([(label,)], "l string").select(label_parts("l").alias("p")).first().p
    assert (row.year, row.month, row.valid) == expected


def test_object_id_time(spark):
    df = spark.createDataFrame([("67a2af9c6d000000000008f4",), ("xyz",), (None,)], "i string")
    got = [r.t for r in df.select(object_id_time("i").alias("t")).collect()]
    assert got[0] == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int("67a2af9c", 16))
    assert got[1] is None and got[2] is None


def test_time_rule_in_filters_stays_in_jvm(spark):
    df = spark.createDataFrame([("2025-01-01",)], "t string").where(parse_time("t").isNotNull())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.count() == 1
    assert F is not None
