"""The joint mart refresh reports each mart, also when one of them fails."""

from __future__ import annotations

from sessionlake.plans import reference_sql, reports
from tests.compare import duck, duck_rows


def test_failed_mart_stays_as_it_was(spark, sf0001):
    con = duck(sf0001)
    fails = any(r[3] is None for r in duck_rows(con, reference_sql.DAILY_SUMMARY_LENIENT))
    daily = "daily_summary_prev" if fails else f"({reference_sql.REFRESH_DAILY_SUMMARY})"
    unknown = any(r[0] == "Unknown" for r in duck_rows(con, reference_sql.DEVICE_USAGE_LENIENT))
    devices = "device_usage_prev" if unknown else f"({reference_sql.REFRESH_DEVICE_USAGE})"
    expected = {
        ("daily_summary", fails, *con.sql(f"SELECT count(*), sum(total_sessions) FROM {daily}").fetchall()[0]),
        ("device_usage", unknown, *con.sql(f"SELECT count(*), sum(sessions_count) FROM {devices}").fetchall()[0]),
    }
    assert {tuple(r) for r in reports.refresh_marts(spark, sf0001).collect()} == expected
