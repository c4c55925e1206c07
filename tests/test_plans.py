"""Physical plans: no Python in the hot path, pruned scans, pruned folders."""

from __future__ import annotations

import datetime as dt

from sessionlake.operators import marts as mt
from sessionlake.operators.documents import first_per_session, with_start_date
from sessionlake.operators.quality import quality_report
from sessionlake.runtime import new_work_dir
from sessionlake.sources.replica import scan_replica, write_months
from sessionlake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> None:
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


def test_marts_read_no_payload_and_run_in_jvm(spark, sf001):
    replica = read_table(spark, sf001, "session_replica")
    for df in (mt.daily_summary(replica, strict=False), mt.device_usage(replica, strict=False),
               quality_report(replica), mt.user_session_summary(replica), mt.monthly_session_summary(replica)):
        plan = _plan(df)
        _no_python(plan)
        assert "data:string" not in plan
        assert "ReadSchema" in plan


def test_device_mart_classifies_before_shuffle(spark, sf001):
    plan = _plan(mt.device_usage(read_table(spark, sf001, "session_replica"), strict=False))
    exchange = plan.index("Exchange")
    assert plan.index("partial_count") > exchange
    assert plan.index("Contains") > exchange


def test_dedup_limits_rows_on_both_sides_of_the_shuffle(spark, sf001):
    plan = _plan(first_per_session(read_table(spark, sf001, "session_docs")))
    assert plan.count("WindowGroupLimit") >= 2


def test_time_rule_has_no_python(spark, sf001):
    _no_python(_plan(with_start_date(read_table(spark, sf001, "session_docs"))))


def test_month_filter_prunes_folders(spark):
    path = new_work_dir(spark, "prune")
    schema = "id bigint, session_id string, partition_date date, data string, user_id string, start_time string, " \
             "end_time string, device string, partition_month string"
    rows = [(1, "a", dt.date(2025, m, 1), "{}", None, None, None, None, f"2025-{m:02d}") for m in range(1, 5)]
    write_months(spark.createDataFrame(rows, schema), path)
    plan = _plan(scan_replica(spark, path, ["2025-02"]))
    assert "PartitionFilters: [isnotnull(partition_month" in plan or "PartitionFilters: [partition_month" in plan
    assert scan_replica(spark, path, ["2025-02"]).count() == 1
