"""Older versions of the replica stay readable, and their differences are found row by row."""

import datetime as dt

from sessionlake.plans.versions import changed_rows, version_changes
from sessionlake.runtime import new_work_dir
from sessionlake.schemas import REPLICA_SCHEMA
from sessionlake.sources.commit import version
from sessionlake.sources.replica import scan_replica, write_months


def _replica(spark, *rows):
    day = dt.date(2025, 1, 1)
    values = [{"id": i, "session_id": s, "partition_date": day, "data": data, "partition_month": month} for i, s, data, month in rows]
    return spark.createDataFrame([tuple(v.get(f.name) for f in REPLICA_SCHEMA.fields) for v in values], REPLICA_SCHEMA)


def _found(frame):
    return sorted(((r.change, r.id, r.session_id, r.data) for r in frame.collect()), key=str)


def test_changes_between_stored_versions(spark):
    path = new_work_dir(spark, "versions")
    first = _replica(spark, (1, "a", '{"x":1,"y":2}', "2025-01"), (2, "b", '{"x":1}', "2025-01"), (1, "a", "{}", "2025-02"))
    write_months(first, path)
    one = version(spark, path)
    write_months(_replica(spark, (1, "a", '{"y":2,"x":1}', "2025-01"), (2, "b", '{"x":"1"}', "2025-01"),
                          (3, "c", None, "2025-01")), path)
    write_months(_replica(spark, (2, "b", "{}", "2025-02")), path, append=["2025-02"])
    two = version(spark, path)
    assert sorted(scan_replica(spark, path, version=one).collect()) == sorted(first.collect())
    assert scan_replica(spark, path, version=0).count() == 0
    assert _found(version_changes(spark, path, one, two)) == sorted(
        [("changed", 2, "b", '{"x":"1"}'), ("added", 3, "c", None), ("added", 2, "b", "{}")], key=str)
    assert version_changes(spark, path, two, two).count() == 0
    assert version_changes(spark, path, 0, two).count() == scan_replica(spark, path).count()


def test_repeated_rows_and_null_keys_count_one_by_one(spark):
    older = _replica(spark, (1, "a", "{}", "m"), (1, "a", "{}", "m"), (None, None, "{}", "m"))
    newer = _replica(spark, *[(1, "a", "{}", "m")] * 4, (None, None, "[]", "m"), (None, None, "{}", "m"))
    assert _found(changed_rows(older, newer)) == sorted([("changed", 1, "a", "{}")] * 2 + [("changed", None, None, "[]")], key=str)
