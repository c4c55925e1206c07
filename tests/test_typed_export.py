"""Reading document-store exports whose values come in type objects."""

import logging

from sessionlake import cli
from sessionlake.runtime import new_work_dir
from sessionlake.sources.documents import scan_documents
from sessionlake.sources.replica import scan_replica

# made-up export lines and what each one holds
LINES = {
    '{"_id":{"$oid":"a1"},"session_id":"s1","user_id":{"$numberLong":"7"},"start_time":{"$date":"2025-01-02T03:04:05.000Z"},'
    '"end_time":{"$date":"2025-01-02T03:04:05.120Z"},"pages_visited":["x",null],"device":"d","geo":{"a":1}}':
        ("a1", "s1", 7, "2025-01-02 03:04:05", "2025-01-02 03:04:05.120000", ["x", None], "d", None, '{"geo":{"a":1}}'),
    '{"_id":"a2","session_id":7,"user_id":8,"start_time":20250301,"end_time":{"$date":{"$numberLong":"1735787045120"}}}':
        ("a2", "7", 8, None, "2025-01-02 03:04:05.120000", None, None, None, None),
    '{"_id":{"$oid":"a3"},"session_id":"s3","user_id":"9","start_time":{"$date":1735787045000},"end_time":{"$date":{"$numberLong":"-1"}}}':
        ("a3", "s3", None, "2025-01-02 03:04:05", "1969-12-31 23:59:59.999000", None, None, None, None),
    '{"_id":{"$oid":"a4"},"session_id":"s4","user_id":{"$numberInt":"3"},"start_time":{"$date":"soon"},"end_time":{"other":1}}':
        ("a4", "s4", 3, "soon", None, None, None, None, None),
    '{"_id":{"$oid":"a5"},"session_id":"s1","user_id":null,"start_time":"3/4/2025 10:00","end_time":null,"actions":["view"]}':
        ("a5", "s1", None, "3/4/2025 10:00", None, None, None, ["view"], None),
    "no JSON": (None,) * 9,
}


def _export(spark):
    path = new_work_dir(spark, "typed-export")
    spark.createDataFrame([(line,) for line in LINES], "value string").write.text(path)
    return path


def test_typed_values_are_unwrapped(spark):
    found = scan_documents(spark, _export(spark), "json").collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted(LINES.values(), key=str)


def test_scheduled_run_takes_a_typed_export(spark):
    replica = new_work_dir(spark, "typed-replica")
    assert cli.main(["replicate", "--source", _export(spark), "--format", "json", "--replica", replica]) == 0
    assert scan_replica(spark, replica).count() == 2
