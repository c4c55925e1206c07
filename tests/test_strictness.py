"""Strict payloads and strict marts."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sessionlake.operators.diagnostics import document_field_census, document_problems
from sessionlake.operators.documents import payload
from sessionlake.operators.marts import daily_summary
from sessionlake.schemas import DOCUMENT_SCHEMA, REPLICA_SCHEMA

# malformed texts made up for the test
NOT_OBJECTS = ["{'a': 1}", '{"a": 1} junk', '{"a":1}{"b":2}', '{"a": "x\ty"}', "[1]", "7", "", '{"a":1}]', '{"a":1}}']


def _documents(spark, extras):
    rows = [{"_id": f"{i:024x}", "session_id": f"s{i}", "extra": e} for i, e in enumerate(extras)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in DOCUMENT_SCHEMA.fields) for r in rows], DOCUMENT_SCHEMA)


def test_only_json_objects_enter_the_payload(spark):
    docs = _documents(spark, [*NOT_OBJECTS, '{"a": {"b": 1.50}}', " {} ", None])
    dated = docs.withColumn("partition_date", F.lit(dt.date(2025, 1, 2)))
    data = [json.loads(r[0]) for r in dated.orderBy("_id").select(payload(dated)).collect()]
    assert ["a" in d for d in data] == [False] * len(NOT_OBJECTS) + [True, False, False]
    problems = {r._id: r.problems for r in document_problems(docs).collect()}
    assert ["bad_extra" in (problems.get(f"{i:024x}") or []) for i in range(docs.count())] == \
        [True] * len(NOT_OBJECTS) + [False] * 3
    assert "a" in {r.field for r in document_field_census(docs).collect()}


def _replica(spark):
    row = {"id": 1, "session_id": "s", "partition_date": dt.date(2025, 1, 2), "data": "{}", "user_id": "1",
           "device": "x", "partition_month": "2025-01"}
    return spark.createDataFrame([tuple(row.get(f.name) for f in REPLICA_SCHEMA.fields)], REPLICA_SCHEMA)


@pytest.mark.parametrize("use", [lambda d: d.count(), lambda d: d.select("total_sessions").collect(), lambda d: d.collect()])
def test_strict_summary_fails_however_it_is_read(spark, use):
    with pytest.raises(Exception, match="no session duration on 2025-01-02"):
        use(daily_summary(_replica(spark), strict=True))
