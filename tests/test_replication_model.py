"""Replication jobs against the naive model, including event-by-event replay."""

from __future__ import annotations

import datetime as dt

from sessionlake.plans import reports
from tests import bruteforce as bf


def test_upsert_equals_model(spark, sf0001):
    docs, _, replica, dates = bf.load(sf0001)
    expected = bf.initial_replica(replica)
    bf.replicate(bf.collection(docs), expected, dates)
    assert bf.spark_tuples(reports.upsert_replica_sessions(spark, sf0001)) == bf.as_tuples(expected)


def test_first_load_equals_model(spark, sf0001):
    docs, _, _, dates = bf.load(sf0001)
    expected: list = []
    bf.replicate(bf.collection(docs), expected, dates)
    assert bf.spark_tuples(reports.replicate_sessions_first_load(spark, sf0001)) == bf.as_tuples(expected)


def test_next_snapshot_equals_model(spark, sf0001):
    docs, changes, replica, dates = bf.load(sf0001)
    coll = bf.collection(docs)
    for ev in bf.ordered_events(changes):
        bf.apply_event(coll, ev)
    expected = bf.initial_replica(replica)
    bf.replicate(coll, expected, dates)
    assert bf.spark_tuples(reports.replicate_next_snapshot(spark, sf0001)) == bf.as_tuples(expected)


def test_daily_sequence_equals_full_runs(spark, sf0001):
    docs, changes, replica, dates = bf.load(sf0001)
    expected = bf.initial_replica(replica)
    bf.replicate(bf.collection(docs), expected, dates)
    days = sorted({e["op_time"].date() for e in changes if e["op_time"] is not None})
    day = days[0]
    while day <= days[-1]:
        coll = bf.collection(docs)
        upto = [e for e in changes if e["op_time"] is not None and e["op_time"].date() <= day]
        for ev in bf.ordered_events(upto):
            bf.apply_event(coll, ev)
        bf.replicate(coll, expected, dates)
        day += dt.timedelta(days=1)
    assert bf.spark_tuples(reports.replicate_snapshot_sequence(spark, sf0001)) == bf.as_tuples(expected)
