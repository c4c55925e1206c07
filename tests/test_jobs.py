"""Payloads, run reports, approximate counts and the incremental daily mart."""

from __future__ import annotations

import json

import duckdb

from sessionlake.plans import reference_sql, reports
from sessionlake.runtime import new_work_dir
from tests import bruteforce as bf
from tests.compare import duck, duck_rows, normalize


def _canonical(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, list):
        return [_canonical(x) for x in v]
    return {k: _canonical(x) for k, x in v.items()}


def test_payload_holds_document_date_and_extra_fields(spark, odd):
    docs, _, _, dates = bf.load(odd)
    expected = {}
    for d in docs:
        day = dates[d["start_time"]]
        obj = {k: d[k] for k in bf.DOC_FIELDS if k != "extra"}
        obj["partition_date"] = day.isoformat() if day else None
        try:
            extra = json.loads(d["extra"]) if d["extra"] is not None else None
        except ValueError:
            extra = None
        if isinstance(extra, dict):
            for k, v in extra.items():
                obj.setdefault(k, v)
        expected[d["_id"]] = (day, _canonical(obj))
    got = {r._id: (r.partition_date, _canonical(json.loads(r.data)))
           for r in reports.pack_session_payload(spark, odd).collect()}
    assert got == expected


def test_lenient_report_equals_model(spark, sf001):
    docs, _, replica, dates = bf.load(sf001)
    model = bf.initial_replica(replica)
    before = len(model)
    bf.replicate(bf.collection(docs), model, dates)
    winners = {}
    for d in sorted(docs, key=lambda x: x["_id"]):
        winners.setdefault(d["session_id"], d)
    loaded = sum(1 for s, d in winners.items() if s is not None and dates[d["start_time"]] is not None)
    row = reports.replicate_sessions_lenient(spark, sf001).first()
    assert row.extracted == len(docs)
    assert row.deduplicated == len(winners)
    assert row.loaded == loaded
    assert row.inserted == len(model) - before
    assert row.updated == loaded - row.inserted
    assert row.keyless == sum(1 for d in docs if d["session_id"] is None)
    assert not row.passed


def test_approx_users_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact = dict(con.sql("SELECT partition_date, count(DISTINCT user_id) FROM session_replica GROUP BY 1").fetchall())
    got = {r.summary_date: r.approx_unique_users for r in reports.approx_daily_unique_users(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, day


def test_incremental_daily_mart(spark, sf001):
    # The whole replica after the run, as checked by the model tests, exported for DuckDB.
    after = reports.upsert_replica_sessions(spark, sf001)
    folder = new_work_dir(spark, "incremental-check")
    after.write.parquet(folder)
    con = duck(sf001)
    con.sql(f"CREATE OR REPLACE VIEW session_replica AS SELECT * FROM '{folder.replace('file:', '')}/*.parquet'")
    fresh = dict((r[0], r) for r in duck_rows(con, reference_sql.DAILY_SUMMARY_LENIENT))
    docs, _, replica, dates = bf.load(sf001)
    winners = {}
    for d in sorted(docs, key=lambda x: x["_id"]):
        winners.setdefault(d["session_id"], d)
    batch = {(dates[d["start_time"]].strftime("%Y-%m"), s): dates[d["start_time"]]
             for s, d in winners.items() if s is not None and dates[d["start_time"]] is not None}
    touched = {v.isoformat() for v in batch.values()}
    touched |= {r["partition_date"].isoformat() for r in replica if (r["partition_month"], r["session_id"]) in batch}
    prev = {r[0]: r for r in normalize(duckdb.sql(
        f"SELECT * FROM '{sf001}/daily_summary_prev.parquet'").fetchall())}
    expected = {k: v for k, v in prev.items() if k not in touched}
    expected.update({k: fresh[k] for k in touched})
    got = {r[0]: r for r in normalize([tuple(r) for r in reports.daily_summary_incremental(spark, sf001).collect()])}
    assert got == expected
