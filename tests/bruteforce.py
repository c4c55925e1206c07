"""A deliberately naive, single-machine model of replication, for tests only.

It keeps the collection as a dict and the replica as a list, and replicates
by looping over documents one by one.  Dates come from the DuckDB statement
of the time rule, so the model shares no code with the Spark jobs.
"""

from __future__ import annotations

import json

import duckdb

from sessionlake.plans.reference_sql import _time

DOC_FIELDS = ["_id", "session_id", "user_id", "start_time", "end_time", "pages_visited", "device", "actions", "extra"]


def load(tables_dir: str):
    con = duckdb.connect()
    docs = con.sql(f"SELECT {', '.join(DOC_FIELDS)} FROM '{tables_dir}/session_docs.parquet'").fetchall()
    cols = ["seq", "op", "op_time", "doc_id"] + DOC_FIELDS[1:]
    changes = con.sql(f"SELECT {', '.join(cols)} FROM '{tables_dir}/session_doc_changes.parquet'").fetchall()
    replica = con.sql(
        f"SELECT id, session_id, partition_date, data, user_id, start_time, end_time, device, partition_month "
        f"FROM '{tables_dir}/session_replica.parquet'"
    ).fetchall()
    texts = sorted(({d[3] for d in docs} | {c[6] for c in changes}) - {None})
    con.execute("CREATE TABLE texts (x VARCHAR)")
    con.executemany("INSERT INTO texts VALUES (?)", [(t,) for t in texts])
    dates = dict(con.sql(f"SELECT x, CAST({_time('x')} AS DATE) FROM texts").fetchall())
    dates[None] = None
    return (
        [dict(zip(DOC_FIELDS, d)) for d in docs],
        [dict(zip(cols, c)) for c in changes],
        [dict(zip(["id", "session_id", "partition_date", "data", "user_id", "start_time", "end_time", "device",
                   "partition_month"], r)) for r in replica],
        dates,
    )


def collection(docs: list[dict]) -> dict:
    return {d["_id"]: d for d in docs}


def apply_event(coll: dict, ev: dict) -> None:
    if ev["op"] == "delete":
        coll.pop(ev["doc_id"], None)
    elif ev["op"] in ("insert", "update"):
        doc = {k: ev[k] for k in DOC_FIELDS[1:]}
        doc["_id"] = ev["doc_id"]
        coll[ev["doc_id"]] = doc


def ordered_events(changes: list[dict]) -> list[dict]:
    seen, out = set(), []
    for ev in sorted(changes, key=lambda e: e["seq"]):
        if ev["seq"] in seen:
            continue
        seen.add(ev["seq"])
        out.append(ev)
    return out


def replicate(coll: dict, replica: list[dict], dates: dict) -> None:
    """Lenient replication of ``coll`` into ``replica`` (in place)."""
    winners: dict = {}
    for doc in sorted(coll.values(), key=lambda d: d["_id"]):
        if doc["session_id"] is None:
            continue
        winners.setdefault(doc["session_id"], doc)
    new_rows: dict = {}
    for s, doc in winners.items():
        day = dates[doc["start_time"]]
        if day is None:
            continue
        month = day.strftime("%Y-%m")
        values = {
            "partition_date": day,
            "data": doc["_id"],
            "user_id": None if doc["user_id"] is None else str(doc["user_id"]),
            "start_time": doc["start_time"],
            "end_time": doc["end_time"],
            "device": doc["device"],
        }
        hits = [r for r in replica if r["partition_month"] == month and r["session_id"] == s]
        for r in hits:
            r.update(values)
        if not hits:
            new_rows.setdefault(month, []).append((doc["_id"], s, values))
    for month, rows in new_rows.items():
        top = max([r["id"] for r in replica if r["partition_month"] == month], default=0)
        for rank, (_, s, values) in enumerate(sorted(rows, key=lambda x: x[0]), start=1):
            replica.append({"id": top + rank, "session_id": s, "partition_month": month, **values})


def initial_replica(replica_rows: list[dict]) -> list[dict]:
    out = []
    for r in replica_rows:
        row = dict(r)
        row["data"] = json.loads(r["data"]).get("_id")
        out.append(row)
    return out


def as_tuples(rows) -> list:
    keys = ["id", "session_id", "partition_month", "partition_date", "data", "user_id", "start_time", "end_time",
            "device"]
    return sorted((tuple(r[k] for k in keys) for r in rows), key=repr)


def spark_tuples(df) -> list:
    out = []
    for r in df.collect():
        d = r.asDict()
        d["data"] = json.loads(d["data"]).get("_id")
        out.append(d)
    return as_tuples(out)
