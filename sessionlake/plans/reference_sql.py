"""Reference SQL (DuckDB dialect) stating what the named reports return.

Each constant is one query over the tables registered as views under their
own names (session_docs, session_doc_changes, session_replica,
daily_summary_prev, device_usage_prev).  The tests run them with DuckDB and
compare the results with the Spark jobs.  The time rule and the user-agent
rule are restated here as SQL expressions, independently of the Spark code.
"""

from __future__ import annotations


def _time(col: str) -> str:
    """DuckDB expression: the time rule applied to text column ``col``."""
    t = f"regexp_replace(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '')"
    iso = "^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:[.]([0-9]{1,6}))?)?)?$"
    compact = "^([0-9]{4})([0-9]{2})([0-9]{2})$"
    mdy = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
    ymd = "^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
    mon = ("^([A-Za-z]{3}) ([0-9]{1,2}) ([0-9]{4})"
           "(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:[.]([0-9]{1,6}))?)?)?$")
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

    def g(pattern: str, i: int) -> str:
        return f"regexp_extract({t}, '{pattern}', {i})"

    def num(expr: str) -> str:
        return f"coalesce(try_cast(nullif({expr}, '') AS BIGINT), 0)"

    def build(y, m, d, h, mi, s, frac):
        fr = "0" if frac is None else f"coalesce(try_cast(rpad(nullif({frac}, ''), 6, '0') AS BIGINT), 0)"
        return (
            f"(CASE WHEN {num(y)} >= 1 AND {num(h)} <= 23 AND {num(mi)} <= 59 AND {num(s)} <= 59 "
            f"AND try(make_date({num(y)}, {num(m)}, {num(d)})) IS NOT NULL "
            f"THEN make_timestamp({num(y)}, {num(m)}, {num(d)}, {num(h)}, {num(mi)}, {num(s)}) "
            f"+ to_microseconds({fr}) END)"
        )

    month_no = f"CAST(list_position({months}, lower({g(mon, 1)})) AS VARCHAR)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{iso}') THEN "
        + build(g(iso, 1), g(iso, 2), g(iso, 3), g(iso, 4), g(iso, 5), g(iso, 6), g(iso, 7))
        + f" WHEN regexp_full_match({t}, '{compact}') THEN "
        + build(g(compact, 1), g(compact, 2), g(compact, 3), "''", "''", "''", None)
        + f" WHEN regexp_full_match({t}, '{mdy}') THEN "
        + build(g(mdy, 3), g(mdy, 1), g(mdy, 2), g(mdy, 4), g(mdy, 5), g(mdy, 6), None)
        + f" WHEN regexp_full_match({t}, '{ymd}') THEN "
        + build(g(ymd, 1), g(ymd, 2), g(ymd, 3), g(ymd, 4), g(ymd, 5), g(ymd, 6), None)
        + f" WHEN regexp_full_match({t}, '{mon}') AND list_position({months}, lower({g(mon, 1)})) IS NOT NULL THEN "
        + build(g(mon, 3), month_no, g(mon, 2), g(mon, 4), g(mon, 5), g(mon, 6), g(mon, 7))
        + " END)"
    )


def _micros(start: str, end: str) -> str:
    return f"date_diff('microsecond', {_time(start)}, {_time(end)})"


def _device_type(ua: str) -> str:
    return (f"(CASE WHEN {ua} IS NULL THEN 'Unknown' WHEN strpos({ua}, 'Mobile') > 0 OR strpos({ua}, 'Android') > 0 "
            f"OR strpos({ua}, 'iPhone') > 0 THEN 'Mobile' ELSE 'Desktop' END)")


def _browser(ua: str) -> str:
    return (f"(CASE WHEN {ua} IS NULL THEN 'Unknown' WHEN strpos({ua}, 'Chrome') > 0 THEN 'Chrome' "
            f"WHEN strpos({ua}, 'Firefox') > 0 THEN 'Firefox' WHEN strpos({ua}, 'Safari') > 0 THEN 'Safari' "
            f"WHEN strpos({ua}, 'Opera') > 0 THEN 'Opera' ELSE 'Other' END)")


_WINNERS = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY _id) AS rn
    FROM session_docs) WHERE rn = 1)"""

_DISTINCT_DOCS = "(SELECT DISTINCT * FROM session_docs)"

DERIVE_PARTITION_DATES = f"""
SELECT _id, start_time, {_time('start_time')} AS start_ts, CAST({_time('start_time')} AS DATE) AS partition_date
FROM session_docs
"""

DEDUP_SESSIONS_FIRST = f"""
SELECT _id, session_id, user_id, start_time, end_time, pages_visited, device, actions, extra FROM {_WINNERS}
"""

STAGE_COUNTS = f"""
SELECT (SELECT count(*) FROM session_docs) AS extracted,
       (SELECT count(*) FROM {_WINNERS}) AS deduplicated,
       (SELECT count(*) FROM {_WINNERS} WHERE {_time('start_time')} IS NOT NULL) AS dated,
       (SELECT count(*) FROM {_WINNERS} WHERE {_time('start_time')} IS NOT NULL AND session_id IS NOT NULL) AS loaded,
       (SELECT count(*) FROM session_docs WHERE session_id IS NULL) AS keyless
"""

UNDATED_DOCUMENTS = f"""
SELECT session_id, _id, start_time,
  CASE WHEN start_time IS NULL THEN 'null' WHEN trim(start_time) = '' THEN 'empty' ELSE 'unparsed' END AS reason
FROM {_WINNERS} WHERE {_time('start_time')} IS NULL
"""

KEYLESS_DOCUMENTS = f"""
SELECT _id, session_id, user_id, start_time, CAST({_time('start_time')} AS DATE) AS partition_date
FROM {_DISTINCT_DOCS} WHERE session_id IS NULL OR regexp_full_match(session_id, '\\s*')
"""

HIDDEN_SESSION_LOSSES = f"""
WITH d AS (SELECT session_id, _id, {_time('start_time')} IS NOT NULL AS dated FROM session_docs
           WHERE session_id IS NOT NULL),
s AS (SELECT session_id, min(_id) AS winner_id, min(_id) FILTER (WHERE dated) AS dated_id,
             count(DISTINCT _id) FILTER (WHERE dated) AS dated_copies FROM d GROUP BY session_id)
SELECT session_id, winner_id, dated_id, dated_copies FROM s WHERE dated_id IS NOT NULL AND dated_id <> winner_id
"""

DATE_FORMAT_CENSUS = f"""
WITH d AS (SELECT DISTINCT _id, start_time FROM session_docs),
s AS (SELECT _id, start_time,
  CASE WHEN start_time IS NULL THEN 'null'
       WHEN regexp_full_match(start_time, '\\s*') THEN 'empty'
       WHEN {_time('start_time')} IS NULL THEN 'unparsed'
       WHEN regexp_full_match(trim(start_time), '[0-9]{{4}}-.*(Z|[+-][0-9]{{2}}:[0-9]{{2}})') THEN 'iso_offset'
       WHEN regexp_full_match(trim(start_time), '[0-9]{{4}}-.*') THEN 'iso'
       WHEN regexp_full_match(trim(start_time), '[0-9]{{8}}') THEN 'compact'
       WHEN strpos(start_time, '/') > 0 THEN 'slash'
       ELSE 'month_name' END AS shape FROM d)
SELECT shape, count(DISTINCT _id) AS documents, min(start_time) AS example FROM s GROUP BY shape
"""

LATE_ARRIVING_DOCUMENTS = f"""
WITH d AS (SELECT DISTINCT _id, session_id, end_time FROM session_docs
           WHERE regexp_full_match(_id, '[0-9a-fA-F]{{24}}')),
t AS (SELECT _id, session_id, {_time('end_time')} AS end_ts,
        TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT)) AS inserted_at FROM d)
SELECT _id, session_id, end_ts, inserted_at,
       date_diff('microsecond', end_ts, inserted_at) / 3.6e9 AS lateness_hours
FROM t WHERE end_ts IS NOT NULL AND inserted_at > end_ts + INTERVAL 24 HOUR
"""

LATE_ARRIVALS_BY_MONTH = f"""
WITH d AS (SELECT DISTINCT _id, start_time FROM session_docs WHERE regexp_full_match(_id, '[0-9a-fA-F]{{24}}')),
t AS (SELECT _id, strftime({_time('start_time')}, '%Y-%m') AS start_month,
        strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT)), '%Y-%m')
          AS insert_month FROM d)
SELECT start_month, insert_month, count(DISTINCT _id) AS documents FROM t
WHERE start_month IS NOT NULL AND start_month < insert_month GROUP BY start_month, insert_month
"""

SESSION_ID_CASE_VARIANTS = """
WITH d AS (SELECT lower(regexp_replace(session_id, '^\\s+|\\s+$', '', 'g')) AS normal_id, session_id, _id
           FROM session_docs WHERE session_id IS NOT NULL)
SELECT normal_id, list_sort(list(DISTINCT session_id)) AS variants, count(DISTINCT _id) AS documents
FROM d GROUP BY normal_id HAVING count(DISTINCT session_id) >= 2
"""

CLASSIFY_USER_AGENTS = f"""
SELECT device, count(*) AS sessions, {_device_type('device')} AS device_type, {_browser('device')} AS browser
FROM session_docs GROUP BY device
"""

APPLY_DOCUMENT_CHANGES = """
WITH ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY op_time) AS c
                           FROM session_doc_changes) WHERE c = 1 AND op IN ('insert', 'update', 'delete')),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) AS r FROM ev)
         WHERE r = 1),
base AS (SELECT DISTINCT * FROM session_docs)
SELECT b._id, b.session_id, b.user_id, b.start_time, b.end_time, b.pages_visited, b.device, b.actions, b.extra
FROM base b WHERE b._id NOT IN (SELECT doc_id FROM last)
UNION ALL
SELECT doc_id, session_id, user_id, start_time, end_time, pages_visited, device, actions, extra
FROM last WHERE op <> 'delete'
"""

REDELIVERED_CHANGE_EVENTS = """
SELECT seq, count(*) AS copies, count(DISTINCT (op, op_time, doc_id, session_id, user_id, start_time, end_time,
       pages_visited, device, actions, extra)) = 1 AS identical
FROM session_doc_changes GROUP BY seq HAVING count(*) > 1
"""

OUT_OF_ORDER_CHANGES = """
WITH s AS (SELECT seq, min(op_time) AS op_time FROM session_doc_changes GROUP BY seq),
p AS (SELECT seq, op_time, max(op_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM s)
SELECT seq, op_time, date_diff('microsecond', op_time, prior) / 1e6 AS behind_seconds FROM p WHERE op_time < prior
"""

LIST_REPLICA_MONTHS = """
SELECT partition_month, count(*) AS rows FROM session_replica GROUP BY partition_month
"""

SCAN_REPLICA_MONTHS = """
SELECT id, session_id, partition_date, data, user_id, start_time, end_time, device, partition_month
FROM session_replica WHERE partition_month IN ('2025-03', '2025-04', 'backup', '2031-01')
"""

WRITE_REPLICA_MONTHS = """
SELECT id, session_id, partition_date, data, user_id, start_time, end_time, device, partition_month
FROM session_replica
"""

SESSION_DURATIONS = f"""
SELECT id, partition_month, session_id, {_micros('start_time', 'end_time')} / 1e6 AS duration_seconds
FROM session_replica
"""

PARSE_PARTITION_LABELS = """
WITH l AS (SELECT DISTINCT partition_month, string_split_regex(partition_month, '[-_]') AS p FROM session_replica),
v AS (SELECT partition_month,
        CASE WHEN len(p) >= 2 AND regexp_full_match(p[-2], '[+-]?[0-9]+') AND regexp_full_match(p[-1], '[+-]?[0-9]+')
             THEN try_cast(p[-2] AS INTEGER) END AS y,
        CASE WHEN len(p) >= 2 AND regexp_full_match(p[-2], '[+-]?[0-9]+') AND regexp_full_match(p[-1], '[+-]?[0-9]+')
             THEN try_cast(p[-1] AS INTEGER) END AS m FROM l)
SELECT partition_month, CASE WHEN y IS NOT NULL AND m IS NOT NULL THEN y END AS year,
       CASE WHEN y IS NOT NULL AND m IS NOT NULL THEN m END AS month,
       (y IS NOT NULL AND m IS NOT NULL) AS valid FROM v
"""

_PARTIALS = f"""(SELECT partition_month, partition_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
    sum(CAST({_micros('start_time', 'end_time')} AS HUGEINT)) AS micros,
    count({_micros('start_time', 'end_time')}) AS timed
  FROM session_replica GROUP BY partition_month, partition_date)"""

DAILY_PARTIALS = f"""
SELECT partition_month, partition_date, sessions, users, CAST(micros AS DOUBLE) / 1e6 AS total_duration_seconds, timed
FROM {_PARTIALS}
"""

_MERGED = f"""(SELECT partition_date, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(users) AS BIGINT) AS users,
    sum(micros) AS micros, CAST(sum(timed) AS BIGINT) AS timed FROM {_PARTIALS} GROUP BY partition_date)"""

MERGE_DAILY_PARTIALS = f"""
SELECT partition_date, sessions, users, CAST(micros AS DOUBLE) / 1e6 AS total_duration_seconds, timed FROM {_MERGED}
"""

DAILY_SUMMARY_LENIENT = f"""
SELECT partition_date AS summary_date, sessions AS total_sessions, users AS unique_users,
       CASE WHEN timed > 0 THEN CAST(micros AS DOUBLE) / 1e6 / sessions END AS avg_duration_seconds
FROM {_MERGED}
"""

DAILY_SESSION_SUMMARY = DAILY_SUMMARY_LENIENT

SESSIONS_BY_USER_AGENT = """
SELECT device, count(*) AS sessions FROM session_replica GROUP BY device
"""

DEVICE_USAGE_LENIENT = f"""
SELECT {_device_type('device')} AS device_type, {_browser('device')} AS browser, count(*) AS sessions_count
FROM session_replica GROUP BY 1, 2
"""

DEVICE_USAGE = DEVICE_USAGE_LENIENT

DAILY_DEVICE_USAGE = f"""
SELECT partition_date, {_device_type('device')} AS device_type, {_browser('device')} AS browser, count(*) AS sessions
FROM session_replica GROUP BY 1, 2, 3
"""

MONTHLY_SESSION_SUMMARY = f"""
SELECT strftime(partition_date, '%Y-%m') AS month, count(*) AS sessions, count(DISTINCT user_id) AS unique_users,
       CAST(sum(CAST({_micros('start_time', 'end_time')} AS HUGEINT)) AS DOUBLE) / 1e6 / count(*)
         AS avg_duration_seconds
FROM session_replica GROUP BY 1
"""

USER_SESSION_SUMMARY = f"""
SELECT user_id, count(*) AS sessions, min(partition_date) AS first_date, max(partition_date) AS last_date,
       CAST(sum(CAST({_micros('start_time', 'end_time')} AS HUGEINT)) AS DOUBLE) / 1e6 AS total_duration_seconds,
       count(DISTINCT device) AS devices
FROM session_replica WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOP_USER_AGENTS = f"""
WITH c AS (SELECT device, count(*) AS sessions FROM session_replica WHERE device IS NOT NULL GROUP BY device),
r AS (SELECT CAST(row_number() OVER (ORDER BY sessions DESC, device) AS INTEGER) AS rank, device, sessions FROM c)
SELECT rank, device, sessions, {_device_type('device')} AS device_type, {_browser('device')} AS browser
FROM r WHERE rank <= 20
"""

REPLICA_MONTH_STATS = """
SELECT partition_month, count(*) AS rows, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
       min(partition_date) AS min_date, max(partition_date) AS max_date, max(id) AS max_id
FROM session_replica GROUP BY partition_month
"""

INVALID_DURATIONS = f"""
WITH t AS (SELECT id, partition_month, session_id, {_time('start_time')} AS s, {_time('end_time')} AS e
           FROM session_replica)
SELECT id, partition_month, session_id, reason FROM (
  SELECT *, CASE WHEN s IS NULL THEN 'no_start' WHEN e IS NULL THEN 'no_end' WHEN e < s THEN 'negative'
                 WHEN date_diff('microsecond', s, e) > 86400000000 THEN 'too_long' END AS reason FROM t)
WHERE reason IS NOT NULL
"""

DUPLICATE_SESSION_KEYS = """
SELECT partition_month, session_id, count(*) AS rows FROM session_replica
GROUP BY partition_month, session_id HAVING count(*) > 1
"""

DUPLICATE_SESSION_KEYS_GLOBAL = """
SELECT session_id, count(*) AS rows, count(DISTINCT partition_month) AS months FROM session_replica
GROUP BY session_id HAVING count(*) > 1
"""

_MISPLACED = """(SELECT r.id, r.session_id, r.partition_date, r.partition_month FROM session_replica r
  JOIN (SELECT partition_month, string_split_regex(partition_month, '[-_]') AS p FROM
        (SELECT DISTINCT partition_month FROM session_replica)) l USING (partition_month)
  WHERE len(l.p) >= 2 AND try_cast(l.p[-2] AS INTEGER) IS NOT NULL AND try_cast(l.p[-1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(l.p[-2], '[+-]?[0-9]+') AND regexp_full_match(l.p[-1], '[+-]?[0-9]+')
    AND (year(r.partition_date) <> try_cast(l.p[-2] AS INTEGER)
         OR month(r.partition_date) <> try_cast(l.p[-1] AS INTEGER)))"""

MISPLACED_REPLICA_ROWS = f"SELECT * FROM {_MISPLACED}"

REPLICA_QUALITY_GATE = f"""
WITH d AS (SELECT count(*) AS n FROM (SELECT 1 FROM session_replica GROUP BY partition_month, session_id
                                      HAVING count(*) > 1)),
m AS (SELECT count(*) AS n FROM {_MISPLACED})
SELECT d.n AS duplicate_keys, m.n AS misplaced_rows, (d.n = 0 AND m.n = 0) AS passed FROM d, m
"""

STALE_REPLICA_SESSIONS = """
SELECT id, session_id, partition_date, partition_month FROM session_replica
WHERE session_id NOT IN (SELECT session_id FROM session_docs WHERE session_id IS NOT NULL)
"""

_BATCH = f"""(SELECT _id, session_id, CAST({_time('start_time')} AS DATE) AS partition_date,
    strftime({_time('start_time')}, '%Y-%m') AS partition_month, CAST(user_id AS VARCHAR) AS user_id,
    start_time, end_time, device
  FROM {_WINNERS} WHERE session_id IS NOT NULL AND {_time('start_time')} IS NOT NULL)"""

REPLICA_SOURCE_RECONCILIATION = f"""
WITH b AS {_BATCH},
keys AS (SELECT session_id FROM b UNION SELECT session_id FROM session_replica),
st AS (SELECT k.session_id,
  EXISTS (SELECT 1 FROM b WHERE b.session_id = k.session_id) AS in_src,
  EXISTS (SELECT 1 FROM session_replica r WHERE r.session_id = k.session_id) AS in_rep,
  EXISTS (SELECT 1 FROM session_replica r JOIN b ON r.session_id = b.session_id AND r.partition_month = b.partition_month
          WHERE r.session_id = k.session_id) AS in_month,
  EXISTS (SELECT 1 FROM session_replica r JOIN b ON r.session_id = b.session_id AND r.partition_month = b.partition_month
          WHERE r.session_id = k.session_id AND (r.partition_date IS DISTINCT FROM b.partition_date
            OR r.user_id IS DISTINCT FROM b.user_id OR r.start_time IS DISTINCT FROM b.start_time
            OR r.end_time IS DISTINCT FROM b.end_time OR r.device IS DISTINCT FROM b.device)) AS differs
  FROM keys k)
SELECT session_id, CASE WHEN NOT in_rep THEN 'new' WHEN NOT in_src THEN 'stale' WHEN NOT in_month THEN 'moved'
                        WHEN differs THEN 'changed' ELSE 'same' END AS status FROM st
"""

ASSIGN_REPLICA_ROW_IDS = f"""
WITH b AS {_BATCH},
n AS (SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM session_replica r
        WHERE r.partition_month = b.partition_month AND r.session_id = b.session_id)),
top AS (SELECT partition_month, max(id) AS top FROM session_replica GROUP BY partition_month)
SELECT n.partition_month, n.session_id, n._id,
       coalesce(top.top, 0) + row_number() OVER (PARTITION BY n.partition_month ORDER BY n._id) AS id
FROM n LEFT JOIN top USING (partition_month)
"""

STREAMING_DAILY_SUMMARY = f"""
WITH b AS (SELECT {_time('start_time')} AS s, {_time('end_time')} AS e, user_id FROM {_WINNERS}
           WHERE session_id IS NOT NULL AND {_time('start_time')} IS NOT NULL)
SELECT CAST(s AS DATE) AS summary_date, count(*) AS total_sessions, count(DISTINCT user_id) AS unique_users,
       CAST(sum(CAST(date_diff('microsecond', s, e) AS HUGEINT)) AS DOUBLE) / 1e6 / count(*) AS avg_duration_seconds
FROM b GROUP BY 1
"""

STREAMING_DEVICE_USAGE = f"""
WITH b AS (SELECT device FROM {_WINNERS} WHERE session_id IS NOT NULL AND {_time('start_time')} IS NOT NULL)
SELECT {_device_type('device')} AS device_type, {_browser('device')} AS browser, count(*) AS sessions_count
FROM b GROUP BY 1, 2
"""

REFRESH_DAILY_SUMMARY = f"""
WITH f AS (SELECT partition_date AS summary_date, sessions AS total_sessions, users AS unique_users,
                  CAST(micros AS DOUBLE) / 1e6 / sessions AS avg_duration_seconds FROM {_MERGED})
SELECT * FROM f
UNION ALL
SELECT * FROM daily_summary_prev WHERE summary_date NOT IN (SELECT summary_date FROM f)
"""

REFRESH_DEVICE_USAGE = f"""
WITH f AS (SELECT {_device_type('device')} AS device_type, {_browser('device')} AS browser,
                  count(*) AS sessions_count FROM session_replica GROUP BY 1, 2)
SELECT * FROM f
UNION ALL
SELECT * FROM device_usage_prev p WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.device_type = p.device_type
                                                    AND f.browser = p.browser)
"""

APPEND_SESSION_DOCUMENTS = """
SELECT _id, session_id, user_id, start_time, end_time, pages_visited, device, actions, extra FROM session_docs
UNION ALL
SELECT doc_id, session_id, user_id, start_time, end_time, pages_visited, device, actions, extra
FROM session_doc_changes WHERE op = 'insert'
"""

VALIDATE_SESSION_DOCUMENTS = f"""
SELECT _id, list_sort(list_filter([
    CASE WHEN session_id IS NULL OR regexp_full_match(session_id, '\\s*') THEN 'no_session_id' END,
    CASE WHEN {_time('start_time')} IS NULL THEN 'bad_start' END,
    CASE WHEN {_time('end_time')} IS NULL THEN 'bad_end' END,
    CASE WHEN {_time('end_time')} < {_time('start_time')} THEN 'end_before_start' END,
    CASE WHEN user_id IS NULL THEN 'no_user' END,
    CASE WHEN device IS NULL OR device = '' THEN 'no_device' END,
    CASE WHEN pages_visited IS NULL OR len(pages_visited) = 0 THEN 'no_pages' END,
    CASE WHEN extra IS NOT NULL AND coalesce(try(json_type(extra)), '') <> 'OBJECT' THEN 'bad_extra' END
  ], lambda x: x IS NOT NULL)) AS problems
FROM session_docs
"""

DOCUMENT_FIELD_CENSUS = """
WITH d AS (SELECT DISTINCT _id, extra FROM session_docs WHERE extra IS NOT NULL),
o AS (SELECT _id, extra, coalesce(try(json_type(extra)), '') = 'OBJECT' AS is_object FROM d),
f AS (SELECT _id, unnest(json_keys(extra)) AS field, extra FROM o WHERE is_object),
t AS (SELECT _id, field, CASE json_type(extra, '$."' || replace(field, '"', '\\"') || '"')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' ELSE 'number' END AS jtype FROM f)
SELECT field, count(DISTINCT _id) AS documents, list_sort(list(DISTINCT jtype)) AS value_types FROM t GROUP BY field
UNION ALL
SELECT '<not_object>', count(DISTINCT _id), CAST([] AS VARCHAR[]) FROM o WHERE NOT is_object HAVING count(*) > 0
"""

EXTRACT_PAYLOAD_FIELDS = """
SELECT id, partition_month, session_id,
       json_extract_string(data, '$.user_id') AS user_id, json_extract_string(data, '$.start_time') AS start_time,
       json_extract_string(data, '$.end_time') AS end_time, json_extract_string(data, '$.device') AS device
FROM session_replica
"""

REPLICA_PAYLOAD_CONSISTENCY = """
WITH e AS (SELECT id, partition_month, session_id, user_id, start_time, end_time, device,
       json_extract_string(data, '$.session_id') AS p_session_id, json_extract_string(data, '$.user_id') AS p_user_id,
       json_extract_string(data, '$.start_time') AS p_start_time, json_extract_string(data, '$.end_time') AS p_end_time,
       json_extract_string(data, '$.device') AS p_device FROM session_replica),
m AS (SELECT id, partition_month, session_id, list_filter([
       CASE WHEN device IS DISTINCT FROM p_device THEN 'device' END,
       CASE WHEN end_time IS DISTINCT FROM p_end_time THEN 'end_time' END,
       CASE WHEN session_id IS DISTINCT FROM p_session_id THEN 'session_id' END,
       CASE WHEN start_time IS DISTINCT FROM p_start_time THEN 'start_time' END,
       CASE WHEN user_id IS DISTINCT FROM p_user_id THEN 'user_id' END], lambda x: x IS NOT NULL) AS mismatched FROM e)
SELECT * FROM m WHERE len(mismatched) > 0
"""

SESSION_LENGTH_HISTOGRAM = f"""
WITH t AS (SELECT strftime(partition_date, '%Y-%m') AS month, {_micros('start_time', 'end_time')} AS m
           FROM session_replica)
SELECT month, CASE WHEN m IS NULL THEN 'unknown' WHEN m < 0 THEN 'negative' WHEN m < 60000000 THEN '0-1m'
                   WHEN m < 300000000 THEN '1-5m' WHEN m < 900000000 THEN '5-15m' WHEN m < 1800000000 THEN '15-30m'
                   WHEN m < 3600000000 THEN '30-60m' WHEN m < 7200000000 THEN '60-120m' ELSE '120m+' END AS bucket,
       count(*) AS sessions
FROM t GROUP BY 1, 2
"""

_COUNTED = f"""(SELECT *, {_time('start_time')} AS start_ts, {_time('end_time')} AS end_ts FROM {_WINNERS}
    WHERE session_id IS NOT NULL AND {_time('start_time')} IS NOT NULL)"""

PAGE_TRANSITIONS = f"""
WITH p AS (SELECT list_filter(pages_visited, lambda x: x IS NOT NULL) AS pages FROM {_COUNTED}),
     s AS (SELECT pages, unnest(range(1, len(pages) + 1)) AS i FROM p),
     c AS (SELECT pages[i] AS from_page, pages[i + 1] AS to_page, count(*) AS transitions FROM s GROUP BY 1, 2)
SELECT from_page, to_page, transitions, transitions / sum(transitions) OVER (PARTITION BY from_page) AS share FROM c
"""

PEAK_CONCURRENT_SESSIONS = f"""
WITH s AS MATERIALIZED (SELECT start_ts, end_ts FROM {_COUNTED}
                        WHERE end_ts > start_ts AND end_ts <= start_ts + INTERVAL 24 HOURS),
     instants AS (SELECT start_ts AS instant FROM s UNION
                  SELECT date_trunc('day', end_ts) FROM s WHERE date_trunc('day', end_ts) > start_ts
                                                            AND date_trunc('day', end_ts) < end_ts),
     n AS (SELECT instant, count(*) AS open FROM instants JOIN s ON start_ts <= instant AND instant < end_ts GROUP BY instant)
SELECT CAST(instant AS DATE) AS session_date, open AS peak_sessions, instant AS peak_at
FROM n QUALIFY row_number() OVER (PARTITION BY CAST(instant AS DATE) ORDER BY open DESC, instant) = 1
"""

USER_RETENTION_COHORTS = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', partition_date) AS m FROM session_replica
           WHERE user_id IS NOT NULL),
     c AS (SELECT user_id, min(m) AS c FROM a GROUP BY 1),
     sizes AS (SELECT c, count(*) AS n FROM c GROUP BY 1)
SELECT strftime(c, '%Y-%m') AS cohort_month, strftime(m, '%Y-%m') AS active_month,
       date_diff('month', c, m) AS months_since, count(*) AS users, any_value(n) AS cohort_users,
       count(*) / any_value(n) AS retention
FROM a JOIN c USING (user_id) JOIN sizes USING (c) GROUP BY c, m
"""

MISPLACED_ROWS_BY_MONTH = f"SELECT partition_month, count(*) AS misplaced_rows FROM ({MISPLACED_REPLICA_ROWS}) GROUP BY 1"

REPAIR_REPLICA = f"""
WITH wrong AS (SELECT DISTINCT partition_month, partition_date FROM ({MISPLACED_REPLICA_ROWS})),
     r AS (SELECT r.*, w.partition_month IS NOT NULL AS moved,
                  CASE WHEN moved THEN strftime(r.partition_date, '%Y-%m') ELSE r.partition_month END AS label
           FROM session_replica r LEFT JOIN wrong w USING (partition_month, partition_date)),
     kept AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY label, session_id
              ORDER BY moved, id DESC NULLS LAST, data DESC NULLS LAST, partition_date DESC NULLS LAST,
                       user_id DESC NULLS LAST, start_time DESC NULLS LAST, end_time DESC NULLS LAST,
                       device DESC NULLS LAST) = 1),
     top AS (SELECT partition_month AS label, max(id) AS top FROM session_replica GROUP BY 1)
SELECT CASE WHEN moved THEN coalesce(top, 0) + row_number() OVER (PARTITION BY label, moved ORDER BY session_id)
            ELSE id END AS id,
       session_id, partition_date, data, user_id, start_time, end_time, device, label AS partition_month
FROM kept LEFT JOIN top USING (label)
"""

# Query name -> reference SQL.
QUERIES = {
    "derive_partition_dates": DERIVE_PARTITION_DATES,
    "dedup_sessions_first": DEDUP_SESSIONS_FIRST,
    "stage_counts": STAGE_COUNTS,
    "undated_documents": UNDATED_DOCUMENTS,
    "keyless_documents": KEYLESS_DOCUMENTS,
    "hidden_session_losses": HIDDEN_SESSION_LOSSES,
    "date_format_census": DATE_FORMAT_CENSUS,
    "late_arriving_documents": LATE_ARRIVING_DOCUMENTS,
    "late_arrivals_by_month": LATE_ARRIVALS_BY_MONTH,
    "session_id_case_variants": SESSION_ID_CASE_VARIANTS,
    "classify_user_agents": CLASSIFY_USER_AGENTS,
    "apply_document_changes": APPLY_DOCUMENT_CHANGES,
    "redelivered_change_events": REDELIVERED_CHANGE_EVENTS,
    "out_of_order_changes": OUT_OF_ORDER_CHANGES,
    "list_replica_months": LIST_REPLICA_MONTHS,
    "scan_replica_months": SCAN_REPLICA_MONTHS,
    "write_replica_months": WRITE_REPLICA_MONTHS,
    "session_durations": SESSION_DURATIONS,
    "parse_partition_labels": PARSE_PARTITION_LABELS,
    "daily_partials": DAILY_PARTIALS,
    "merge_daily_partials": MERGE_DAILY_PARTIALS,
    "daily_session_summary": DAILY_SESSION_SUMMARY,
    "daily_summary_lenient": DAILY_SUMMARY_LENIENT,
    "sessions_by_user_agent": SESSIONS_BY_USER_AGENT,
    "device_usage": DEVICE_USAGE,
    "device_usage_lenient": DEVICE_USAGE_LENIENT,
    "daily_device_usage": DAILY_DEVICE_USAGE,
    "monthly_session_summary": MONTHLY_SESSION_SUMMARY,
    "user_session_summary": USER_SESSION_SUMMARY,
    "top_user_agents": TOP_USER_AGENTS,
    "replica_month_stats": REPLICA_MONTH_STATS,
    "invalid_durations": INVALID_DURATIONS,
    "duplicate_session_keys": DUPLICATE_SESSION_KEYS,
    "duplicate_session_keys_global": DUPLICATE_SESSION_KEYS_GLOBAL,
    "misplaced_replica_rows": MISPLACED_REPLICA_ROWS,
    "replica_quality_gate": REPLICA_QUALITY_GATE,
    "stale_replica_sessions": STALE_REPLICA_SESSIONS,
    "replica_source_reconciliation": REPLICA_SOURCE_RECONCILIATION,
    "assign_replica_row_ids": ASSIGN_REPLICA_ROW_IDS,
    "refresh_daily_summary": REFRESH_DAILY_SUMMARY,
    "refresh_device_usage": REFRESH_DEVICE_USAGE,
    "append_session_documents": APPEND_SESSION_DOCUMENTS,
    "validate_session_documents": VALIDATE_SESSION_DOCUMENTS,
    "document_field_census": DOCUMENT_FIELD_CENSUS,
    "extract_payload_fields": EXTRACT_PAYLOAD_FIELDS,
    "replica_payload_consistency": REPLICA_PAYLOAD_CONSISTENCY,
    "session_length_histogram": SESSION_LENGTH_HISTOGRAM,
    "page_transitions": PAGE_TRANSITIONS,
    "peak_concurrent_sessions": PEAK_CONCURRENT_SESSIONS,
    "user_retention_cohorts": USER_RETENTION_COHORTS,
    "misplaced_rows_by_month": MISPLACED_ROWS_BY_MONTH,
    "repair_replica": REPAIR_REPLICA,
}
