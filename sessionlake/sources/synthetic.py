"""Generated session documents for load tests, built as a distributed table.

Every field is a pure function of the row number and a seed (``xxhash64``
draws), so any partition can be produced by any executor and a run is
reproducible at any size.  Documents have the declared shape: a UUID-style
session id, users 1..``users``, starts within ``year``, whole-minute lengths
of 1 to 120 minutes, 1 to 5 pages and 1 to 5 actions, and no NULLs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Word list the generated actions are drawn from.
ACTION_WORDS = ["view", "click", "scroll", "search", "share", "like", "comment", "purchase", "login", "logout"]
# User agents the generated sessions are drawn from, one per device class and browser.
USER_AGENTS = [
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Safari/537.36",
    "Mozilla/5.0 (Linux; Android 14) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Mobile Safari/537.36",
    "Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0",
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 14_1) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.1 Safari/605.1.15",
    "Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X) AppleWebKit/605.1.15 Version/17.1 Mobile/15E148 Safari/604.1",
    "Opera/9.80 (Windows NT 6.1) Presto/2.12.388 Version/12.18",
]


def _draw(seed: int, tag: str, k: int) -> Column:
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(tag)), F.lit(k))


def generate_sessions(spark: SparkSession, n: int, seed: int = 0, year: int = 2025, users: int = 100,
                      partitions: int | None = None) -> DataFrame:
    """``n`` generated session documents with ids in insert order."""
    base = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    start_of_year = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    seconds_in_year = 365 * 24 * 3600
    start = F.timestamp_add("SECOND", _draw(seed, "start", seconds_in_year), start_of_year)
    minutes = _draw(seed, "minutes", 120) + 1
    end = F.timestamp_add("MINUTE", minutes, start)
    digest = F.md5(F.concat_ws(":", F.lit(seed), F.col("id").cast("string")))
    session_id = F.concat_ws(
        "-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.concat(F.lit("4"), F.substring(digest, 14, 3)),
        F.substring(digest, 17, 4), F.substring(digest, 21, 12),
    )
    # Insert times start at the beginning of the year, a thousand documents per second.
    first_second = int(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    inserted = F.lit(first_second) + F.floor(F.col("id") / 1000)
    object_id = F.lower(F.concat(F.lpad(F.hex(inserted), 8, "0"), F.lpad(F.hex(F.col("id")), 16, "0")))
    words = F.array(*[F.lit(w) for w in ACTION_WORDS])
    agents = F.array(*[F.lit(a) for a in USER_AGENTS])
    pages = F.transform(
        F.sequence(F.lit(1), _draw(seed, "pages", 5).cast("int") + 1),
        lambda i: F.concat(F.lit("https://example.test/p/"), i.cast("string")),
    )
    actions = F.transform(
        F.sequence(F.lit(1), _draw(seed, "actions", 5).cast("int") + 1),
        lambda i: F.element_at(words, (F.pmod(F.xxhash64(F.col("id"), i, F.lit(seed)), F.lit(len(ACTION_WORDS))) + 1)
                               .cast("int")),
    )
    return base.select(
        object_id.alias("_id"),
        session_id.alias("session_id"),
        (_draw(seed, "user", users) + 1).alias("user_id"),
        F.date_format(start, "yyyy-MM-dd HH:mm:ss").alias("start_time"),
        F.date_format(end, "yyyy-MM-dd HH:mm:ss").alias("end_time"),
        pages.alias("pages_visited"),
        F.element_at(agents, (_draw(seed, "agent", len(USER_AGENTS)) + 1).cast("int")).alias("device"),
        actions.alias("actions"),
        F.lit(None).cast("string").alias("extra"),
    )
