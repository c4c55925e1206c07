"""What visitors do: paths through the pages, sessions open at once, and returning users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.functions.labels import month_label
from sessionlake.functions.timeparse import parse_time
from sessionlake.operators.documents import first_per_session, with_start_date


def counted_sessions(docs: DataFrame) -> DataFrame:
    """The first document of each session, if it has a key and a start date."""
    winners = with_start_date(first_per_session(docs.where(F.col("session_id").isNotNull())))
    return winners.where(F.col("partition_date").isNotNull())


def page_transitions(docs: DataFrame) -> DataFrame:
    """How often sessions go from a page straight to the next one, or leave (``to_page`` NULL).

    ``share`` is a step's part of all steps from its page.  Steps are counted
    before they are shared out, so a page that most sessions visit is one
    group of partial counts, not of visits.
    """
    pages = counted_sessions(docs).select(F.array_compact("pages_visited").alias("pages"))
    step = F.transform("pages", lambda page, i: F.struct(page.alias("from_page"), F.get("pages", i + 1).alias("to_page")))
    counts = pages.select(F.inline(step)).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"))
    leaving = F.sum("transitions").over(Window.partitionBy("from_page"))
    return counts.withColumn("share", F.col("transitions") / leaving)


def peak_concurrent_sessions(docs: DataFrame) -> DataFrame:
    """Per date: the most sessions open at one instant, and the first instant at which so many were.

    A session is open from its start up to, not including, its end; sessions
    without an end, or with one that isn't within 24 hours after the start,
    are left out.  Each session adds one to its start and takes one off its
    end, on each date it touches, and changes at the same instant are summed
    first: a date then holds at most one row per distinct instant.  Running
    totals are taken per hour and shifted by the balance of earlier hours, so
    that no task orders a whole busy day.
    """
    sessions = counted_sessions(docs).select("start_ts", parse_time("end_time").alias("end_ts")).where(
        "end_ts > start_ts AND end_ts <= start_ts + INTERVAL 24 HOURS"
    )
    last_date = F.expr("CAST(end_ts - INTERVAL 1 MICROSECOND AS DATE)")
    dates = sessions.withColumn("session_date", F.explode(F.sequence(F.col("start_ts").cast("date"), last_date)))
    midnight = F.col("session_date").cast("timestamp_ntz")
    changes = dates.select("session_date", F.inline(F.array(
        F.struct(F.greatest("start_ts", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_ts").alias("at"), F.lit(-1).alias("change")),
    ))).where(F.col("at").cast("date") == F.col("session_date"))
    instants = changes.groupBy("session_date", F.hour("at").alias("hour"), "at").agg(F.sum("change").alias("change"))

    first_peak = F.min_by("at", F.struct(-F.col("open"), F.col("at")))
    in_hour = Window.partitionBy("session_date", "hour").orderBy("at")
    peaks = instants.withColumn("open", F.sum("change").over(in_hour)).groupBy("session_date", "hour").agg(
        F.sum("change").alias("balance"), F.max("open").alias("open"), first_peak.alias("at")
    )
    # At most 24 rows a date from here on.
    earlier = Window.partitionBy("session_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("balance").over(earlier), F.lit(0))
    return (
        peaks.select("session_date", (F.col("open") + before).alias("open"), "at")
        .groupBy("session_date")
        .agg(F.max("open").alias("peak_sessions"), first_peak.alias("peak_at"))
    )


def user_retention_cohorts(replica: DataFrame) -> DataFrame:
    """Of the users first seen in a month, how many are active in each later month.

    A user is active in the months of their rows' dates, whatever folder the
    rows are in.  Users are reduced to their distinct months first, so one
    with very many rows weighs no more than others.
    """
    active = replica.where(F.col("user_id").isNotNull()).select(
        "user_id", F.trunc("partition_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    cohorts = active.withColumn("cohort", first).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("users"))).over(Window.partitionBy("cohort"))
    return cohorts.select(
        month_label("cohort").alias("cohort_month"),
        month_label("month").alias("active_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "users",
        size.alias("cohort_users"),
        (F.col("users") / size).alias("retention"),
    )
