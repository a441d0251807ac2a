"""Audience analytics: active users, retention, linked users and bot detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.measures import safe_divide, sum_or_zero
from tillflow.functions.time import (
    truncate_to_date,
    duration,
    truncate_to_minute,
    truncate_to_week,
)
from tillflow.operators.graph import connected_components
from tillflow.operators.ordered import (
    group_min,
    group_sum,
    with_window_columns,
    sum_preceding,
    top_per_group,
)
from tillflow.workspace import materialize


def get_recent_events(events: DataFrame, count: int = 5) -> DataFrame:
    """Return each user's latest ``count`` events, ranked by ``recency`` (1 is the most recent)."""
    latest_first = [F.desc("timestamp"), F.desc("event_id")]
    return top_per_group(events, ["user_id"], latest_first, count, "recency").select(
        "user_id",
        "recency",
        "event_id",
        "event_type",
        "product_id",
        "timestamp",
        "total_amount",
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    user_weeks = events.select(
        "user_id", truncate_to_week("timestamp").alias("week")
    ).distinct()
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .select("cohort_week", "weeks_since", "cohort_users", "active_users")
        .withColumn(
            "retention", safe_divide(F.col("active_users"), F.col("cohort_users"))
        )
    )


def active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each day with events, count new users and distinct users over the trailing ``window_days``.

    Each user is attributed to their most recent active day until they are active again. Users with
    the same active day and the same gap to their next one are pre-aggregated before the date ranges
    are exploded, which avoids exploding per-user rows.
    """
    max_window_days = F.lit(max(window_days))
    user_window = Window.partitionBy("user_id").orderBy("day")
    activity_intervals = (
        events.select("user_id", truncate_to_date("timestamp").alias("day"))
        .distinct()
        .select(
            "day",
            F.least(
                F.datediff(F.lead("day").over(user_window), "day"), max_window_days
            ).alias("stands_for"),
            F.isnull(F.lag("day").over(user_window)).alias("is_first"),
        )
        .groupBy("day", "stands_for")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("newcomers"))
    )
    age = F.col("age")
    return (
        activity_intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1))
        )
        .groupBy(F.date_add("day", age).alias("event_date"))
        .agg(
            *(
                sum_or_zero(F.when(age < n, F.col("users"))).alias(f"users_{n}d")
                for n in window_days
            ),
            F.sum(F.when(age == 0, F.col("newcomers"))).alias("new_users"),
        )
        .filter(F.isnotnull("new_users"))
    )


def detect_bursts(events: DataFrame, min_events: int = 30) -> DataFrame:
    """Return the peak burst per user and day, where a burst is at least ``min_events`` events in 60 seconds.

    A burst spans at most two minute buckets, one of which holds at least half its events, so only
    events in or adjacent to such buckets are sorted. Each event increments a running count and
    decrements it a minute later. This takes linear time, whereas a sliding window frame would
    recount the burst for every event in it.
    """
    bucketed = events.select(
        "user_id",
        "event_id",
        "timestamp",
        truncate_to_minute("timestamp").alias("minute"),
    )
    minute_counts = materialize(bucketed.groupBy("user_id", "minute").count())
    nearby_minutes = F.array(
        *(F.col("minute") + duration(minutes=offset) for offset in (-1, 0, 1))
    )
    candidate_minutes = minute_counts.filter(
        F.col("count") * 2 >= min_events
    ).withColumn("minute", F.explode(nearby_minutes))
    candidate_events = bucketed.join(
        materialize(candidate_minutes.drop("count").distinct()),
        ["user_id", "minute"],
        "left_semi",
    )

    increment = F.struct(F.col("timestamp").alias("at"), F.lit(1).alias("change"))
    decrement = F.struct(
        (F.col("timestamp") + duration(minutes=1)).alias("at"),
        F.lit(-1).alias("change"),
    )
    running_counts = with_window_columns(
        materialize(candidate_events).select(
            "user_id", "event_id", F.inline(F.array(increment, decrement))
        ),
        ["user_id"],
        ["at", "change", "event_id"],
        others=sum_preceding(F.col("change")),
    )
    first_peak = F.min(F.struct((-F.col("others")).alias("highest_first"), "at"))
    peaks = (
        running_counts.filter(
            (F.col("change") == 1) & (F.col("others") + 1 >= min_events)
        )
        .groupBy("user_id", truncate_to_date("at").alias("event_date"))
        .agg(
            (F.max("others") + 1).alias("peak_events"),
            first_peak["at"].alias("peak_at"),
        )
    )
    by_user_day = minute_counts.groupBy(
        "user_id", truncate_to_date("minute").alias("event_date")
    )
    return peaks.join(
        by_user_day.agg(F.sum("count").alias("day_events")), ["user_id", "event_date"]
    )


def find_linked_user_groups(events: DataFrame) -> DataFrame:
    """Group users into connected components via shared sessions, using the smallest user ID as ``group_id``."""
    session_users = materialize(events.select("session_id", "user_id").distinct())
    # Linking a session's users to just one of them yields the same components as linking all pairs.
    edges = with_window_columns(
        session_users.filter(F.isnotnull("session_id")),
        ["session_id"],
        ["user_id"],
        b=group_min(F.col("user_id")),
    ).withColumnRenamed("user_id", "a")
    components = connected_components(edges).toDF("user_id", "group_id")
    groups = materialize(
        session_users.select("user_id", F.col("user_id").alias("group_id"))
        .unionByName(components)
        .groupBy("user_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    return with_window_columns(
        groups, ["group_id"], ["user_id"], group_size=group_sum(F.lit(1))
    )
