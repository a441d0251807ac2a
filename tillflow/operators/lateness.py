"""Measure the late data that a watermark drops from the hourly statistics, based on landing times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import purchase_count, safe_divide, sum_or_zero
from tillflow.functions.time import duration, truncate_to_hour, truncate_to_minute
from tillflow.operators.ordered import max_preceding, with_window_columns
from tillflow.workspace import materialize


def compute_max_event_times(events: DataFrame) -> DataFrame:
    """For each ``landed_at``, compute ``clock``: the maximum event time of all rows that landed earlier."""
    arrivals = materialize(
        events.groupBy("landed_at").agg(F.max("timestamp").alias("latest"))
    )
    max_event_times = with_window_columns(
        arrivals, [], ["landed_at"], clock=max_preceding(F.col("latest"))
    )
    return materialize(max_event_times.select("landed_at", "clock"))


def find_late_events(events: DataFrame, allowed_lateness_minutes: int) -> DataFrame:
    """Return events that landed after their hourly window closed, with the ``watermark`` at that time.

    There is one watermark per landing time. A small table of per-minute maximum watermarks filters
    out most on-time events before the rest are joined to the exact watermarks.
    """
    watermark = F.col("clock") - duration(minutes=allowed_lateness_minutes)
    watermarks = compute_max_event_times(events).select(
        "landed_at", watermark.alias("watermark")
    )
    max_watermarks = watermarks.groupBy(
        truncate_to_minute("landed_at").alias("minute")
    ).agg(F.max("watermark").alias("ceiling"))
    hour_end = truncate_to_hour("timestamp") + duration(hours=1)
    may_be_late = (truncate_to_minute("landed_at") == F.col("minute")) & (
        hour_end <= F.col("ceiling")
    )
    return (
        events.join(materialize(max_watermarks), may_be_late, "left_semi")
        .join(watermarks, "landed_at")
        .filter(hour_end <= F.col("watermark"))
    )


def compute_loss_by_allowed_lateness(
    events: DataFrame, lateness_thresholds: Sequence[int]
) -> DataFrame:
    """Count dropped events, dropped purchases and affected hours for each allowed lateness, in minutes."""
    arrivals = materialize(
        events.groupBy("landed_at", truncate_to_hour("timestamp").alias("hour")).agg(
            F.count("*").alias("events"),
            purchase_count().alias("purchases"),
            F.max("timestamp").alias("timestamp"),
        )
    )
    lateness = F.col("clock") - (F.col("hour") + duration(hours=1))
    hourly_counts = (
        arrivals.join(compute_max_event_times(arrivals), "landed_at")
        .groupBy("hour")
        .agg(
            F.sum("events").alias("events"),
            *(
                F.sum(F.when(lateness >= duration(minutes=minutes), F.col(name))).alias(
                    f"{name}_{i}"
                )
                for i, minutes in enumerate(lateness_thresholds)
                for name in ("events", "purchases")
            ),
        )
    )
    losses = (
        F.struct(
            F.lit(minutes).alias("allowance_minutes"),
            sum_or_zero(f"events_{i}").alias("lost_events"),
            sum_or_zero(f"purchases_{i}").alias("lost_purchases"),
            F.count(f"events_{i}").alias("hours_affected"),
            safe_divide(sum_or_zero(f"events_{i}"), F.sum("events")).alias(
                "lost_share"
            ),
        )
        for i, minutes in enumerate(lateness_thresholds)
    )
    return hourly_counts.agg(F.array(*losses).alias("losses")).select(
        F.inline("losses")
    )
