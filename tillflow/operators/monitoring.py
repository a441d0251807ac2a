"""Ingestion monitoring metrics: row counts, throughput, latency and recovery time."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import safe_divide, sum_or_zero
from tillflow.functions.time import (
    truncate_to_date,
    truncate_to_minute,
    seconds_between,
)
from tillflow.operators.ordered import with_window_columns, sum_preceding
from tillflow.operators.percentiles import exact_percentiles

# Batch duration and event-to-load latency should stay strictly below these targets.
BATCH_TARGET_SECONDS = 5
LATENCY_TARGET_SECONDS = 10


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and row count of each table."""
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def get_distinct_event_types(events: DataFrame) -> DataFrame:
    """Return the distinct stored event types, including spelling variants."""
    return events.select("event_type").distinct()


def compute_load_rate(events: DataFrame) -> DataFrame:
    """Count events per minute of load time. Events with no load time are counted under a null minute."""
    minute = truncate_to_minute("created_at").alias("minute")
    return events.groupBy(minute).agg(F.count("*").alias("events_count"))


def compute_latest_load_rate(events: DataFrame, minutes: int = 10) -> DataFrame:
    """Return ``compute_load_rate`` for the most recent minutes in which events were loaded."""
    timestamped_events = events.filter(F.col("created_at").isNotNull())
    return (
        compute_load_rate(timestamped_events).orderBy(F.desc("minute")).limit(minutes)
    )


def get_latest_loaded_events(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the event time and load time of the most recently loaded events."""
    timestamps = events.select("event_id", "timestamp", "created_at")
    return timestamps.orderBy(
        F.desc_nulls_last("created_at"), F.desc("event_id")
    ).limit(limit)


def compute_daily_latency(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-load latency, in seconds, per load date."""
    percents = (50, 95, 99)
    latencies = events.filter(F.col("created_at").isNotNull()).select(
        truncate_to_date("created_at").alias("load_date"),
        seconds_between(F.col("timestamp"), F.col("created_at"))
        .cast("double")
        .alias("seconds"),
    )
    percentiles = (
        exact_percentiles(latencies, ["load_date"], "seconds", percents)
        .groupBy("load_date")
        .agg(
            *(
                F.max(F.when(F.col("percent") == p, F.col("seconds"))).alias(
                    f"p{p}_seconds"
                )
                for p in percents
            )
        )
    )
    on_target_count = F.count_if(F.col("seconds") < LATENCY_TARGET_SECONDS)
    daily_stats = latencies.groupBy("load_date").agg(
        F.count("*").alias("events"),
        F.max("seconds").alias("max_seconds"),
        safe_divide(on_target_count, F.count("*")).alias("on_target_share"),
    )
    return daily_stats.join(percentiles, "load_date").select(
        "load_date",
        "events",
        *(f"p{p}_seconds" for p in percents),
        "max_seconds",
        "on_target_share",
    )


def compute_batch_performance(audit: DataFrame) -> DataFrame:
    """Compute daily load attempts (total, failed and slow), row counts, mean duration and throughput."""
    seconds = F.col("processing_duration_seconds")
    timed_row_count = sum_or_zero(F.when(seconds > 0, F.col("records_inserted")))
    return audit.groupBy(
        truncate_to_date("processing_start_time").alias("load_date")
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failed_attempts"),
        F.count_if(seconds >= BATCH_TARGET_SECONDS).alias("slow_attempts"),
        sum_or_zero("records_processed").alias("records_processed"),
        sum_or_zero("records_inserted").alias("records_inserted"),
        safe_divide(F.sum(seconds), F.count(seconds)).alias("mean_seconds"),
        safe_divide(timed_row_count, F.sum(F.when(seconds > 0, seconds))).alias(
            "rows_per_second"
        ),
    )


def compute_recovery_times(audit: DataFrame) -> DataFrame:
    """For each file with a failed load, return its first failure time and its recovery time, if any."""
    is_failure = F.col("status") == "failed"
    attempts = (
        audit.filter(F.col("status").isin("failed", "success", "partial"))
        .select(
            "file_name",
            F.col("processing_start_time").alias("start"),
            "audit_id",
            "status",
        )
        .dropna()
    )
    attempt_history = with_window_columns(
        attempts,
        ["file_name"],
        ["start", "audit_id"],
        failures=sum_preceding(is_failure.cast("int")),
    )
    is_recovery = ~is_failure & (F.col("failures") > 0)
    failures_until_recovery = F.min(F.when(is_recovery, F.col("failures")))
    return (
        attempt_history.groupBy("file_name")
        .agg(
            F.min(F.when(is_failure, F.col("start"))).alias("failed_at"),
            F.min(F.when(is_recovery, F.col("start"))).alias("recovered_at"),
            F.coalesce(failures_until_recovery, F.count_if(is_failure)).alias(
                "failed_attempts"
            ),
        )
        .filter(F.col("failed_at").isNotNull())
        .withColumn(
            "recovery_seconds",
            seconds_between(F.col("failed_at"), F.col("recovered_at")).cast("double"),
        )
    )
