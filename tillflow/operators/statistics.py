"""Aggregations for the hourly statistics and the per-user summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.logic import null_safe_join_condition
from tillflow.functions.measures import (
    round_to_cents,
    purchase_count,
    purchase_revenue,
    sum_or_zero,
)
from tillflow.functions.time import truncate_to_hour
from tillflow.schemas import MONEY_TOTAL, STATS_GROUP_KEYS, TableSpec

STATS_MEASURES = ("event_count", "total_revenue", "unique_users", "average_quantity")


def hourly_aggregates() -> list[Column]:
    """Return the hourly aggregate expressions shared by batch and streaming jobs.

    Downstream consumers rely on these definitions, even where the names are misleading:
    ``total_revenue`` sums amounts across all event types, ``unique_users`` counts user IDs without
    deduplication, and ``average_quantity`` includes events with a null quantity in its denominator.
    """
    return [
        F.count("*").alias("event_count"),
        F.sum(round_to_cents("total_amount")).cast(MONEY_TOTAL).alias("total_revenue"),
        F.count("user_id").alias("unique_users"),
        (F.sum("quantity") / F.count("*")).alias("average_quantity"),
    ]


def hourly_stats(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate all events, including late arrivals, by hour, event type and category."""
    grouped = events.withColumn("hour", truncate_to_hour("timestamp")).groupBy(
        *STATS_GROUP_KEYS
    )
    return grouped.agg(*hourly_aggregates(), *extra_aggs)


def hourly_stats_with_distinct_users(events: DataFrame) -> DataFrame:
    """Return ``hourly_stats`` with an exact ``distinct_users`` count alongside ``unique_users``."""
    stats = hourly_stats(events, F.count_distinct("user_id").alias("distinct_users"))
    return stats.select(
        *STATS_GROUP_KEYS, *STATS_MEASURES[:-1], "distinct_users", "average_quantity"
    )


def merge_hourly_stats(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge each group in ``incoming`` with its ``existing`` statistics, preserving ``stats_id``."""

    def merged_sum(expr_template: str) -> Column:
        current, delta = (
            F.expr(expr_template.format(side=side)) for side in ("known", "new")
        )
        return F.coalesce(current + delta, current, delta)

    event_count = merged_sum("{side}.event_count")
    return (
        incoming.alias("new")
        .join(
            existing.alias("known"),
            null_safe_join_condition("new", "known", STATS_GROUP_KEYS),
            "left",
        )
        .select(
            "stats_id",
            *(f"new.{name}" for name in STATS_GROUP_KEYS),
            event_count.alias("event_count"),
            merged_sum("{side}.total_revenue").alias("total_revenue"),
            merged_sum("{side}.unique_users").alias("unique_users"),
            F.try_divide(
                merged_sum("{side}.average_quantity * {side}.event_count"), event_count
            ).alias("average_quantity"),
        )
    )


def get_current_stats(stats_log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest row for each group in a statistics log, with its count of ``versions``.

    The latest row is selected even if an older row has larger totals.
    """
    stats_struct = F.struct("stats_id", *STATS_MEASURES, "calculated_at")
    latest_stats = stats_log.groupBy(*STATS_GROUP_KEYS).agg(
        F.max_by(stats_struct, F.struct("calculated_at", "stats_id")).alias("newest"),
        F.count("*").alias("versions"),
        *extra_aggs,
    )
    return latest_stats.select(
        *("newest.*" if name == "newest" else name for name in latest_stats.columns)
    )


def get_latest_hour_stats(stats_log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` statistics rows, ordered by hour descending."""
    return stats_log.orderBy(
        F.desc_nulls_last("hour"),
        F.asc_nulls_last("event_type"),
        F.asc_nulls_last("product_category"),
        F.desc("stats_id"),
    ).limit(limit)


def compute_category_totals(df: DataFrame, table: TableSpec) -> DataFrame:
    """Aggregate events or purchases by category: row count, distinct users, amount and time range."""
    return df.groupBy("product_category").agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.sum("total_amount").alias("total_amount"),
        F.min(table.time_column).alias("first_timestamp"),
        F.max(table.time_column).alias("last_timestamp"),
    )


def compute_user_totals(events: DataFrame) -> DataFrame:
    """Compute each user's event count, purchase count, spend, and first and last event times."""
    return events.groupBy("user_id").agg(
        F.count("*").alias("total_events"),
        purchase_count().alias("total_purchases"),
        purchase_revenue().alias("total_spent"),
        F.min("timestamp").alias("first_event_timestamp"),
        F.max("timestamp").alias("last_event_timestamp"),
    )


def consolidate_user_summary(summary: DataFrame) -> DataFrame:
    """Aggregate to one row per user, summing totals (nulls as 0) and keeping the highest ID."""
    return summary.groupBy("user_id").agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("total_events", "total_purchases", "total_spent")
        ),
        F.min("first_event_timestamp").alias("first_event_timestamp"),
        *(
            F.max(name).alias(name)
            for name in ("last_event_timestamp", "user_activity_id", "updated_at")
        ),
    )


def merge_user_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge the totals of each user in ``incoming`` with their ``existing`` summary row.

    Existing users keep their ``user_activity_id``; it is null for new users.
    """

    def merged_sum(name: str) -> Column:
        return (F.col(f"new.{name}") + F.coalesce(f"known.{name}", F.lit(0))).alias(
            name
        )

    def merged_bound(bound_fn, name: str) -> Column:
        return bound_fn(f"new.{name}", f"known.{name}").alias(name)

    return (
        incoming.alias("new")
        .join(existing.alias("known"), "user_id", "left")
        .select(
            "user_activity_id",
            "user_id",
            merged_sum("total_events"),
            merged_sum("total_purchases"),
            merged_sum("total_spent"),
            merged_bound(F.least, "first_event_timestamp"),
            merged_bound(F.greatest, "last_event_timestamp"),
        )
    )
