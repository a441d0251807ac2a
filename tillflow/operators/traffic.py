"""Hourly traffic counts and anomaly scores per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import safe_divide, sum_or_zero
from tillflow.functions.time import duration, truncate_to_hour
from tillflow.workspace import materialize


def count_hourly_events(events: DataFrame) -> DataFrame:
    """Count events per category and hour. Hours with no events are omitted."""
    grouped = events.groupBy(
        "product_category", truncate_to_hour("timestamp").alias("hour")
    )
    return grouped.agg(F.count("*").alias("events"))


def score_anomalies(events: DataFrame, baseline_days: int = 14) -> DataFrame:
    """Compute each hourly count's z-score against the same hour of the previous ``baseline_days``.

    Each count is exploded onto the later days whose baseline includes it. An hour with no events
    therefore still gets a row if its baseline has events, which makes outages visible.
    """
    counts = materialize(count_hourly_events(events))
    days_ahead = F.col("days_ahead")
    # Use decimal arithmetic so that identical counts have a standard deviation of exactly 0.
    baseline_count = F.when(days_ahead > 0, F.col("events").cast("decimal(16,0)"))
    total = sum_or_zero(baseline_count)
    sum_of_squares = sum_or_zero(baseline_count * baseline_count)
    first_scored_hour = counts.agg(
        F.min("hour") + duration(days=baseline_days)
    ).scalar()
    last_scored_hour = counts.agg(F.max("hour")).scalar()
    return (
        counts.withColumn(
            "days_ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
        )
        .withColumn("hour", F.timestamp_add("DAY", days_ahead, "hour"))
        .filter(
            (F.col("hour") >= first_scored_hour) & (F.col("hour") <= last_scored_hour)
        )
        .groupBy("product_category", "hour")
        .agg(
            sum_or_zero(F.when(days_ahead == 0, F.col("events"))).alias("events"),
            safe_divide(total, F.lit(baseline_days)).alias("baseline_mean"),
            (
                F.sqrt(sum_of_squares * baseline_days - total * total) / baseline_days
            ).alias("baseline_stddev"),
        )
        .withColumn(
            "z_score",
            safe_divide(
                F.col("events") - F.col("baseline_mean"), F.col("baseline_stddev")
            ),
        )
    )
