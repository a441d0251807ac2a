"""Hourly event-time aggregations with a watermark for late events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillflow.functions.measures import purchase_count, purchase_revenue
from tillflow.functions.time import (
    EPOCH,
    truncate_to_hour,
    parse_iso_time,
    time_literal,
)
from tillflow.operators.cleaning import clean
from tillflow.operators.statistics import hourly_aggregates
from tillflow.schemas import MONEY_TOTAL, TIME, TableSpec
from tillflow.sinks.table import Table
from tillflow.streaming.control import BatchWriter, Job, with_event_time
from tillflow.workspace import create_small_dataframe

# An hourly window accepts late events until the maximum event time is this far past its end.
WATERMARK_DELAY_MINUTES = 10

# State only holds groups for open windows, and tasks pre-aggregate them, so a few partitions suffice
# for any input size. Each extra partition would only add another state file per micro-batch.
STATE_PARTITIONS_SETTING = "spark.tillflow.hourlyStatePartitions"
_DEFAULT_STATE_PARTITIONS = 4

CLOSED_HOURS = TableSpec(
    "closed_hours",
    {
        "hour": TIME,
        "country": "string",
        "events": "bigint",
        "purchases": "bigint",
        "revenue": MONEY_TOTAL,
    },
)


def aggregate_hourly(
    events: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    watermark_delay_minutes: int,
) -> DataFrame:
    """Aggregate a stream by ``hour`` and ``keys``. State is evicted once the watermark passes a window's end."""
    # Clamp to the epoch: Spark's watermark starts there, so older events would be late even in the first batch.
    time_columns = {
        "hour": truncate_to_hour("timestamp"),
        "timestamp": F.greatest("timestamp", time_literal(EPOCH)),
    }
    return (
        with_event_time(
            events.withColumns(time_columns), f"{watermark_delay_minutes} minutes"
        )
        .groupBy(F.window("instant", "1 hour"), "hour", *keys)
        .agg(*measures)
        .drop("window")
    )


def start_hourly_stats(
    job: Job,
    events: DataFrame,
    write_batch: BatchWriter,
    watermark_delay_minutes: int = WATERMARK_DELAY_MINUTES,
) -> Job:
    """Start a query that passes ``write_batch`` the running totals of groups updated in each micro-batch."""
    keys = ["event_type", "product_category"]
    stats_df = aggregate_hourly(
        clean(events), keys, hourly_aggregates(), watermark_delay_minutes
    )
    # Closing a window changes no totals, so state eviction can wait for the next batch with data.
    settings = _build_query_settings(events.sparkSession, batches_without_data=False)
    return job.start("stats", stats_df, write_batch, mode="update", settings=settings)


def start_closed_hours(
    job: Job,
    events: DataFrame,
    table: Table,
    watermark_delay_minutes: int = WATERMARK_DELAY_MINUTES,
) -> Job:
    """Start a query that appends hourly traffic and sales per country once each window is finalized."""
    measures = [
        F.count("*").alias("events"),
        purchase_count().alias("purchases"),
        purchase_revenue().alias("revenue"),
    ]
    hourly_df = aggregate_hourly(
        clean(events), ["country"], measures, watermark_delay_minutes
    )
    settings = _build_query_settings(events.sparkSession, batches_without_data=True)
    return job.start("closed_hours", hourly_df, table.write, settings=settings)


def build_state_report(
    spark: SparkSession, batches: Sequence[StreamingQueryProgress]
) -> DataFrame:
    """Return the watermark and state store row counts for each micro-batch of an hourly query."""
    columns = {
        "batch_no": "bigint",
        "watermark": "string",
        **dict.fromkeys(("groups_updated", "groups_released", "groups_held"), "bigint"),
    }
    rows = [
        (
            batch.batchId,
            batch.eventTime["watermark"],
            state.numRowsUpdated,
            state.numRowsRemoved,
            state.numRowsTotal,
        )
        for batch in batches
        for state in batch.stateOperators
    ]
    # Spark reports the Unix epoch as the watermark until it has processed an event.
    watermark = parse_iso_time(F.nullif("watermark", F.lit("1970-01-01T00:00:00.000Z")))
    return create_small_dataframe(spark, columns, rows).withColumn(
        "watermark", watermark
    )


def _build_query_settings(
    spark: SparkSession, batches_without_data: bool
) -> dict[str, str]:
    return {
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            batches_without_data
        ).lower(),
        "spark.sql.shuffle.partitions": spark.conf.get(
            STATE_PARTITIONS_SETTING, str(_DEFAULT_STATE_PARTITIONS)
        ),
    }
