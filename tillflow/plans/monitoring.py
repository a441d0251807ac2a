"""Monitoring reports on ingestion volume, throughput and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import monitoring
from tillflow.sources.tables import read_table


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the events and purchases tables."""
    table_names = ("stored_events", "stored_purchases")
    return monitoring.count_table_rows(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


TABLE_COUNTS_SQL = """
SELECT 'stored_events' AS table_name, count(*) AS row_count FROM stored_events
UNION ALL SELECT 'stored_purchases', count(*) FROM stored_purchases
"""


def distinct_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct event types in the events table, including misspelled and unknown ones."""
    return monitoring.get_distinct_event_types(
        read_table(spark, data_dir, "stored_events")
    )


DISTINCT_EVENT_TYPES_SQL = "SELECT DISTINCT event_type FROM stored_events"


def ingest_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events loaded per minute."""
    return monitoring.compute_load_rate(read_table(spark, data_dir, "stored_events"))


INGEST_RATE_PER_MINUTE_SQL = """
SELECT date_trunc('minute', created_at) AS minute, count(*) AS events_count
FROM stored_events GROUP BY ALL
"""


def latest_ingest_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load rate for the ten most recent minutes in which events were loaded."""
    return monitoring.compute_latest_load_rate(
        read_table(spark, data_dir, "stored_events")
    )


LATEST_INGEST_MINUTES_SQL = f"""
SELECT * FROM ({INGEST_RATE_PER_MINUTE_SQL}) WHERE minute IS NOT NULL ORDER BY minute DESC LIMIT 10
"""


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time and load time of the five most recently loaded events."""
    return monitoring.get_latest_loaded_events(
        read_table(spark, data_dir, "stored_events")
    )


PREVIEW_EVENTS_SQL = """
SELECT event_id, timestamp, created_at FROM stored_events
ORDER BY created_at DESC NULLS LAST, event_id DESC LIMIT 5
"""


def ingest_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency per load date against the ten-second target."""
    return monitoring.compute_daily_latency(
        read_table(spark, data_dir, "stored_events")
    )


INGEST_LATENCY_REPORT_SQL = """
WITH days AS (
    SELECT created_at::DATE AS load_date, count(*) AS events,
           list_sort(list((epoch_us(created_at) - epoch_us(timestamp)) / 1e6)) AS seconds
    FROM stored_events WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT load_date, events, seconds[(events * 50 + 99) // 100] AS p50_seconds,
       seconds[(events * 95 + 99) // 100] AS p95_seconds,
       seconds[(events * 99 + 99) // 100] AS p99_seconds, seconds[-1] AS max_seconds,
       len([s FOR s IN seconds IF s < 10]) / events AS on_target_share
FROM days
"""


def batch_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load attempts, failures, throughput and batch duration against the five-second target."""
    return monitoring.compute_batch_performance(
        read_table(spark, data_dir, "ingest_audit")
    )


BATCH_PERFORMANCE_REPORT_SQL = """
SELECT processing_start_time::DATE AS load_date, count(*) AS attempts,
       count(*) FILTER (status = 'failed') AS failed_attempts,
       count(*) FILTER (took >= 5) AS slow_attempts,
       coalesce(sum(records_processed), 0)::BIGINT AS records_processed,
       coalesce(sum(records_inserted), 0)::BIGINT AS records_inserted, avg(took) AS mean_seconds,
       sum(coalesce(records_inserted, 0)) FILTER (took > 0) / sum(took) FILTER (took > 0)
           AS rows_per_second
FROM (SELECT *, processing_duration_seconds AS took FROM ingest_audit) GROUP BY load_date
"""


def failure_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed file's time to recovery, or null if it never recovered."""
    return monitoring.compute_recovery_times(
        read_table(spark, data_dir, "ingest_audit")
    )


FAILURE_RECOVERY_TIMES_SQL = """
WITH attempts AS (
    SELECT file_name, status, processing_start_time AS started,
           row_number() OVER (PARTITION BY file_name ORDER BY processing_start_time, audit_id) AS n
    FROM ingest_audit WHERE file_name IS NOT NULL AND processing_start_time IS NOT NULL),
failures AS (
    SELECT *, min(n) FILTER (status = 'failed') OVER (PARTITION BY file_name) AS failure
    FROM attempts),
recoveries AS (
    SELECT *, min(n) FILTER (status IN ('success', 'partial') AND n > failure)
              OVER (PARTITION BY file_name) AS recovery
    FROM failures WHERE failure IS NOT NULL)
SELECT file_name, min(started) FILTER (n = failure) AS failed_at,
       min(started) FILTER (n = recovery) AS recovered_at,
       count(*) FILTER (status = 'failed' AND coalesce(n < recovery, true)) AS failed_attempts,
       (epoch_us(recovered_at) - epoch_us(failed_at)) / 1e6 AS recovery_seconds
FROM recoveries GROUP BY file_name
"""
