"""Batch plans for hourly statistics, per-user totals and the impact of dropping late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import lateness, statistics
from tillflow.operators.cleaning import clean
from tillflow.plans import rules_sql as rules
from tillflow.schemas import FEED_POSITION, STATS_GROUP_KEYS, USER_SUMMARY, TableSpec
from tillflow.sinks.parquet import ParquetStore
from tillflow.sinks.table import Store
from tillflow.sources.tables import TABLES, read_table
from tillflow.streaming.hourly import WATERMARK_DELAY_MINUTES

ALLOWED_LATENESS_OPTIONS = (0, 10, 60, 360, 1440)

_STATS_LOG_FIELDS = (
    *STATS_GROUP_KEYS,
    "stats_id",
    *statistics.STATS_MEASURES,
    "calculated_at",
)
STATS_SNAPSHOT = TableSpec(
    "stats_snapshot",
    {
        **{name: TABLES["stats_log"][name] for name in _STATS_LOG_FIELDS},
        "versions": "bigint",
    },
    key=STATS_GROUP_KEYS,
)


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts, revenue, user counts and average quantity by hour, event type and category."""
    events = clean(read_table(spark, data_dir, "raw_events"))
    return statistics.hourly_stats_with_distinct_users(events)


HOURLY_STATS_SQL = f"""
WITH {rules.CLEAN_FEED}
SELECT hour, event_type, product_category, count(*) AS event_count,
       sum(amount)::DECIMAL(20,2) AS total_revenue, count(user_id) AS unique_users,
       count(DISTINCT user_id) AS distinct_users, sum(quantity) / count(*) AS average_quantity
FROM clean GROUP BY ALL
"""


def user_activity_summary(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild the per-user summary table from the stored events, and return its totals."""
    summary_table = (store or ParquetStore.new(spark)).table(USER_SUMMARY)
    summary_table.replace(
        statistics.compute_user_totals(read_table(spark, data_dir, "stored_events"))
    )
    return summary_table.read().select(*USER_SUMMARY.columns)


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS total_events, count(*) FILTER (event_type = 'purchase') AS total_purchases,
       coalesce(sum(total_amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(20,2) AS total_spent,
       min(timestamp) AS first_event_timestamp, max(timestamp) AS last_event_timestamp
FROM stored_events GROUP BY user_id
"""


def current_hourly_stats(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write the current row of each group in the statistics log to a snapshot table, and return it."""
    snapshot_table = (store or ParquetStore.new(spark)).table(STATS_SNAPSHOT)
    snapshot_table.replace(
        statistics.get_current_stats(read_table(spark, data_dir, "stats_log"))
    )
    return snapshot_table.read()


CURRENT_HOURLY_STATS_SQL = f"""
WITH {rules.CURRENT_STATS} SELECT {", ".join(_STATS_LOG_FIELDS)}, versions FROM current
"""


def latest_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows of the statistics log by hour."""
    return statistics.get_latest_hour_stats(
        read_table(spark, data_dir, "stats_log")
    ).select(
        "stats_id",
        "event_type",
        "product_category",
        "hour",
        *statistics.STATS_MEASURES,
        "calculated_at",
    )


LATEST_HOURLY_STATS_SQL = """
SELECT stats_id, event_type, product_category, hour, event_count, total_revenue, unique_users,
       average_quantity, calculated_at
FROM stats_log
ORDER BY hour DESC NULLS LAST, event_type NULLS LAST, product_category NULLS LAST, stats_id DESC
LIMIT 10
"""


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late events the watermark would drop, treating each landing time as one micro-batch."""
    events = clean(read_table(spark, data_dir, "raw_events"))
    return lateness.find_late_events(events, WATERMARK_DELAY_MINUTES).select(
        *FEED_POSITION, "event_type", "product_category", "timestamp", "watermark"
    )


_FEED_WITH_MAX_EVENT_TIME = f"""{rules.CLEAN_FEED},
clocked AS (SELECT * FROM {rules.with_max_event_time("clean", "landed_at")})"""

LATE_EVENT_REPORT_SQL = f"""
WITH {_FEED_WITH_MAX_EVENT_TIME}
SELECT file_id, line_no, event_type, product_category, timestamp,
       clock - INTERVAL 10 MINUTE AS watermark
FROM clocked WHERE hour + INTERVAL 1 HOUR <= watermark
"""


def lateness_allowance_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the events dropped at each allowed lateness, from zero to one day."""
    events = clean(read_table(spark, data_dir, "raw_events"))
    return lateness.compute_loss_by_allowed_lateness(events, ALLOWED_LATENESS_OPTIONS)


LATENESS_ALLOWANCE_TRADEOFF_SQL = f"""
WITH {_FEED_WITH_MAX_EVENT_TIME}
SELECT allowance_minutes, count(hour) AS lost_events,
       count(*) FILTER (event_type = 'purchase') AS lost_purchases,
       count(DISTINCT hour) AS hours_affected,
       count(hour) / (SELECT nullif(count(*), 0) FROM clean) AS lost_share
FROM (VALUES (0), (10), (60), (360), (1440)) allowances(allowance_minutes)
LEFT JOIN clocked ON hour + to_minutes(60 + allowance_minutes) <= clock
GROUP BY allowance_minutes
"""
