"""Reports on users and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import audience, sketches, traffic
from tillflow.sinks.parquet import ParquetStore
from tillflow.sinks.table import Store
from tillflow.sources.tables import read_table

# Values in at least 0.5% of rows must be included, and values in under 0.4% excluded. The
# sketch's error is smaller than the margin between this threshold and either bound.
_HEAVY_HITTER_MIN_SHARE = 0.0045


def user_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent events for each user."""
    return audience.get_recent_events(read_table(spark, data_dir, "stored_events"))


USER_RECENT_HISTORY_SQL = """
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, event_id DESC))::INT AS recency,
       event_id, event_type, product_id, timestamp, total_amount
FROM stored_events QUALIFY recency <= 5
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly user cohort."""
    return audience.compute_weekly_retention(
        read_table(spark, data_dir, "stored_events")
    )


WEEKLY_RETENTION_SQL = """
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (SELECT user_id, date_trunc('week', min(timestamp))::DATE AS cohort_week
          FROM stored_events GROUP BY user_id))
SELECT cohort_week, ((timestamp::DATE - cohort_week) // 7)::INT AS weeks_since, cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_users AS retention
FROM stored_events JOIN cohorts USING (user_id) GROUP BY cohort_week, weeks_since, cohort_users
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users and rolling 1-, 7- and 28-day active users for each day."""
    return audience.active_users(read_table(spark, data_dir, "stored_events"))


ROLLING_ACTIVE_USERS_SQL = """
WITH visits AS (
    SELECT DISTINCT user_id, timestamp::DATE AS day,
           min(timestamp::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM stored_events)
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (event_date - day < 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users
FROM (SELECT DISTINCT day AS event_date FROM visits) JOIN visits ON event_date - day BETWEEN 0 AND 27
GROUP BY event_date
"""


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and days with bot-like bursts of 30 or more events within a minute."""
    return audience.detect_bursts(read_table(spark, data_dir, "stored_events"))


BURST_USERS_SQL = """
WITH counted AS (
    SELECT user_id, timestamp,
           count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(timestamp)
                          RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS burst
    FROM stored_events)
SELECT user_id, timestamp::DATE AS event_date, max(burst) AS peak_events,
       first(timestamp ORDER BY burst DESC, timestamp) AS peak_at, count(*) AS day_events
FROM counted GROUP BY ALL HAVING peak_events >= 30
"""


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs connected by shared sessions, for example through sign-ins or shared devices."""
    return audience.find_linked_user_groups(
        read_table(spark, data_dir, "stored_events")
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly event counts per category against the same hour of the previous 14 days."""
    return traffic.score_anomalies(read_table(spark, data_dir, "stored_events"))


TRAFFIC_ANOMALIES_SQL = """
WITH counts AS (
    SELECT product_category, date_trunc('hour', timestamp) AS hour, count(*) AS n
    FROM stored_events GROUP BY ALL),
calendar AS (
    SELECT product_category,
           unnest((SELECT generate_series(min(hour), max(hour), INTERVAL 1 HOUR) FROM counts)) AS hour
    FROM (SELECT DISTINCT product_category FROM counts)),
scored AS (
    SELECT product_category, hour, events, avg(events) OVER baseline AS baseline_mean,
           stddev_pop(events) OVER baseline AS baseline_stddev
    FROM (SELECT *, coalesce(n, 0) AS events FROM calendar LEFT JOIN counts USING (product_category, hour))
    WINDOW baseline AS (PARTITION BY product_category, hour(hour) ORDER BY hour
                        ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT *, (events - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM scored
WHERE hour >= (SELECT min(hour) FROM counts) + INTERVAL 14 DAY AND events + baseline_mean > 0
"""


def approx_unique_users_rollup(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write user sketches per hour and category, then estimate hourly, daily and overall distinct users."""
    table = (store or ParquetStore.new(spark)).table(sketches.HOURLY_USER_SKETCHES)
    table.replace(
        sketches.hourly_user_sketches(read_table(spark, data_dir, "stored_events"))
    )
    return sketches.roll_up_users(table.read())


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and products that each account for roughly 0.5% or more of all events."""
    events = read_table(spark, data_dir, "stored_events")
    return sketches.estimate_frequent_values(
        events, ["user_id", "product_id"], _HEAVY_HITTER_MIN_SHARE
    )
