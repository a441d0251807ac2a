"""Streaming jobs that keep tables up to date from the event feed.

Where a watermark makes the result depend on batch boundaries, the feed is replayed with one
micro-batch per landing date. The other jobs stream the feed's source files directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.time import truncate_to_date
from tillflow.operators.statistics import (
    compute_category_totals,
    consolidate_user_summary,
)
from tillflow.plans import rules_sql as rules
from tillflow.schemas import (
    REQUIRED_FIELDS,
    EVENT_FIELDS,
    FEED_POSITION,
    HOURLY_STATS,
    HOURLY_STATS_LOG,
    MONEY_TOTAL,
    TIME,
    USER_SUMMARY,
    TableSpec,
)
from tillflow.sinks.parquet import ParquetStore
from tillflow.sinks.shop import ShopTables, check_feed
from tillflow.sinks.table import LoadId, Store, insert_missing_rows
from tillflow.sources.replay import Replay
from tillflow.sources.tables import read_table, stream_feed
from tillflow.streaming import carts, distinct, hourly, ingest, trending, users
from tillflow.streaming.control import Job

# Columns that the hourly jobs don't read, dropped so the replay doesn't copy them.
_HOURLY_STATS_UNUSED_FIELDS = ("session_id", "device")

DAILY_LOOKUPS = TableSpec(
    "daily_lookups",
    {
        "batch_date": "date",
        "table_name": "string",
        "product_category": "string",
        "row_count": "bigint",
        "users": "bigint",
        "total_amount": MONEY_TOTAL,
        "first_timestamp": TIME,
        "last_timestamp": TIME,
    },
)


def _create_daily_replay(
    spark: SparkSession, data_dir: str, job: Job, drop_cols: Sequence[str] = ()
) -> tuple[Replay, DataFrame]:
    """Return a replay of the feed rows that ``job`` hasn't processed yet, and its streaming DataFrame."""
    feed = read_table(spark, data_dir, "raw_events").drop(*drop_cols)
    replay = Replay.of_feed(feed, job.checkpoint("replay"))
    return replay, replay.stream(feed.schema)


def stream_hourly_stats_changelog(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Append the running totals of hourly groups updated by each daily batch to a changelog, and return it."""
    spec = HOURLY_STATS_LOG.with_columns({"batch_date": "date"})
    store = store or ParquetStore.new(spark)
    job = Job(store.checkpoint("stream_hourly_stats_changelog"))
    changelog = store.table(spec)
    replay, feed = _create_daily_replay(
        spark, data_dir, job, _HOURLY_STATS_UNUSED_FIELDS
    )

    def append_batch(totals: DataFrame, load_id: LoadId) -> None:
        changelog.write(
            totals.withColumn("batch_date", F.lit(replay.released[load_id.batch_no])),
            load_id,
        )

    with hourly.start_hourly_stats(job, feed, append_batch):
        job.play(replay)
    return changelog.read().select(*spec.columns)


STREAM_HOURLY_STATS_CHANGELOG_SQL = f"""
WITH {rules.BATCHED_FEED}
SELECT DISTINCT batch_date, hour, event_type, product_category, count(*) OVER so_far AS event_count,
       (sum(amount) OVER so_far)::DECIMAL(20,2) AS total_revenue, count(*) OVER so_far AS unique_users,
       sum(quantity) OVER so_far / count(*) OVER so_far AS average_quantity
FROM batched WHERE on_time
WINDOW so_far AS (PARTITION BY hour, event_type, product_category ORDER BY batch_date)
"""


def stream_hourly_stats_upsert(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Upsert each day's running totals into a table with one row per hourly group, and return it."""
    store = store or ParquetStore.new(spark)
    job = Job(store.checkpoint("stream_hourly_stats_upsert"))
    stats = store.table(HOURLY_STATS)
    replay, feed = _create_daily_replay(
        spark, data_dir, job, _HOURLY_STATS_UNUSED_FIELDS
    )
    with hourly.start_hourly_stats(job, feed, stats.write):
        job.play(replay)
    return stats.read().select(*HOURLY_STATS.columns)


STREAM_HOURLY_STATS_UPSERT_SQL = f"""
WITH {rules.BATCHED_FEED}
SELECT hour, event_type, product_category, count(*) AS event_count,
       sum(amount)::DECIMAL(20,2) AS total_revenue, count(*) AS unique_users,
       sum(quantity) / count(*) AS average_quantity
FROM batched WHERE on_time GROUP BY ALL
"""


def event_time_watermark(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Run the hourly aggregation and report the watermark, state size and state evictions per batch."""
    store = store or ParquetStore.new(spark)
    job = Job(store.checkpoint("event_time_watermark"))
    stats = store.table(HOURLY_STATS)
    replay, feed = _create_daily_replay(
        spark, data_dir, job, _HOURLY_STATS_UNUSED_FIELDS
    )
    with hourly.start_hourly_stats(job, feed, stats.write):
        progress_reports = [
            report
            for batch_no in job.batches_of(replay)
            for report in job.progress(batch_no)
        ]
    return hourly.build_state_report(spark, progress_reports)


EVENT_TIME_WATERMARK_SQL = f"""
WITH {rules.BATCHED_FEED},
batches AS (
    SELECT batch_date, row_number() OVER (ORDER BY batch_date) - 1 AS batch_no,
           (SELECT date_trunc('millisecond', max(timestamp)) - INTERVAL 10 MINUTE
            FROM batched WHERE batch_date < dates.batch_date) AS watermark
    FROM (SELECT DISTINCT landed_at::DATE AS batch_date FROM raw_events) dates),
lives AS (
    SELECT list(batch_date) AS updated, min(batch_date) AS opened,
           (SELECT min(batch_date) FROM batches WHERE hour + INTERVAL 1 HOUR <= watermark) AS closed
    FROM batched WHERE on_time GROUP BY hour, event_type, product_category)
SELECT batch_no, watermark, count(*) FILTER (list_contains(updated, batch_date)) AS groups_updated,
       count(*) FILTER (closed = batch_date) AS groups_released,
       count(opened) FILTER (closed IS NULL OR closed > batch_date) AS groups_held
FROM batches LEFT JOIN lives ON opened <= batch_date GROUP BY batch_no, watermark
"""


def stream_closed_hours(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Emit hourly event counts, purchase counts and revenue per country once each window closes."""
    store = store or ParquetStore.new(spark)
    job = Job(store.checkpoint("stream_closed_hours"))
    table = store.table(hourly.CLOSED_HOURS)
    replay, feed = _create_daily_replay(
        spark, data_dir, job, _HOURLY_STATS_UNUSED_FIELDS
    )
    with hourly.start_closed_hours(job, feed, table):
        job.play(replay)
    return table.read()


STREAM_CLOSED_HOURS_SQL = f"""
WITH {rules.BATCHED_FEED}
SELECT hour, country, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(20,2) AS revenue
FROM batched
WHERE on_time AND hour + INTERVAL 70 MINUTE <= (SELECT max(timestamp) FROM clean)
GROUP BY ALL
"""


def stream_user_summary_upsert(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Merge the feed into a copy of the existing per-user totals, and return the updated table."""
    store = store or ParquetStore.new(spark)
    job = Job(store.checkpoint("stream_user_summary_upsert"))
    summary = store.table(USER_SUMMARY.as_copy())
    insert_missing_rows(
        summary,
        consolidate_user_summary(read_table(spark, data_dir, "user_summary")),
        ["user_id"],
    )
    feed = stream_feed(spark, data_dir, job.checkpoint("replay"))
    with users.start_user_summary(job, feed, summary):
        job.drain()
    return summary.read().select(*USER_SUMMARY.columns)


STREAM_USER_SUMMARY_UPSERT_SQL = f"""
WITH {rules.CLEAN_FEED},
parts AS (
    SELECT user_id, total_events, total_purchases, total_spent,
           first_event_timestamp, last_event_timestamp
    FROM user_summary
    UNION ALL
    SELECT user_id, 1, (event_type = 'purchase')::INT, if(event_type = 'purchase', amount, 0),
           timestamp, timestamp
    FROM clean)
SELECT user_id, coalesce(sum(total_events), 0)::BIGINT AS total_events,
       coalesce(sum(total_purchases), 0)::BIGINT AS total_purchases,
       coalesce(sum(total_spent), 0)::DECIMAL(20,2) AS total_spent,
       min(first_event_timestamp) AS first_event_timestamp,
       max(last_event_timestamp) AS last_event_timestamp
FROM parts GROUP BY user_id
"""


def stream_user_visits(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity gaps longer than 30 minutes."""
    store = store or ParquetStore.new(spark)
    job = Job(store.checkpoint("stream_user_visits"))
    partial_visits = store.table(users.VISIT_PIECES)
    feed = stream_feed(spark, data_dir, job.checkpoint("replay"))
    with users.start_visits(job, feed, partial_visits):
        job.drain()
    return users.visits(partial_visits.read())


STREAM_USER_VISITS_SQL = f"""
WITH {rules.CLEAN_FEED},
paused AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp)
                          + INTERVAL 30 MINUTE AS after_pause
    FROM clean),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit
    FROM paused)
SELECT user_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
"""


def stream_hourly_distinct_users(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Maintain exact distinct counts of users, buyers and sessions per hour and category."""
    store = store or ParquetStore.new(spark)
    job = Job(store.checkpoint("stream_hourly_distinct_users"))
    table = store.table(distinct.HOURLY_AUDIENCE)
    feed = stream_feed(spark, data_dir, job.checkpoint("replay"))
    with distinct.start_hourly_audience(job, feed, table):
        job.drain()
    return table.read()


STREAM_HOURLY_DISTINCT_USERS_SQL = f"""
WITH {rules.CLEAN_FEED}
SELECT hour, product_category, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS distinct_buyers,
       count(DISTINCT lower(session_id)) AS distinct_sessions
FROM clean GROUP BY ALL
"""


def stream_dedup_events(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Deduplicate the feed's events, regardless of how often or how far apart duplicates arrive."""
    store = store or ParquetStore.new(spark)
    job = Job(store.checkpoint("stream_dedup_events"))
    table = store.table(distinct.UNIQUE_EVENTS)
    feed = stream_feed(spark, data_dir, job.checkpoint("replay"))
    with distinct.start_deduplication(job, feed, table):
        job.drain()
    return table.read()


STREAM_DEDUP_EVENTS_SQL = f"""
WITH {rules.CLEAN_FEED}
SELECT DISTINCT {rules.FIELDS} FROM (SELECT * REPLACE (lower(session_id) AS session_id) FROM clean)
"""


def stream_trending_products(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the three most viewed products per one-hour window, sliding every 15 minutes."""
    store = store or ParquetStore.new(spark)
    job = Job(store.checkpoint("stream_trending_products"))
    view_counts = store.table(trending.WINDOW_VIEWS)
    feed = stream_feed(spark, data_dir, job.checkpoint("replay"))
    with trending.start_window_views(job, feed, view_counts):
        job.drain()
    return trending.get_trending_products(view_counts.read())


STREAM_TRENDING_PRODUCTS_SQL = f"""
WITH {rules.CLEAN_FEED},
windows AS (
    SELECT product_id, time_bucket(INTERVAL 15 MINUTE, timestamp)
                       - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM clean WHERE event_type = 'view')
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT
           AS trend_rank,
       product_id, count(*) AS views
FROM windows GROUP BY window_start, product_id QUALIFY trend_rank <= 3
"""


def stream_cart_to_purchase(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    spread: int = carts.CART_SPREAD,
) -> DataFrame:
    """Join purchases to add-to-cart events from the preceding 30 minutes, regardless of arrival order."""
    store = store or ParquetStore.new(spark)
    job = Job(store.checkpoint("stream_cart_to_purchase"))
    table = store.table(carts.CART_PURCHASES)
    feed = stream_feed(spark, data_dir, job.checkpoint("replay"))
    with carts.start_cart_matching(job, feed, table, spread=spread):
        job.drain()
    return table.read()


STREAM_CART_TO_PURCHASE_SQL = f"""
WITH {rules.CLEAN_FEED}
SELECT p.file_id AS purchase_file_id, p.line_no AS purchase_line_no, c.file_id AS cart_file_id,
       c.line_no AS cart_line_no, p.user_id, p.product_id, c.timestamp AS added_at,
       p.timestamp AS purchased_at
FROM clean p JOIN clean c
  ON c.product_id = p.product_id AND lower(c.session_id) = lower(p.session_id)
 AND c.timestamp BETWEEN p.timestamp - INTERVAL 30 MINUTE AND p.timestamp
WHERE p.event_type = 'purchase' AND c.event_type = 'add_to_cart'
"""


def stream_open_carts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Track cart additions, removals and purchases, and return each user's current cart contents."""
    store = store or ParquetStore.new(spark)
    job = Job(store.checkpoint("stream_open_carts"))
    cart_changes = store.table(carts.CART_MOVES)
    open_carts = store.table(carts.OPEN_CARTS)
    feed = stream_feed(spark, data_dir, job.checkpoint("replay"))
    with carts.start_open_carts(job, feed, cart_changes, open_carts):
        job.drain()
    return open_carts.read()


STREAM_OPEN_CARTS_SQL = f"""
WITH {rules.CLEAN_FEED},
moves AS (
    SELECT user_id, product_id, max(timestamp) AS changed_at,
           list(CASE event_type WHEN 'add_to_cart' THEN quantity::BIGINT
                                WHEN 'remove_from_cart' THEN -quantity ELSE 0 END
                ORDER BY timestamp, file_id, line_no) AS changes
    FROM clean
    WHERE event_type = 'purchase' OR event_type IN ('add_to_cart', 'remove_from_cart') AND quantity > 0
    GROUP BY ALL)
SELECT user_id, product_id,
       list_reduce([0] || changes, lambda held, change: if(change = 0, 0, greatest(held + change, 0)))
           AS units,
       changed_at
FROM moves WHERE units > 0
"""


def stream_enrich_events(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Enrich streamed events with product catalog data and historical user totals, in a single table."""
    store = store or ParquetStore.new(spark)
    job = Job(store.checkpoint("stream_enrich_events"))
    table = store.table(ingest.ENRICHED_EVENTS)
    families, summary = (
        read_table(spark, data_dir, name)
        for name in ("product_families", "user_summary")
    )
    feed = stream_feed(spark, data_dir, job.checkpoint("replay"))
    with ingest.start_enriching(job, feed, families, summary, table):
        job.drain()
    return table.read().drop(
        *(name for name in EVENT_FIELDS if name not in REQUIRED_FIELDS)
    )


STREAM_ENRICH_EVENTS_SQL = f"""
WITH {rules.CLEAN_FEED},
histories AS (
    SELECT * FROM user_summary QUALIFY user_activity_id = max(user_activity_id) OVER (PARTITION BY user_id))
SELECT file_id, line_no, user_id, event_type, product_id, timestamp, id_prefix AS product_family,
       f.product_category AS catalog_category, user_activity_id IS NOT NULL AS known_user,
       total_purchases AS earlier_purchases, total_spent AS earlier_spent, first_event_timestamp AS user_since
FROM clean LEFT JOIN histories USING (user_id) LEFT JOIN product_families f ON {rules.family_join_condition("product_id")}
"""


def lookup_live_tables_by_time(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load events and purchases in daily batches, querying the last 24 hours per category after each batch.

    The stream stays active during lookups, and each lookup reads only the two date partitions it overlaps.
    """
    tables = ShopTables(store or ParquetStore.new(spark), FEED_POSITION)
    job = Job(tables.store.checkpoint("lookup_live_tables_by_time"))
    report = tables.store.table(DAILY_LOOKUPS)
    by_landing_date = read_table(spark, data_dir, "raw_events").groupBy(
        truncate_to_date("landed_at").cast("string")
    )
    max_landed_at = dict(by_landing_date.agg(F.max("landed_at")).collect())
    replay, feed = _create_daily_replay(spark, data_dir, job)
    with job.start("rows", check_feed(feed), tables.load):
        for batch_no in job.batches_of(replay):
            batch_date = replay.released[batch_no]
            time_range = (
                max_landed_at[batch_date] - timedelta(hours=24),
                max_landed_at[batch_date],
            )
            events, purchases = (
                compute_category_totals(table.between(*time_range), table.spec)
                for table in (tables.events, tables.purchases)
            )
            report.write(
                events.union(purchases).withColumn("batch_date", F.lit(batch_date))
            )
    return report.read()


LOOKUP_LIVE_TABLES_BY_TIME_SQL = f"""
WITH {rules.CLEAN_FEED},
batches AS (SELECT landed_at::DATE AS batch_date, max(landed_at) AS until FROM raw_events GROUP BY ALL),
stored AS (
    SELECT *, unnest(if(event_type = 'purchase', ['events', 'purchases'], ['events'])) AS table_name FROM storable)
SELECT batch_date, table_name, product_category, count(*) AS row_count, count(DISTINCT user_id) AS users,
       sum(total_amount)::DECIMAL(20,2) AS total_amount,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM batches JOIN stored ON landed_at <= until AND timestamp <= until AND timestamp > until - INTERVAL 24 HOUR
GROUP BY ALL
"""
