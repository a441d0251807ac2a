"""Jobs that rewrite and repair stored tables. Results are written to a store; source tables are unchanged."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.time import truncate_to_date
from tillflow.operators import cleaning, repair
from tillflow.operators.statistics import get_current_stats
from tillflow.plans import rules_sql as rules
from tillflow.schemas import (
    EVENT_FIELDS,
    EVENTS,
    FEED_ORIGIN,
    FEED_POSITION,
    HOURLY_STATS,
    MONEY_TOTAL,
    PURCHASE,
    PURCHASE_COLUMNS,
    PURCHASE_FIELDS,
    PURCHASES,
    STORED_COLUMNS,
    TableSpec,
)
from tillflow.sinks.parquet import DatePartitionedTable, ParquetStore
from tillflow.sinks.shop import ShopTables, check_feed
from tillflow.sinks.table import Store, Table, insert_missing_rows
from tillflow.sources.tables import read_table
from tillflow.workspace import materialize, make_scratch_path

DEDUPLICATED_EVENTS = replace(EVENTS, name="deduplicated_events").with_columns(
    {"copies": "bigint"}
)

# Store averages to two decimal places, matching the statistics log that seeds this table.
REPAIRED_STATS = replace(
    HOURLY_STATS,
    name="repaired_stats",
    columns={**HOURLY_STATS.columns, "average_quantity": "decimal(12,2)"},
)

RELOAD_OUTCOMES = TableSpec(
    "reload_outcomes", {**FEED_POSITION, "outcome": "string", **STORED_COLUMNS}
)
PURCHASE_REPAIRS = TableSpec(
    "purchase_repairs", {"action": "string", "source_id": "bigint", **PURCHASE_COLUMNS}
)


def _sync_events_table(spark: SparkSession, data_dir: str, store: Store) -> Table:
    """Insert any missing ``stored_events`` rows into the store's events table, and return the table."""
    events = store.table(EVENTS.as_copy())
    insert_missing_rows(
        events, read_table(spark, data_dir, "stored_events"), ["event_id"]
    )
    return events


def lay_out_events_by_date(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Rewrite the stored events to ``path``, partitioned by event date, and summarize each partition.

    Range partitioning by timestamp splits high-volume days across tasks and gives each file a
    narrow time range, which enables data skipping for time-based lookups.
    """
    table = DatePartitionedTable(
        spark, path or make_scratch_path(spark, "events-by-date"), EVENTS
    )
    events = read_table(spark, data_dir, "stored_events").withColumn(
        "event_date", truncate_to_date("timestamp")
    )
    partitioned_events = events.repartitionByRange("timestamp", "event_id")
    table.write(partitioned_events.sortWithinPartitions("event_date", "timestamp"))
    return (
        table.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


LAY_OUT_EVENTS_BY_DATE_SQL = """
SELECT timestamp::DATE AS event_date, count(*) AS events, count(DISTINCT user_id) AS users,
       sum(total_amount)::DECIMAL(20,2) AS total_amount,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM stored_events GROUP BY ALL
"""


def dedupe_stored_events(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write the deduplicated stored events, with each event's original row count in ``copies``."""
    table = (store or ParquetStore.new(spark)).table(DEDUPLICATED_EVENTS)
    table.replace(
        repair.deduplicate_events(read_table(spark, data_dir, "stored_events"))
    )
    return table.read().select(*EVENTS.all_columns, "copies")


DEDUPE_STORED_EVENTS_SQL = f"""
SELECT event_id, {rules.FIELDS}, created_at, processed_at, count(*) OVER alike AS copies
FROM stored_events
WINDOW alike AS (PARTITION BY {rules.FIELDS}) QUALIFY event_id = min(event_id) OVER alike
"""


def load_missing_events(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Backfill a copy of the events table from the feed, inserting only missing events.

    Use this to recover from a lost checkpoint. Returns the inserted events with their feed positions.
    """
    events = _sync_events_table(spark, data_dir, store or ParquetStore.new(spark))
    missing_events = materialize(
        repair.find_missing_events(
            read_table(spark, data_dir, "raw_events"), events.read()
        )
    )
    events.write(missing_events)
    return missing_events


LOAD_MISSING_EVENTS_SQL = f"""
WITH {rules.CLEAN_FEED},
both_sides AS (SELECT * FROM storable UNION ALL BY NAME SELECT * FROM stored_events)
SELECT file_id, line_no, {rules.FIELDS} FROM both_sides
QUALIFY count(event_id) OVER (PARTITION BY {rules.FIELDS}) = 0
    AND row_number() OVER (PARTITION BY {rules.FIELDS} ORDER BY landed_at, file_id, line_no) = 1
"""


def stats_repair_merge(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Reconcile a snapshot of the statistics log with the stored events, and return the applied corrections."""
    snapshot = (store or ParquetStore.new(spark)).table(REPAIRED_STATS.as_copy())
    stats_log = read_table(spark, data_dir, "stats_log")
    insert_missing_rows(snapshot, get_current_stats(stats_log), ["stats_id"])
    events = read_table(spark, data_dir, "stored_events")
    corrections = materialize(repair.compute_stats_corrections(snapshot.read(), events))
    snapshot.write(corrections)
    return corrections.drop("stats_id")


STATS_REPAIR_MERGE_SQL = f"""
WITH {rules.CURRENT_STATS},
recomputed AS (
    SELECT date_trunc('hour', timestamp) AS hour, event_type, product_category,
           count(*) AS event_count, sum(total_amount)::DECIMAL(20,2) AS total_revenue,
           count(*) AS unique_users,
           ((sign(sum(quantity)) * ((abs(sum(quantity)) * 200 + count(*)) // (2 * count(*))))::BIGINT
            * 0.01)::DECIMAL(12,2) AS average_quantity
    FROM stored_events GROUP BY ALL)
SELECT hour, event_type, product_category, if(stats_id IS NULL, 'insert', 'update') AS action,
       c.event_count::BIGINT AS old_event_count,
       r.event_count, r.total_revenue, r.unique_users, r.average_quantity
FROM recomputed r LEFT JOIN current c USING (hour, event_type, product_category)
WHERE r.event_count IS DISTINCT FROM c.event_count OR r.unique_users IS DISTINCT FROM c.unique_users
   OR r.total_revenue IS DISTINCT FROM c.total_revenue
   OR r.average_quantity IS DISTINCT FROM c.average_quantity
"""


def reload_quarantined_events(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Repair quarantined rows and load them into a copy of the events table, skipping duplicates.

    Returns each row's outcome. Outcomes are written first, so a rerun after a crash completes the load.
    """
    store = store or ParquetStore.new(spark)
    quarantine = ShopTables(store, FEED_ORIGIN).quarantine
    outcomes = store.table(RELOAD_OUTCOMES)
    checked_feed = check_feed(read_table(spark, data_dir, "raw_events"))
    insert_missing_rows(
        quarantine, cleaning.get_rejected_rows(checked_feed), list(FEED_POSITION)
    )
    events = _sync_events_table(spark, data_dir, store)

    def read_reloaded_events() -> DataFrame:
        return outcomes.read().filter("outcome = 'loaded'").select(*EVENT_FIELDS)

    pending_rows = quarantine.read().join(
        outcomes.read(), list(FEED_POSITION), "left_anti"
    )
    stored_events, valid_events = (
        df.select(*EVENT_FIELDS)
        for df in (events.read(), cleaning.get_valid_rows(checked_feed, EVENTS))
    )
    known_events = read_reloaded_events().union(stored_events).union(valid_events)
    outcomes.write(
        repair.reload_outcomes(
            pending_rows, read_table(spark, data_dir, "product_families"), known_events
        )
    )
    insert_missing_rows(events, read_reloaded_events(), EVENT_FIELDS)
    return outcomes.read()


RELOAD_QUARANTINED_EVENTS_SQL = f"""
WITH {rules.CLEAN_FEED},
mended AS (
    SELECT landed_at, file_id, line_no, user_id, event_type, product_id,
           if(length(c.product_category) <= 50, c.product_category, f.product_category) AS product_category,
           {rules.round_to_cents("product_price")} AS product_price, quantity, timestamp,
           if(regexp_full_match(session_id, '{rules.UUID}'), lower(session_id), NULL) AS session_id,
           if(length(device) <= 20, device, NULL) AS device, if(length(country) <= 10, country, NULL) AS country,
           amount AS total_amount
    FROM clean c LEFT JOIN product_families f ON {rules.family_join_condition("product_id")} WHERE NOT fits),
repaired AS (
    SELECT *, true AS is_repaired FROM mended
    WHERE length(product_category) <= 50 AND greatest(length(user_id), length(event_type)) <= 50
      AND length(product_id) <= 100),
everything AS (
    FROM repaired UNION ALL BY NAME SELECT {rules.FIELDS} FROM storable
    UNION ALL BY NAME SELECT {rules.FIELDS} FROM stored_events)
SELECT file_id, line_no,
       if(row_number() OVER (PARTITION BY {rules.FIELDS} ORDER BY landed_at NULLS FIRST, file_id, line_no) = 1,
          'loaded', 'duplicate') AS outcome, {rules.FIELDS}
FROM everything QUALIFY is_repaired
UNION ALL BY NAME
SELECT file_id, line_no, 'unrepairable' AS outcome FROM mended ANTI JOIN repaired USING (file_id, line_no)
"""


def repair_purchases_table(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Reconcile copies of the purchases and events tables so both contain every purchase.

    The purchases table is also deduplicated. Returns this run's changes, which are logged so that
    later runs don't reinsert deleted rows.
    """
    store = store or ParquetStore.new(spark)
    purchases = store.table(PURCHASES.as_copy())
    repair_log = store.table(PURCHASE_REPAIRS)

    def exclude_deleted(df: DataFrame) -> DataFrame:
        deleted_ids = (
            repair_log.read()
            .filter("action = 'delete'")
            .selectExpr("source_id AS purchase_id")
        )
        return df.join(deleted_ids, "purchase_id", "left_anti")

    events = _sync_events_table(spark, data_dir, store)
    insert_missing_rows(
        purchases,
        exclude_deleted(read_table(spark, data_dir, "stored_purchases")),
        ["purchase_id"],
    )
    changes = materialize(repair.purchase_repairs(purchases.read(), events.read()))
    insert_missing_rows(repair_log, changes, ["action", "source_id"])
    if not changes.filter("action = 'delete'").isEmpty():
        purchases.replace(exclude_deleted(purchases.read()))
    purchases.write(changes.filter("action = 'insert'"))
    restored_events = changes.filter("action = 'restore'").withColumnRenamed(
        "purchase_timestamp", "timestamp"
    )
    events.write(restored_events.withColumn("event_type", F.lit(PURCHASE)))
    return changes


_PURCHASE_FIELDS_SQL = ", ".join(PURCHASE_FIELDS)

REPAIR_PURCHASES_TABLE_SQL = f"""
WITH both_tables AS (
    FROM stored_purchases UNION ALL BY NAME
    SELECT * RENAME (timestamp AS purchase_timestamp) FROM stored_events WHERE event_type = 'purchase')
SELECT CASE WHEN purchase_id > min(purchase_id) OVER alike THEN 'delete'
            WHEN count(event_id) OVER alike = 0 THEN 'restore'
            WHEN count(purchase_id) OVER alike = 0 AND event_id = min(event_id) OVER alike THEN 'insert' END AS action,
       coalesce(purchase_id, event_id) AS source_id, {_PURCHASE_FIELDS_SQL}
FROM both_tables WINDOW alike AS (PARTITION BY {_PURCHASE_FIELDS_SQL}) QUALIFY action IS NOT NULL
"""
