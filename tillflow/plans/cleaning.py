"""Jobs for inspecting the output of each feed cleaning step and the rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import cleaning, feed_audits
from tillflow.plans import rules_sql as rules
from tillflow.schemas import (
    EVENT_FIELDS,
    EVENTS,
    FEED_ORIGIN,
    FEED_POSITION,
    PURCHASE_FIELDS,
    TEXT_LIMITS,
)
from tillflow.sinks.parquet import ParquetStore
from tillflow.sinks.shop import ShopTables, check_feed
from tillflow.sinks.table import Store, insert_missing_rows
from tillflow.sources.tables import read_table

_POSITION_AND_EVENT_FIELDS = (*FEED_POSITION, *EVENT_FIELDS)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's raw timestamp and its parsed UTC value (null if unparseable)."""
    parsed = cleaning.parse_event_time(read_table(spark, data_dir, "raw_events"))
    return parsed.select(*FEED_POSITION, "timestamp_text", "timestamp")


PARSE_EVENT_TIME_SQL = f"""
SELECT file_id, line_no, timestamp AS timestamp_text, {rules.event_time("timestamp")} AS timestamp
FROM raw_events
"""


def drop_incomplete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned feed: rows with a user ID, event type, product ID and valid timestamp."""
    return cleaning.clean(read_table(spark, data_dir, "raw_events")).select(
        *_POSITION_AND_EVENT_FIELDS
    )


DROP_INCOMPLETE_EVENTS_SQL = f"""
WITH {rules.CLEAN_FEED} SELECT file_id, line_no, {rules.FIELDS} FROM clean
"""


def project_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the cleaned feed's purchase events onto the purchases table columns."""
    events = cleaning.clean(read_table(spark, data_dir, "raw_events"))
    return cleaning.as_purchases(events).select(*FEED_POSITION, *PURCHASE_FIELDS)


PROJECT_PURCHASES_SQL = f"""
WITH {rules.CLEAN_FEED}
SELECT file_id, line_no, user_id, product_id, product_category, product_price, quantity,
       total_amount, timestamp AS purchase_timestamp, device, country, session_id
FROM clean WHERE event_type = 'purchase'
"""


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load: return the rows the events table would accept, with ``landed_at`` as load time."""
    accepted = cleaning.conform_feed(read_table(spark, data_dir, "raw_events"), EVENTS)
    timestamped = cleaning.with_load_timestamps(
        accepted, EVENTS, clock=F.col("landed_at")
    )
    return timestamped.select(*_POSITION_AND_EVENT_FIELDS, *EVENTS.stamps)


CONFORM_TO_TABLE_SQL = f"""
WITH {rules.CLEAN_FEED}
SELECT file_id, line_no, {rules.FIELDS}, landed_at AS created_at, landed_at AS processed_at
FROM storable
"""


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows dropped by cleaning, flagging missing or invalid required fields."""
    return feed_audits.find_incomplete_rows(read_table(spark, data_dir, "raw_events"))


NULL_AUDIT_SQL = f"""
SELECT file_id, line_no, user_id IS NULL AS no_user, event_type IS NULL AS no_event_type,
       product_id IS NULL AS no_product, timestamp IS NULL AS no_timestamp,
       timestamp IS NOT NULL AND {rules.event_time("timestamp")} IS NULL AS bad_timestamp
FROM raw_events WHERE no_user OR no_event_type OR no_product OR no_timestamp OR bad_timestamp
"""


def quarantine_rejects(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Quarantine cleaned rows that violate the events table's constraints and return each violation."""
    quarantine = ShopTables(store or ParquetStore.new(spark), FEED_ORIGIN).quarantine
    validated = check_feed(read_table(spark, data_dir, "raw_events"))
    insert_missing_rows(
        quarantine, cleaning.get_rejected_rows(validated), list(FEED_POSITION)
    )
    return feed_audits.explode_violations(quarantine.read())


_LENGTH_RULES = ", ".join(
    f"{{field: '{name}', reason: 'too_long', broken: length({name}) > {limit}}}"
    for name, limit in TEXT_LIMITS.items()
)
_RANGE_RULES = ", ".join(
    f"{{field: '{name}', reason: 'out_of_range', "
    f"broken: {name} IS NOT NULL AND {rules.round_to_cents(name)} IS NULL}}"
    for name in ("product_price", "total_amount")
)

QUARANTINE_REJECTS_SQL = f"""
WITH {rules.CLEAN_FEED},
verdicts AS (
    SELECT file_id, line_no, unnest([
        {{field: 'product_category', reason: 'missing', broken: product_category IS NULL}},
        {{field: 'session_id', reason: 'not_uuid',
          broken: NOT regexp_full_match(session_id, '{rules.UUID}')}},
        {_LENGTH_RULES}, {_RANGE_RULES}], recursive := true)
    FROM clean)
SELECT file_id, line_no, field, reason FROM verdicts WHERE broken
"""


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field's daily null count, distinct count and max length to detect producer changes."""
    return feed_audits.profile_columns(read_table(spark, data_dir, "raw_events"))


FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT landed_at::DATE AS landed_date, '{name}' AS field, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
       max(if(typeof({name}) = 'VARCHAR', length({name}::VARCHAR), NULL))::INT AS max_length
FROM raw_events GROUP BY landed_date""" for name in EVENT_FIELDS)
