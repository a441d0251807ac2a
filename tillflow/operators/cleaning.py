"""Clean and validate feed rows for a target table. All functions also support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import is_event_type
from tillflow.functions.time import parse_iso_time, utc_now
from tillflow.schemas import (
    REQUIRED_FIELDS,
    FEED_COLUMNS,
    MONEY,
    PURCHASE,
    TIME,
    TableSpec,
)

# 8-4-4-4-12 hex digits, case-insensitive.
UUID_PATTERN = r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"

# The smallest amount that overflows a money column when rounded to cents.
_MONEY_OVERFLOW_THRESHOLD = 99_999_999.995


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive ``expr``, blocking predicate pushdown on it.

    Catalyst inlines a projected expression into every filter that it pushes down. It doesn't push
    filters through a generator, so exploding a one-element array ensures ``expr`` is evaluated once.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def parse_event_time(feed: DataFrame) -> DataFrame:
    """Parse ``timestamp`` to UTC, or null if invalid, keeping the raw string in ``timestamp_text``."""
    with_text = feed.withColumn("timestamp_text", F.col("timestamp"))
    return with_column_no_pushdown(
        with_text, "timestamp", parse_iso_time(F.col("timestamp_text"))
    )


def cast_measures(feed: DataFrame) -> DataFrame:
    """Cast price, quantity and amount to the feed schema's types. Values that fail the cast become null."""
    numeric_types = {
        name: dtype for name, dtype in FEED_COLUMNS.items() if dtype != "string"
    }
    return feed.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in numeric_types.items()}
    )


def is_complete() -> Column:
    """Return whether all required fields are non-null. Blank strings count as present."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in REQUIRED_FIELDS))


def drop_incomplete(events: DataFrame) -> DataFrame:
    return events.filter(is_complete())


def clean(feed: DataFrame) -> DataFrame:
    """Cast measures, parse timestamps and drop incomplete events. Already cleaned input is returned unchanged."""
    if dict(feed.dtypes)["timestamp"] == TIME:
        return feed
    return drop_incomplete(parse_event_time(cast_measures(feed)))


def filter_purchases(events: DataFrame) -> DataFrame:
    return events.filter(is_event_type(PURCHASE))


def as_purchases(events: DataFrame) -> DataFrame:
    """Filter ``events`` to purchases and map them to the purchases table's columns."""
    return (
        filter_purchases(events)
        .withColumnRenamed("timestamp", "purchase_timestamp")
        .drop("event_type", "created_at", "processed_at")
    )


def with_violations(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add ``violations``, listing the ``table`` constraints that each row violates (empty if none).

    For example: ``device:too_long,session_id:not_uuid``. A database would fail the whole batch on
    an invalid row, and again on every restart, so rows are validated before they are written.
    """
    violations = []
    for name, dtype in table.columns.items():
        value, failure_conditions = F.col(name), {}
        if name in table.required:
            failure_conditions["missing"] = value.isNull()
        if name in table.max_lengths:
            failure_conditions["too_long"] = F.length(value) > table.max_lengths[name]
        if name in table.uuids:
            failure_conditions["not_uuid"] = ~value.rlike(UUID_PATTERN)
        if dtype == MONEY:
            # Spark orders NaN above every number, so this also catches NaN.
            failure_conditions["out_of_range"] = (
                F.abs(value) >= _MONEY_OVERFLOW_THRESHOLD
            )
        violations += [
            F.when(condition, f"{name}:{reason}")
            for reason, condition in failure_conditions.items()
        ]
    return with_column_no_pushdown(df, "violations", F.concat_ws(",", *violations))


def get_valid_rows(validated_df: DataFrame, table: TableSpec) -> DataFrame:
    """Return rows without violations, normalized for ``table``: money rounded to cents and UUIDs lowercased."""
    normalized_cols = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in table.columns.items()
        if dtype == MONEY
    }
    normalized_cols.update({name: F.lower(name) for name in table.uuids})
    return (
        validated_df.filter("violations = ''")
        .drop("violations")
        .withColumns(normalized_cols)
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return complete events that have violations, with their original values."""
    return (
        drop_incomplete(validated_df)
        .filter("violations <> ''")
        .withColumn("timestamp", F.col("timestamp_text"))
    )


def conform_feed(feed: DataFrame, table: TableSpec) -> DataFrame:
    """Clean and validate the feed, returning the valid events normalized for ``table``."""
    return get_valid_rows(with_violations(clean(feed), table), table)


def with_load_timestamps(
    df: DataFrame, table: TableSpec, clock: Column | None = None
) -> DataFrame:
    """Add any load timestamp columns of ``table`` that are missing from ``df``."""
    now = utc_now() if clock is None else clock
    return df.withColumns(
        {name: now for name in table.stamps if name not in df.columns}
    )
