"""Data quality checks on feed rows before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import sum_or_zero
from tillflow.functions.time import truncate_to_date
from tillflow.operators.cleaning import is_complete, parse_event_time
from tillflow.schemas import EVENT_FIELDS, FEED_COLUMNS, FEED_POSITION


def find_incomplete_rows(feed: DataFrame) -> DataFrame:
    """Return the rows that cleaning drops, with a flag for each reason."""
    return (
        parse_event_time(feed)
        .filter(~is_complete())
        .select(
            *FEED_POSITION,
            F.isnull("user_id").alias("no_user"),
            F.isnull("event_type").alias("no_event_type"),
            F.isnull("product_id").alias("no_product"),
            F.isnull("timestamp_text").alias("no_timestamp"),
            (F.isnotnull("timestamp_text") & F.isnull("timestamp")).alias(
                "bad_timestamp"
            ),
        )
    )


def explode_violations(quarantine: DataFrame) -> DataFrame:
    """Explode quarantined rows into one row per violation, with its ``field`` and ``reason``."""
    violations = quarantine.withColumn("note", F.explode(F.split("violations", ",")))
    return violations.select(
        *FEED_POSITION,
        F.substring_index("note", ":", 1).alias("field"),
        F.substring_index("note", ":", -1).alias("reason"),
    )


def profile_columns(feed: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and maximum string length per field and landing date."""
    # Adding 0 normalizes -0.0 to 0.0, so both cast to the same string.
    string_columns = (
        (F.col(name) if dtype == "string" else (F.col(name) + 0).cast("string")).alias(
            name
        )
        for name, dtype in FEED_COLUMNS.items()
    )
    is_string_field = F.col("field").isin(
        [name for name, dtype in FEED_COLUMNS.items() if dtype == "string"]
    )
    return (
        feed.select(truncate_to_date("landed_at").alias("landed_date"), *string_columns)
        .unpivot("landed_date", list(EVENT_FIELDS), "field", "value")
        .groupBy("landed_date", "field", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("landed_date", "field")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_or_zero(F.when(F.isnull("value"), F.col("rows"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.when(is_string_field, F.length("value"))).alias("max_length"),
        )
    )
