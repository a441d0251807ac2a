"""Enrich events with product catalog data and historical user totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.workspace import broadcast_if_small

# Matches <family prefix>_<number>, where the number has no leading zeros.
_PRODUCT_ID_PATTERN = r"(?s)^(.*)_(0|[1-9][0-9]*)\z"


def build_family_lookup(families: DataFrame) -> DataFrame:
    """Build the product family lookup table used by ``with_family``."""
    lookup = families.selectExpr(
        "id_prefix AS product_family",
        "product_category AS catalog_category",
        "product_count",
    )
    return broadcast_if_small(lookup)


def with_family(events: DataFrame, family_lookup: DataFrame) -> DataFrame:
    """Add ``product_family`` and ``catalog_category``; both are null for unmatched products.

    The join parses the product ID, so the catalog never has to be expanded to one row per product.
    """
    prefix, number = (
        F.regexp_extract("product_id", _PRODUCT_ID_PATTERN, group) for group in (1, 2)
    )
    join_condition = (prefix == F.col("product_family")) & (
        number.try_cast("bigint") < F.col("product_count")
    )
    return events.join(family_lookup, join_condition, "left").drop("product_count")


def get_user_histories(summary: DataFrame) -> DataFrame:
    """Return each user's prior purchases, spend and first event time from their row with the highest ID."""
    history = F.struct(
        F.col("total_purchases").alias("earlier_purchases"),
        F.col("total_spent").alias("earlier_spent"),
        F.col("first_event_timestamp").alias("user_since"),
    )
    latest_histories = summary.groupBy("user_id").agg(
        F.max_by(history, "user_activity_id").alias("history")
    )
    return latest_histories.select(
        "user_id", F.lit(True).alias("known_user"), "history.*"
    )


def with_history(events: DataFrame, histories: DataFrame) -> DataFrame:
    """Add ``known_user`` and the history columns from ``get_user_histories`` (null for unknown users)."""
    return events.join(histories, "user_id", "left").fillna({"known_user": False})
