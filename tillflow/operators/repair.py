"""Deduplicate, backfill and reconcile stored tables after retries, lost checkpoints and dropped late events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.logic import null_safe_join_condition
from tillflow.operators.cleaning import (
    get_valid_rows,
    as_purchases,
    clean,
    parse_event_time,
    conform_feed,
    with_violations,
)
from tillflow.operators.enrichment import build_family_lookup, with_family
from tillflow.operators.statistics import STATS_MEASURES, hourly_stats
from tillflow.schemas import (
    EVENT_FIELDS,
    EVENTS,
    FEED_ORIGIN,
    FEED_POSITION,
    PURCHASE_FIELDS,
    STATS_GROUP_KEYS,
)
from tillflow.workspace import collect_as_literals, materialize


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on all event fields, keeping the row with the lowest ID and counting its ``copies``."""
    return (
        events.groupBy(*EVENT_FIELDS)
        .agg(
            F.min("event_id").alias("event_id"),
            *(F.min_by(name, "event_id").alias(name) for name in EVENTS.stamps),
            F.count("*").alias("copies"),
        )
        .select(*EVENTS.all_columns, "copies")
    )


def find_missing_events(feed: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return valid feed events missing from ``stored_events``, keeping the first arrival of each."""
    origin = F.struct(*FEED_ORIGIN).alias("origin")
    incoming_events = conform_feed(feed, EVENTS).select(*EVENT_FIELDS, origin)
    time_range = parse_event_time(feed).agg(F.min("timestamp"), F.max("timestamp"))
    return _deduplicate_new_events(
        incoming_events, stored_events, *collect_as_literals(time_range)
    )


def _deduplicate_new_events(
    incoming_events: DataFrame,
    stored_events: DataFrame,
    min_time: Column,
    max_time: Column,
) -> DataFrame:
    """Deduplicate incoming events, keeping the lowest ``origin``, and drop those already stored.

    All incoming events must fall between ``min_time`` and ``max_time``.
    """
    # The stored table covers a much longer period than the feed; literal bounds allow predicate pushdown.
    stored_in_range = stored_events.filter(
        F.col("timestamp").between(min_time, max_time)
    ).select(*EVENT_FIELDS)
    return (
        incoming_events.unionByName(stored_in_range, allowMissingColumns=True)
        .groupBy(*EVENT_FIELDS)
        .agg(
            F.min("origin").alias("origin"),
            F.bool_or(F.isnull("origin")).alias("is_stored"),
        )
        .filter(~F.col("is_stored"))
        .select(*(f"origin.{name}" for name in FEED_POSITION), *EVENT_FIELDS)
    )


def reload_outcomes(
    quarantined: DataFrame, families: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Repair quarantined rows and assign each an ``outcome``: ``loaded``, ``duplicate`` or ``unrepairable``.

    Invalid categories are replaced from the catalog, and invalid optional fields are set to null. Repaired rows
    conform to the events table and count as duplicates if they match ``stored_events`` or an earlier repaired row.
    """

    def has_violation(name: str) -> Column:
        return F.col("violations").rlike(f"(^|,){name}:")

    repairs = {
        name: F.when(~has_violation(name), F.col(name))
        for name in EVENT_FIELDS
        if name not in EVENTS.required
    }
    repairs["product_category"] = F.when(
        has_violation("product_category"), F.col("catalog_category")
    ).otherwise(F.col("product_category"))
    corrected = with_family(
        clean(quarantined), build_family_lookup(families)
    ).withColumns(repairs)
    revalidated = materialize(with_violations(corrected, EVENTS))
    repaired = get_valid_rows(revalidated, EVENTS).select(
        F.struct(*FEED_ORIGIN).alias("origin"), *EVENT_FIELDS
    )
    new_events = _deduplicate_new_events(
        repaired,
        stored_events,
        *collect_as_literals(repaired.agg(F.min("timestamp"), F.max("timestamp"))),
    )
    unrepairable = revalidated.filter("violations != ''").select(
        *FEED_POSITION, F.lit("unrepairable").alias("outcome")
    )
    return (
        repaired.select("origin.*", *EVENT_FIELDS)
        .join(
            new_events.select(*FEED_POSITION, F.lit("loaded").alias("outcome")),
            list(FEED_POSITION),
            "left",
        )
        .fillna({"outcome": "duplicate"})
        .unionByName(unrepairable, allowMissingColumns=True)
    )


def purchase_repairs(purchases: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ``action`` and ``source_id`` of each change needed to reconcile both tables and deduplicate ``purchases``.

    ``insert`` marks a purchase missing from ``purchases``, ``restore`` one missing from ``events``, and
    ``delete`` a duplicate of a purchase with a lower ID.
    """
    discrepancies = materialize(
        purchases.unionByName(as_purchases(events), allowMissingColumns=True)
        .groupBy(*PURCHASE_FIELDS)
        .agg(
            F.min("purchase_id").alias("first_row"),
            F.min("event_id").alias("first_event"),
            F.count("purchase_id").alias("rows"),
        )
        .filter("rows != 1 OR first_event IS NULL")
    )
    missing_rows = discrepancies.filter(
        "first_row IS NULL OR first_event IS NULL"
    ).selectExpr(
        "if(first_row IS NULL, 'insert', 'restore') AS action",
        "coalesce(first_row, first_event) AS source_id",
        *PURCHASE_FIELDS,
    )
    is_duplicate = null_safe_join_condition("copy", "first", PURCHASE_FIELDS) & (
        F.col("purchase_id") > F.col("first_row")
    )
    duplicates = purchases.alias("copy").join(
        discrepancies.filter("rows > 1").alias("first"), is_duplicate, "left_semi"
    )
    return missing_rows.union(
        duplicates.select(F.lit("delete"), "purchase_id", *PURCHASE_FIELDS)
    )


def compute_stats_corrections(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Recompute hourly statistics and return upserts for rows that are missing or different in ``snapshot``.

    Updates include the ``stats_id`` of the row they replace. Groups with no stored events are
    left unchanged, since their events may have been purged.
    """
    # Use decimal division, because floating-point error can round the wrong way at a half-cent boundary.
    average_quantity = (F.sum("quantity").cast("decimal(19,0)") / F.count("*")).cast(
        "decimal(12,2)"
    )
    recomputed = hourly_stats(events, average_quantity.alias("rounded")).withColumn(
        "average_quantity", F.col("rounded")
    )
    return (
        recomputed.alias("new")
        .join(
            snapshot.alias("old"),
            null_safe_join_condition("new", "old", STATS_GROUP_KEYS),
            "left",
        )
        .filter(~null_safe_join_condition("new", "old", STATS_MEASURES))
        .select(
            "stats_id",
            *(f"new.{name}" for name in STATS_GROUP_KEYS),
            F.when(F.isnull("stats_id"), "insert").otherwise("update").alias("action"),
            F.col("old.event_count").cast("bigint").alias("old_event_count"),
            *(f"new.{name}" for name in STATS_MEASURES),
        )
    )
