"""Streaming deduplication and distinct counts, with state optionally bounded by ``max_delay``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.logic import hash_columns
from tillflow.functions.measures import is_event_type
from tillflow.functions.time import to_utc_ntz
from tillflow.operators.cleaning import clean
from tillflow.schemas import (
    EVENT_FIELDS,
    FEED_COLUMNS,
    FEED_POSITION,
    PURCHASE,
    TIME,
    TableSpec,
)
from tillflow.sinks.table import LoadId, Table
from tillflow.streaming.control import LARGE_STATE_SETTINGS, Job, with_event_time
from tillflow.workspace import cached

UNIQUE_EVENTS = TableSpec("unique_events", {**FEED_COLUMNS, "timestamp": TIME})

_AUDIENCE_GROUP = ("hour", "product_category")
_AUDIENCE_COUNTS = ("distinct_users", "distinct_buyers", "distinct_sessions")
HOURLY_AUDIENCE = TableSpec(
    "hourly_audience",
    {
        "hour": TIME,
        "product_category": "string",
        **dict.fromkeys(_AUDIENCE_COUNTS, "bigint"),
    },
    key=_AUDIENCE_GROUP,
)


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[Column | str],
    event_time_col: str,
    salt_buckets: int = 16,
) -> DataFrame:
    """Deduplicate on ``keys`` and ``event_time_col``, emitting each row in the micro-batch where it first appears.

    State stores a digest of the keys instead of their values. A first pass salts rows into ``salt_buckets``
    buckets by feed position, so that copies of a heavily duplicated row don't all go to one task.
    """
    helper_cols = {
        "_digest": F.unhex(hash_columns(keys)),
        "_share": F.pmod(F.hash(*FEED_POSITION), salt_buckets),
    }
    return (
        stream.withColumns(helper_cols)
        .drop(*FEED_POSITION)
        .dropDuplicates([event_time_col, "_digest", "_share"])
        .dropDuplicates([event_time_col, "_digest"])
        .drop(*helper_cols)
    )


def start_deduplication(
    job: Job, feed: DataFrame, table: Table, max_delay: str | None = None
) -> Job:
    """Append cleaned, deduplicated events, ignoring differences in timestamp format and session ID case."""
    events = (
        clean(feed)
        .withColumn("session_id", F.lower("session_id"))
        .select(*FEED_POSITION, *EVENT_FIELDS)
    )
    # Adding zero normalizes -0.0 to 0.0, so equal values get the same hash.
    keys = [
        (F.col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in FEED_COLUMNS.items()
    ]
    deduplicated = deduplicate_stream(
        with_event_time(events, max_delay), keys, "instant"
    )
    return job.start("unique", deduplicated, table.write, settings=LARGE_STATE_SETTINGS)


def start_hourly_audience(
    job: Job, feed: DataFrame, table: Table, max_delay: str | None = None
) -> Job:
    """Maintain exact distinct counts of users, buyers and sessions per hour and category.

    Each group member has its own state entry, so no task has to hold an entire set. Each batch
    increments the counts by the number of previously unseen members.
    """
    members = (
        with_event_time(clean(feed), max_delay)
        .select(
            *FEED_POSITION,
            F.window("instant", "1 hour"),
            "product_category",
            F.col("user_id").alias("distinct_users"),
            F.when(is_event_type(PURCHASE), F.col("user_id")).alias("distinct_buyers"),
            F.lower("session_id").alias("distinct_sessions"),
        )
        .unpivot(
            [*FEED_POSITION, "window", "product_category"],
            list(_AUDIENCE_COUNTS),
            "counted_in",
            "member",
        )
        .filter(F.col("member").isNotNull())
    )

    def upsert_counts(batch: DataFrame, load_id: LoadId) -> None:
        counts = (
            F.count_if(F.col("counted_in") == name).alias(name)
            for name in _AUDIENCE_COUNTS
        )
        with cached(
            batch.groupBy(*_AUDIENCE_GROUP).agg(*counts)
        ) as increments, table.lookup(increments) as existing:
            grouped = existing.unionByName(increments).groupBy(*_AUDIENCE_GROUP)
            table.write(
                grouped.agg(*(F.sum(name).alias(name) for name in _AUDIENCE_COUNTS)),
                load_id,
            )

    new_members = deduplicate_stream(
        members, ["product_category", "counted_in", "member"], "window"
    )
    hourly_members = new_members.withColumn("hour", to_utc_ntz(F.col("window.start")))
    return job.start(
        "audience", hourly_members, upsert_counts, settings=LARGE_STATE_SETTINGS
    )
