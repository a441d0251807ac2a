"""Tests for streaming tables whose content must be independent of micro-batch boundaries and restarts."""

import pytest

from tests.builders import at, make_raw_event, make_df, collect_sorted_rows, session
from tests.compare import assert_same_rows, run_sql
from tillflow.plans import live
from tillflow.sources.replay import Replay
from tillflow.sources.tables import read_table, stream_table
from tillflow.streaming import carts, distinct, hourly, trending
from tillflow.streaming.control import Job


def collect_batch_snapshots(spark, batches, start_job, take_snapshot):
    """Stream ``batches`` of raw events through a job and return the ``take_snapshot`` result after each batch."""
    rows = [
        {**row, "landed_at": at(day=day)}
        for day, batch in enumerate(batches)
        for row in batch
    ]
    raw_events_df = make_df(spark, "raw_events", rows)
    replay = Replay.of_feed(raw_events_df)
    snapshots = []
    with start_job(Job.new(spark), replay.stream(raw_events_df.schema)) as job:
        for _ in replay.waves():
            job.drain()
            snapshots.append(take_snapshot())
    return snapshots


def test_hourly_window_is_emitted_once_on_close(spark, parquet_store):
    table = parquet_store.table(hourly.CLOSED_HOURS)
    snapshots = collect_batch_snapshots(
        spark,
        [
            [make_raw_event(timestamp=at(t)) for t in event_times]
            for event_times in (["10:00", "11:09"], ["10:01", "11:10"], ["10:02"])
        ],
        lambda job, stream_df: hourly.start_closed_hours(job, stream_df, table),
        lambda: collect_sorted_rows(table.read(), "hour", "events"),
    )
    assert snapshots == [[], [(at("10:00"), 2)], [(at("10:00"), 2)]]


def test_cart_join_matches_purchase_arriving_before_cart_event(spark, parquet_store):
    table = parquet_store.table(carts.CART_PURCHASES)
    cart_events = [
        make_raw_event(
            event_type="add_to_cart",
            timestamp=at(event_time),
            session_id=session(1).upper(),
        )
        for event_time in ("10:14:59.999999", "10:15", "10:45", "10:45:00.000001")
    ]
    snapshots = collect_batch_snapshots(
        spark,
        [[make_raw_event(timestamp=at("10:45"))], cart_events],
        lambda job, stream_df: carts.start_cart_matching(job, stream_df, table),
        lambda: collect_sorted_rows(table.read(), "added_at"),
    )
    assert snapshots == [[], [(at("10:15"),), (at("10:45"),)]]


@pytest.mark.parametrize(
    ("start", "spec", "time_column"),
    [
        (distinct.start_deduplication, distinct.UNIQUE_EVENTS, "timestamp"),
        (distinct.start_hourly_audience, distinct.HOURLY_AUDIENCE, "hour"),
        (trending.start_window_views, trending.WINDOW_VIEWS, "window_start"),
        (carts.start_cart_matching, carts.CART_PURCHASES, "added_at"),
    ],
)
def test_watermark_evicts_state_and_drops_late_events(
    spark, parquet_store, start, spec, time_column
):
    def make_events_for_days(*days):
        event_types = ("view", "add_to_cart", "purchase")
        return [
            make_raw_event(event_type=event_type, timestamp=at("10:00", day))
            for day in days
            for event_type in event_types
        ]

    table = parquet_store.table(spec)
    job = Job.new(spark)
    collect_batch_snapshots(
        spark,
        [make_events_for_days(0, 9), make_events_for_days(1, 8)],
        lambda _, stream_df: start(job, stream_df, table, max_delay="2 days"),
        list,
    )
    assert {
        (timestamp - at()).days
        for (timestamp,) in collect_sorted_rows(table.read(), time_column)
    } == {0, 8, 9}
    [query] = job.queries.values()
    assert (
        sum(
            state.numRowsRemoved
            for progress in query.recentProgress
            for state in progress.stateOperators
        )
        > 0
    )


def test_salted_cart_join_matches_reference_sql(spark, odd_shop, parquet_store):
    table = parquet_store.table(carts.CART_PURCHASES)
    stream_df = stream_table(spark, odd_shop, "raw_events")
    with carts.start_cart_matching(Job.new(spark), stream_df, table, spread=3) as job:
        job.drain()
    assert_same_rows(
        table.read().toArrow(), run_sql(live.STREAM_CART_TO_PURCHASE_SQL, odd_shop)
    )
