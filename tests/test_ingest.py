"""Tests for the main ingestion job, from input files to output tables."""

import os
import re
import time
from datetime import datetime
from decimal import Decimal

import pytest

from tests.builders import (
    at,
    make_csv_line,
    csv_text,
    make_raw_event,
    collect_sorted_rows,
    write_shop_tables,
)
from tillflow.plans import live


def purchase(user_id, time_of_day, quantity, amount):
    return make_csv_line(
        user_id=user_id,
        timestamp=at(time_of_day),
        quantity=quantity,
        total_amount=amount,
    )


# The second file is behind the watermark, but its hourly window is still open. The last arrives after it closes.
FIVE_FILES = [
    csv_text(purchase("u1", "10:05", 2, 10), purchase("u1", "10:50", None, 20)),
    csv_text(purchase("u2", "10:06", 4, None)),
    csv_text(purchase("u1", "11:20", 1, 5)),
    csv_text(purchase("u1", "11:21", 3, 5)),
    csv_text(purchase("u3", "10:59", 5, 99)),
]
MEASURES = ("hour", "event_count", "total_revenue", "unique_users", "average_quantity")
EXPECTED_FINAL_STATS = [
    (at("10:00"), 3, Decimal(30), 3, 2.0),
    (at("11:00"), 2, Decimal(10), 2, 2.0),
]


@pytest.mark.parametrize(
    ("clock", "counted"), [("11:09:59.999999", True), ("11:10:00", False)]
)
def test_hourly_window_closes_exactly_ten_minutes_after_window_end(
    spark, tmp_path, clock, counted
):
    raw_events = [
        make_raw_event(timestamp=at(clock)),
        make_raw_event(timestamp=at("10:30"), landed_at=at(day=1)),
    ]
    stats_df = live.stream_hourly_stats_upsert(
        spark, write_shop_tables(tmp_path, raw_events=raw_events)
    )
    assert ((at("10:00"),) in collect_sorted_rows(stats_df, "hour")) == counted


def test_first_batch_events_are_not_dropped_as_late(spark, tmp_path):
    raw_events = [
        make_raw_event(),
        *(
            make_raw_event(timestamp="1900-01-01T00:30", landed_at=at(day=day))
            for day in (0, 1)
        ),
    ]
    stats_df = live.stream_hourly_stats_upsert(
        spark, write_shop_tables(tmp_path, raw_events=raw_events)
    )
    assert collect_sorted_rows(stats_df, "hour", "event_count") == [
        (datetime(1900, 1, 1), 1),
        (at("10:00"), 1),
    ]
