"""Tests that job reruns against the same store are idempotent and load new input incrementally."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_raw_event,
    collect_sorted_rows,
    make_stored_event,
    write_shop_tables,
)
from tillflow.plans import maintenance
from tillflow.schemas import EVENTS

# Arrival time column for each incremental table. Its minimum value identifies the rows in the initial load.
ARRIVAL_TIME_COLUMNS = {
    "csv_files": "modified_at",
    "raw_events": "landed_at",
    "stored_purchases": "purchase_timestamp",
}


def test_rerun_loads_new_source_events_despite_ids_already_assigned_in_target(
    spark, tmp_path, parquet_store
):
    stored_events = [make_stored_event(event_id=1)]
    raw_events = [make_raw_event(user_id="missing")]
    for new_events in ([], [make_stored_event(event_id=2, user_id="later")], []):
        stored_events += new_events
        shop = write_shop_tables(
            tmp_path / "shop", stored_events=stored_events, raw_events=raw_events
        )
        maintenance.load_missing_events(spark, shop, parquet_store)
    assert collect_sorted_rows(parquet_store.table(EVENTS).read(), "user_id") == [
        ("later",),
        ("missing",),
        ("u1",),
    ]


def test_only_newly_quarantined_rows_are_reloaded(spark, tmp_path, parquet_store):
    families = [{"id_prefix": "Atlas", "product_category": "Books", "product_count": 2}]
    raw_events = [
        make_raw_event(product_category=None),
        make_raw_event(product_id="Atlas_2", product_category=None),
    ]
    for new_events in (
        [],
        [
            make_raw_event(product_category="c" * 51),
            make_raw_event(user_id="u2", total_amount=float("nan")),
        ],
    ):
        raw_events += new_events
        shop = write_shop_tables(
            tmp_path / "shop", raw_events=raw_events, product_families=families
        )
        outcomes_df = maintenance.reload_quarantined_events(spark, shop, parquet_store)
    assert [
        outcome for _, outcome in collect_sorted_rows(outcomes_df, "line_no", "outcome")
    ] == [*("loaded", "unrepairable", "duplicate", "loaded")]
    assert collect_sorted_rows(
        parquet_store.table(EVENTS).read(),
        "user_id",
        "product_category",
        "total_amount",
    ) == [*(("u1", "Books", 10), ("u2", "Books", None))]
