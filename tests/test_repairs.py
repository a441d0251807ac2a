"""Tests that table rewrite and repair jobs are idempotent and preserve unaffected data."""

from decimal import Decimal

from tests.builders import make_df, collect_sorted_rows, make_stored_event
from tillflow.operators import repair
from tillflow.plans import maintenance
from tillflow.schemas import EVENTS
from tillflow.sources.tables import read_table


def test_load_missing_events_is_idempotent_and_preserves_existing_rows(
    spark, odd_shop, parquet_store
):
    stored_df = read_table(spark, odd_shop, "stored_events")
    inserted_count = maintenance.load_missing_events(
        spark, odd_shop, parquet_store
    ).count()
    assert maintenance.load_missing_events(spark, odd_shop, parquet_store).isEmpty()

    target_df = parquet_store.table(EVENTS).read()
    assert stored_df.exceptAll(target_df).isEmpty()
    assert (
        target_df.select("event_id").distinct().count()
        == target_df.count()
        == stored_df.count() + inserted_count
    )
    assert (
        target_df.exceptAll(stored_df).dropna(subset=EVENTS.stamps).count()
        == inserted_count
    )


def test_deduplication_is_idempotent(spark, odd_shop):
    deduplicated_df = maintenance.dedupe_stored_events(spark, odd_shop)
    assert (
        sum(copies for (copies,) in collect_sorted_rows(deduplicated_df, "copies"))
        == read_table(spark, odd_shop, "stored_events").count()
    )
    assert set(
        collect_sorted_rows(repair.deduplicate_events(deduplicated_df), "copies")
    ) == {(1,)}


def test_corrected_average_rounds_half_away_from_zero(spark):
    events = [
        make_stored_event(event_type=event_type, quantity=sign * (2 if n == 0 else 1))
        for event_type, sign in (("up", 1), ("down", -1))
        for n in range(40)
    ]
    corrections_df = repair.compute_stats_corrections(
        make_df(spark, "stats_log", []), make_df(spark, "stored_events", events)
    )
    assert collect_sorted_rows(corrections_df, "average_quantity") == [
        (Decimal("-1.03"),),
        (Decimal("1.03"),),
    ]
