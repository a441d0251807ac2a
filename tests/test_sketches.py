"""Tests that sketch estimates stay within their stated error bounds."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import run_sql
from tillflow.operators.sketches import estimate_frequent_values
from tillflow.plans.audience import approx_unique_users_rollup, heavy_hitters
from tillflow.plans.sales import approx_amount_quantiles


@pytest.fixture(params=["large_sample_shop", "odd_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_users_are_within_tolerance_at_every_rollup_level(spark, shop):
    users_by_group = defaultdict(list)
    for event in run_sql(
        "SELECT user_id, product_category, timestamp FROM stored_events", shop
    ).to_pylist():
        hour = event["timestamp"].replace(minute=0, second=0, microsecond=0)
        for level, period_start in (
            ("hour", hour),
            ("day", hour.replace(hour=0)),
            ("all", None),
        ):
            users_by_group[level, period_start, event["product_category"]].append(
                event["user_id"]
            )

    estimates = approx_unique_users_rollup(spark, shop).collect()
    assert len(estimates) == len(users_by_group)
    for row in estimates:
        user_ids = users_by_group[row.level, row.period_start, row.product_category]
        assert row.events == len(user_ids)
        assert row.approx_users == pytest.approx(len(set(user_ids)), rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, shop):
    sql = """SELECT product_category, list(total_amount ORDER BY total_amount) AS amounts
             FROM stored_purchases WHERE total_amount IS NOT NULL GROUP BY ALL"""
    amounts_by_category = {
        row["product_category"]: row["amounts"]
        for row in run_sql(sql, shop).to_pylist()
    }

    estimates = approx_amount_quantiles(spark, shop).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (c, p) for c in amounts_by_category for p in (25, 50, 90, 99)
    )
    for row in estimates:
        sorted_amounts = amounts_by_category[row.product_category]
        min_rank = bisect.bisect_left(sorted_amounts, row.amount) + 1
        max_rank = bisect.bisect_right(sorted_amounts, row.amount)
        target_rank = len(sorted_amounts) * row.percent / 100
        tolerance = 1 + len(sorted_amounts) / 1000
        assert row.purchases == len(sorted_amounts)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_heavy_hitters_include_frequent_items_and_exclude_infrequent_items(spark, shop):
    events = run_sql("SELECT user_id, product_id FROM stored_events", shop).to_pylist()
    exact_counts = Counter(pair for event in events for pair in event.items())

    estimates = {
        (row.field, row.item): row.approx_events
        for row in heavy_hitters(spark, shop).collect()
    }
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.005 * len(events)
    } <= set(estimates)
    for pair, estimate in estimates.items():
        assert exact_counts[pair] >= 0.004 * len(events)
        assert abs(estimate - exact_counts[pair]) <= len(events) / 1000


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    name = (
        F.when(bucket < 5, "heavy")
        .when(bucket < 8, "light")
        .otherwise(F.col("id").cast("string"))
    )
    [row] = estimate_frequent_values(
        spark.range(400_000).select(name.alias("name")), ["name"], 0.0045
    ).collect()
    assert row.item == "heavy"
    assert abs(row.approx_events - 2000) <= 400
