"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest

from tillflow.plans import discover_jobs
from tillflow.session import session_settings
from tillflow.sources.tables import read_table


@pytest.fixture
def plan_of(spark, odd_shop, capsys):
    """Return a function that captures a job's physical plan with automatic broadcast joins disabled."""

    def explain(job_name):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            discover_jobs()[job_name](spark, odd_shop).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_type):
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


def test_hourly_stats_prunes_columns_and_parses_timestamps_once(plan_of):
    plan = plan_of("hourly_stats")
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert not {"session_id", "device", "country", "product_price"} & set(
        re.findall(r"(\w+):", read_schema)
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(user_id\)", plan)
    assert (
        len(re.findall(r"try_cast\(timestamp_text#\d+ as timestamp_ntz\)", plan)) == 1
    )


def test_purchase_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(event_type,purchase\)", plan_of("project_purchases")
    )


def test_reconciliation_pushes_down_feed_time_range(plan_of):
    plan = plan_of("reconcile_counts")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(timestamp,", plan)
    assert re.search(r"PushedFilters: .*LessThan\(purchase_timestamp,", plan)
    assert count_plan_nodes(plan, "Exchange") == 1


@pytest.mark.parametrize("name", ["null_audit", "conform_to_table"])
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert count_plan_nodes(plan_of(name), "Exchange") == 0


@pytest.mark.parametrize(
    "name", ["latest_hourly_stats", "latest_ingest_minutes", "preview_events"]
)
def test_latest_row_queries_avoid_full_sort(plan_of, name):
    plan = plan_of(name)
    assert (
        count_plan_nodes(plan, "TakeOrderedAndProject"),
        count_plan_nodes(plan, "Sort"),
    ) == (1, 0)


def test_recommendations_use_shuffle_joins_only_for_users_with_many_seen_products(
    plan_of,
):
    plan = plan_of("product_recommendations")
    assert count_plan_nodes(plan, "BroadcastHashJoin") == 2
    assert (
        len(re.findall(r"Condition : .*known#\d+L.* >= 256", plan))
        == count_plan_nodes(plan, "SortMergeJoin")
        == 2
    )


def test_user_history_applies_window_group_limit_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of("user_recent_history")


@pytest.mark.parametrize(
    "name",
    [
        "purchase_attribution",
        "purchases_consistency_audit",
        "failure_recovery_times",
        "heavy_hitters",
    ],
)
def test_jobs_use_one_shuffle_and_no_joins(plan_of, name):
    plan = plan_of(name)
    assert count_plan_nodes(plan, "Exchange") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [
        *(
            "abandoned_carts",
            "burst_users",
            "late_event_report",
            "traffic_anomalies",
            "buyer_value_scores",
        ),
        *("products_bought_together", "product_recommendations", "synthetic_events"),
    ],
)
def test_jobs_avoid_cartesian_joins_and_python_udfs(plan_of, sliced, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan_of(name)
    )
