"""Tests comparing skew-tolerant operators with pure Python reference implementations."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df, collect_sorted_rows
from tillflow.functions.time import duration
from tillflow.operators import ordered
from tillflow.operators.asof import asof_join
from tillflow.operators.percentiles import exact_percentiles
from tillflow.session import session_settings

COLUMNS = {
    "key": "string",
    "timestamp": "timestamp_ntz",
    "id": "bigint",
    "value": "bigint",
}


def make_skewed_rows(num_rows, seed=0):
    """Generate rows with a hot key, a hot null key, many small groups, tied timestamps and some null values."""
    rng = random.Random(seed)
    return [
        {
            "key": rng.choice(["hot", "hot", None, f"small{rng.randrange(40)}"]),
            "timestamp": at("10:00") + timedelta(microseconds=rng.randrange(12)),
            "id": row_id,
            "value": rng.choice([None, rng.randrange(-50, 50)]),
        }
        for row_id in rng.sample(range(10_000), num_rows)
    ]


@pytest.fixture(params=["whole groups", "slices"])
def either_way(request):
    if request.param == "slices":
        request.getfixturevalue("sliced")


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_window_columns_matches_standard_window_semantics(spark, either_way, keys):
    rows = sorted(make_skewed_rows(400), key=lambda row: (row["timestamp"], row["id"]))
    expected = []
    for row in rows:
        group = [other for other in rows if not keys or other["key"] == row["key"]]
        position = group.index(row)
        padded_ids = [None, *(other["id"] for other in group), None]
        preceding_values = [
            other["value"] for other in group[:position] if other["value"] is not None
        ]
        group_values = [other["value"] for other in group if other["value"] is not None]
        positional_fields = (
            row["id"],
            padded_ids[position],
            padded_ids[position + 2],
            position,
        )
        min_max_fields = (
            max(preceding_values, default=None),
            min(group_values, default=None),
            max(group_values, default=None),
        )
        expected.append(
            (
                *positional_fields,
                sum(preceding_values),
                sum(group_values),
                *min_max_fields,
            )
        )

    value = F.col("value")
    window_columns = {
        "before": ordered.lag(F.col("id")),
        "after": ordered.lead(F.col("id")),
        "position": ordered.count_preceding(),
        "so_far": ordered.sum_preceding(value),
        "total": ordered.group_sum(value),
        "record": ordered.max_preceding(value),
        "least": ordered.group_min(value),
        "greatest": ordered.group_max(value),
    }
    windowed_df = ordered.with_window_columns(
        make_df(spark, COLUMNS, rows), keys, ["timestamp", "id"], **window_columns
    )
    assert collect_sorted_rows(windowed_df, "id", *window_columns) == sorted(expected)


def test_with_window_columns_distributes_hot_key_across_partitions(spark, sliced):
    skewed_df = spark.range(30_000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        windowed_df = ordered.with_window_columns(
            skewed_df, ["key"], ["id"], position=ordered.count_preceding()
        )
        rows = windowed_df.select(
            "key", "id", "position", F.spark_partition_id().alias("task")
        ).collect()
    assert max(Counter(row.task for row in rows).values()) < 30_000 / 12
    assert all(row.position == (row.id // 3 if row.key is None else 0) for row in rows)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_asof_join_finds_the_nearest_event(spark, sliced, forward, inclusive):
    rows = make_skewed_rows(150, seed=1)
    events = make_skewed_rows(40, seed=2)
    tolerance = timedelta(microseconds=2)

    def find_nearest_event_id(row):
        def distance(event):
            return (event["timestamp"] - row["timestamp"]) * (1 if forward else -1)

        key_matches = [
            e for e in events if e["key"] == row["key"] and e["key"] is not None
        ]
        candidates = [
            e
            for e in key_matches
            if timedelta(microseconds=not inclusive) <= distance(e) <= tolerance
        ]
        return max(
            candidates, key=lambda e: (-distance(e), e["id"]), default={"id": None}
        )["id"]

    joined_df = asof_join(
        make_df(spark, COLUMNS, rows),
        make_df(spark, COLUMNS, events),
        ["key"],
        "timestamp",
        forward=forward,
        inclusive=inclusive,
        within=duration(microseconds=2),
    )
    assert collect_sorted_rows(joined_df, "id", "match.id") == sorted(
        (row["id"], find_nearest_event_id(row)) for row in rows
    )


def test_percentiles_are_exact(spark, either_way):
    rng = random.Random(3)
    groups = {
        "wide": [rng.choice((-1, 0, 1)) * rng.lognormvariate(0, 8) for _ in range(500)],
        "one bucket": [1e6 + rng.randrange(200) / 1000 for _ in range(300)],
        "equal": [7.0] * 100,
        None: [-1.5],
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in [*values, None]
    ]
    percentiles = (1, 50, 95, 100)
    result_df = exact_percentiles(
        make_df(spark, {"key": "string", "value": "double"}, rows),
        ["key"],
        "value",
        percentiles,
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        (key, p, sorted(values)[math.ceil(len(values) * p / 100) - 1])
        for key, values in groups.items()
        for p in percentiles
    )
