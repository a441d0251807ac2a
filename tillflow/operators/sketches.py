"""Single-pass, bounded-memory approximate aggregations using Spark's built-in sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.time import truncate_to_date, truncate_to_hour
from tillflow.schemas import TIME, TableSpec

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_USER_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Enough counters to keep the frequency error below 0.03% of the total row count.
_FREQUENCY_COUNTERS = 10_000

HOURLY_USER_SKETCHES = TableSpec(
    "hourly_user_sketches",
    {"hour": TIME, "product_category": "string", "events": "bigint", "users": "binary"},
)


def hourly_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of user IDs per hour and category."""
    # Hash the IDs first because the sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _USER_SKETCH_BITS)
    return events.groupBy(
        truncate_to_hour("timestamp").alias("hour"), "product_category"
    ).agg(F.count("*").alias("events"), user_sketch.alias("users"))


def roll_up_users(sketches: DataFrame) -> DataFrame:
    """Estimate hourly, daily and overall distinct users per category from the hourly sketches."""
    hourly = sketches.select(
        F.lit("hour").alias("level"),
        F.col("hour").alias("period_start"),
        "product_category",
        "events",
        "users",
    )
    level = F.when(F.grouping("period_start") == 0, "day").otherwise("all")
    rollups = (
        sketches.withColumn("period_start", truncate_to_date("hour").cast(TIME))
        .groupingSets(
            [["product_category", "period_start"], ["product_category"]],
            "product_category",
            "period_start",
        )
        .agg(
            level.alias("level"),
            F.sum("events").alias("events"),
            F.hll_union_agg("users").alias("users"),
        )
    )
    periods = hourly.unionByName(rollups)
    return periods.withColumn("approx_users", F.hll_sketch_estimate("users")).drop(
        "users"
    )


def estimate_amount_quantiles(
    purchases: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate purchase amount percentiles per category. Each result is an observed amount."""
    quantiles = F.percentile_approx(
        "total_amount", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        purchases.filter(F.isnotnull("total_amount"))
        .groupBy("product_category")
        .agg(F.count("*").alias("purchases"), quantiles.alias("amounts"))
        .select("*", F.posexplode("amounts").alias("index", "amount"))
        .withColumn("percent", F.get(F.lit(list(percentiles)), "index"))
        .select("product_category", "percent", "purchases", "amount")
    )


def estimate_frequent_values(
    events: DataFrame, fields: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values of ``fields`` estimated to occur in at least ``min_share`` of the rows."""
    max_items = math.ceil(1 / min_share)
    top_k_exprs = (
        F.expr(f"approx_top_k(`{name}`, {max_items}, {_FREQUENCY_COUNTERS})").alias(
            name
        )
        for name in fields
    )
    return (
        events.agg(F.count("*").alias("rows"), *top_k_exprs)
        .unpivot("rows", list(fields), "field", "top")
        .select("field", "rows", F.inline("top"))
        .filter(F.col("count") >= F.col("rows") * min_share)
        .select("field", "item", F.col("count").alias("approx_events"))
    )
