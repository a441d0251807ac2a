"""Revenue reports over the purchases table. Amounts are summed as recorded, including refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.measures import sum_money, safe_divide, sum_or_zero
from tillflow.functions.time import truncate_to_date, truncate_to_week
from tillflow.operators.ordered import top_per_group
from tillflow.schemas import MONEY_TOTAL


def rollup_by_day(purchases: DataFrame) -> DataFrame:
    """Roll up purchases, units, revenue and distinct buyers by day and category, by day, and overall."""
    buyer_totals = purchases.groupBy(
        truncate_to_date("purchase_timestamp").alias("purchase_date"),
        "product_category",
        "user_id",
    ).agg(
        F.count("*").alias("purchases"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )
    measures = [
        sum_or_zero("purchases").alias("purchases"),
        sum_or_zero("units").alias("units"),
        sum_money("revenue").alias("revenue"),
        F.count_distinct("user_id").alias("buyers"),
    ]
    level = F.when(F.grouping("product_category") == 0, "category").otherwise("day")
    daily_totals = buyer_totals.groupingSets(
        [["purchase_date", "product_category"], ["purchase_date"]],
        "purchase_date",
        "product_category",
    ).agg(level.alias("level"), *measures)
    # Unlike an empty grouping set, a global aggregate returns a row even when there are no purchases.
    grand_total = buyer_totals.agg(F.lit("all").alias("level"), *measures)
    return daily_totals.unionByName(grand_total, allowMissingColumns=True).select(
        "level",
        "purchase_date",
        "product_category",
        "purchases",
        "units",
        "revenue",
        "buyers",
    )


def aggregate_by_country_and_device(purchases: DataFrame) -> DataFrame:
    """Aggregate revenue by country, by device and by both, with each group's share of the total.

    ``level`` distinguishes subtotal rows from nulls in the data.
    """
    country_device_totals = purchases.groupBy("country", "device").agg(
        F.count("*").alias("purchases"), F.sum("total_amount").alias("revenue")
    )
    level = (
        F.when(F.grouping("device") == 1, "country")
        .when(F.grouping("country") == 1, "device")
        .otherwise("both")
    )
    total_revenue = purchases.agg(F.sum("total_amount")).scalar()
    return (
        country_device_totals.groupingSets(
            [["country", "device"], ["country"], ["device"]], "country", "device"
        )
        .agg(
            level.alias("level"),
            F.sum("purchases").alias("purchases"),
            sum_money("revenue").alias("revenue"),
        )
        .select("level", "country", "device", "purchases", "revenue")
        .withColumn("revenue_share", safe_divide(F.col("revenue"), total_revenue))
    )


def rank_weekly_best_sellers(purchases: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` products by revenue for each week and category."""
    weekly_sales = purchases.groupBy(
        truncate_to_week("purchase_timestamp").alias("week_start"),
        "product_category",
        "product_id",
    ).agg(
        sum_money("total_amount").alias("revenue"),
        sum_or_zero("quantity").alias("units"),
    )
    group_keys = ["week_start", "product_category"]
    ranked = top_per_group(
        weekly_sales, group_keys, [F.desc("revenue"), "product_id"], limit, "sales_rank"
    )
    return ranked.select(*group_keys, "sales_rank", "product_id", "revenue", "units")


def compute_daily_trend(purchases: DataFrame) -> DataFrame:
    """Compute daily revenue per category, with rolling 7-day and running totals and week-over-week change.

    The windows use date range frames over one row per day, so days without sales count as 0.
    """
    daily_revenue = purchases.groupBy(
        "product_category",
        truncate_to_date("purchase_timestamp").alias("purchase_date"),
    ).agg(sum_money("total_amount").alias("revenue"))
    date_window = Window.partitionBy("product_category").orderBy(
        F.unix_date("purchase_date")
    )

    def sum_revenue_between(start_offset: int, end_offset: int):
        return F.coalesce(
            F.sum("revenue").over(date_window.rangeBetween(start_offset, end_offset)),
            F.lit(0),
        )

    trends = {
        "revenue_7d": sum_revenue_between(-6, 0),
        "revenue_to_date": sum_revenue_between(Window.unboundedPreceding, 0),
        "week_change": F.col("revenue") - sum_revenue_between(-7, -7),
    }
    return daily_revenue.withColumns(
        {name: value.cast(MONEY_TOTAL) for name, value in trends.items()}
    )
