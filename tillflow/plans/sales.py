"""Reports on revenue, buyers and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import buyers, products, revenue, sketches
from tillflow.sources.tables import read_table


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases, units, revenue and buyers by day and category, with daily and grand totals."""
    return revenue.rollup_by_day(read_table(spark, data_dir, "stored_purchases"))


REVENUE_ROLLUP_SQL = """
SELECT CASE grouping(purchase_date, product_category) WHEN 0 THEN 'category' WHEN 1 THEN 'day'
            ELSE 'all' END AS level,
       purchase_date, product_category, count(*) AS purchases,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue, count(DISTINCT user_id) AS buyers
FROM (SELECT *, purchase_timestamp::DATE AS purchase_date FROM stored_purchases)
GROUP BY ROLLUP (purchase_date, product_category)
"""


def revenue_by_country_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and its share of the total by country, by device and by both."""
    return revenue.aggregate_by_country_and_device(
        read_table(spark, data_dir, "stored_purchases")
    )


REVENUE_BY_COUNTRY_DEVICE_SQL = """
SELECT ['both', 'country', 'device'][grouping(country, device) + 1] AS level, country, device,
       count(*) AS purchases, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue,
       revenue / (SELECT nullif(sum(total_amount), 0) FROM stored_purchases) AS revenue_share
FROM stored_purchases GROUP BY GROUPING SETS ((country, device), (country), (device))
"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each week and category."""
    return revenue.rank_weekly_best_sellers(
        read_table(spark, data_dir, "stored_purchases")
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH sales AS (
    SELECT date_trunc('week', purchase_timestamp)::DATE AS week_start, product_category, product_id,
           coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM stored_purchases GROUP BY ALL)
SELECT week_start, product_category,
       (row_number() OVER (PARTITION BY week_start, product_category
                           ORDER BY revenue DESC, product_id))::INT AS sales_rank,
       product_id, revenue, units
FROM sales QUALIFY sales_rank <= 5
"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category, with rolling seven-day and running totals and week-over-week change."""
    return revenue.compute_daily_trend(read_table(spark, data_dir, "stored_purchases"))


DAILY_REVENUE_TREND_SQL = """
WITH days AS (
    SELECT product_category, purchase_timestamp::DATE AS purchase_date,
           coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue
    FROM stored_purchases GROUP BY ALL)
SELECT d.product_category, d.purchase_date, d.revenue,
       sum(if(d.purchase_date - e.purchase_date < 7, e.revenue, 0))::DECIMAL(20,2) AS revenue_7d,
       sum(e.revenue)::DECIMAL(20,2) AS revenue_to_date,
       (d.revenue - sum(if(d.purchase_date - e.purchase_date = 7, e.revenue, 0)))::DECIMAL(20,2)
           AS week_change
FROM days d JOIN days e ON e.product_category = d.product_category AND e.purchase_date <= d.purchase_date
GROUP BY d.product_category, d.purchase_date, d.revenue
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 25th, 50th, 90th and 99th percentiles of purchase amounts per category."""
    return sketches.estimate_amount_quantiles(
        read_table(spark, data_dir, "stored_purchases")
    )


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value (RFM), each scored from 1 to 5."""
    return buyers.compute_rfm_scores(read_table(spark, data_dir, "stored_purchases"))


BUYER_VALUE_SCORES_SQL = """
WITH buyers AS (
    SELECT user_id,
           (max(max(purchase_timestamp::DATE)) OVER () - max(purchase_timestamp::DATE))::INT
               AS recency_days,
           count(*) AS purchases, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS spend
    FROM stored_purchases GROUP BY user_id)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
"""


def repeat_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat buyer counts and the mean and median days between purchase dates per category."""
    return buyers.compute_repeat_intervals(
        read_table(spark, data_dir, "stored_purchases")
    )


REPEAT_PURCHASE_INTERVALS_SQL = """
WITH days AS (
    SELECT DISTINCT product_category, user_id, purchase_timestamp::DATE AS day FROM stored_purchases),
gaps AS (
    SELECT *, lead(day) OVER (PARTITION BY product_category, user_id ORDER BY day) - day AS gap
    FROM days)
SELECT product_category, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_buyers, count(gap) AS intervals,
       avg(gap) AS mean_days, median(gap) AS median_days
FROM gaps GROUP BY product_category
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products purchased in the same session, with their lift."""
    return products.find_co_purchased_products(
        read_table(spark, data_dir, "stored_purchases")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT session_id, product_id FROM stored_purchases WHERE session_id IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT session_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history (SCD Type 2) from its events, one row per period of constant price."""
    return products.build_price_history(read_table(spark, data_dir, "stored_events"))


PRODUCT_PRICE_HISTORY_SQL = """
WITH marked AS (
    SELECT *, product_price IS DISTINCT FROM lag(product_price) OVER in_order AS changed
    FROM stored_events WHERE product_price IS NOT NULL
    WINDOW in_order AS (PARTITION BY product_id ORDER BY timestamp, event_id)),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY product_id ORDER BY timestamp, event_id)
              AS period_no
    FROM marked)
SELECT product_id, period_no, product_price, min(timestamp) AS valid_from,
       lead(min(timestamp)) OVER (PARTITION BY product_id ORDER BY period_no) AS valid_to,
       count(*) AS events
FROM numbered GROUP BY product_id, period_no, product_price
"""
