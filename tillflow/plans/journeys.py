"""Reports on the customer journey from first view to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import products, sessions
from tillflow.sources.tables import read_table


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its first-event attributes, time range and activity totals."""
    return sessions.summarise(read_table(spark, data_dir, "stored_events"))


SESSION_SUMMARY_SQL = """
SELECT session_id, first(user_id ORDER BY timestamp, event_id) AS user_id,
       first(device ORDER BY timestamp, event_id) AS device,
       first(product_id ORDER BY timestamp, event_id) AS entry_product,
       min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events,
       count(DISTINCT product_id) AS products, count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(total_amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(20,2) AS revenue
FROM stored_events WHERE session_id IS NOT NULL GROUP BY session_id
"""


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and timing of event type transitions within sessions, including exits."""
    return sessions.transitions(read_table(spark, data_dir, "stored_events"))


EVENT_TRANSITIONS_SQL = """
WITH steps AS (
    SELECT event_type AS from_type, lead(event_type) OVER in_order AS to_type,
           epoch_us(lead(timestamp) OVER in_order) - epoch_us(timestamp) AS micros
    FROM stored_events WHERE session_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY session_id ORDER BY timestamp, event_id))
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share, avg(micros) / 1e6 AS mean_seconds
FROM steps GROUP BY from_type, to_type
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view, add-to-cart and purchase funnel per day and category."""
    return sessions.compute_funnel(read_table(spark, data_dir, "stored_events"))


CONVERSION_FUNNEL_SQL = """
WITH viewed AS (
    SELECT * FROM stored_events WHERE event_type = 'view' AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, product_id ORDER BY timestamp, event_id) = 1),
carted AS (
    SELECT *, (SELECT min(e.timestamp) FROM stored_events e
               WHERE e.session_id = v.session_id AND e.product_id = v.product_id
                 AND e.event_type = 'add_to_cart' AND e.timestamp >= v.timestamp) AS carted_at
    FROM viewed v),
journeys AS (
    SELECT *, (SELECT min(e.timestamp) FROM stored_events e
               WHERE e.session_id = c.session_id AND e.product_id = c.product_id
                 AND e.event_type = 'purchase' AND e.timestamp >= c.carted_at) AS bought_at
    FROM carted c)
SELECT timestamp::DATE AS view_date, product_category, count(*) AS viewed, count(carted_at) AS carted,
       count(bought_at) AS bought, count(bought_at) / count(*) AS conversion
FROM journeys GROUP BY ALL
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products left in the cart at session end, with the user's next purchase time, if any."""
    return sessions.find_abandoned_carts(read_table(spark, data_dir, "stored_events"))


ABANDONED_CARTS_SQL = """
WITH ended AS (
    SELECT session_id FROM stored_events GROUP BY session_id
    HAVING max(timestamp) <= (SELECT max(timestamp) FROM stored_events) - INTERVAL 30 MINUTE),
last_moves AS (
    SELECT * FROM stored_events JOIN ended USING (session_id)
    WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'purchase')
    QUALIFY row_number() OVER (PARTITION BY session_id, product_id
                               ORDER BY timestamp DESC, event_id DESC) = 1)
SELECT session_id, product_id, user_id, timestamp AS added_at, quantity, total_amount,
       (SELECT min(e.timestamp) FROM stored_events e
        WHERE e.user_id = m.user_id AND e.product_id = m.product_id AND e.event_type = 'purchase'
          AND e.timestamp > m.timestamp) AS bought_later_at
FROM last_moves m WHERE event_type = 'add_to_cart'
"""


def wishlist_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-day wishlist-to-purchase conversion rate per category."""
    return sessions.compute_wishlist_conversion(
        read_table(spark, data_dir, "stored_events")
    )


WISHLIST_CONVERSION_SQL = """
WITH first_wishes AS (
    SELECT * FROM stored_events WHERE event_type = 'wishlist'
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY timestamp, event_id) = 1),
outcomes AS (
    SELECT *, (SELECT min(e.timestamp) FROM stored_events e
               WHERE e.user_id = w.user_id AND e.product_id = w.product_id AND e.event_type = 'purchase'
                 AND e.timestamp BETWEEN w.timestamp AND w.timestamp + INTERVAL 168 HOUR) AS bought_at
    FROM first_wishes w)
SELECT product_category, count(*) AS wishes, count(bought_at) AS converted,
       count(bought_at) / count(*) AS conversion,
       avg(epoch_us(bought_at) - epoch_us(timestamp)) / 3600e6 AS mean_hours
FROM outcomes GROUP BY product_category
"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's last view of the product in a 7-day lookback window."""
    return sessions.attribute_to_views(
        read_table(spark, data_dir, "stored_purchases"),
        read_table(spark, data_dir, "stored_events"),
    )


PURCHASE_ATTRIBUTION_SQL = """
SELECT purchase_id, v.event_id AS view_event_id, v.timestamp AS viewed_at, v.device AS view_device,
       if(v.event_id IS NULL, NULL, coalesce(v.session_id = p.session_id, false)) AS same_session
FROM stored_purchases p LEFT JOIN stored_events v
  ON v.event_type = 'view' AND v.user_id = p.user_id AND v.product_id = p.product_id
 AND v.timestamp BETWEEN p.purchase_timestamp - INTERVAL 168 HOUR AND p.purchase_timestamp
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY v.timestamp DESC, v.event_id DESC) = 1
"""


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the graph of consecutive views within sessions."""
    return products.compute_navigation_rank(
        read_table(spark, data_dir, "stored_events")
    )


_RANK_ITERATIONS = ",".join(
    f"""
scores_{n + 1} AS MATERIALIZED (
    SELECT node,
           (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM scores_{n} ANTI JOIN edges USING (node)))
           / count(*) OVER () + 0.85 * coalesce(received, 0) AS score
    FROM scores_0 LEFT JOIN (
        SELECT target AS node, sum(score * share) AS received
        FROM edges JOIN scores_{n} USING (node) GROUP BY target) USING (node))"""
    for n in range(20)
)

PRODUCT_NAVIGATION_RANK_SQL = f"""
WITH steps AS (
    SELECT product_id AS node,
           lead(product_id) OVER (PARTITION BY session_id ORDER BY timestamp, event_id) AS target
    FROM stored_events WHERE event_type = 'view' AND session_id IS NOT NULL),
edges AS MATERIALIZED (
    SELECT node, target, count(*) / sum(count(*)) OVER (PARTITION BY node) AS share
    FROM steps WHERE node <> target GROUP BY node, target),
scores_0 AS MATERIALIZED (SELECT node, 1 / count(*) OVER () AS score FROM steps GROUP BY node),
{_RANK_ITERATIONS}
SELECT node AS product_id, score FROM scores_20
"""
