"""Audits that reconcile the stored tables with the feed, the catalog and each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import store_audits
from tillflow.operators.cleaning import conform_feed
from tillflow.plans import rules_sql as rules
from tillflow.plans.load_tests import PRODUCT_CATALOG_SQL
from tillflow.schemas import EVENTS, PURCHASE_FIELDS
from tillflow.sources.synthetic import build_product_catalog
from tillflow.sources.tables import read_table


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly event and purchase counts between the feed and the stored tables."""
    return store_audits.reconcile(
        conform_feed(read_table(spark, data_dir, "raw_events"), EVENTS),
        read_table(spark, data_dir, "stored_events"),
        read_table(spark, data_dir, "stored_purchases"),
    )


RECONCILE_COUNTS_SQL = f"""
WITH {rules.CLEAN_FEED},
hours AS (
    SELECT hour, count(*) AS source_events,
           count(*) FILTER (event_type = 'purchase') AS source_purchases,
           (SELECT count(*) FROM stored_events e WHERE date_trunc('hour', e.timestamp) = s.hour)
               AS events_rows,
           (SELECT count(*) FROM stored_purchases WHERE date_trunc('hour', purchase_timestamp) = s.hour)
               AS purchases_rows
    FROM storable s GROUP BY hour)
SELECT hour, source_events, events_rows, source_events - events_rows AS events_gap,
       source_purchases, purchases_rows, source_purchases - purchases_rows AS purchases_gap,
       events_gap = 0 AND purchases_gap = 0 AS matches
FROM hours
"""


def purchases_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose row counts differ between the events and purchases tables."""
    return store_audits.purchase_differences(
        read_table(spark, data_dir, "stored_events"),
        read_table(spark, data_dir, "stored_purchases"),
    )


PURCHASES_CONSISTENCY_AUDIT_SQL = f"""
WITH both_tables AS (
    SELECT *, timestamp AS purchase_timestamp FROM stored_events WHERE event_type = 'purchase'
    UNION ALL BY NAME SELECT * FROM stored_purchases)
SELECT {", ".join(PURCHASE_FIELDS)}, count(event_id) AS in_events, count(purchase_id) AS in_purchases
FROM both_tables GROUP BY ALL HAVING in_events <> in_purchases
"""


def stats_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily stored event counts with the latest logged counts and the sum of all log versions."""
    return store_audits.stats_drift(
        read_table(spark, data_dir, "stats_log"),
        read_table(spark, data_dir, "stored_events"),
    )


STATS_DRIFT_AUDIT_SQL = f"""
WITH {rules.CURRENT_STATS},
parts AS (
    SELECT hour, event_type, product_category, event_count AS logged, 0 AS latest, 0 AS kept
    FROM stats_log
    UNION ALL SELECT hour, event_type, product_category, 0, event_count, 0 FROM current
    UNION ALL SELECT date_trunc('hour', timestamp), event_type, product_category, 0, 0, 1
    FROM stored_events),
totals AS (
    SELECT hour, sum(logged) AS logged, sum(latest) AS latest, sum(kept) AS kept
    FROM parts WHERE hour IS NOT NULL GROUP BY hour, event_type, product_category)
SELECT hour::DATE AS event_date, sum(logged)::BIGINT AS logged_count,
       sum(latest)::BIGINT AS current_count, sum(kept)::BIGINT AS stored_count,
       count(*) FILTER (latest < kept) AS groups_under, count(*) FILTER (latest > kept) AS groups_over
FROM totals GROUP BY ALL
"""


def catalog_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored events with unknown products or wrong categories, and products with no events."""
    catalog = build_product_catalog(read_table(spark, data_dir, "product_families"))
    return store_audits.catalog_mismatches(
        read_table(spark, data_dir, "stored_events"), catalog
    )


CATALOG_MISMATCH_AUDIT_SQL = f"""
WITH products AS ({PRODUCT_CATALOG_SQL})
SELECT product_id, e.product_category AS event_category, c.product_category AS catalog_category,
       if(c.product_category IS NULL, 'unknown_product', 'wrong_category') AS issue, count(*) AS events
FROM stored_events e LEFT JOIN products c USING (product_id)
WHERE e.product_category IS DISTINCT FROM c.product_category GROUP BY ALL
UNION ALL
SELECT product_id, NULL, product_category, 'never_seen', 0
FROM products ANTI JOIN stored_events USING (product_id)
"""


def amount_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per category how often and by how much purchase amounts differ from price * quantity."""
    return store_audits.amount_mismatches(
        read_table(spark, data_dir, "stored_purchases")
    )


AMOUNT_MISMATCH_AUDIT_SQL = """
SELECT product_category,
       coalesce(['below', 'equal', 'above'][sign(difference) + 2], 'unknown') AS verdict,
       count(*) AS purchases, sum(difference)::DECIMAL(20,2) AS total_difference
FROM (SELECT *, total_amount - product_price::DECIMAL(24,2) * quantity AS difference
      FROM stored_purchases)
GROUP BY ALL
"""
