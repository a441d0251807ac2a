"""Jobs that train models on the stored events. The most recent days are held out for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.models.churn import predict_churn
from tillflow.models.forecast import forecast_traffic
from tillflow.models.propensity import predict_purchases
from tillflow.models.recommendations import recommend_products
from tillflow.models.segments import segment_users
from tillflow.models.training import get_holdout_cutoff
from tillflow.sources.tables import read_table

# Including the latest date itself, this gives a two-week holdout period.
HOLDOUT_DAYS = 13


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability of each session in the last two weeks, as of its first event."""
    events = read_table(spark, data_dir, "stored_events")
    return predict_purchases(events, get_holdout_cutoff(events, HOLDOUT_DAYS))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the churn probability of each user seen before the two-week holdout period."""
    events = read_table(spark, data_dir, "stored_events")
    return predict_churn(events, get_holdout_cutoff(events, HOLDOUT_DAYS))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per user, excluding the last two weeks from training."""
    events = read_table(spark, data_dir, "stored_events")
    cutoff = get_holdout_cutoff(events, HOLDOUT_DAYS)
    return recommend_products(events.filter(F.col("timestamp") < cutoff))


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly event counts per category for the last seven full days."""
    events = read_table(spark, data_dir, "stored_events")
    return forecast_traffic(events, get_holdout_cutoff(events, 7))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by views, wishlist adds, cart adds, purchases and active days."""
    return segment_users(read_table(spark, data_dir, "stored_events"))
