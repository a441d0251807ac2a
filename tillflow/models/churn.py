"""Churn prediction for existing users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import sum_or_zero
from tillflow.functions.time import truncate_to_date
from tillflow.models.training import with_predicted_probability
from tillflow.workspace import materialize

_FEATURES = (
    "log_days_away",
    "log_days_in_week",
    "log_days_in_3_weeks",
    "log_events_in_3_weeks",
)


def predict_churn(
    events: DataFrame, cutoff: Column, horizon_days: int = 14
) -> DataFrame:
    """Return the ``churned`` label and predicted probability for each user seen before ``cutoff``.

    ``cutoff`` must be at midnight. Training features are computed as of one horizon earlier, so
    their labels are known by the cutoff. If the history is short, its midpoint is used instead.
    """
    activity = materialize(
        events.groupBy(
            "user_id", F.datediff(truncate_to_date("timestamp"), cutoff).alias("day")
        ).count()
    )
    history_days = -(activity.agg(F.min("day")).first()[0] or 0)
    train_cutoff_day = -min(horizon_days, max(history_days // 2, 1))
    train_df = _build_user_features(activity.filter(F.col("day") < 0), train_cutoff_day)
    scored = with_predicted_probability(
        _build_user_features(activity, 0), train_df, _FEATURES, F.col("churned")
    )
    return scored.select("user_id", "churned", "probability")


def _build_user_features(activity: DataFrame, cutoff_day: int) -> DataFrame:
    """Build features and churn labels for users active before ``cutoff_day``.

    A user has churned if they have no activity on or after that day. Features use only earlier
    activity, with fixed lookback windows so they are comparable across history lengths.
    """
    days_ago = F.lit(cutoff_day) - F.col("day")
    return (
        activity.groupBy("user_id")
        .agg(
            F.log(F.min(F.when(days_ago > 0, days_ago))).alias("log_days_away"),
            F.log1p(F.count_if(days_ago.between(1, 7))).alias("log_days_in_week"),
            F.log1p(F.count_if(days_ago.between(1, 21))).alias("log_days_in_3_weeks"),
            F.log1p(sum_or_zero(F.when(days_ago.between(1, 21), F.col("count")))).alias(
                "log_events_in_3_weeks"
            ),
            (F.min(days_ago) > 0).alias("churned"),
        )
        .filter(F.isnotnull("log_days_away"))
    )
