"""Purchase propensity, predicted at the first event of each session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import is_event_type
from tillflow.models.training import with_predicted_probability
from tillflow.operators.ordered import (
    count_preceding,
    with_window_columns,
    sum_preceding,
)
from tillflow.operators.sessions import (
    EVENT_ORDER,
    filter_session_events,
    sortable_event_struct,
)
from tillflow.schemas import PURCHASE
from tillflow.workspace import materialize

_FIRST_EVENT_FEATURES = ("event_type", "device", "product_category")
_FEATURES = (*_FIRST_EVENT_FEATURES, "log_price", "log_sessions", "past_log_odds")

# Pseudocounts of sessions with and without a purchase, giving prior odds for users with no history.
_PRIOR_WITH_PURCHASE, _PRIOR_WITHOUT = 1, 3


def predict_purchases(events: DataFrame, cutoff: Column) -> DataFrame:
    """Return the ``purchased`` label and predicted probability for sessions starting at or after ``cutoff``.

    Training uses only events before the cutoff, so a session still in progress at the cutoff is
    labelled by whether it had a purchase by then.
    """
    sessions = materialize(_with_user_history(_get_session_starts(events)))
    scored = with_predicted_probability(
        sessions.filter(F.col("timestamp") >= cutoff),
        sessions.filter(F.col("timestamp") < cutoff),
        _FEATURES,
        F.coalesce(F.col("purchased_at") < cutoff, F.lit(False)),
    )
    return scored.select(
        "session_id", F.isnotnull("purchased_at").alias("purchased"), "probability"
    )


def _get_session_starts(events: DataFrame) -> DataFrame:
    """Return each session's first event and the time of the first purchase after that event."""
    numbered = with_window_columns(
        filter_session_events(events),
        ["session_id"],
        EVENT_ORDER,
        position=count_preceding(),
    )
    later_purchase_time = F.when(
        is_event_type(PURCHASE) & (F.col("position") > 0), F.col("timestamp")
    )
    sessions = numbered.groupBy("session_id").agg(
        F.min(
            sortable_event_struct("user_id", "product_price", *_FIRST_EVENT_FEATURES)
        ).alias("first"),
        F.min(later_purchase_time).alias("purchased_at"),
    )
    return materialize(sessions.select("session_id", "first.*", "purchased_at"))


def _with_user_history(sessions: DataFrame) -> DataFrame:
    """Add point-in-time features from the user's strictly earlier session starts and purchases.

    A purchase is counted at its own timestamp rather than at the start of its session, which
    prevents data leakage between overlapping sessions.
    """

    def build_entry(time_col: str, kind: str) -> Column:
        return F.struct(F.col(time_col).alias("at"), F.lit(kind).alias("kind"))

    # Timestamp ties sort alphabetically by kind, so the feature lookup ("ask") precedes any updates.
    entries = F.array(
        build_entry("timestamp", "ask"),
        build_entry("timestamp", "began"),
        build_entry("purchased_at", "bought"),
    )
    timeline = with_window_columns(
        sessions.select("*", F.inline(entries)).filter(F.isnotnull("at")),
        ["user_id"],
        ["at", "kind", "session_id"],
        began=sum_preceding((F.col("kind") == "began").cast("int")),
        bought=sum_preceding((F.col("kind") == "bought").cast("int")),
    )
    odds = (F.col("bought") + _PRIOR_WITH_PURCHASE) / (
        F.col("began") - F.col("bought") + _PRIOR_WITHOUT
    )
    return timeline.filter(F.col("kind") == "ask").select(
        "session_id",
        "timestamp",
        "purchased_at",
        *_FIRST_EVENT_FEATURES,
        F.log1p(F.greatest("product_price", F.lit(0))).alias("log_price"),
        F.log1p("began").alias("log_sessions"),
        F.log(odds).alias("past_log_odds"),
    )
