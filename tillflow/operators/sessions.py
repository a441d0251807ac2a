"""Session analytics and purchase conversion metrics.

Events are ordered by ``timestamp``, then ``event_id``. Events with a null ``session_id`` are not
part of any session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.measures import (
    is_event_type,
    purchase_count,
    purchase_revenue,
    safe_divide,
)
from tillflow.functions.time import truncate_to_date, duration, seconds_between
from tillflow.operators.asof import asof_join
from tillflow.operators.ordered import lead, with_window_columns, sum_preceding
from tillflow.schemas import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART, VIEW, WISHLIST
from tillflow.workspace import materialize

EVENT_ORDER = ("timestamp", "event_id")
_USER_PRODUCT_KEY = ("user_id", "product_id")


def filter_session_events(events: DataFrame) -> DataFrame:
    return events.filter(F.isnotnull("session_id"))


def sortable_event_struct(*columns: str) -> Column:
    """Build a struct that sorts in event order, so ``min``/``max`` return the first/last event."""
    return F.struct(*EVENT_ORDER, *columns)


def summarise(events: DataFrame) -> DataFrame:
    """Return one row per session with its first-event attributes, time range and activity totals."""
    first_event = F.min(sortable_event_struct("user_id", "device", "product_id"))
    return (
        filter_session_events(events)
        .groupBy("session_id")
        .agg(
            first_event["user_id"].alias("user_id"),
            first_event["device"].alias("device"),
            first_event["product_id"].alias("entry_product"),
            first_event["timestamp"].alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("events"),
            F.count_distinct("product_id").alias("products"),
            purchase_count().alias("purchases"),
            purchase_revenue().alias("revenue"),
        )
    )


def transitions(events: DataFrame) -> DataFrame:
    """Compute the count, share and mean duration of event type transitions within sessions.

    A null ``to_type`` marks the end of a session.
    """
    events_with_next = with_window_columns(
        filter_session_events(events).select("session_id", *EVENT_ORDER, "event_type"),
        ["session_id"],
        EVENT_ORDER,
        next=lead(F.struct("event_type", "timestamp")),
    )
    gap_seconds = seconds_between(F.col("timestamp"), F.col("next.timestamp"))
    counts = events_with_next.groupBy(
        F.col("event_type").alias("from_type"),
        F.col("next.event_type").alias("to_type"),
    ).agg(
        F.count("*").alias("transitions"),
        safe_divide(F.sum(gap_seconds), F.count("*")).alias("mean_seconds"),
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_type")
    )
    return counts.select(
        "from_type", "to_type", "transitions", share.alias("share"), "mean_seconds"
    )


def compute_funnel(events: DataFrame) -> DataFrame:
    """Compute the view, add-to-cart and purchase funnel per day and category.

    Each (session, product) pair counts once. Steps with equal timestamps are treated as in order.
    """
    stage = (
        F.when(is_event_type(VIEW), 0).when(is_event_type(ADD_TO_CART), 1).otherwise(2)
    )
    funnel_events = filter_session_events(events).filter(
        F.col("event_type").isin(VIEW, ADD_TO_CART, PURCHASE)
    )
    steps = with_window_columns(
        funnel_events.withColumn("stage", stage),
        ["session_id", "product_id"],
        ["timestamp", "stage", "event_id"],
        views_so_far=sum_preceding(is_event_type(VIEW).cast("int")),
    )
    is_add_after_view = is_event_type(ADD_TO_CART) & (F.col("views_so_far") > 0)
    journeys = steps.groupBy("session_id", "product_id").agg(
        F.min(
            F.when(is_event_type(VIEW), sortable_event_struct("product_category"))
        ).alias("view"),
        F.min(F.when(is_add_after_view, F.col("timestamp"))).alias("carted_at"),
        F.max(F.when(is_event_type(PURCHASE), F.col("timestamp"))).alias(
            "last_bought_at"
        ),
    )
    return (
        journeys.filter(F.isnotnull("view"))
        .groupBy(
            truncate_to_date("view.timestamp").alias("view_date"),
            "view.product_category",
        )
        .agg(
            F.count("*").alias("viewed"),
            F.count("carted_at").alias("carted"),
            F.count_if(F.col("last_bought_at") >= F.col("carted_at")).alias("bought"),
        )
        .withColumn("conversion", safe_divide(F.col("bought"), F.col("viewed")))
    )


def find_abandoned_carts(events: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Return products left in the carts of idle sessions, with the user's next purchase time, if any."""
    is_cart_event = F.col("event_type").isin(ADD_TO_CART, REMOVE_FROM_CART, PURCHASE)
    last_cart_event = F.max(
        sortable_event_struct("event_type", "user_id", "quantity", "total_amount")
    )
    cart_items = (
        filter_session_events(events)
        .filter(is_cart_event)
        .groupBy("session_id", "product_id")
        .agg(last_cart_event.alias("move"))
        .select("session_id", "product_id", "move.*")
        .filter(is_event_type(ADD_TO_CART))
        .withColumnRenamed("timestamp", "added_at")
        .select(
            "session_id",
            "product_id",
            "user_id",
            "added_at",
            "quantity",
            "total_amount",
        )
    )
    idle_cutoff = events.agg(
        F.max("timestamp") - duration(minutes=idle_minutes)
    ).scalar()
    active_sessions = (
        events.filter(F.col("timestamp") > idle_cutoff).select("session_id").distinct()
    )
    abandoned_items = materialize(
        cart_items.join(active_sessions, "session_id", "left_anti")
    )
    matched = asof_join(
        abandoned_items,
        _select_purchase_events(events),
        _USER_PRODUCT_KEY,
        "added_at",
        forward=True,
        inclusive=False,
    )
    return matched.select(
        *abandoned_items.columns, F.col("match.timestamp").alias("bought_later_at")
    )


def compute_wishlist_conversion(
    events: DataFrame, within_hours: int = 168
) -> DataFrame:
    """Compute the wishlist conversion rate and mean time to purchase per category.

    Only the first wishlist event per user and product counts. It converts if the user buys the
    product within ``within_hours``.
    """
    first_wishlist_events = materialize(
        events.filter(is_event_type(WISHLIST))
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.min(sortable_event_struct("product_category")).alias("wish"))
        .select(
            *_USER_PRODUCT_KEY,
            "wish.product_category",
            F.col("wish.timestamp").alias("wished_at"),
        )
    )
    matched = asof_join(
        first_wishlist_events,
        _select_purchase_events(events),
        _USER_PRODUCT_KEY,
        "wished_at",
        forward=True,
        within=duration(hours=within_hours),
    )
    seconds_to_purchase = seconds_between(F.col("wished_at"), F.col("match.timestamp"))
    return matched.groupBy("product_category").agg(
        F.count("*").alias("wishes"),
        F.count(seconds_to_purchase).alias("converted"),
        safe_divide(F.count(seconds_to_purchase), F.count("*")).alias("conversion"),
        safe_divide(
            F.sum(seconds_to_purchase), F.count(seconds_to_purchase) * 3600
        ).alias("mean_hours"),
    )


def attribute_to_views(
    purchases: DataFrame, events: DataFrame, within_hours: int = 168
) -> DataFrame:
    """Attribute each purchase to the user's last view of the product within ``within_hours``, if any."""
    views = events.filter(is_event_type(VIEW)).select(
        *_USER_PRODUCT_KEY, *EVENT_ORDER, "device", "session_id"
    )
    matched = asof_join(
        purchases.select(
            "purchase_id", *_USER_PRODUCT_KEY, "purchase_timestamp", "session_id"
        ),
        views,
        _USER_PRODUCT_KEY,
        "purchase_timestamp",
        within=duration(hours=within_hours),
    )
    is_same_session = F.coalesce(
        F.col("session_id") == F.col("match.session_id"), F.lit(False)
    )
    return matched.select(
        "purchase_id",
        F.col("match.event_id").alias("view_event_id"),
        F.col("match.timestamp").alias("viewed_at"),
        F.col("match.device").alias("view_device"),
        F.when(F.isnotnull("match"), is_same_session).alias("same_session"),
    )


def _select_purchase_events(events: DataFrame) -> DataFrame:
    return events.filter(is_event_type(PURCHASE)).select(
        *_USER_PRODUCT_KEY, *EVENT_ORDER
    )
