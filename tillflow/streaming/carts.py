"""Streaming jobs that track shopping cart activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.logic import all_of
from tillflow.functions.measures import is_event_type
from tillflow.functions.time import duration, to_utc_ntz
from tillflow.operators.cleaning import clean
from tillflow.operators.ordered import group_max, with_window_columns, sum_preceding
from tillflow.schemas import (
    ADD_TO_CART,
    FEED_POSITION,
    PURCHASE,
    REMOVE_FROM_CART,
    TIME,
    TableSpec,
)
from tillflow.sinks.table import TOMBSTONE_COLUMN, LoadId, Table
from tillflow.streaming.control import LARGE_STATE_SETTINGS, Job, with_event_time
from tillflow.workspace import cached

CART_PURCHASES = TableSpec(
    "cart_purchases",
    {
        "purchase_file_id": "bigint",
        "purchase_line_no": "int",
        "cart_file_id": "bigint",
        "cart_line_no": "int",
        "user_id": "string",
        "product_id": "string",
        "added_at": TIME,
        "purchased_at": TIME,
    },
)

# Salt buckets per side of the purchase/add-to-cart join. A hot key is split into CART_SPREAD ** 2 keys.
CART_SPREAD = 3

# Prune changes superseded by a purchase after this many batches, then each time the batch count doubles.
# Rewriting the growing table at exponential intervals keeps the amortized cost per batch constant.
CART_CHANGES_PRUNE_THRESHOLD = 24

_CART_KEY = ("user_id", "product_id")
_CART_CHANGE_ORDER = ("timestamp", *FEED_POSITION)
CART_MOVES = TableSpec(
    "cart_moves",
    {
        "user_id": "string",
        "product_id": "string",
        "timestamp": TIME,
        **FEED_POSITION,
        "change": "bigint",
        "empties": "boolean",
    },
    lookup_by=_CART_KEY,
)
OPEN_CARTS = TableSpec(
    "open_carts",
    {
        "user_id": "string",
        "product_id": "string",
        "units": "bigint",
        "changed_at": TIME,
    },
    key=_CART_KEY,
)


def start_cart_matching(
    job: Job,
    feed: DataFrame,
    table: Table,
    within_minutes: int = 30,
    spread: int = CART_SPREAD,
    max_delay: str | None = None,
) -> Job:
    """Join each purchase to the add-to-cart events for its product and session in the preceding ``within_minutes``.

    Either side may arrive first, so both are kept in the join state, indefinitely unless ``max_delay`` is
    set. The join key includes a time bucket to reduce skew from busy sessions. To handle skew within
    a time bucket, each side is salted over ``spread`` values and replicated across the other side's
    salts. ``spread`` cannot be changed for an existing checkpoint.
    """

    def build_join_side(event_type: str) -> DataFrame:
        events = clean(
            feed.filter(is_event_type(event_type) & F.col("session_id").isNotNull())
        )
        return with_event_time(events, max_delay).select(
            *FEED_POSITION,
            "user_id",
            "product_id",
            "instant",
            F.lower("session_id").alias("session_id"),
            F.floor(F.unix_micros("instant") / 1_000_000 / (within_minutes * 60)).alias(
                "slot"
            ),
            F.pmod(F.hash(*FEED_POSITION), spread).alias("own_share"),
            F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("other_share"),
        )

    current_and_next_slot = F.explode(F.array(F.col("slot"), F.col("slot") + 1))
    additions = build_join_side(ADD_TO_CART).withColumn("slot", current_and_next_slot)
    added_at = F.col("cart.instant")
    purchased_at = F.col("purchase.instant")
    join_condition = all_of(
        [
            F.col("purchase.session_id") == F.col("cart.session_id"),
            F.col("purchase.product_id") == F.col("cart.product_id"),
            F.col("purchase.slot") == F.col("cart.slot"),
            F.col("purchase.own_share") == F.col("cart.other_share"),
            F.col("purchase.other_share") == F.col("cart.own_share"),
            purchased_at >= added_at,
            purchased_at <= added_at + duration(minutes=within_minutes),
        ]
    )
    matches = (
        build_join_side(PURCHASE)
        .alias("purchase")
        .join(additions.alias("cart"), join_condition)
        .select(
            F.col("purchase.file_id").alias("purchase_file_id"),
            F.col("purchase.line_no").alias("purchase_line_no"),
            F.col("cart.file_id").alias("cart_file_id"),
            F.col("cart.line_no").alias("cart_line_no"),
            "purchase.user_id",
            "purchase.product_id",
            to_utc_ntz(added_at).alias("added_at"),
            to_utc_ntz(purchased_at).alias("purchased_at"),
        )
    )
    return job.start(
        "cart_purchases", matches, table.write, settings=LARGE_STATE_SETTINGS
    )


def start_open_carts(job: Job, feed: DataFrame, changes: Table, carts: Table) -> Job:
    """Maintain each user's current cart contents in ``carts``, deleting rows that reach zero units.

    A late event can change the effect of all subsequent events, so a running balance is not enough state.
    The history is stored in ``changes``, and each batch recomputes only the affected carts.
    """

    def upsert_carts(batch: DataFrame, load_id: LoadId) -> None:
        with cached(batch) as new_changes:
            changes.write(new_changes, load_id)
            with changes.lookup(new_changes) as history:
                carts.write(
                    compute_cart_balances(history).withColumn(
                        TOMBSTONE_COLUMN, F.col("units") == 0
                    ),
                    load_id,
                )
        periods, remainder = divmod(load_id.batch_no + 1, CART_CHANGES_PRUNE_THRESHOLD)
        if not remainder and periods.bit_count() == 1:
            changes.replace(get_moves_since_last_purchase(changes.read()))

    return job.start("open_carts", cart_moves(feed), upsert_carts)


def cart_moves(feed: DataFrame) -> DataFrame:
    """Extract cart changes from the feed. Each one either adjusts the quantity or empties the cart."""
    is_quantity_change = F.col("event_type").isin(ADD_TO_CART, REMOVE_FROM_CART) & (
        F.col("quantity") > 0
    )
    units = F.col("quantity").cast("bigint")
    delta = F.when(is_event_type(ADD_TO_CART), units).when(
        is_event_type(REMOVE_FROM_CART), -units
    )
    return clean(feed.filter(is_quantity_change | is_event_type(PURCHASE))).select(
        *_CART_KEY,
        *_CART_CHANGE_ORDER,
        delta.otherwise(0).alias("change"),
        is_event_type(PURCHASE).alias("empties"),
    )


def compute_cart_balances(changes: DataFrame) -> DataFrame:
    """Compute each cart's ``units`` from its changes in event-time order, clamping at 0 at each step.

    This needs no iteration: the balance equals the final unclamped running sum of the changes minus
    the minimum of that running sum since the last purchase.
    """
    purchase_flag = F.col("empties").cast("int")
    running_totals = with_window_columns(
        changes,
        _CART_KEY,
        _CART_CHANGE_ORDER,
        level=sum_preceding(F.col("change")),
        purchases=sum_preceding(purchase_flag),
    )
    sort_key = F.struct(
        (-F.col("purchases") - purchase_flag).alias("latest_first"),
        (F.col("level") + F.col("change")).alias("level"),
    )
    min_level = F.min(sort_key)["level"]
    baseline = F.when(F.bool_or("empties"), min_level).otherwise(
        F.least(min_level, F.lit(0))
    )
    return running_totals.groupBy(*_CART_KEY).agg(
        (F.sum("change") - baseline).alias("units"),
        F.max("timestamp").alias("changed_at"),
    )


def get_moves_since_last_purchase(changes: DataFrame) -> DataFrame:
    """Return each cart's last purchase and later changes, or all of its changes if it has no purchase."""
    position = F.struct(*_CART_CHANGE_ORDER)
    annotated = with_window_columns(
        changes,
        _CART_KEY,
        _CART_CHANGE_ORDER,
        emptied_at=group_max(F.when(F.col("empties"), position)),
    )
    should_retain = F.col("emptied_at").isNull() | (position >= F.col("emptied_at"))
    return annotated.filter(should_retain).drop("emptied_at")
