"""Product analytics: price history, co-purchases and navigation PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import is_event_type
from tillflow.operators.graph import page_rank
from tillflow.operators.ordered import (
    lead,
    group_sum,
    lag,
    count_preceding,
    with_window_columns,
)
from tillflow.schemas import VIEW
from tillflow.session import get_shuffle_partitions
from tillflow.workspace import materialize


def build_price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product. Reverting to an earlier price starts a new period."""
    priced_events = events.filter(F.isnotnull("product_price")).select(
        "product_id", "timestamp", "event_id", "product_price"
    )
    sequenced_events = with_window_columns(
        priced_events,
        ["product_id"],
        ["timestamp", "event_id"],
        last_price=lag(F.col("product_price")),
        position=count_preceding(),
        total=group_sum(F.lit(1)),
    )
    price_changes = sequenced_events.filter(
        ~F.col("product_price").eqNullSafe(F.col("last_price"))
    )
    periods = with_window_columns(
        materialize(price_changes.drop("event_id", "last_price")),
        ["product_id"],
        ["position"],
        earlier=count_preceding(),
        next=lead(F.struct("timestamp", "position")),
    )
    return periods.select(
        "product_id",
        (F.col("earlier") + 1).alias("period_no"),
        "product_price",
        F.col("timestamp").alias("valid_from"),
        F.col("next.timestamp").alias("valid_to"),
        (F.coalesce("next.position", "total") - F.col("position")).alias("events"),
    )


def find_co_purchased_products(
    purchases: DataFrame, block_size: int = 128
) -> DataFrame:
    """Compute the shared basket count and lift for each pair of products bought in the same session.

    This is a tiled multiplication of the basket-by-product matrix with its transpose. Baskets are
    split into blocks of ``block_size`` products, identical tiles are merged into one weighted tile,
    and each task pre-aggregates its tiles before the shuffle. This distributes very large baskets
    across the cluster and processes frequent combinations only once.
    """
    basket_items = materialize(
        purchases.filter(F.isnotnull("session_id"))
        .select("session_id", "product_id")
        .distinct()
    )
    blocks = materialize(
        with_window_columns(
            basket_items,
            ["session_id"],
            ["product_id"],
            position=count_preceding(),
            size=group_sum(F.lit(1)),
        )
        .filter(F.col("size") > 1)
        .groupBy(
            "session_id", "size", F.expr(f"position div {block_size}").alias("block")
        )
        .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
    )
    paired_block_id = F.explode(
        F.sequence("block", F.expr(f"(size - 1) div {block_size}"))
    )
    tiles = (
        blocks.select(
            "session_id",
            F.col("products").alias("firsts"),
            paired_block_id.alias("block"),
        )
        .join(blocks, ["session_id", "block"])
        .groupBy("firsts", "products")
        .agg(F.count("*").alias("baskets"))
        # Tiles are small but expensive to process, so prevent size-based coalescing into a few partitions.
        .repartition(get_shuffle_partitions(purchases.sparkSession))
    )
    pairs = (
        tiles.select(F.explode("firsts").alias("product_a"), "products", "baskets")
        .select("product_a", F.explode("products").alias("product_b"), "baskets")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("baskets").alias("pair_baskets"))
    )

    baskets_per_product = basket_items.groupBy("product_id").count()
    total_baskets = basket_items.agg(F.count_distinct("session_id")).scalar()
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        pairs.join(baskets_per_product.toDF("product_a", "baskets_a"), "product_a")
        .join(baskets_per_product.toDF("product_b", "baskets_b"), "product_b")
        .select("product_a", "product_b", "pair_baskets", "baskets_a", "baskets_b")
        .withColumn(
            "lift",
            F.col("pair_baskets").cast("double") * total_baskets / lift_denominator,
        )
    )


def compute_navigation_rank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of viewed products from transitions between consecutive views in a session."""
    views = events.filter(is_event_type(VIEW) & F.isnotnull("session_id")).select(
        "session_id", "timestamp", "event_id", F.col("product_id").alias("source")
    )
    transitions = materialize(
        with_window_columns(
            views,
            ["session_id"],
            ["timestamp", "event_id"],
            target=lead(F.col("source")),
        )
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    nodes = transitions.select(F.col("source").alias("node")).distinct()
    edges = transitions.filter(F.col("source") != F.col("target"))
    return page_rank(nodes, edges, iterations).toDF("product_id", "score")
