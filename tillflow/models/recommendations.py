"""Per-user product recommendations.

Uses a mixture model: a user picks a product family by preference, then a product within it by
popularity. Preferences are estimated from the user's past interactions and smoothed towards the
global distribution. Both components are fitted from counts, and the exact top recommendations can
be found without scoring every user-product pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.ordered import (
    group_sum,
    count_preceding,
    with_window_columns,
    top_per_group,
)
from tillflow.workspace import broadcast_if_small, materialize

# Weight of the global prior, as an equivalent number of the user's own interactions.
_PRIOR_PSEUDOCOUNT = 3

_HEAD_PLACES = 256


def recommend_products(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products for each user, excluding those they have interacted with.

    Within a family, and across all families that are new to a user, scores follow popularity.
    Each ranking can therefore be truncated at ``count`` plus the number of its products the user
    has already seen: any product below that is outranked by at least ``count`` unseen products.
    """
    interactions = materialize(events.select("user_id", "product_id").distinct())
    products = _rank_products_by_popularity(interactions)
    user_family_counts = interactions.groupBy("user_id", _extract_product_family()).agg(
        F.count("*").alias("known")
    )
    user_totals = user_family_counts.groupBy("user_id").agg(
        F.sum("known").alias("known")
    )

    family_candidates = _generate_candidates(
        user_family_counts, products, ["family"], "place_in_family", count
    ).withColumn("score", F.col("prior") + F.col("known") * F.col("share_of_family"))
    global_candidates = _generate_candidates(
        user_totals, products, [], "place", count
    ).withColumn("score", F.col("prior"))
    columns = ("user_id", "product_id", "score")
    candidates = (
        family_candidates.select(*columns)
        .unionByName(global_candidates.select(*columns))
        .unionByName(interactions, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_known"),
        )
        .filter(~F.col("is_known"))
    )
    order_by = [F.desc("score"), "product_id"]
    ranked = top_per_group(candidates, ["user_id"], order_by, count, "suggestion_rank")
    return ranked.select("user_id", "suggestion_rank", "product_id")


def _generate_candidates(
    users: DataFrame,
    products: DataFrame,
    group_keys: list[str],
    rank_col: str,
    count: int,
) -> DataFrame:
    """Join each row of ``users`` to the top ``known + count`` products in its group.

    Every user needs the top-ranked products, so these are broadcast if small enough. Only the few
    users who have seen many products need a shuffle join with the tail of the ranking.
    """
    max_rank = F.col("known") + count - 1

    def explode_ranks(start_rank: Column) -> Column:
        return F.explode(
            F.sequence(start_rank, F.least(start_rank + _HEAD_PLACES - 1, max_rank))
        )

    head_products = broadcast_if_small(products.filter(F.col(rank_col) < _HEAD_PLACES))
    head_candidates = users.withColumn(rank_col, explode_ranks(F.lit(0))).join(
        head_products, [*group_keys, rank_col]
    )
    tail_candidates = (
        users.filter(max_rank >= _HEAD_PLACES)
        .withColumn(
            "stretch",
            F.explode(F.sequence(F.lit(_HEAD_PLACES), max_rank, F.lit(_HEAD_PLACES))),
        )
        .withColumn(rank_col, explode_ranks(F.col("stretch")))
        .join(products.filter(F.col(rank_col) >= _HEAD_PLACES), [*group_keys, rank_col])
    )
    return head_candidates.unionByName(tail_candidates.drop("stretch"))


def _extract_product_family() -> Column:
    return F.regexp_replace("product_id", r"_\d+\z", "").alias("family")


def _rank_products_by_popularity(interactions: DataFrame) -> DataFrame:
    """Rank products by user count and compute their interaction shares, overall and within each family."""
    users = F.col("users")
    product_counts = materialize(
        interactions.groupBy("product_id")
        .agg(F.count("*").alias("users"))
        .select("*", _extract_product_family(), (-users).alias("most_first"))
    )
    order_by = ["most_first", "product_id"]
    overall = with_window_columns(
        product_counts,
        [],
        order_by,
        place=count_preceding(),
        all_users=group_sum(users),
    )
    ranked = with_window_columns(
        overall,
        ["family"],
        order_by,
        place_in_family=count_preceding(),
        family_users=group_sum(users),
    )
    return materialize(
        ranked.select(
            "product_id",
            "family",
            "place",
            "place_in_family",
            (users / F.col("family_users")).alias("share_of_family"),
            (_PRIOR_PSEUDOCOUNT * users / F.col("all_users")).alias("prior"),
        )
    )
