"""Product catalog and synthetic event generation for load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.draws import RowRandom
from tillflow.operators.ordered import (
    group_sum,
    count_preceding,
    with_window_columns,
    sum_preceding,
)
from tillflow.schemas import EVENT_FIELDS, EVENT_TYPES
from tillflow.sources.tables import TABLES
from tillflow.workspace import materialize, create_small_dataframe

# Value domains for synthetic events. Ranges are inclusive.
USERS = 50
PRICE_RANGE = (10, 1000)
QUANTITY_RANGE = (1, 5)
AMOUNT_RANGE = (10, 500)
DEVICES = ("mobile", "desktop", "tablet")
COUNTRIES = tuple("AR AU BR CA DE ES FR GB IN IT JP KE MX NA NG NL PL SE US ZA".split())

MILLISECONDS_BETWEEN_EVENTS = 10

# Sample catalog of 106 products for runs without a custom one: (ID prefix, category, product count).
SAMPLE_FAMILIES = (
    ("Laptop", "Electronics", 10),
    ("Phone", "Electronics", 10),
    ("Shirt", "Clothing", 15),
    ("Pants", "Clothing", 15),
    ("Sofa", "Home", 8),
    ("Lamp", "Home", 8),
    ("Novel", "Books", 20),
    ("Shoe", "Sports", 12),
    ("Racket", "Sports", 8),
)


def create_sample_families(spark: SparkSession) -> DataFrame:
    return create_small_dataframe(spark, TABLES["product_families"], SAMPLE_FAMILIES)


def build_product_catalog(families: DataFrame) -> DataFrame:
    """Explode each family into one row per product, adding a zero-based ``product_no`` and a ``product_id``."""
    return (
        families.filter(F.col("product_count") > 0)
        .withColumn(
            "product_no", F.explode(F.sequence(F.lit(0), F.col("product_count") - 1))
        )
        .withColumn("product_id", F.concat_ws("_", "id_prefix", "product_no"))
    )


def generate_events(slots: DataFrame, families: DataFrame, seed: int = 0) -> DataFrame:
    """Generate one event per row of ``slots``, a batch or streaming DataFrame of ``event_no`` and ``timestamp``.

    The category is sampled first, then a product within it, so categories are equally likely regardless
    of size. All other fields are sampled independently; the amount is not derived from price and quantity.
    """
    categories, products = _index_catalog(families)
    category_count = categories.count()
    if not category_count and (slots.isStreaming or not slots.isEmpty()):
        raise ValueError("The catalog has no products to draw from")
    rng = RowRandom(seed, F.col("event_no"))
    fields = {
        "user_id": F.concat(F.lit("shopper"), rng.below("user", USERS).cast("string")),
        "event_type": rng.one_of("type", EVENT_TYPES),
        "product_price": rng.amount("price", *PRICE_RANGE),
        "quantity": rng.between("quantity", *QUANTITY_RANGE),
        "session_id": rng.uuid("session"),
        "device": rng.one_of("device", DEVICES),
        "country": rng.one_of("country", COUNTRIES),
        "total_amount": rng.amount("amount", *AMOUNT_RANGE),
    }
    return (
        slots.withColumn("category_no", rng.below("category", category_count))
        .join(categories, "category_no")
        .withColumn("shelf_no", rng.below("product", F.col("products")))
        .join(products, ["product_category", "shelf_no"])
        .withColumns(fields)
        .select(*(name for name in slots.columns if name != "timestamp"), *EVENT_FIELDS)
    )


def _index_catalog(families: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty categories, indexed from 0, and their products, indexed within each category."""
    family_offsets = with_window_columns(
        families.filter(F.col("product_count") > 0),
        ["product_category"],
        ["id_prefix"],
        first_no=sum_preceding(F.col("product_count")),
        products=group_sum(F.col("product_count")),
    )
    category_sizes = family_offsets.filter(F.col("first_no") == 0).select(
        "product_category", "products"
    )
    categories = with_window_columns(
        category_sizes, [], ["product_category"], category_no=count_preceding()
    )
    products = build_product_catalog(family_offsets).select(
        "product_category",
        (F.col("first_no") + F.col("product_no")).alias("shelf_no"),
        "product_id",
    )
    return materialize(categories), materialize(products)
