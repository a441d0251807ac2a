"""The most viewed products of the last hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import is_event_type
from tillflow.functions.time import to_utc_ntz
from tillflow.operators.cleaning import clean
from tillflow.operators.ordered import top_per_group
from tillflow.schemas import TIME, VIEW, TableSpec
from tillflow.sinks.table import Table
from tillflow.streaming.control import LARGE_STATE_SETTINGS, Job, with_event_time

WINDOW_VIEWS = TableSpec(
    "window_views",
    {"window_start": TIME, "product_id": "string", "views": "bigint"},
    key=("window_start", "product_id"),
)


def start_window_views(
    job: Job,
    feed: DataFrame,
    table: Table,
    length: str = "1 hour",
    every: str = "15 minutes",
    max_delay: str | None = None,
) -> Job:
    """Start a query that counts views per product and sliding window, accepting events up to ``max_delay`` late."""
    view_counts_df = (
        with_event_time(clean(feed.filter(is_event_type(VIEW))), max_delay)
        .groupBy(F.window("instant", length, every), "product_id")
        .agg(F.count("*").alias("views"))
        .withColumn("window_start", to_utc_ntz(F.col("window.start")))
    )
    return job.start(
        "window_views",
        view_counts_df,
        table.write,
        mode="update",
        settings=LARGE_STATE_SETTINGS,
    )


def get_trending_products(window_views: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most viewed products in each window."""
    order_by = [F.desc("views"), "product_id"]
    ranked_df = top_per_group(
        window_views, ["window_start"], order_by, top_n, "trend_rank"
    )
    return ranked_df.select("window_start", "trend_rank", "product_id", "views")
