"""Generate the product catalog and production-scale synthetic traffic for load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.time import time_literal
from tillflow.sources import synthetic
from tillflow.sources.landing import read_landing
from tillflow.sources.tables import read_table
from tillflow.streaming.generator import LoadProfile, generate_files, summarize_files
from tillflow.workspace import make_scratch_path

_FILES_PER_CORE_AND_BATCH = 64


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the product families into one row per product."""
    catalog = synthetic.build_product_catalog(
        read_table(spark, data_dir, "product_families")
    )
    return catalog.select("product_id", "product_category", "id_prefix", "product_no")


PRODUCT_CATALOG_SQL = """
SELECT id_prefix || '_' || n AS product_id, product_category, id_prefix, n::INT AS product_no
FROM (SELECT *, unnest(range(product_count)) AS n FROM product_families)
"""


def synthetic_events(
    spark: SparkSession, data_dir: str, count: int | None = None, seed: int = 0
) -> DataFrame:
    """Generate ``count`` synthetic events (default: the feed's row count), starting at its first landing time."""
    feed = read_table(spark, data_dir, "raw_events")
    feed_row_count, start_time = feed.agg(F.count("*"), F.min("landed_at")).first()
    elapsed_ms = F.col("id") * synthetic.MILLISECONDS_BETWEEN_EVENTS
    event_times = spark.range(feed_row_count if count is None else count).select(
        F.col("id").alias("event_no"),
        F.timestamp_add("MILLISECOND", elapsed_ms, time_literal(start_time)).alias(
            "timestamp"
        ),
    )
    return synthetic.generate_events(
        event_times, read_table(spark, data_dir, "product_families"), seed
    )


def synthetic_event_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream one synthetic file per archived file into ``folder``, and return a summary of each."""
    archived_files = read_table(spark, data_dir, "csv_files")
    file_count, start_time = archived_files.agg(
        F.count("*"), F.min("modified_at")
    ).first()
    families = read_table(spark, data_dir, "product_families")
    folder = folder or make_scratch_path(spark, "landing")
    files_per_batch = _FILES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    generate_files(
        families,
        folder,
        LoadProfile(start_time, files_per_batch=files_per_batch),
        up_to=file_count,
    )
    return summarize_files(read_landing(spark, folder), families)


SYNTHETIC_EVENT_STREAM_SQL = """
SELECT row_number() OVER () - 1 AS file_no,
       100::BIGINT AS events, 100::BIGINT AS valid_events, 100::BIGINT AS sessions,
       min(modified_at) OVER () + to_seconds(5 * file_no) AS first_timestamp,
       first_timestamp + INTERVAL 990 MILLISECOND AS last_timestamp
FROM csv_files
"""
