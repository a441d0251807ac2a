"""Read the shop's tables from ``<name>.parquet`` files or directories, or from a Parquet store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.filesystem import HadoopPath
from tillflow.schemas import (
    EVENTS,
    FEED_COLUMNS,
    FEED_POSITION,
    HOURLY_STATS_LOG,
    INGEST_AUDIT,
    PURCHASES,
    TIME,
    USER_SUMMARY,
    to_ddl,
)
from tillflow.session import UNLIMITED_FILE_AGE_OPTIONS, batch_bytes
from tillflow.sinks.parquet import ParquetStore
from tillflow.sources.replay import Replay

# Tables exported from a relational database use its 32-bit counts and lower-precision decimals.
TABLES = {
    "csv_files": {
        "file_id": "bigint",
        "file_path": "string",
        "modified_at": TIME,
        "csv_text": "string",
    },
    "raw_events": {**FEED_POSITION, "landed_at": TIME, **FEED_COLUMNS},
    "stored_events": EVENTS.all_columns,
    "stored_purchases": PURCHASES.all_columns,
    "stats_log": {
        **HOURLY_STATS_LOG.all_columns,
        "event_count": "int",
        "total_revenue": "decimal(12,2)",
        "unique_users": "int",
        "average_quantity": "decimal(10,2)",
    },
    "user_summary": {
        **USER_SUMMARY.all_columns,
        "total_events": "int",
        "total_purchases": "int",
        "total_spent": "decimal(12,2)",
    },
    "ingest_audit": {
        **INGEST_AUDIT.all_columns,
        "records_processed": "int",
        "records_inserted": "int",
    },
    "product_families": {
        "id_prefix": "string",
        "product_category": "string",
        "product_count": "int",
    },
}

# Maps source table names to their specs in a Parquet store, which uses its own table names.
_IN_A_STORE = {
    "stored_events": EVENTS,
    "stored_purchases": PURCHASES,
    "stats_log": HOURLY_STATS_LOG,
    "user_summary": USER_SUMMARY,
    "ingest_audit": INGEST_AUDIT,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    table = _find_table(spark, data_dir, name)
    if table is None:
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    return table


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in micro-batches sized for the cluster. Each path is read once."""
    reader = spark.readStream.schema(to_ddl(TABLES[name])).options(
        **UNLIMITED_FILE_AGE_OPTIONS, maxBytesPerTrigger=batch_bytes(spark)
    )
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_feed(spark: SparkSession, data_dir: str, replay_root: str) -> DataFrame:
    """Stream ``raw_events`` incrementally, reading only new rows after a restart.

    A directory grows by adding files and is read in place. A single file can only grow by being overwritten,
    which the file source does not detect, so its new rows are copied under ``replay_root``.
    """
    if not (HadoopPath(spark, data_dir) / "raw_events.parquet").is_file():
        return stream_table(spark, data_dir, "raw_events")
    feed = read_table(spark, data_dir, "raw_events")
    replay = Replay.of_feed(feed, replay_root)
    list(replay.waves())
    return replay.stream(feed.schema)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table found in ``data_dir`` as a temporary view of the same name."""
    for name in TABLES:
        if (table := _find_table(spark, data_dir, name)) is not None:
            table.createOrReplaceTempView(name)


def _find_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    root_path = HadoopPath(spark, data_dir)
    if (parquet_path := root_path / f"{name}.parquet").exists():
        return spark.read.schema(to_ddl(TABLES[name])).parquet(parquet_path.path)
    if (spec := _IN_A_STORE.get(name)) and (root_path / spec.name).exists():
        return ParquetStore(spark, data_dir).table(spec).read()
    return None
