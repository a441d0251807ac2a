"""Helpers for reading corpus tables and building document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_READ_BUFFER_CONF = {
    # A vectored read loads a whole column chunk at once. On a local or mounted disk, each pooled thread
    # then retains an off-heap buffer of that size, so memory use accumulates across scans.
    "parquet.hadoop.vectored.io.enabled": "false",
    # By default a task allocates 8 MB at a time and decodes 4,096 texts per batch, which inflates heap usage.
    "parquet.read.allocation.size": str(256 << 10),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def limit_read_buffers(spark: SparkSession) -> None:
    """Configure small Parquet read buffers for long texts, without overriding the caller's settings.

    The settings persist in the session because an operator's result is evaluated lazily.
    """
    for name, value in _READ_BUFFER_CONF.items():
        if all(
            spark.conf.get(prefix + name, None) is None
            for prefix in ("", "spark.hadoop.")
        ):
            spark.conf.set(name, value)


def sanitize_text(column_name: str) -> Column:
    """Convert nulls in a text column to empty strings and replace invalid UTF-8 bytes."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name), F.lit(""))).alias(
        column_name
    )


def document_key() -> Column:
    """Build a document join key that handles null and duplicate ids. Struct comparison treats nulls as equal."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def row_as_struct() -> Column:
    """Pack all columns into one struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("document")


def bounded_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample at most ``size`` distinct rows, selected and ordered by hash so partitioning has no effect."""
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    candidates = df.filter(F.pmod(row_hash, F.lit(max(df.count(), 1))) < 2 * size)
    return candidates.distinct().orderBy(row_hash).limit(size)
