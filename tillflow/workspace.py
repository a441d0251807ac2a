"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import HadoopPath
from tillflow.schemas import to_ddl

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It gets a temporary folder that goes away
    with the process.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the shared root."""
    return f"{get_shared_root(spark)}/tillflow-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read the result back.

    Besides truncating lineage, this gives the planner accurate size statistics, so the result
    is broadcast only if it is small and gets skew join handling otherwise.
    """
    return _write_and_read_back(rows, make_scratch_path(rows.sparkSession, "stage"))


def materialize_in_buckets(rows: DataFrame, buckets: int, key: str) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so repeated aggregations on that key avoid a shuffle.

    Bucketed writes require a catalog table. It is dropped immediately, leaving the data files in place.
    """
    spark = rows.sparkSession
    table_name = f"tillflow_stage_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets, key).saveAsTable(
        table_name, format="parquet", path=make_scratch_path(spark, "stage")
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame of any size for the ``with`` block and delete its files on exit."""
    staging_dir = HadoopPath(
        rows.sparkSession, make_scratch_path(rows.sparkSession, "stage")
    )
    try:
        yield _write_and_read_back(rows, staging_dir.path)
    finally:
        staging_dir.remove()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Add a broadcast hint if the row count does not exceed ``most``. Runs a count and assumes narrow rows."""
    return F.broadcast(rows) if rows.count() <= most else rows


def create_small_dataframe(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so executors need no Python workers."""
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(column_values), to_ddl(columns))


def collect_as_literals(single_row_df: DataFrame) -> list[Column]:
    """Collect a single-row aggregate as literals, enabling predicate pushdown where a subquery would not.

    Values are collected as strings because Spark timestamps have a wider range than Python datetimes.
    """
    values = single_row_df.select(
        [single_row_df[name].cast("string") for name in single_row_df.columns]
    ).first()
    return [
        F.lit(value).cast(field.dataType)
        for value, field in zip(values, single_row_df.schema)
    ]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a bounded batch of ``rows`` on the executors for the ``with`` block.

    This keeps concurrent readers from each computing the batch. Lost cache blocks are recomputed.
    """
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
