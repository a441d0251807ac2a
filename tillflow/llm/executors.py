"""Helpers for Python tasks on executors: shipping this library and accessing files in shared storage."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

import tillflow
from tillflow.filesystem import HadoopPath
from tillflow.workspace import make_scratch_path

Batches = Iterator[pa.RecordBatch]

_ARCHIVE_NAME = "tillflow-tasks.zip"
_SHIP_LOCK = threading.Lock()

# Several copies of a batch are held off-heap at once, and the default limit is 64 MB per batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 << 20


def prepare_executors(spark: SparkSession) -> None:
    """Ship the library to the executors, and lower the Arrow batch size unless the session already sets it."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Zip this library and add it to the executors' Python path, unless they already have it as an archive."""
    package_dir = Path(tillflow.__file__).parent
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        archive_path = (
            HadoopPath(spark, make_scratch_path(spark, "code")) / _ARCHIVE_NAME
        )
        archive_path.write_bytes(buffer.getvalue())
        sc.addPyFile(archive_path.uri())


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: pa.Schema,
    passed_on: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition.

    Its output must have the pass-through columns in ``passed_on``, followed by the columns in ``schema``.
    """

    def process_partition(batches: Batches) -> Batches:
        # Python workers are reused, and Arrow's allocator would otherwise retain memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        return func(batches)

    prepare_executors(df.sparkSession)
    return df.mapInArrow(
        process_partition,
        StructType(
            [*(df.schema[name] for name in passed_on), *from_arrow_schema(schema)]
        ),
    )


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory, which must be new or empty, and return its URI."""
    output_dir = HadoopPath(spark, path)
    if output_dir.names():
        raise FileExistsError(f"{path} is not empty")
    output_dir.make_folder()
    return output_dir.uri().rstrip("/")


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    filesystem, path = _resolve(uri)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
