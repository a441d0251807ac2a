"""CSV exports for downstream consumers."""

from __future__ import annotations

import itertools
import os
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import HadoopPath
from tillflow.functions.csv import CSV_OPTIONS
from tillflow.schemas import EVENT_FIELDS, FEED_HEADER, STORED_COLUMNS, to_ddl
from tillflow.session import create_small_files_session

EVENTS_PER_FILE = 100

# An explicit line separator preserves carriage returns inside values.
_EXPORT_OPTIONS = {
    **CSV_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

_SMALL_FILE_EVENTS = 10_000
_FILES_PER_FOLDER = 1000

# Every file gets a new parser, which by default allocates a buffer of a million characters.
_PARSER_BUFFER = 1 << 15


def export_events(
    events: DataFrame, output_dir: str, events_per_file: int = EVENTS_PER_FILE
) -> None:
    """Append ``events`` to ``output_dir`` as CSV files with headers, in the feed's format.

    Each export gets a new directory, with separate subdirectories per task. These are moved into place
    once all files are complete, which avoids per-file renames and lets readers list them in parallel.
    """
    rows = events.select(*EVENT_FIELDS)
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < parallelism:
        # Creating many small files costs far more than reading the rows, so use every core.
        rows = rows.repartition(parallelism)
    target = HadoopPath(events.sparkSession, output_dir)
    use_direct_write = (
        0 < events_per_file <= _SMALL_FILE_EVENTS and target.uri().startswith("file:")
    )
    export_fn = _export_directly if use_direct_write else _export_through_hadoop
    export_fn(rows, target, f"x{uuid.uuid4().hex}", events_per_file)


def _export_through_hadoop(
    rows: DataFrame, target: HadoopPath, export_id: str, events_per_file: int
) -> None:
    """Export with Spark's CSV writer. Partitioning the write prevents empty tasks from creating files."""
    (
        rows.withColumns({"export": F.lit(export_id), "part": F.spark_partition_id()})
        .write.options(**_EXPORT_OPTIONS, maxRecordsPerFile=events_per_file)
        .partitionBy("export", "part")
        .mode("append")
        .csv(target.path)
    )


def _export_directly(
    rows: DataFrame, target: HadoopPath, export_id: str, events_per_file: int
) -> None:
    """Export to a mounted file system with PyArrow, avoiding Hadoop's two subprocesses per file.

    Each task attempt writes to its own hidden staging directories, and only the output of attempts
    that Spark accepts is moved into place. Failed and duplicate attempts are therefore safe.
    """
    export_dir = target / f"export={export_id}"
    staging_dir = target / f".{export_id}.tmp"
    uri = staging_dir.uri()
    header = FEED_HEADER.encode()

    def write_partition(batches):
        filesystem, root = fs.FileSystem.from_uri(uri)
        lines = itertools.chain.from_iterable(
            batch["line"].to_numpy(zero_copy_only=False) for batch in batches
        )
        for file_index, file_lines in enumerate(
            itertools.batched(lines, events_per_file)
        ):
            if file_index % _FILES_PER_FOLDER == 0:
                part_id = uuid.uuid4().hex
                filesystem.create_dir(f"{root}/{part_id}", recursive=False)
                yield pa.record_batch({"part": [part_id]})
            with filesystem.open_output_stream(
                f"{root}/{part_id}/part-{part_id}-{file_index:06}.csv"
            ) as stream:
                stream.write(b"\n".join((header, *file_lines, b"")))

    csv_line = (
        F.to_csv(F.struct(*rows.columns), _EXPORT_OPTIONS).cast("binary").alias("line")
    )
    staging_dir.make_folder()
    try:
        if (
            parts := rows.select(csv_line)
            .mapInArrow(write_partition, "part string")
            .collect()
        ):
            export_dir.make_folder()
        for (part_id,) in parts:
            (staging_dir / part_id).move_to(export_dir / f"part={part_id}")
    finally:
        staging_dir.remove()


def read_exported_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read events written by ``export_events``. Values round-trip, except that empty strings become null."""
    return (
        create_small_files_session(spark)
        .read.schema(to_ddl(STORED_COLUMNS))
        .options(
            **_EXPORT_OPTIONS,
            multiLine=True,
            recursiveFileLookup=True,
            inputBufferSize=_PARSER_BUFFER,
        )
        .csv(input_dir)
    )


def publish_files(files: DataFrame, output_dir: str) -> None:
    """Write each row's ``text`` to the file ``name`` under ``output_dir``.

    Spark's writers choose their own file names, so the executors write through PyArrow file systems
    instead. Each file is written to a temporary path and renamed when complete. Existing files are
    skipped, so task retries are idempotent.
    """
    target = HadoopPath(files.sparkSession, output_dir)
    target.make_folder()
    uri = target.uri().replace("s3a://", "s3://", 1)

    def write_partition(batches):
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in zip(batch["name"].to_pylist(), batch["text"]):
                if ".." in name.split("/"):
                    raise ValueError(f"File name {name!r} leads out of {root}")
                path = f"{root}/{name}"
                if filesystem.get_file_info(path).type != fs.FileType.NotFound:
                    continue
                parent_dir = os.path.dirname(path)
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
                filesystem.create_dir(parent_dir)
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                filesystem.move(temp_path, path)
            yield batch.select(["name"])

    processed_files = files.select("name", "text").mapInArrow(
        write_partition, "name string"
    )
    processed_files.write.format("noop").mode("append").save()
