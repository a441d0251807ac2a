"""Replay archived data into a streaming source directory in its original arrival order."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.filesystem import HadoopPath
from tillflow.functions.time import truncate_to_date
from tillflow.operators.ordered import count_preceding, with_window_columns
from tillflow.schemas import FEED_POSITION, to_ddl
from tillflow.session import session_settings
from tillflow.sinks.files import publish_files
from tillflow.sources.archive import VERSION_ORDER
from tillflow.workspace import (
    broadcast_if_small,
    materialize,
    make_scratch_path,
    create_small_dataframe,
)

# File systems limit file name length, so longer names are split across nested directories.
_MAX_NAME_SEGMENT_LENGTH = 200
_NAME_SEGMENT_SEPARATOR = "~/~"

# Each wave directory contains an index of its file IDs, so one rename publishes both data and index.
# The leading underscore hides the index from streaming readers.
_INDEX_DIR = "_index"
_FILE_IDS_DIR = "file_ids"
_ID_COLUMNS = {"file_id": "bigint"}


class Replay:
    """Stages groups of files (waves) and releases them into ``folder`` one at a time.

    Each wave is a subdirectory released by an atomic rename, so a stream never sees a partial wave.
    Passing the ``root`` of a previous replay resumes it, skipping data that was already released.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        root_path = HadoopPath(spark, root or make_scratch_path(spark, "replay"))
        self._waiting = root_path / f"waiting-{uuid.uuid4().hex}"
        self._landed = root_path / "landed"
        self._landed.make_folder()
        self._waves: deque[str] = deque()
        self.folder = self._landed.path
        # Waves released by this run or a previous one. The n-th wave is the stream's n-th micro-batch.
        self.released = [name.partition("_")[2] for name in self._landed.names()]

    @classmethod
    def of_files(
        cls, files: DataFrame, wave: Column, root: str | None = None
    ) -> Replay:
        """Create a replay of archived CSV files, grouped by ``wave`` and released in its lexicographic order."""
        replay = cls(files.sparkSession, root)
        if replay.released:
            files = files.join(
                broadcast_if_small(replay._landed_ids()), "file_id", "left_anti"
            )
        wave = wave.cast("string")
        land_files(files, replay._waiting.path, F.concat(F.lit("wave="), wave))
        ids_dir = replay._waiting / _FILE_IDS_DIR
        files.select(
            F.col("file_id").cast("bigint"), wave.alias("wave")
        ).write.partitionBy("wave").parquet(ids_dir.path)
        for name in ids_dir.names():
            if (
                name.startswith("wave=")
                and (wave_dir := replay._waiting / unquote(name)).exists()
            ):
                _move_ids_to_index(ids_dir / name, wave_dir)
        return replay._with_waves()

    @classmethod
    def of_feed(cls, feed: DataFrame, root: str | None = None) -> Replay:
        """Create a replay of feed rows as Parquet files, with one wave per ``landed_at`` date."""
        spark = feed.sparkSession
        replay = cls(spark, root)
        if replay.released:
            landed = (
                spark.read.schema(feed.schema)
                .option("recursiveFileLookup", True)
                .parquet(replay.folder)
            )
            feed = feed.join(landed, list(FEED_POSITION), "left_anti")
        # Each task sees only a few dates, so keep a writer open per date to avoid a sort.
        with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "8"}):
            feed.withColumn("wave", truncate_to_date("landed_at")).write.partitionBy(
                "wave"
            ).parquet(replay._waiting.path)
        return replay._with_waves()

    def stream(self, schema: StructType) -> DataFrame:
        """Stream the rows of an ``of_feed`` replay as they are released."""
        reader = self._landed.spark.readStream.schema(schema)
        return reader.option("recursiveFileLookup", True).parquet(self.folder)

    @property
    def waves_left(self) -> int:
        return len(self._waves)

    def waves(self) -> Iterator[str]:
        """Release the remaining waves one at a time, yielding each name after its release."""
        while self._waves:
            name = self._waves.popleft()
            target_dir = self._landed / f"{len(self.released):09d}_{name}"
            self.released.append(name)
            (self._waiting / f"wave={name}").move_to(target_dir)
            yield name

    def _landed_ids(self) -> DataFrame:
        """Return the ``file_id`` of every released file, backfilling missing wave indexes from file names."""
        spark, index_paths = self._landed.spark, []
        for wave in self._landed.names():
            wave_dir = self._landed / wave
            if not (index_dir := wave_dir / _INDEX_DIR / _FILE_IDS_DIR).exists():
                ids = [
                    (int(name.partition("_")[0]),)
                    for name in wave_dir.names()
                    if not name.startswith((".", "_"))
                ]
                create_small_dataframe(spark, _ID_COLUMNS, ids).write.parquet(
                    (self._waiting / wave).path
                )
                _move_ids_to_index(self._waiting / wave, wave_dir)
            index_paths.append(index_dir.path)
        return spark.read.schema(to_ddl(_ID_COLUMNS)).parquet(*index_paths)

    def _with_waves(self) -> Replay:
        self._waves.extend(
            name.removeprefix("wave=")
            for name in self._waiting.names()
            if name.startswith("wave=")
        )
        return self


def _move_ids_to_index(ids_dir: HadoopPath, wave_dir: HadoopPath) -> None:
    (wave_dir / _INDEX_DIR).make_folder()
    ids_dir.move_to(wave_dir / _INDEX_DIR / _FILE_IDS_DIR)


def land_files(files: DataFrame, output_dir: str, subdir: Column | None = None) -> None:
    """Write each archived file to ``output_dir``, named by its ID and full URL-encoded original path."""
    encoded_path = F.replace(F.url_encode("file_path"), F.lit("*"), F.lit("%2A"))
    segmented_path = F.regexp_replace(
        encoded_path, f".{{{_MAX_NAME_SEGMENT_LENGTH}}}", f"$0{_NAME_SEGMENT_SEPARATOR}"
    )
    name = F.format_string("%d_@%s.csv", "file_id", segmented_path)
    if subdir is not None:
        name = F.concat_ws("/", subdir, name)
    publish_files(
        files.select(name.alias("name"), F.col("csv_text").alias("text")), output_dir
    )


def decode_original_path(file_uri: Column) -> Column:
    """Decode the original path from the URI that Spark reports for a file written by ``land_files``."""
    name = F.replace(
        F.regexp_extract(file_uri, r"@([^@]*)\.csv\z", 1),
        F.lit(_NAME_SEGMENT_SEPARATOR),
        F.lit(""),
    )
    return F.url_decode(F.replace(name, F.lit("%25"), F.lit("%")))


def with_arrival_no(files: DataFrame) -> DataFrame:
    """Add a zero-based ``arrival_no``, oldest file first. File contents are excluded from the sort."""
    numbered = with_window_columns(
        files.select(*VERSION_ORDER), [], VERSION_ORDER, arrival_no=count_preceding()
    )
    return files.join(materialize(numbered.select("file_id", "arrival_no")), "file_id")
