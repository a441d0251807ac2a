"""Stream sequentially numbered load-test files into a landing directory."""

from __future__ import annotations

import threading
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import HadoopPath
from tillflow.functions.csv import CSV_OPTIONS
from tillflow.functions.logic import all_of
from tillflow.functions.time import time_literal
from tillflow.operators.cleaning import parse_event_time
from tillflow.schemas import EVENT_FIELDS, FEED_HEADER
from tillflow.sinks.files import EVENTS_PER_FILE, publish_files
from tillflow.sinks.table import LoadId
from tillflow.sources import synthetic
from tillflow.streaming.control import Job
from tillflow.workspace import materialize

# File naming convention used by producers.
FILE_NAME_FORMAT = "events_batch_%05d.csv"
_FILE_NUMBER_PATTERN = r"/events_batch_(\d{1,18})\.csv\z"


@dataclass(frozen=True)
class LoadProfile:
    """Volume and timing settings for the load generator.

    Event time begins at ``start`` for file ``start_file_no`` and advances by ``seconds_per_file`` per file.
    With ``real_time``, files are written at that rate; otherwise they are written as fast as possible.
    """

    start: datetime
    start_file_no: int = 0
    events_per_file: int = EVENTS_PER_FILE
    seconds_per_file: float = 5
    files_per_batch: int = 1
    real_time: bool = False
    seed: int = 0


def generate_files(
    families: DataFrame,
    landing_dir: str,
    profile: LoadProfile,
    up_to: int | None = None,
) -> None:
    """Stream files into ``landing_dir`` up to file number ``up_to`` (exclusive), or indefinitely if it is None.

    Progress is derived from the existing files, so numbering survives restarts. A crash can only
    leave gaps in the last batch, so the stream rewinds by one batch and skips files that already exist.
    """
    spark = families.sparkSession
    first_file_no = max(
        get_next_file_number(spark, landing_dir) - profile.files_per_batch, 0
    )
    if up_to is not None and up_to <= first_file_no:
        return
    rate_reader = spark.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", profile.files_per_batch
    )
    file_numbers = rate_reader.load().select(
        (F.col("value") + first_file_no).alias("file_no")
    )
    if up_to is not None:
        file_numbers = file_numbers.filter(F.col("file_no") < up_to)
    events = synthetic.generate_events(
        _slots(file_numbers, profile), families, profile.seed
    )
    done = threading.Event()

    def write_batch(batch: DataFrame, load_id: LoadId) -> None:
        if done.is_set():
            return
        publish_files(_render_csv_files(batch), landing_dir)
        if (
            up_to is not None
            and first_file_no + (load_id.batch_no + 1) * profile.files_per_batch
            >= up_to
        ):
            done.set()

    trigger_seconds = (
        profile.seconds_per_file * profile.files_per_batch if profile.real_time else 0
    )
    with Job.new(spark) as job:
        job.start("files", events, write_batch, every_seconds=trigger_seconds)
        while not done.is_set():
            job.wait(0.05)


def get_next_file_number(spark: SparkSession, landing_dir: str) -> int:
    """Return the highest file number in ``landing_dir`` plus one, or 0 if there are no numbered files."""
    HadoopPath(spark, landing_dir).make_folder()
    listing = spark.read.format("binaryFile").load(landing_dir)
    return listing.agg(
        F.coalesce(F.max(_extract_file_number("path")) + 1, F.lit(0))
    ).first()[0]


def summarize_files(events: DataFrame, families: DataFrame) -> DataFrame:
    """Return the event, valid event and distinct session counts and the time range for each generated file."""
    catalog = synthetic.build_product_catalog(families).select(
        "product_id", "product_category", F.lit(True).alias("in_catalog")
    )
    is_valid = all_of(
        [
            *(F.col(name).isNotNull() for name in (*EVENT_FIELDS, "in_catalog")),
            F.col("product_price").between(*synthetic.PRICE_RANGE),
            F.col("total_amount").between(*synthetic.AMOUNT_RANGE),
            F.col("quantity").between(*synthetic.QUANTITY_RANGE),
        ]
    )
    return (
        parse_event_time(events)
        .join(materialize(catalog), ["product_id", "product_category"], "left")
        .groupBy(_extract_file_number("file_name").alias("file_no"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_valid).alias("valid_events"),
            F.count_distinct("session_id").alias("sessions"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def _extract_file_number(path_col: str) -> Column:
    return F.regexp_extract(path_col, _FILE_NUMBER_PATTERN, 1).try_cast("bigint")


def _slots(file_numbers: DataFrame, profile: LoadProfile) -> DataFrame:
    """Explode each file number into one row per event, with its ``event_no`` and ``timestamp``."""
    file_no = F.col("file_no")
    line_no = F.col("line").cast("bigint")
    file_offset_micros = (file_no - profile.start_file_no) * round(
        profile.seconds_per_file * 1_000_000
    )
    event_offset_micros = (
        file_offset_micros + line_no * synthetic.MILLISECONDS_BETWEEN_EVENTS * 1000
    )
    line_numbers = F.explode(F.sequence(F.lit(0), F.lit(profile.events_per_file - 1)))
    return file_numbers.withColumn("line", line_numbers).select(
        "file_no",
        (file_no * profile.events_per_file + line_no).alias("event_no"),
        F.timestamp_add(
            "MICROSECOND", event_offset_micros, time_literal(profile.start)
        ).alias("timestamp"),
    )


def _render_csv_files(events: DataFrame) -> DataFrame:
    """Return one row per file with its name and CSV text. Each collected group is bounded by the file size."""
    line = F.to_csv(F.struct(*EVENT_FIELDS), CSV_OPTIONS).alias("line")
    lines = F.sort_array(F.collect_list(F.struct("event_no", line)))["line"]
    text = F.concat(F.lit(f"{FEED_HEADER}\n"), F.array_join(lines, "\n"), F.lit("\n"))
    files = events.groupBy("file_no").agg(text.alias("text"))
    return files.withColumn("name", F.format_string(FILE_NAME_FORMAT, "file_no"))
