"""Crash recovery drills and performance benchmarks for the ingest job."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.measures import safe_divide
from tillflow.operators.monitoring import BATCH_TARGET_SECONDS, LATENCY_TARGET_SECONDS
from tillflow.sinks.shop import ShopTables
from tillflow.sinks.table import LoadId
from tillflow.sources.landing import stream_landing
from tillflow.sources.replay import Replay, with_arrival_no
from tillflow.streaming.control import Job, JobFailed
from tillflow.streaming.ingest import start_ingest
from tillflow.workspace import create_small_dataframe

_log = logging.getLogger(__name__)

# Scenario names for the initial single-file batches. The remaining files are processed in
# a few large batches to measure sustained load.
_SINGLE_FILE_SCENARIOS = ("single", *["repeated"] * 5, "recovery")


class SimulatedCrash(Exception):
    """A failure injected to test crash recovery."""


def crash_and_resume(
    replay: Replay,
    feed: DataFrame,
    tables: ShopTables,
    checkpoint_dir: str,
    crash_in_batch: int,
) -> None:
    """Run ``replay`` through the ingest job, inject a crash and restart from the checkpoint.

    The crash simulates the worst case: the batch is written to every table but not committed to any checkpoint.
    """
    failing_job = Job(checkpoint_dir)
    written_loads: set[LoadId] = set()

    def all_written() -> bool:
        return len(written_loads) == len(failing_job.queries)

    def inject_crash(load_id: LoadId) -> None:
        if load_id.batch_no == crash_in_batch:
            written_loads.add(load_id)
            while not all_written() and not failing_job.stopping.is_set():
                time.sleep(0.01)
            raise SimulatedCrash(f"after writing batch {load_id.batch_no}")

    try:
        with start_ingest(failing_job, feed, tables, after_write=inject_crash):
            failing_job.play(replay)
    except JobFailed as error:
        if not all_written():
            raise
        _log.warning("%s, as the drill planned. Restarting from its checkpoint.", error)

    with start_ingest(Job(checkpoint_dir), feed, tables) as job:
        job.play(replay)


def benchmark_ingest(
    files: DataFrame,
    tables: ShopTables,
    checkpoint_dir: str,
    sustained_batches: int = 3,
) -> DataFrame:
    """Run all archived ``files`` through the ingest job and report throughput and latency per scenario.

    ``single`` is the first file on a cold start, ``repeated`` is the next five files one at a time,
    ``recovery`` is a file that arrives while the job is down, and ``sustained`` is all remaining files.
    Latency is measured from a file's arrival until its rows are written to every table.
    """
    num_single = len(_SINGLE_FILE_SCENARIOS)
    files_per_batch = max(-(-(files.count() - num_single) // sustained_batches), 1)
    wave_expr = F.expr(
        f"if(arrival_no < {num_single}, arrival_no, {num_single} + (arrival_no - {num_single}) div {files_per_batch})"
    )
    replay = Replay.of_files(
        with_arrival_no(files),
        F.format_string("%09d", wave_expr),
        f"{checkpoint_dir}/replay",
    )
    feed = stream_landing(files.sparkSession, replay.folder)

    timings = []
    job = start_ingest(Job(checkpoint_dir), feed, tables, audit=True)
    try:
        job.drain()
        for wave_no in map(int, replay.waves()):
            landed_at = time.monotonic()
            if job.stopping.is_set():
                job = start_ingest(Job(checkpoint_dir), feed, tables, audit=True)
            job.drain()
            latency = time.monotonic() - landed_at
            batch_no = len(replay.released) - 1
            batch_seconds = (
                max(report.batchDuration for report in job.progress(batch_no)) / 1000
            )
            timings.append((batch_no, _get_scenario(wave_no), latency, batch_seconds))
            if _get_scenario(wave_no + 1) == "recovery":
                job.stop()
    finally:
        job.stop()
    columns = {
        "batch_no": "bigint",
        "scenario": "string",
        "latency": "double",
        "seconds": "double",
    }
    return _build_throughput_report(
        create_small_dataframe(files.sparkSession, columns, timings),
        tables.audit.read(),
    )


def _get_scenario(batch_no: int) -> str:
    return (
        _SINGLE_FILE_SCENARIOS[batch_no]
        if batch_no < len(_SINGLE_FILE_SCENARIOS)
        else "sustained"
    )


def _build_throughput_report(timings: DataFrame, audit: DataFrame) -> DataFrame:
    batch_no = F.substring_index("batch_id", "/", -1).cast("bigint").alias("batch_no")
    batch_sizes = audit.groupBy(batch_no).agg(
        F.count("*").alias("files"),
        F.sum("records_processed").alias("rows_read"),
        F.sum("records_inserted").alias("rows_stored"),
    )
    return (
        timings.join(batch_sizes, "batch_no")
        .groupBy("scenario")
        .agg(
            F.count("*").alias("batches"),
            *(
                F.sum(name).alias(name)
                for name in ("files", "rows_read", "rows_stored")
            ),
            safe_divide(F.sum("rows_read"), F.sum("latency")).alias("rows_per_second"),
            F.avg("seconds").alias("mean_batch_seconds"),
            F.max("seconds").alias("max_batch_seconds"),
            F.max("latency").alias("max_latency_seconds"),
            F.max(F.when(F.col("scenario") == "recovery", F.col("latency"))).alias(
                "recovery_seconds"
            ),
            (F.max("seconds") < BATCH_TARGET_SECONDS).alias("meets_batch_target"),
            (F.max("latency") < LATENCY_TARGET_SECONDS).alias("meets_latency_target"),
        )
    )
