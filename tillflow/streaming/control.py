"""Start, monitor and stop streaming queries as a group."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent import futures
from contextlib import nullcontext
from typing import NoReturn

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillflow.filesystem import HadoopPath
from tillflow.functions.time import from_utc_ntz
from tillflow.session import session_settings, get_shuffle_partitions
from tillflow.sinks.table import LoadId
from tillflow.sources.replay import Replay
from tillflow.workspace import cached, make_scratch_path

BatchWriter = Callable[[DataFrame, LoadId], None]

_STREAM_SETTINGS = {
    # To support chained stateful operators, Spark filters late rows using the previous batch's watermark,
    # so which rows are dropped depends on whether the stream was idle. With a single operator, the watermark
    # reflects all earlier batches, and processing a backlog gives the same totals as a live run.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # By default, an idle stream lists its entire source directory 100 times per second.
    "spark.sql.streaming.pollingDelay": "100ms",
    # Skip compression, since a batch is only cached while it is being written.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# For state that grows with the data: store it off-heap in RocksDB and checkpoint only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_event_time(events: DataFrame, max_delay: str | None) -> DataFrame:
    """Add ``instant``, the event time converted to the timestamp type that watermarks require.

    A ``max_delay`` such as "3 days" sets a watermark: events delayed beyond it are dropped and
    expired state is evicted. Without it, state is retained indefinitely.
    """
    timestamped = events.withColumn("instant", from_utc_ntz(F.col("timestamp")))
    return timestamped.withWatermark("instant", max_delay) if max_delay else timestamped


class JobFailed(RuntimeError):
    """One of a job's queries failed, and the others were stopped."""


class Job:
    """A group of streaming queries that run and fail together. Exiting the context manager stops them.

    Each query checkpoints to its own subdirectory of ``checkpoint_dir`` and resumes from it
    on restart. The caller owns the SparkSession, which the job never stops.
    """

    def __init__(self, checkpoint_dir: str):
        self.checkpoint_dir = checkpoint_dir
        self.queries: dict[str, StreamingQuery] = {}
        self.stopping = threading.Event()
        self._fed: list[str] = []
        self._handlers: list[_BatchHandler] = []
        self._watchers = futures.ThreadPoolExecutor(thread_name_prefix="tillflow-watch")

    @classmethod
    def new(cls, spark: SparkSession) -> Job:
        """Create a job with a fresh checkpoint location in the cluster's shared scratch directory."""
        return cls(make_scratch_path(spark, "checkpoints"))

    def __enter__(self) -> Job:
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_dir}/{name}"

    def start(
        self,
        name: str,
        stream: DataFrame,
        writer: BatchWriter,
        *,
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
        every_seconds: float = 0,
        feeds: Sequence[str] = (),
    ) -> Job:
        """Start a query that passes each micro-batch of ``stream`` to ``writer``.

        ``settings`` apply only to this query. If it fails to start, the other queries are stopped. ``feeds`` names
        running downstream queries that read this query's output; each batch waits for them to catch up.
        """
        spark = stream.sparkSession
        consumers = [self.queries[consumer_name] for consumer_name in feeds]
        handler = _BatchHandler(
            writer,
            self.stopping,
            consumers,
            resumes=HadoopPath(spark, self.checkpoint(name)).exists(),
        )
        self._fed += feeds
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))
        }
        try:
            with session_settings(
                spark, {**_STREAM_SETTINGS, **shuffle_settings, **(settings or {})}
            ):
                query = (
                    stream.writeStream.outputMode(mode)
                    .option("checkpointLocation", self.checkpoint(name))
                    .trigger(processingTime=f"{int(every_seconds * 1000)} milliseconds")
                    .foreachBatch(handler)
                    .start()
                )
        except BaseException:
            self.stop()
            raise
        handler.query.set_result(query)
        self.queries[name] = query
        self._handlers.append(handler)
        return self

    def drain(self) -> None:
        """Block until all currently available source data has been written."""
        for names in (self.queries, self._fed):
            self._watch(
                names,
                lambda query: query.processAllAvailable(),
                futures.FIRST_EXCEPTION,
            )

    def batches_of(self, replay: Replay) -> Iterator[int]:
        """Process each remaining replay wave as one micro-batch, yielding the batch number after each."""
        if replay.released:
            # A previous run may have crashed after releasing a wave but before writing it.
            self.drain()
        for _ in replay.waves():
            self.drain()
            yield len(replay.released) - 1

    def play(self, replay: Replay) -> None:
        """Process all remaining replay waves by running ``batches_of`` to completion."""
        for _ in self.batches_of(replay):
            pass

    def wait(self, timeout_seconds: float | None = None) -> None:
        """Block until any query terminates or the timeout expires."""
        self._watch(
            self.queries,
            lambda query: query.awaitTermination(timeout_seconds),
            futures.FIRST_COMPLETED,
        )

    def stop(self, grace_seconds: float = 20) -> None:
        """Stop all queries. A batch that exceeds the grace period is interrupted and rerun on restart."""
        self.stopping.set()
        for handler in self._handlers:
            handler.idle.wait(grace_seconds)
        for query in self.queries.values():
            query.stop()
        self._watchers.shutdown()

    def progress(self, batch_no: int) -> list[StreamingQueryProgress]:
        """Return each query's progress report for a recent micro-batch."""
        reports = (
            report for query in self.queries.values() for report in query.recentProgress
        )
        return [
            report
            for report in reports
            if report.batchId == batch_no and "addBatch" in report.durationMs
        ]

    def _watch(
        self,
        names: Collection[str],
        wait_fn: Callable[[StreamingQuery], object],
        return_when: str,
    ) -> None:
        future_to_name = {
            self._watchers.submit(wait_fn, self.queries[name]): name for name in names
        }
        finished, _ = futures.wait(future_to_name, return_when=return_when)
        for future in finished:
            if error := future.exception():
                self.stop()
                raise JobFailed(
                    f"The {future_to_name[future]} query failed; the job is stopped"
                ) from error


class _BatchHandler:
    """The ``foreachBatch`` callback for a single query."""

    def __init__(
        self,
        writer: BatchWriter,
        stopping: threading.Event,
        consumers: list[StreamingQuery],
        resumes: bool,
    ):
        self.query: futures.Future[StreamingQuery] = futures.Future()
        self.idle = threading.Event()
        self.idle.set()
        self._write = writer
        self._stopping = stopping
        self._readers = consumers
        self._may_be_replay = resumes

    def __call__(self, batch: DataFrame, batch_no: int) -> None:
        for consumer in self._readers:
            consumer.processAllAvailable()
        if self._stopping.is_set():
            self._wait_to_be_interrupted(batch.sparkSession)
        self.idle.clear()
        try:
            # Sinks skip batches that were already written, but the batch must still be evaluated to update state.
            with cached(batch) if self._may_be_replay else nullcontext():
                self._write(batch, LoadId(self.query.result().id, batch_no))
            self._may_be_replay = False
        finally:
            self.idle.set()

    def _wait_to_be_interrupted(self, spark: SparkSession) -> NoReturn:
        """Block until interrupted, the only way to abort a batch without Spark committing it or reporting a failure."""
        try:
            while self.query.result().isActive:
                spark._jvm.Thread.sleep(100)
            spark._jvm.Thread.sleep(1000)
        except Py4JJavaError as interrupt:
            # Clear the stack trace: Spark detects interrupts with a regex that overflows the stack on long traces.
            empty_trace = spark.sparkContext._gateway.new_array(
                spark._jvm.StackTraceElement, 0
            )
            interrupt.java_exception.setStackTrace(empty_trace)
            raise
        raise InterruptedError("The job was stopped before this batch")
