"""SparkSession creation and configuration helpers."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Reduce per-job overhead, which dominates the runtime of small jobs in local mode.
_LOCAL_SETTINGS = {
    # On the local file system, Hadoop spawns a subprocess for every rename and file creation.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork -XX:+UseParallelGC",
    # Large enough that generated code isn't evicted and recompiled between micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Local files are cheap to open, so even small ones are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
}

# By default, a file stream skips files more than a week older than the newest it has seen. This option
# includes them, at the cost of tracking every processed path (about 300 bytes of heap each).
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "10000000d"}


def get_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session. On a cluster, pass your existing session to the library instead."""
    options = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **_LOCAL_SETTINGS,
        **(settings or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tillflow")
    return builder.config(map=options).getOrCreate()


def get_cli_session() -> SparkSession:
    """Return the active or ``spark-submit`` session, falling back to a local one."""
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return SparkSession.getActiveSession() or (
        SparkSession.builder.getOrCreate()
        if is_spark_submit
        else get_local_session(os.cpu_count())
    )


def create_small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session with the configuration of ``spark``, tuned for reading many small files.

    By default, Spark launches one listing task per path and packs at most 32 files into each
    read task. The caller's explicit settings take precedence over these defaults.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": "256k",
        **spark.conf.getAll,
    }
    tuned_session = spark.newSession()
    inherited_settings = tuned_session.conf.getAll
    for name, value in settings.items():
        if inherited_settings.get(name) != value:
            tuned_session.conf.set(name, value)
    return tuned_session


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions.

    If it is unset in local mode, use ``defaultParallelism``, as Spark's default is far too high for one machine.
    """
    sc = spark.sparkContext
    if spark.conf.get(
        "spark.sql.shuffle.partitions", None
    ) is None and sc.master.startswith("local"):
        return sc.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, sized for a few tasks per core."""
    return (512 << 20) * spark.sparkContext.defaultParallelism
