"""Tests for the table contract in the Parquet and JDBC stores."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df, collect_sorted_rows
from tillflow.filesystem import HadoopPath
from tillflow.schemas import TIME, TableSpec
from tillflow.session import session_settings
from tillflow.sinks import parquet
from tillflow.sinks.database import Database
from tillflow.sinks.parquet import DatePartitionedTable
from tillflow.sinks.table import TOMBSTONE_COLUMN, LoadId

LOG_SPEC = TableSpec(
    "log",
    {"name": "string", "value": "int"},
    id_column="log_id",
    stamps=("created_at",),
)
LATEST_SPEC = replace(LOG_SPEC, name="latest", key=("name",))
FACTS_SPEC = TableSpec(
    "facts", {"happened_at": TIME}, id_column="fact_id", time_column="happened_at"
)


def entries(spark, *pairs):
    return make_df(
        spark,
        dict(LOG_SPEC.columns),
        [{"name": name, "value": value} for name, value in pairs],
    )


def content(table):
    return collect_sorted_rows(table.read(), "name", "value")


def test_crash_before_commit_leaves_no_visible_rows(spark, parquet_store, monkeypatch):
    def crash(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(HadoopPath, "move_to", crash)
        parquet_store.table(LOG_SPEC).write(entries(spark, ("a", 1)), LoadId("job"))
    assert content(parquet_store.table(LOG_SPEC)) == []
    parquet_store.table(LOG_SPEC).write(entries(spark, ("a", 1)), LoadId("job"))
    assert content(parquet_store.table(LOG_SPEC)) == [("a", 1)]


def test_compaction_preserves_rows_and_retains_superseded_versions(
    spark, parquet_store, monkeypatch
):
    monkeypatch.setattr(parquet, "COMPACT_EVERY", 2)
    table = parquet_store.table(LATEST_SPEC)
    for batch_id in range(4):
        table.write(
            entries(spark, ("a", batch_id), (f"k{batch_id}", 0)),
            LoadId("job", batch_id),
        )
    table.write(entries(spark, ("a", -1)), LoadId("job", 1))

    assert content(table) == [("a", 3), ("k0", 0), ("k1", 0), ("k2", 0), ("k3", 0)]
    superseded = table.superseded_folders()
    assert len(superseded) == 3
    assert all(Path(folder).exists() for folder in superseded)
    assert not any(
        f"{folder}/" in file
        for folder in superseded
        for file in table.read().inputFiles()
    )


def make_facts_df(spark, *days):
    return make_df(
        spark,
        dict(FACTS_SPEC.columns),
        [{"happened_at": at("12:00", day)} for day in days],
    ).coalesce(1)


def test_empty_batch_creates_no_version(spark, parquet_store):
    table = parquet_store.table(FACTS_SPEC)
    table.write(make_facts_df(spark, 0), LoadId("job", 0))
    table.write(make_facts_df(spark), LoadId("job", 1))
    assert table.folder.names() == ["version=1"]


def test_auto_compaction_merges_small_files_and_skips_older_partitions(
    spark, parquet_store, monkeypatch
):
    monkeypatch.setattr(parquet, "COMPACT_EVERY", 2)
    table = parquet_store.table(FACTS_SPEC)
    table.write(make_facts_df(spark, 0))
    [old_file] = table.read().inputFiles()
    for _ in range(7):
        table.write(make_facts_df(spark, 1))
    assert old_file in table.read().inputFiles()
    assert len(table.read().inputFiles()) <= 3
    assert (
        len(set(collect_sorted_rows(table.read(), "fact_id")))
        == table.read().count()
        == 8
    )


def test_compaction_limits_rows_per_file_and_is_idempotent(spark, parquet_store):
    table = parquet_store.table(FACTS_SPEC)
    table.write(make_facts_df(spark, 0, 1, *[2] * 9))
    table.write(make_facts_df(spark, 1))
    rows_before = collect_sorted_rows(table.read())
    table.compact(rows_per_file=4)

    row_counts = collect_sorted_rows(
        table.read_with_dates().groupBy("event_date", F.input_file_name()).count(),
        "event_date",
        "count",
    )
    assert [count for _, count in row_counts[:2]] == [1, 2]
    assert 3 <= len(row_counts[2:]) <= 6 and max(count for _, count in row_counts) <= 4
    assert any("version=1/" in file for file in table.read().inputFiles())
    table.compact(rows_per_file=4)
    assert table.folder.names() == ["version=1", "version=2", "version=3"]
    assert collect_sorted_rows(table.read()) == rows_before


@pytest.mark.parametrize("spec", [LOG_SPEC, LATEST_SPEC], ids=["appended", "merged"])
def test_compaction_preserves_concurrent_writes(
    spark, parquet_store, monkeypatch, spec
):
    writer = parquet_store.table(spec)
    original_move_to = HadoopPath.move_to
    for name in "ab":
        writer.write(entries(spark, (name, 1)))

    def write_before_move(self, target):
        monkeypatch.setattr(HadoopPath, "move_to", original_move_to)
        writer.write(entries(spark, ("a", 2)), LoadId("job"))
        original_move_to(self, target)

    monkeypatch.setattr(HadoopPath, "move_to", write_before_move)
    parquet_store.table(spec).compact()
    writer.write(entries(spark, ("again", 0)), LoadId("job"))
    assert content(writer) == [("a", 1), ("a", 2), ("b", 1)][bool(spec.key) :]


def test_partial_compaction_preserves_tombstones(spark, parquet_store, monkeypatch):
    monkeypatch.setattr(parquet, "COMPACT_EVERY", 2)
    table = parquet_store.table(LATEST_SPEC)
    table.write(spark.range(5000).selectExpr("string(id) AS name", "0 AS value"))
    for name in "012":
        table.write(entries(spark, (name, 1)).withColumn(TOMBSTONE_COLUMN, F.lit(True)))
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=1",
        "version=5",
    }
    assert table.read().count() == 4997


def test_generated_ids_grow_with_row_count_not_partition_count(spark, parquet_store):
    table = parquet_store.table(LOG_SPEC)
    for _ in range(2):
        table.write(
            spark.range(0, 40, numPartitions=20).selectExpr(
                "'a' AS name", "id AS value"
            )
        )
    ids = [log_id for (log_id,) in collect_sorted_rows(table.read(), "log_id")]
    assert len(set(ids)) == 80
    assert max(ids) < 1 << 18


def test_lookup_scan_stays_bounded_as_table_grows(spark, parquet_store):
    def count_scanned_rows(num_rows):
        table = parquet_store.table(replace(LATEST_SPEC, name=f"latest_{num_rows}"))
        table.write(
            spark.range(0, num_rows, numPartitions=1).selectExpr(
                "string(id) AS name", "id AS value"
            )
        )
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            with table.lookup(entries(spark, ("77", 0))) as matched_df:
                assert [row.value for row in matched_df.collect()] == [77]
            scan = (
                matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            )
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(200_000) <= 1.5 * count_scanned_rows(20_000) < 4000


def test_date_partitions_are_read_and_overwritten_independently(spark, tmp_path):
    def make_dated_df(*pairs):
        return entries(spark, *pairs).withColumn(
            "event_date", F.date_add(F.lit(at().date()), "value")
        )

    table = DatePartitionedTable(spark, str(tmp_path / "dated"), LOG_SPEC)
    table.write(make_dated_df(("old", 0), ("old", 0), ("kept", 1)))
    table.write(make_dated_df(("new", 0)))

    assert content(table) == [("kept", 1), ("new", 0)]
    partition_df = table.read_date(at().date())
    assert collect_sorted_rows(partition_df, "name") == [("new",)]
    assert all(
        f"version=2/event_date={at().date()}/" in file
        for file in partition_df.inputFiles()
    )
    assert table.read_date(date(2000, 1, 1)).isEmpty()
    assert table.superseded_folders() == [
        f"{tmp_path}/dated/version=1/event_date={at().date()}"
    ]


def test_max_connections_and_insert_batch_size_are_configurable(spark):
    settings = {
        "url": "jdbc:derby:memory:unused",
        "maxConnections": "32",
        "insertBatchRows": "5000",
    }
    with session_settings(
        spark,
        {f"spark.tillflow.jdbc.{name}": value for name, value in settings.items()},
    ):
        database = Database.from_session(spark)
    assert (database.max_connections, database.insert_batch_rows) == (32, 5000)


def test_database_reads_session_config_and_omits_password_from_repr(spark):
    # Dummy URL and credentials, used only in this test.
    jdbc_options = {
        "url": "jdbc:postgresql://db.example/shop",
        "user": "loader",
        "password": "made-up",
    }
    assert Database.from_session(spark) is None
    with session_settings(
        spark,
        {f"spark.tillflow.jdbc.{name}": value for name, value in jdbc_options.items()},
    ):
        database = Database.from_session(spark)
    assert jdbc_options.items() <= database.options.items()
    assert "made-up" not in repr(database)
