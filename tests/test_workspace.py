"""Tests for the library's side effects on the caller's Spark session and directories."""

from types import SimpleNamespace

import pytest

from tests.builders import make_raw_event, make_df
from tillflow.filesystem import HadoopPath
from tillflow.plans.live import stream_dedup_events
from tillflow.session import create_small_files_session, session_settings
from tillflow.sinks.database import Database
from tillflow.sources import tables
from tillflow.streaming.distinct import UNIQUE_EVENTS
from tillflow.workspace import CHECKPOINT_SETTING, materialize, get_shared_root


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_cluster_requires_shared_storage_and_external_database():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(cluster_session)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.in_process(cluster_session)


def test_user_settings_override_small_file_defaults(spark):
    user_settings = {
        "spark.sql.files.openCostInBytes": "1m",
        "fs.example.endpoint": "somewhere",
    }
    with session_settings(spark, user_settings):
        assert (
            user_settings.items()
            <= create_small_files_session(spark).conf.getAll.items()
        )


def test_multi_file_table_streams_in_batches_and_leaves_session_unchanged(
    spark, tmp_path, parquet_store, monkeypatch
):
    for user_id in "aba":
        events_df = make_df(
            spark, "raw_events", [make_raw_event(user_id=user_id)]
        ).coalesce(1)
        events_df.write.mode("append").parquet(f"{tmp_path}/shop/raw_events.parquet")
    monkeypatch.setattr(tables, "batch_bytes", lambda _: 1)
    original_settings = spark.conf.getAll

    assert stream_dedup_events(spark, f"{tmp_path}/shop/", parquet_store).count() == 2
    assert HadoopPath(
        spark, parquet_store.checkpoint("stream_dedup_events/unique/commits")
    ).names() == ["0", "1", "2"]
    # The third batch contains only a duplicate, so it creates no version directory.
    assert len(parquet_store.table(UNIQUE_EVENTS).folder.names()) == 2
    assert spark.conf.getAll == original_settings
    assert not spark.streams.active


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stored_events"):
        tables.read_table(spark, str(tmp_path), "stored_events")
