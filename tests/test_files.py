"""Tests for landing directories, archives, exports and recovered files. Malformed lines are synthetic."""

import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df, collect_sorted_rows, make_stored_event
from tillflow.schemas import EVENT_FIELDS, FEED_HEADER
from tillflow.sinks.files import export_events, publish_files, read_exported_events


def read_visible_files(directory: Path) -> dict[str, str]:
    paths = (
        path
        for path in directory.rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return {path.name: path.read_bytes().decode() for path in paths}


def test_export_limits_rows_per_file_writes_headers_and_never_overwrites(
    spark, tmp_path
):
    events_df = make_df(
        spark, "stored_events", [make_stored_event(quantity=None) for _ in range(50)]
    )
    export_events(events_df, str(tmp_path), events_per_file=7)
    initial_files = read_visible_files(tmp_path)
    export_events(events_df.limit(1), str(tmp_path))
    export_events(events_df.limit(0), str(tmp_path))
    all_files = read_visible_files(tmp_path)

    assert initial_files.items() < all_files.items()
    assert len(all_files) == len(initial_files) + 1
    for text in all_files.values():
        header, *lines = text.splitlines()
        assert header == FEED_HEADER
        assert 1 <= len(lines) <= 7
        assert lines[0].startswith(
            "u1,view,Atlas_1,Books,12.50,,2026-01-27T10:05:00.000000,"
        )
    assert read_exported_events(spark, str(tmp_path)).count() == 51


def test_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        " a ",
        " ",
        "a,b",
        '"',
        '""',
        'a"b',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "\\",
        '\\"',
        "#a",
        "\t",
        "null",
        "ぬ",
    ]
    events_df = make_df(
        spark,
        "stored_events",
        [make_stored_event(user_id=text, country=text) for text in texts],
    )
    export_events(events_df, str(tmp_path))
    assert collect_sorted_rows(
        read_exported_events(spark, str(tmp_path))
    ) == collect_sorted_rows(events_df, *EVENT_FIELDS)


def test_large_export_is_split_across_directories_without_sidecar_files(
    spark, tmp_path
):
    template_df = make_df(spark, "stored_events", [make_stored_event()]).drop(
        "quantity"
    )
    events_df = (
        spark.range(8400, numPartitions=8)
        .selectExpr("int(id) AS quantity")
        .crossJoin(F.broadcast(template_df))
    )
    export_events(events_df, str(tmp_path), events_per_file=1)

    files_per_dir = Counter(
        path.parent for path in tmp_path.rglob("*") if path.is_file()
    )
    assert files_per_dir.total() == 8400 and max(files_per_dir.values()) <= 1000
    assert sorted(
        collect_sorted_rows(read_exported_events(spark, str(tmp_path)), "quantity")
    ) == [(n,) for n in range(8400)]


def test_failed_export_leaves_no_visible_files(spark, tmp_path):
    template_df = make_df(spark, "stored_events", [make_stored_event()]).drop(
        "quantity"
    )
    failing_df = spark.range(800, numPartitions=16).selectExpr(
        "if(id < 799, int(id), raise_error('broken')) AS quantity"
    )
    with pytest.raises(Exception, match="broken"):
        export_events(
            failing_df.crossJoin(F.broadcast(template_df)),
            str(tmp_path),
            events_per_file=7,
        )
    assert not list(tmp_path.glob("[!.]*"))


def test_export_content_matches_on_local_and_hadoop_only_filesystems(spark, tmp_path):
    texts = [" a ", "", None, "#a", 'a,"b"', "a\r\nb", "\r", "ぬ", ' "\n' * 30_000]
    events_df = make_df(
        spark,
        "stored_events",
        [make_stored_event(user_id=text, country=text) for text in texts],
    )
    local_dir = tmp_path / "a disk ü%20"
    viewfs_dir = tmp_path / "store"
    viewfs_dir.mkdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./out", viewfs_dir.as_uri()
    )
    expected = collect_sorted_rows(events_df.replace("", None), *EVENT_FIELDS)
    for output_dir in (str(local_dir), "viewfs://exports/out/events"):
        export_events(events_df, output_dir, events_per_file=1)
        assert collect_sorted_rows(read_exported_events(spark, output_dir)) == expected
    assert sorted(read_visible_files(local_dir).values()) == sorted(
        read_visible_files(viewfs_dir).values()
    )


def test_publish_preserves_content_and_never_overwrites(spark, tmp_path):
    output_dir = tmp_path / "with space and ü"

    def publish(text_by_name):
        rows = [{"name": name, "text": text} for name, text in text_by_name.items()]
        publish_files(
            make_df(spark, {"name": "string", "text": "string"}, rows), str(output_dir)
        )

    publish({"a.csv": "ü\r\n", "sub/empty.csv": ""})
    publish({"a.csv": "other", "b.csv": "new"})
    assert read_visible_files(output_dir) == {
        "a.csv": "ü\r\n",
        "empty.csv": "",
        "b.csv": "new",
    }
    with pytest.raises(Exception, match="leads out of"):
        publish({"../escaped.csv": ""})
