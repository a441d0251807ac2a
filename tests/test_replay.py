"""Tests that a resumed replay emits exactly the files that have not yet landed."""

import pytest
from pyspark.sql import functions as F

from tests.builders import make_csv_file_row, make_csv_line, csv_text, make_df
from tillflow.sources.replay import Replay, land_files


@pytest.fixture
def files(spark):
    file_contents = ["", *[csv_text(make_csv_line())] * 2]
    return make_df(
        spark,
        "csv_files",
        [
            make_csv_file_row(content, file_id=n)
            for n, content in enumerate(file_contents, 1)
        ],
    )


def test_landed_batch_without_id_table_is_not_replayed(files, tmp_path):
    land_files(files.filter("file_id < 3"), str(tmp_path / "landed" / "000000000_1"))
    assert list(Replay.of_files(files, F.col("file_id"), str(tmp_path)).waves()) == [
        "3"
    ]
    assert Replay.of_files(files, F.col("file_id"), str(tmp_path)).waves_left == 0
