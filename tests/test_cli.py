import os

import pytest

from tests.builders import collect_sorted_rows
from tillflow.cli import main


def test_generate_ingest_and_query(spark, tmp_path):
    landing_dir, store_dir, result_dir = (
        str(tmp_path / name) for name in ("landing", "store", "result")
    )
    ingest_args = [
        "ingest",
        "--input",
        landing_dir,
        "--store",
        store_dir,
        "--checkpoints",
        str(tmp_path / "progress"),
    ]
    for _ in range(2):
        assert (
            main(
                [
                    "generate",
                    "--output",
                    landing_dir,
                    "--files",
                    "2",
                    "--events-per-file",
                    "25",
                    "--no-wait",
                ]
            )
            == 0
        )
        assert main([*ingest_args, "--until-drained"]) == 0
    query = """SELECT count(DISTINCT session_id) AS events,
                      count_if(event_type = 'purchase') - (SELECT count(*) FROM purchases) AS difference,
                      (SELECT sum(event_count) FROM event_stats_hourly) AS counted
               FROM events"""
    assert main(["sql", query, "--store", store_dir, "--output", result_dir]) == 0
    assert collect_sorted_rows(spark.read.parquet(result_dir)) == [(100, 0, 100)]

    assert (
        main(
            [
                "run",
                "purchases_consistency_audit",
                "--data",
                store_dir,
                "--output",
                f"{result_dir}-audit",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{result_dir}-audit").isEmpty()


def test_failed_ingest_reports_invalid_file(spark, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "other.csv").write_text("some,other,columns\n1,2,3\n")
    path_args = [
        f"--{option}={tmp_path / name}"
        for option, name in (("input", "landing"), ("store", "s"))
    ]
    assert (
        main(
            [
                "ingest",
                *path_args,
                f"--checkpoints={tmp_path}/c",
                "--strict-header",
                "--until-drained",
            ]
        )
        == 1
    )
    assert "other.csv" in capsys.readouterr().err


def test_jobs_are_listed_and_run_by_name(spark, odd_shop, capsys):
    assert main(["jobs"]) == 0
    assert "table_counts" in capsys.readouterr().out
    assert main(["run", "table_counts", "--data", odd_shop]) == 0
    assert "stored_purchases" in capsys.readouterr().out
    assert (
        main(["sql", "SELECT max(id_prefix) FROM product_families", "--data", odd_shop])
        == 0
    )
    assert "Tray" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", odd_shop])
