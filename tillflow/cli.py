"""The command line. Under ``spark-submit`` it uses the submitted session, otherwise a local one."""

from __future__ import annotations

import argparse
import inspect
import os
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import discover_jobs
from tillflow.session import get_cli_session
from tillflow.sinks.database import Database
from tillflow.sinks.files import EVENTS_PER_FILE, export_events
from tillflow.sinks.jdbc import JdbcStore
from tillflow.sinks.parquet import ROWS_PER_FILE, ParquetStore
from tillflow.sinks.shop import ShopTables
from tillflow.sinks.table import Store
from tillflow.sources.landing import read_landing
from tillflow.sources.synthetic import create_sample_families
from tillflow.sources.tables import read_table, register_views
from tillflow.streaming.control import JobFailed
from tillflow.streaming.generator import (
    LoadProfile,
    generate_files,
    get_next_file_number,
)
from tillflow.streaming.ingest import run_ingest

# Kept out of the arguments, which other users of the machine can see.
PASSWORD_ENV_VAR = "TILLFLOW_JDBC_PASSWORD"


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except JobFailed as failure:
        print(f"{failure}: {failure.__cause__}", file=sys.stderr)
        return 1
    except (AnalysisException, FileNotFoundError) as mistake:
        print(mistake, file=sys.stderr)
        return 2
    except KeyboardInterrupt:
        return 130
    return 0


def ingest(arguments: argparse.Namespace) -> None:
    """Stream a folder of CSV files into the shop's tables."""
    spark = get_cli_session()
    run_ingest(
        spark,
        arguments.input,
        arguments.checkpoints,
        _create_store(spark, arguments),
        arguments.time_limit,
        until_drained=arguments.until_drained,
        files_per_batch=arguments.files_per_batch,
        strict_header=arguments.strict_header,
        log_stats=arguments.log_stats,
        summarise_users=arguments.user_summary,
    )


def backfill(arguments: argparse.Namespace) -> None:
    """Rebuild the shop's tables from all files in a folder."""
    spark = get_cli_session()
    feed = read_landing(spark, arguments.input, strict_header=arguments.strict_header)
    ShopTables(_create_store(spark, arguments)).rebuild(feed)


def compact(arguments: argparse.Namespace) -> None:
    """Merge the small files in a Parquet store, also while a job writes it, and list the folders left over."""
    for table in ShopTables(ParquetStore(get_cli_session(), arguments.store)).all:
        table.compact(arguments.rows_per_file)
        for folder in table.superseded_folders():
            print(folder)


def lookup(arguments: argparse.Namespace) -> None:
    """Give the events or purchases of a span of event time, reading only its dates."""
    table = getattr(
        ShopTables(_create_store(get_cli_session(), arguments)), arguments.table
    )
    _write_or_show(table.between(arguments.after, arguments.until), arguments)


def export(arguments: argparse.Namespace) -> None:
    """Write the stored events to CSV files in the feed's format."""
    events = ShopTables(_create_store(get_cli_session(), arguments)).events.read()
    export_events(events, arguments.output, arguments.events_per_file)


def generate(arguments: argparse.Namespace) -> None:
    """Feed a folder with files of invented events."""
    spark = get_cli_session()
    families = (
        read_table(spark, arguments.data, "product_families")
        if arguments.data
        else create_sample_families(spark)
    )
    first = get_next_file_number(spark, arguments.output)
    profile = LoadProfile(
        start=datetime.now(UTC).replace(tzinfo=None),
        start_file_no=first,
        events_per_file=arguments.events_per_file,
        seconds_per_file=arguments.seconds_per_file,
        files_per_batch=arguments.files_per_batch,
        real_time=not arguments.no_wait,
        seed=arguments.seed,
    )
    up_to = None if arguments.files is None else first + arguments.files
    generate_files(families, arguments.output, profile, up_to)


def jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")


def run(arguments: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of tables."""
    _write_or_show(
        discover_jobs()[arguments.job](get_cli_session(), arguments.data), arguments
    )


def sql(arguments: argparse.Namespace) -> None:
    """Query the tables that ingest wrote, or a folder of tables."""
    spark = get_cli_session()
    if arguments.data:
        register_views(spark, arguments.data)
    else:
        ShopTables(_create_store(spark, arguments)).register_views()
    _write_or_show(spark.sql(arguments.query), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillflow", description="Load, check and analyse shop events."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        return sub

    sub = command(ingest)
    _add_input_args(sub)
    _add_store_args(sub)
    sub.add_argument(
        "--checkpoints", required=True, help="folder in which progress is recorded"
    )
    sub.add_argument(
        "--files-per-batch", type=_positive, help="default: as many as suit the cluster"
    )
    sub.add_argument(
        "--log-stats",
        action="store_true",
        help="also keep every change of an hourly total",
    )
    sub.add_argument(
        "--user-summary", action="store_true", help="also keep each user's totals"
    )
    ending = sub.add_mutually_exclusive_group()
    ending.add_argument(
        "--time-limit", type=_positive, metavar="SECONDS", help="default: run for ever"
    )
    ending.add_argument(
        "--until-drained", action="store_true", help="stop when no file is waiting"
    )

    sub = command(backfill)
    _add_input_args(sub)
    _add_store_args(sub)

    sub = command(compact)
    sub.add_argument("--store", required=True, help="folder of Parquet tables")
    sub.add_argument("--rows-per-file", type=_positive, default=ROWS_PER_FILE)

    sub = command(lookup)
    sub.add_argument("table", choices=["events", "purchases"])
    sub.add_argument(
        "--after",
        required=True,
        type=_utc_time,
        metavar="TIME",
        help="ISO-8601; left out",
    )
    sub.add_argument(
        "--until",
        required=True,
        type=_utc_time,
        metavar="TIME",
        help="ISO-8601; included",
    )
    _add_store_args(sub)
    _add_output_args(sub)

    sub = command(export)
    _add_store_args(sub)
    sub.add_argument("--output", required=True, help="folder to add the files to")
    sub.add_argument("--events-per-file", type=_positive, default=EVENTS_PER_FILE)

    sub = command(generate)
    sub.add_argument("--output", required=True, help="landing folder")
    sub.add_argument(
        "--files", type=_positive, help="how many to add; default: go on for ever"
    )
    sub.add_argument(
        "--events-per-file", type=_positive, default=LoadProfile.events_per_file
    )
    sub.add_argument(
        "--seconds-per-file", type=float, default=LoadProfile.seconds_per_file
    )
    sub.add_argument(
        "--files-per-batch", type=_positive, default=LoadProfile.files_per_batch
    )
    sub.add_argument("--no-wait", action="store_true", help="write as fast as possible")
    sub.add_argument("--seed", type=int, default=LoadProfile.seed)
    sub.add_argument(
        "--data", help="folder with product_families; default: a small sample catalog"
    )

    command(jobs)

    sub = command(run)
    sub.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="JOB",
        help="see the jobs command",
    )
    sub.add_argument("--data", required=True, help="folder of tables")
    _add_output_args(sub)

    sub = command(sql)
    sub.add_argument("query")
    _add_store_args(sub).add_argument("--data", help="folder of tables")
    _add_output_args(sub)
    return parser


def _add_input_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="landing folder")
    parser.add_argument(
        "--strict-header", action="store_true", help="fail on a file with other columns"
    )


def _add_store_args(parser: argparse.ArgumentParser):
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--store", help="folder of Parquet tables")
    where.add_argument(
        "--jdbc-url", help=f"database; its password is read from ${PASSWORD_ENV_VAR}"
    )
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-schema", default=Database.schema)
    parser.add_argument(
        "--jdbc-connections",
        type=_positive,
        default=Database.max_connections,
        help="per table",
    )
    parser.add_argument(
        "--jdbc-batch-rows",
        type=_positive,
        help="rows per INSERT batch; default: by table",
    )
    return where


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the whole result as Parquet")
    parser.add_argument(
        "--show",
        type=_positive,
        default=20,
        metavar="ROWS",
        help="rows to print otherwise",
    )


def _positive(text: str) -> int:
    if not text.isdigit() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _create_store(spark: SparkSession, arguments: argparse.Namespace) -> Store:
    if arguments.store:
        return ParquetStore(spark, arguments.store)
    password = os.environ.get(PASSWORD_ENV_VAR)
    login = (arguments.jdbc_url, arguments.jdbc_user, password, arguments.jdbc_schema)
    return JdbcStore(
        spark, Database(*login, arguments.jdbc_connections, arguments.jdbc_batch_rows)
    )


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=60)
