"""Builders for small test tables. All names, ids and malformed lines are synthetic."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillflow.operators.ordered import MIN_SLICE_ROWS_SETTING
from tillflow.schemas import EVENT_FIELDS, FEED_HEADER, to_ddl
from tillflow.sources.tables import TABLES

DAY = datetime(2026, 1, 27)

# Force even tiny groups to be split into slices, as very large groups are on a cluster.
SMALL_SLICE_CONF = {MIN_SLICE_ROWS_SETTING: "4", "spark.sql.shuffle.partitions": "8"}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (10, 12, 20)
    },
}

_id_counter = itertools.count(1)


def at(time_of_day: str = "00:00", day: int = 0) -> datetime:
    """Return the timestamp at ``time_of_day``, ``day`` days after the base date ``DAY``."""
    return datetime.fromisoformat(f"{DAY.date()}T{time_of_day}") + timedelta(days=day)


def session(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012d}"


def make_raw_event(**overrides) -> dict:
    """Build a ``raw_events`` row from defaults that are valid for every table, then apply ``overrides``."""
    row = {
        "file_id": 1,
        "line_no": next(_id_counter),
        "landed_at": at("12:00"),
        "user_id": "u1",
        "event_type": "purchase",
        "product_id": "Atlas_1",
        "product_category": "Books",
        "product_price": 12.5,
        "quantity": 2,
        "timestamp": at("10:05:00.123456"),
        "session_id": session(1),
        "device": "mobile",
        "country": "NA",
        "total_amount": 10.0,
        **overrides,
    }
    if isinstance(row["timestamp"], datetime):
        row["timestamp"] = row["timestamp"].isoformat()
    return row


def make_stored_event(**overrides) -> dict:
    """Build a ``stored_events`` row."""
    return {
        **{
            name: value
            for name, value in make_raw_event().items()
            if name in EVENT_FIELDS
        },
        "event_id": next(_id_counter),
        "event_type": "view",
        "timestamp": at("10:05"),
        "product_price": Decimal("12.50"),
        "total_amount": Decimal("10.00"),
        "created_at": at("10:06"),
        "processed_at": at("10:06"),
        **overrides,
    }


def make_stored_purchase(**overrides) -> dict:
    """Build a ``stored_purchases`` row."""
    event = make_stored_event()
    row = {
        **event,
        "purchase_id": event["event_id"],
        "purchase_timestamp": event["timestamp"],
        **overrides,
    }
    return {name: row[name] for name in TABLES["stored_purchases"]}


def make_csv_line(fields=EVENT_FIELDS, **overrides) -> str:
    """Format a ``make_raw_event`` row as a CSV line. Values are not escaped, so the caller must handle quoting."""
    row = make_raw_event(**overrides)
    return ",".join("" if row.get(name) is None else str(row[name]) for name in fields)


def csv_text(*lines: str, header: str = FEED_HEADER, ending: str = "\n") -> str:
    return "".join(line + ending for line in (header, *lines))


def make_csv_file_row(text: str, **overrides) -> dict:
    """Build a ``csv_files`` row."""
    file_id = overrides.pop("file_id", None) or next(_id_counter)
    path = f"in/events_batch_{file_id:05d}.csv"
    return {
        "file_id": file_id,
        "file_path": path,
        "modified_at": at("12:00"),
        "csv_text": text,
        **overrides,
    }


def make_arrow_table(columns: dict[str, str], rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    )


def make_df(spark, columns: str | dict[str, str], rows: list[dict]):
    """Create a DataFrame. ``columns`` is a name-to-type mapping or the name of a shop table whose schema to use."""
    columns = TABLES[columns] if isinstance(columns, str) else columns
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def write_shop_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all shop tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, nulls first."""
    rows = (tuple(row) for row in df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
