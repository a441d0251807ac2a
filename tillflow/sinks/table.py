"""Storage-agnostic table interfaces and write helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from tillflow.functions.logic import null_safe_join_condition
from tillflow.schemas import TableSpec

# When writing to a keyed table, a row with this column set to true deletes the row with the same key.
TOMBSTONE_COLUMN = "_removed"


class LoadId(NamedTuple):
    """An idempotency key that lets a table detect a replayed write.

    ``batch_no`` increases with each load from a ``writer``. Streams use their query ID as the writer,
    because batch numbers restart with a new checkpoint.
    """

    writer: str
    batch_no: int = 0

    def __str__(self) -> str:
        return f"{self.writer}/{self.batch_no}"


class Table(Protocol):
    """A table with atomic writes."""

    spec: TableSpec

    def write(self, rows: DataFrame, load_id: LoadId | None = None) -> None:
        """Append ``rows``, unless ``load_id`` has already been committed.

        If the table has a key, the write is an upsert and ``rows`` must be unique on that key.
        """

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""

    def read(self) -> DataFrame:
        """Return the table's rows."""

    def between(self, after: datetime, until: datetime) -> DataFrame:
        """Return rows whose time column is in ``(after, until]``, without a full table scan."""

    def lookup(self, keys: DataFrame) -> AbstractContextManager[DataFrame]:
        """Yield the rows matching ``keys`` on the table's lookup columns, valid within the ``with`` block."""


class Store(Protocol):
    def table(self, spec: TableSpec) -> Table:
        """Return the table described by ``spec``, which is empty if it is new."""

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint directory that tracks the job's loads into this store."""


def insert_missing_rows(
    table: Table, rows: DataFrame, join_keys: Sequence[str]
) -> None:
    """Insert rows whose ``join_keys`` are not yet in the table, so reloading an input adds only its new rows."""
    existing = table.read().select(*join_keys).alias("held")
    table.write(
        rows.alias("offered").join(
            existing,
            null_safe_join_condition("offered", "held", join_keys),
            "left_anti",
        )
    )


def for_each_table(
    writes: Sequence[tuple[Table, DataFrame]],
    write_fn: Callable[[Table, DataFrame], None],
) -> None:
    """Write to all tables concurrently, since small writes are latency-bound.

    The writes inherit the caller's job group, so stopping a stream cancels them. Any failure is
    raised only after all writes have finished.
    """
    first, *remaining = writes
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(rows.sparkSession)(write_fn), table, rows
            )
            for table, rows in remaining
        ]
        write_fn(*first)
    for future in futures:
        future.result()
