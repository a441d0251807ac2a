"""Helpers for comparing a job's output with that of its reference SQL."""

from __future__ import annotations

import inspect
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa

from tillflow.plans import discover_jobs


def find_jobs_with_sql() -> dict[str, tuple[Callable, str]]:
    """Return ``{name: (job, sql)}`` for every job whose module defines a matching ``*_SQL`` constant."""
    candidates = {
        name: (job, getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
        for name, job in discover_jobs().items()
    }
    return {name: (job, sql) for name, (job, sql) in candidates.items() if sql}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda f: pa.types.is_floating(f.type)
    )
    sort_keys = [(f.name, "ascending") for f in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for i, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(
                actual_value, expected_value
            ), f"{name}: {actual.slice(i, 1).to_pylist()} != {expected.slice(i, 1).to_pylist()}"


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
