"""Multi-column predicates and hashes."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.time import FEED_TIME_FORMAT


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    return all_of(
        F.col(f"{left_alias}.{key}").eqNullSafe(F.col(f"{right_alias}.{key}"))
        for key in join_keys
    )


def hash_columns(columns: Iterable[Column | str]) -> Column:
    """Return a SHA-256 hex digest that matches across rows only if all ``columns`` are null-safe equal."""
    return F.sha2(
        F.to_json(F.struct(*columns), {"timestampNTZFormat": FEED_TIME_FORMAT}), 256
    )
