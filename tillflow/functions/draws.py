"""Deterministic pseudorandom values derived from a seed and a row number.

Unlike ``rand``, the values are stable across repartitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schemas import MONEY


@dataclass(frozen=True, eq=False)
class RowRandom:
    """Uniform random generator keyed by the row number ``row``. Different salts give independent values."""

    seed: int
    row: Column

    def below(self, salt: str, upper_bound: Column | int) -> Column:
        """Return a random integer in ``[0, upper_bound)``."""
        return F.pmod(
            F.xxhash64(F.lit(f"{self.seed}:{salt}"), self.row.cast("bigint")),
            upper_bound,
        )

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return (self.below(salt, high - low + 1) + low).cast("int")

    def one_of(self, salt: str, values: Sequence[str]) -> Column:
        return F.get(F.lit(list(values)), self.between(salt, 0, len(values) - 1))

    def amount(self, salt: str, low: int, high: int) -> Column:
        """Return a random amount with two decimal places between ``low`` and ``high``, inclusive."""
        return (
            self.between(salt, low * 100, high * 100).cast("decimal(10,0)") / 100
        ).cast(MONEY)

    def uuid(self, salt: str) -> Column:
        """Return a deterministic lowercase UUID in version 4 format."""
        digest = F.md5(F.concat(F.lit(f"{self.seed}:{salt}:"), self.row.cast("string")))
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
        )
