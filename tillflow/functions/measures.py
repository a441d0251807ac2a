"""Column expressions for monetary and count metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schemas import MONEY, MONEY_TOTAL, PURCHASE


def round_to_cents(column: str) -> Column:
    """Round an amount's decimal representation half up (1.005 becomes 1.01); return null on NaN or overflow.

    Summing decimals rather than doubles makes totals independent of row order.
    """
    return F.col(column).try_cast(MONEY)


def is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0 if it has no non-null values."""
    return sum_or_zero(amount).cast(MONEY_TOTAL)


def purchase_count() -> Column:
    """Count the purchase events in a group."""
    return F.count_if(is_event_type(PURCHASE))


def purchase_revenue() -> Column:
    """Sum the purchase amounts in a group. Other event types also have amounts and must be excluded."""
    return sum_money(F.when(is_event_type(PURCHASE), round_to_cents("total_amount")))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
