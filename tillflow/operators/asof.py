"""As-of join that matches each row to the nearest event in time without generating candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.time import EPOCH, time_literal
from tillflow.operators.ordered import max_preceding, with_window_columns


def asof_join(
    df: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    *,
    forward: bool = False,
    inclusive: bool = True,
    within: Column | None = None,
) -> DataFrame:
    """Add ``match``: the latest event with the same ``join_keys`` at or before the row's ``time_col``.

    ``events`` contains the join keys, ``timestamp`` and any value columns. ``match`` is a struct of
    its non-key columns, or null if no event matches. Timestamp ties are broken by the greatest values.
    ``forward`` selects the earliest event at or after the row's time instead, ``inclusive=False``
    excludes exact timestamp matches, and ``within`` is the maximum allowed time difference.

    Both sides are unioned into one timeline per key, so the cost is linear in the input size.
    """

    def build_sort_key(column: str) -> Column:
        since_epoch = F.col(column) - time_literal(EPOCH)
        return (-since_epoch if forward else since_epoch).alias("_place")

    value_cols = [
        name for name in events.columns if name not in (*join_keys, "timestamp")
    ]
    right_df = events.dropna(subset=[*join_keys, "timestamp"]).select(
        *join_keys,
        build_sort_key("timestamp"),
        F.lit(-1 if inclusive else 1).alias("_turn"),
        F.xxhash64("timestamp", *value_cols).alias("_spread"),
        F.struct("timestamp", *value_cols).alias("_event"),
    )
    left_df = df.select(
        "*",
        build_sort_key(time_col),
        F.lit(0).alias("_turn"),
        F.xxhash64(*df.columns).alias("_spread"),
    )
    timeline = with_window_columns(
        left_df.unionByName(right_df, allowMissingColumns=True),
        join_keys,
        ["_place", "_turn", "_spread"],
        _nearest=max_preceding(
            F.when(F.col("_turn") != 0, F.struct("_place", "_event"))
        ),
    )
    match = F.col("_nearest._event")
    if within is not None:
        match = F.when(F.col("_place") - F.col("_nearest._place") <= within, match)
    return timeline.filter(F.col("_turn") == 0).select(
        *df.columns, match.alias("match")
    )
