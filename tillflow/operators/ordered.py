"""Skew-tolerant window functions.

A standard window sorts each group in one task, which fails when one user or session holds a large
share of the table. ``with_window_columns`` splits skewed groups into slices of consecutive rows,
evaluates the window per slice, and combines the results using a one-row summary of each slice. The
result is exact; the sampled slice boundaries only affect how the work is distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillflow.functions.logic import null_safe_join_condition
from tillflow.functions.time import FEED_TIME_FORMAT
from tillflow.session import get_shuffle_partitions

# Groups with fewer rows than this setting are never split.
MIN_SLICE_ROWS_SETTING = "spark.tillflow.minSliceRows"
_MIN_SLICE_ROWS = 250_000

# Approximate cap on slice boundaries across all groups, which bounds the sample and broadcast sizes.
_MAX_SLICE_BOUNDARIES = 16_384
_SAMPLED_ROWS_PER_SLICE = 32

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class SlicedWindowFunction:
    """A window function that can be evaluated per slice and combined across slices.

    ``over`` applies the function over a window. ``summary`` aggregates a slice to one value, given
    the rows' sort keys. ``combine`` merges a row's result within its slice with the result of ``over``
    across the slice summaries, which is null for groups that were not split.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True, eq=False)
class _SliceBoundaries:
    """Slice start points: ``positions`` is a sorted array of ``count`` structs of group and sort keys."""

    positions: Column
    count: int
    in_cut_group: Column


def lag(value: Column) -> SlicedWindowFunction:
    """Return ``value`` from the previous row. It must be non-null; wrap nullable values in a struct."""
    return SlicedWindowFunction(
        value, lambda v, window: F.lag(v).over(window), F.max_by, F.coalesce
    )


def lead(value: Column) -> SlicedWindowFunction:
    """Return ``value`` from the next row. It must be non-null; wrap nullable values in a struct."""
    return SlicedWindowFunction(
        value, lambda v, window: F.lead(v).over(window), F.min_by, F.coalesce
    )


def sum_preceding(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the group's preceding rows, returning 0 if there are none."""
    return SlicedWindowFunction(
        value,
        lambda v, window: F.coalesce(
            F.sum(v).over(window.rowsBetween(*_PRECEDING_ROWS)), F.lit(0)
        ),
        lambda v, _: F.sum(v),
        lambda in_slice, cross_slice: in_slice + F.coalesce(cross_slice, F.lit(0)),
    )


def count_preceding() -> SlicedWindowFunction:
    """Return the row's zero-based position in its group."""
    return sum_preceding(F.lit(1))


def max_preceding(value: Column) -> SlicedWindowFunction:
    """Return the maximum ``value`` over the group's preceding rows, or null if there are none."""
    return SlicedWindowFunction(
        value,
        lambda v, window: F.max(v).over(window.rowsBetween(*_PRECEDING_ROWS)),
        lambda v, _: F.max(v),
        F.greatest,
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the whole group, treating nulls as 0."""
    return _group_aggregate(F.coalesce(value, F.lit(0)), F.sum)


def group_min(value: Column) -> SlicedWindowFunction:
    return _group_aggregate(value, F.min)


def group_max(value: Column) -> SlicedWindowFunction:
    return _group_aggregate(value, F.max)


def _group_aggregate(
    value: Column, aggregate: Callable[[Column], Column]
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value,
        lambda v, window: aggregate(v).over(window.rowsBetween(*_ALL_ROWS)),
        lambda v, _: aggregate(v),
        lambda in_slice, cross_slice: F.coalesce(cross_slice, in_slice),
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **window_functions: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and sorted ascending by ``order``.

    With no keys, the whole table is one group. Rows that tie on ``order`` stay in one slice, so end it
    with a unique column. ``rows`` is read more than once; materialize it if it is expensive to compute.
    """
    boundaries = _find_slice_boundaries(rows, keys, order)
    if boundaries is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: fn.over(fn.value, window) for name, fn in window_functions.items()}
        )

    sliced = _assign_slice_ids(rows, boundaries, keys, order)
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    cross_slice_results = (
        sliced.filter(boundaries.in_cut_group)
        .groupBy(*keys, "_slice")
        .agg(
            *(
                fn.summary(fn.value, F.struct(*order)).alias(name)
                for name, fn in window_functions.items()
            )
        )
        .withColumns(
            {
                name: fn.over(F.col(name), cross_slice_window)
                for name, fn in window_functions.items()
            }
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    slice_results = sliced.withColumns(
        {name: fn.over(fn.value, slice_window) for name, fn in window_functions.items()}
    )
    joined = slice_results.alias("own").join(
        F.broadcast(cross_slice_results).alias("carried"),
        null_safe_join_condition("own", "carried", [*keys, "_slice"]),
        "left",
    )
    return joined.select(
        *(f"own.{name}" for name in rows.columns),
        *(
            fn.combine(F.col(f"own.{name}"), F.col(f"carried.{name}")).alias(name)
            for name, fn in window_functions.items()
        ),
    )


def _find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries | None:
    """Estimate slice boundaries from a sample; return None if no group is large enough to split."""
    spark = rows.sparkSession
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    row_count = rows.count()
    if row_count <= min_slice_rows:
        return None
    rows_per_slice = max(
        min_slice_rows,
        row_count // min(4 * get_shuffle_partitions(spark), _MAX_SLICE_BOUNDARIES),
    )
    samples_per_slice = min(_SAMPLED_ROWS_PER_SLICE, rows_per_slice)
    group_hash = F.xxhash64(F.lit(0), *keys)
    boundaries = (
        rows.select(*keys, *order)
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(F.col("_rank") % samples_per_slice == 0)
        .agg(
            F.collect_list(F.struct(*keys, *order)).alias("cuts"),
            F.collect_set(group_hash).alias("groups"),
        )
    )
    # A JSON round trip makes the boundaries a single literal, identical for every consumer and task retry.
    options = {"timestampNTZFormat": FEED_TIME_FORMAT}
    boundaries_json, count, skewed_hashes = boundaries.select(
        F.to_json("cuts", options), F.size("cuts"), "groups"
    ).first()
    positions = F.sort_array(
        F.from_json(F.lit(boundaries_json), boundaries.schema["cuts"].dataType, options)
    )
    return (
        _SliceBoundaries(positions, count, group_hash.isin(skewed_hashes))
        if count
        else None
    )


def _assign_slice_ids(
    rows: DataFrame,
    boundaries: _SliceBoundaries,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``_slice``: the number of boundaries at or before the row (by binary search), or 0 in unsplit groups."""

    def search_step(offset: Column, stride: Column) -> Column:
        can_advance = F.get(boundaries.positions, offset + stride - 1) <= F.struct(
            *keys, *order
        )
        return F.when(can_advance, offset + stride).otherwise(offset)

    strides = [1 << bit for bit in reversed(range(boundaries.count.bit_length()))]
    slice_id = F.aggregate(F.lit(strides), F.lit(0), search_step)
    return rows.withColumn(
        "_slice", F.when(boundaries.in_cut_group, slice_id).otherwise(0)
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the group limit within each task before the shuffle, so large groups need no slicing.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )
