"""Exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.logic import null_safe_join_condition
from tillflow.operators.ordered import with_window_columns, sum_preceding
from tillflow.workspace import materialize

# Buckets have a relative width of about 0.1%, so a group occupies at most several thousand of them.
_BUCKETS_PER_LOG_UNIT = 1024


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute the exact nearest-rank percentile of ``value_col`` for each group and ``percent``.

    Spark's ``percentile`` holds all distinct values of a group in one task. To avoid that, a first
    pass builds a log-scale histogram, and a second ranks only the values in buckets that contain a
    target rank. Null values are ignored.
    """
    numeric_value = F.col(value_col).cast("double")
    bucket = F.signum(numeric_value) * F.floor(
        F.log1p(F.abs(numeric_value)) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed_values = rows.filter(F.col(value_col).isNotNull()).select(
        *keys, value_col, bucket.cast("bigint").alias("bucket")
    )

    group_window = Window.partitionBy(*keys)
    target_buckets = materialize(
        bucketed_values.groupBy(*keys, "bucket")
        .agg(F.count("*").alias("n"))
        .withColumn("total", F.sum("n").over(group_window))
        .withColumn(
            "below", F.sum("n").over(group_window.orderBy("bucket")) - F.col("n")
        )
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn(
            "rank", F.expr("greatest((total * percent + 99) div 100, 1) - below")
        )
        .filter(F.col("rank").between(1, F.col("n")))
        .select(*keys, "bucket", "percent", "rank")
    )
    candidates = materialize(
        bucketed_values.alias("seen")
        .join(
            target_buckets.alias("wanted"),
            null_safe_join_condition("seen", "wanted", [*keys, "bucket"]),
        )
        .groupBy(*(f"seen.{key}" for key in keys), "percent", "rank", value_col)
        .agg(F.count("*").alias("n"))
    )
    ranked = with_window_columns(
        candidates, [*keys, "percent"], [value_col], below=sum_preceding(F.col("n"))
    )
    return ranked.filter("below < rank AND rank <= below + n").select(
        *keys, "percent", value_col
    )
