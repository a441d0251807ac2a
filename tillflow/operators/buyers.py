"""Buyer analytics: RFM scores and repeat purchase intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.measures import sum_money
from tillflow.functions.time import truncate_to_date
from tillflow.operators.percentiles import exact_percentiles
from tillflow.schemas import MONEY_TOTAL
from tillflow.workspace import materialize


def compute_rfm_scores(purchases: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 by quintile of recency, frequency and spend.

    A buyer strictly outranks at least 20% of buyers exactly when their value exceeds the 20th
    percentile, and so on. Twelve percentile thresholds therefore replace three global rankings.
    """
    buyers = materialize(
        purchases.groupBy("user_id").agg(
            F.max(F.unix_date(truncate_to_date("purchase_timestamp"))).alias(
                "last_day"
            ),
            F.count("*").alias("purchases"),
            sum_money("total_amount").alias("spend"),
        )
    )
    measures = {
        "recency_score": "last_day",
        "frequency_score": "purchases",
        "spend_score": "spend",
    }
    values = buyers.select(
        *(
            F.col(measure).cast(MONEY_TOTAL).alias(score)
            for score, measure in measures.items()
        )
    ).unpivot([], list(measures), "score", "value")
    thresholds = exact_percentiles(
        values, ["score"], "value", (20, 40, 60, 80)
    ).collect()

    def compute_score(name: str):
        exceeded = (
            (F.col(measures[name]) > row.value).cast("int")
            for row in thresholds
            if row.score == name
        )
        return sum(exceeded, F.lit(1)).alias(name)

    latest_day = buyers.agg(F.max("last_day")).scalar()
    return buyers.select(
        "user_id",
        (latest_day - F.col("last_day")).alias("recency_days"),
        "purchases",
        "spend",
        *map(compute_score, measures),
    )


def compute_repeat_intervals(purchases: DataFrame) -> DataFrame:
    """Count buyers and repeat buyers per category, and summarize the gaps between purchase dates.

    A repeat buyer has purchases on more than one day. The number of calendar days bounds both the
    rows per window partition and the distinct values in the median.
    """
    purchase_days = purchases.select(
        "product_category",
        "user_id",
        truncate_to_date("purchase_timestamp").alias("day"),
    ).distinct()
    buyer_window = Window.partitionBy("product_category", "user_id").orderBy("day")
    return (
        purchase_days.withColumns(
            {
                "day_no": F.row_number().over(buyer_window),
                "gap": F.datediff("day", F.lag("day").over(buyer_window)),
            }
        )
        .groupBy("product_category")
        .agg(
            F.count_if(F.col("day_no") == 1).alias("buyers"),
            F.count_if(F.col("day_no") == 2).alias("repeat_buyers"),
            F.count("gap").alias("intervals"),
            F.avg("gap").alias("mean_days"),
            F.median("gap").alias("median_days"),
        )
    )
