"""Hourly traffic forecasting."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.time import truncate_to_date, seconds_between
from tillflow.operators.traffic import count_hourly_events
from tillflow.workspace import materialize

# Sample weights decay exponentially with age, so the forecast level tracks the shop's growth.
_HALF_LIFE_HOURS = 21 * 24


def forecast_traffic(
    events: DataFrame, start: Column, hours: int = 7 * 24
) -> DataFrame:
    """Return forecast and actual event counts for the next ``hours``, per category seen before ``start``.

    A Poisson regression on hour of day and day of week models shop-wide seasonality, and the
    forecast is allocated by each category's share of traffic. This top-down approach lets
    low-volume categories use the seasonality learned from high-volume ones.
    """
    step = (seconds_between(start, F.col("hour")) / 3600).cast("bigint")
    counts = materialize(
        count_hourly_events(events).select(
            "product_category", step.alias("step"), "events"
        )
    )
    history = counts.filter(F.col("step") < 0)
    weight = F.pow(0.5, -F.col("step") / _HALF_LIFE_HOURS)
    hour = F.timestamp_add("HOUR", "step", start)

    weighted_events = F.sum(F.col("events") * weight)
    share = F.coalesce(
        F.try_divide("weighted", history.agg(weighted_events).scalar()), F.lit(0.0)
    )
    future_df = (
        history.groupBy("product_category")
        .agg(weighted_events.alias("weighted"))
        .withColumn("share", share)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))))
        .withColumn("hour", hour)
    )

    first_step = history.agg(F.min("step")).first()[0]
    if first_step is None:
        predictions = future_df.withColumn("prediction", F.lit(0.0))
    else:
        time_spine = events.sparkSession.range(first_step, 0).toDF("step")
        train_df = (
            time_spine.join(
                history.groupBy("step").agg(F.sum("events").alias("label")),
                "step",
                "left",
            )
            .fillna(0)
            .withColumns({"hour": hour, "weight": weight})
        )
        estimator = GeneralizedLinearRegression(
            family="poisson", weightCol="weight", regParam=0.01, tol=1e-3
        )
        model = estimator.fit(_with_calendar_features(materialize(train_df)))
        predictions = model.transform(_with_calendar_features(future_df))

    return predictions.join(counts, ["product_category", "step"], "left").select(
        "product_category",
        "hour",
        F.coalesce("events", F.lit(0)).alias("actual_events"),
        (F.col("prediction") * F.col("share")).alias("forecast_events"),
    )


def _with_calendar_features(df: DataFrame) -> DataFrame:
    hour_of_day = F.hour("hour")
    weekday = F.weekday(truncate_to_date("hour"))
    one_hot = F.transform(
        F.sequence(F.lit(0), F.lit(24 + 7 - 1)),
        lambda i: ((i == hour_of_day) | (i == weekday + 24)).cast("double"),
    )
    return df.withColumn("features", array_to_vector(one_hot))
