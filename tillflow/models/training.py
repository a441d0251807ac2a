"""Shared training utilities: a time-based holdout split and a binary classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.filesystem import HadoopPath
from tillflow.functions.time import duration
from tillflow.schemas import TIME
from tillflow.workspace import collect_as_literals, make_scratch_path


def get_holdout_cutoff(events: DataFrame, days: int) -> Column:
    """Return the start of the holdout period: midnight on the latest event's date, minus ``days``."""
    [last_midnight] = collect_as_literals(
        events.agg(F.max("timestamp").cast("date").cast(TIME))
    )
    return last_midnight - duration(days=days)


def with_predicted_probability(
    df: DataFrame, train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the predicted ``probability`` of ``label`` to ``df``.

    String features are hashed, so unseen values and nulls need no vocabulary or special handling.
    If the training data doesn't contain both classes, every row gets the smoothed base rate.
    """
    labelled = train_df.select(*feature_cols, label.cast("double").alias("label"))
    count, positives = labelled.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, count):
        return df.withColumn("probability", F.lit((positives + 1) / (count + 2)))

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=4096
    )
    estimator = LogisticRegression(
        regParam=0.01, tol=1e-4, maxIter=50, probabilityCol="odds"
    )
    model = _strip_training_summary(
        df.sparkSession, estimator.fit(hasher.transform(labelled))
    )
    scored = model.transform(hasher.transform(df))
    return scored.select(*df.columns, vector_to_array("odds")[1].alias("probability"))


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the Spark session, which can't be serialized for tasks once an ``Observation`` has been used.
    """
    scratch = HadoopPath(spark, make_scratch_path(spark, "model"))
    try:
        model.write().session(spark).save(scratch.path)
        return LogisticRegressionModel.read().session(spark).load(scratch.path)
    finally:
        scratch.remove()
