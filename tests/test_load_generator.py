import math
import uuid
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df, collect_sorted_rows
from tests.compare import run_sql
from tillflow.functions.time import time_literal
from tillflow.plans.load_tests import PRODUCT_CATALOG_SQL, synthetic_events
from tillflow.sources import synthetic


def test_synthetic_events_are_valid_and_uniformly_distributed(spark, sample_shop):
    events_pdf = (
        synthetic_events(spark, sample_shop)
        .toArrow()
        .to_pandas()
        .sort_values("event_no")
    )
    [feed_stats] = run_sql(
        "SELECT count(*) AS n, min(landed_at) AS start FROM raw_events", sample_shop
    ).to_pylist()
    catalog_pdf = run_sql(PRODUCT_CATALOG_SQL, sample_shop).to_pandas()
    n = feed_stats["n"]

    assert list(events_pdf.event_no) == list(range(n))
    assert list(events_pdf.timestamp) == [
        feed_stats["start"] + timedelta(milliseconds=10 * i) for i in range(n)
    ]
    assert not events_pdf.isna().any(axis=None)
    assert (
        len(events_pdf.merge(catalog_pdf, on=["product_id", "product_category"])) == n
    )
    assert events_pdf.product_id.nunique() > 0.95 * len(catalog_pdf)
    assert events_pdf.session_id.is_unique
    assert all(
        str(uuid.UUID(session_id, version=4)) == session_id
        for session_id in events_pdf.session_id
    )

    cardinalities = {
        "user_id": 50,
        "event_type": 5,
        "product_category": 5,
        "quantity": 5,
        "device": 3,
    }
    for columns, num_groups in [
        *(([column], k) for column, k in cardinalities.items()),
        (["event_type", "quantity"], 25),
    ]:
        counts = events_pdf.groupby(columns).size()
        assert len(counts) == num_groups
        assert (
            abs(counts - n / num_groups)
            < 5 * math.sqrt(n / num_groups * (1 - 1 / num_groups))
        ).all()
    for column, upper_bound in (("product_price", 1000), ("total_amount", 500)):
        values = events_pdf[column].astype(float)
        assert values.between(10, upper_bound).all()
        assert abs(values.mean() - (10 + upper_bound) / 2) < 5 * (
            upper_bound - 10
        ) / math.sqrt(12 * n)


def test_generated_events_depend_on_seed_but_not_partitioning(spark):
    def generate_rows(num_partitions, seed):
        event_numbers_df = spark.range(0, 200, numPartitions=num_partitions).toDF(
            "event_no"
        )
        timestamped_df = event_numbers_df.withColumn("timestamp", time_literal(at()))
        return collect_sorted_rows(
            synthetic.generate_events(
                timestamped_df,
                synthetic.create_sample_families(spark).repartition(num_partitions),
                seed,
            )
        )

    assert (
        generate_rows(1, seed=1) == generate_rows(7, seed=1) != generate_rows(1, seed=2)
    )


def test_generate_events_raises_without_products(spark):
    timestamped_df = spark.range(1).select(
        F.col("id").alias("event_no"), time_literal(at()).alias("timestamp")
    )
    with pytest.raises(ValueError, match="no products"):
        synthetic.generate_events(
            timestamped_df, make_df(spark, "product_families", [])
        )
