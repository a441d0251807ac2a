"""Tests that models outperform simple baselines on a holdout period without data leakage."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.builders import at, make_df, collect_sorted_rows, session, make_stored_event
from tests.compare import run_sql
from tillflow.functions.time import time_literal
from tillflow.models.churn import predict_churn
from tillflow.models.forecast import forecast_traffic
from tillflow.models.propensity import predict_purchases
from tillflow.models.recommendations import recommend_products
from tillflow.models.segments import segment_users
from tillflow.plans import learning
from tillflow.sources.tables import read_table


@pytest.fixture(params=["sample_shop", "large_sample_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def observed_session(spark):
    """Return a SparkSession that has collected Observation metrics, as every Parquet table load does."""
    spark_session = spark.newSession()
    spark_session.range(1).observe(Observation(), F.count("*")).collect()
    return spark_session


def load_events_pdf(shop):
    return run_sql(
        "SELECT * FROM stored_events ORDER BY timestamp, event_id", shop
    ).to_pandas()


def days_before_end(events_pdf, days):
    return events_pdf.timestamp.max().normalize() - pd.Timedelta(days=days)


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_purchase_propensity_meets_auc_threshold_on_holdout(spark, shop):
    events_pdf = load_events_pdf(shop).dropna(subset="session_id")
    first_events_pdf = events_pdf.drop_duplicates("session_id")
    later_events_pdf = events_pdf.drop(first_events_pdf.index)
    result_pdf = learning.purchase_propensity(spark, shop).toArrow().to_pandas()

    assert sorted(result_pdf.session_id) == sorted(
        first_events_pdf[
            first_events_pdf.timestamp >= days_before_end(events_pdf, 13)
        ].session_id
    )
    assert (
        result_pdf.purchased
        == result_pdf.session_id.isin(
            later_events_pdf[later_events_pdf.event_type == "purchase"].session_id
        )
    ).all()
    assert result_pdf.probability.between(0, 1).all()
    assert roc_auc(result_pdf.purchased, result_pdf.probability) >= 0.65


def test_predict_purchases_works_in_spark_session_with_observed_metrics(
    observed_session,
):
    rows = [
        make_stored_event(session_id=session(n), timestamp=at("10:00", day=n))
        for n in range(3)
    ]
    rows.append(
        make_stored_event(
            session_id=session(0), timestamp=at("10:05"), event_type="purchase"
        )
    )
    [prediction] = predict_purchases(
        make_df(observed_session, "stored_events", rows), time_literal(at(day=2))
    ).collect()
    assert (
        prediction.session_id == session(2)
        and not prediction.purchased
        and 0 < prediction.probability < 1
    )


def test_purchase_propensity_has_no_leakage_from_session_start_onward(
    spark, sliced, odd_shop
):
    history_df = read_table(spark, odd_shop, "stored_events")
    session_starts = [
        make_stored_event(
            user_id="guest", session_id=session(20), timestamp=at("10:00", day=200)
        ),
        make_stored_event(
            user_id="guest", session_id=session(21), timestamp=at("10:05", day=200)
        ),
        make_stored_event(
            user_id="new",
            session_id=session(22),
            timestamp=at(day=200),
            device=None,
            product_price=None,
        ),
    ]
    purchases = [
        make_stored_event(
            user_id="guest",
            session_id=session(n),
            timestamp=at("10:05", day=200),
            event_type="purchase",
        )
        for n in (8, 20, 21)
    ]

    def predict(rows):
        events_df = history_df.unionByName(make_df(spark, "stored_events", rows))
        return collect_sorted_rows(
            predict_purchases(events_df, time_literal(at(day=200)))
        )

    without_purchases = predict(session_starts)
    with_purchases = predict(session_starts + purchases)
    assert [row[1] for row in without_purchases + with_purchases] == [
        False,
        False,
        False,
        True,
        True,
        False,
    ]
    assert [row[2] for row in with_purchases] == pytest.approx(
        [row[2] for row in without_purchases]
    )
    assert all(0 < row[2] < 1 for row in without_purchases)


def test_churn_prediction_meets_auc_threshold_on_holdout(spark, shop):
    events_pdf = load_events_pdf(shop)
    is_before_cutoff = events_pdf.timestamp < days_before_end(events_pdf, 13)
    result_pdf = learning.churn_prediction(spark, shop).toArrow().to_pandas()

    assert sorted(result_pdf.user_id) == sorted(
        events_pdf[is_before_cutoff].user_id.unique()
    )
    assert (
        result_pdf.churned
        != result_pdf.user_id.isin(events_pdf[~is_before_cutoff].user_id)
    ).all()
    assert result_pdf.probability.between(0, 1).all()
    assert roc_auc(result_pdf.churned, result_pdf.probability) >= 0.75


def test_churn_and_traffic_predictions_ignore_holdout_data(spark, sample_shop):
    events_df = read_table(spark, sample_shop, "stored_events")
    cutoff = time_literal(days_before_end(load_events_pdf(sample_shop), 13))
    for predict in (predict_churn, forecast_traffic):
        with_holdout = collect_sorted_rows(predict(events_df, cutoff))
        without_holdout = collect_sorted_rows(
            predict(events_df.where(F.col("timestamp") < cutoff), cutoff)
        )
        assert [row[-1] for row in with_holdout] == pytest.approx(
            [row[-1] for row in without_holdout]
        )


def test_churn_and_traffic_predictions_handle_single_historical_event(spark):
    events_df = make_df(
        spark, "stored_events", [make_stored_event(timestamp=at("23:30"))]
    )
    cutoff = time_literal(at(day=1))
    assert collect_sorted_rows(predict_churn(events_df, cutoff)) == [("u1", True, 0.5)]
    forecasts = [
        value
        for (value,) in collect_sorted_rows(
            forecast_traffic(events_df, cutoff), "forecast_events"
        )
    ]
    assert forecasts == pytest.approx([1] * 168, abs=0.01)


def test_forecast_outperforms_mean_baseline(spark, shop):
    events_pdf = load_events_pdf(shop).assign(
        hour=lambda pdf: pdf.timestamp.dt.floor("h")
    )
    cutoff = days_before_end(events_pdf, 7)
    training_hours = (cutoff - events_pdf.hour.min()) / pd.Timedelta(hours=1)
    baseline = (
        events_pdf[events_pdf.hour < cutoff].groupby("product_category").size()
        / training_hours
    )
    actual = events_pdf.groupby(["product_category", "hour"]).size()
    result_pdf = learning.hourly_demand_forecast(spark, shop).toArrow().to_pandas()
    forecast_keys = list(zip(result_pdf.product_category, result_pdf.hour))

    assert sorted(forecast_keys) == sorted(
        (c, h)
        for c in baseline.index
        for h in pd.date_range(cutoff, periods=168, freq="h")
    )
    assert list(result_pdf.actual_events) == [
        actual.get(key, 0) for key in forecast_keys
    ]
    assert (
        np.isfinite(result_pdf.forecast_events) & (result_pdf.forecast_events >= 0)
    ).all()
    errors = result_pdf.actual_events - result_pdf.forecast_events
    baseline_errors = result_pdf.actual_events - result_pdf.product_category.map(
        baseline
    )
    assert (errors**2).sum() < (baseline_errors**2).sum()


def test_segments_have_low_within_cluster_variance(spark, shop):
    events_pdf = load_events_pdf(shop)
    counts_pdf = pd.crosstab(events_pdf.user_id, events_pdf.event_type)[
        ["view", "wishlist", "add_to_cart", "purchase"]
    ]
    counts_pdf["days"] = events_pdf.timestamp.dt.date.groupby(
        events_pdf.user_id
    ).nunique()
    result_pdf = (
        learning.user_segments(spark, shop)
        .toArrow()
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )
    segments = result_pdf.pop("segment").to_numpy()
    features = np.log1p(counts_pdf.to_numpy())
    centroids = np.array([features[segments == n].mean(axis=0) for n in range(5)])

    assert (result_pdf.to_numpy() == counts_pdf.to_numpy()).all()
    assert set(segments) == set(range(5))
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95


@pytest.mark.parametrize("distinct_points", [1, 3, 5, 6])
def test_segment_count_is_capped_by_distinct_points(spark, distinct_points):
    events = [
        make_stored_event(user_id=f"{n}{suffix}")
        for n in range(distinct_points)
        for suffix in "ab"
        for _ in range(3**n)
    ]
    segments = set(
        collect_sorted_rows(
            segment_users(make_df(spark, "stored_events", events)), "views", "segment"
        )
    )
    assert len(segments) == distinct_points
    assert {segment for _, segment in segments} == set(range(min(distinct_points, 5)))


def test_recommendations_outperform_popularity_baseline(spark, shop):
    events_pdf = load_events_pdf(shop)
    is_before_cutoff = events_pdf.timestamp < days_before_end(events_pdf, 13)
    seen_by_user = events_pdf[is_before_cutoff].groupby("user_id").product_id.agg(set)
    holdout_pairs = set(
        zip(
            events_pdf[~is_before_cutoff].user_id,
            events_pdf[~is_before_cutoff].product_id,
        )
    )
    user_counts = Counter(product for products in seen_by_user for product in products)
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline_pairs = {
        (user, product)
        for user, seen in seen_by_user.items()
        for product in [p for p in popular_products[: len(seen) + 10] if p not in seen][
            :10
        ]
    }
    result = collect_sorted_rows(learning.product_recommendations(spark, shop))
    recommended_pairs = {(user, product) for user, _, product in result}

    assert [row[:2] for row in result] == sorted(
        (user, rank) for user in seen_by_user.index for rank in range(1, 11)
    )
    assert len(recommended_pairs) == len(result)
    assert all(
        product in user_counts and product not in seen_by_user[user]
        for user, product in recommended_pairs
    )
    assert len(recommended_pairs & holdout_pairs) >= 1.5 * len(
        baseline_pairs & holdout_pairs
    )


@pytest.mark.parametrize("head_places", [3, 256])
def test_recommendations_match_brute_force_top_k(
    spark, sliced, monkeypatch, head_places
):
    monkeypatch.setattr("tillflow.models.recommendations._HEAD_PLACES", head_places)
    rng = random.Random(5)
    products = [
        f"{family}_{n}" for family in ("Atlas", "Desk_Fan", "Kite") for n in range(8)
    ] + ["Bundle"]
    seen_by_user = {
        f"u{n}": set(rng.sample(products, rng.choice((1, 2, 5, 12, 23))))
        for n in range(40)
    }
    seen_by_user["has seen all"] = set(products)
    user_counts = Counter(product for seen in seen_by_user.values() for product in seen)

    def score(user, product):
        family = [other for other in products if other[:3] == product[:3]]
        family_affinity = Fraction(
            len(seen_by_user[user].intersection(family)),
            sum(user_counts[other] for other in family),
        )
        return user_counts[product] * (
            family_affinity + Fraction(3, user_counts.total())
        )

    events = [
        make_stored_event(user_id=user, product_id=product)
        for user, seen in seen_by_user.items()
        for product in seen
    ]
    result = collect_sorted_rows(
        recommend_products(make_df(spark, "stored_events", events), count=4)
    )
    for user, seen in seen_by_user.items():
        top_scores = sorted(
            (score(user, product) for product in set(products) - seen), reverse=True
        )[:4]
        assert [
            score(user, product) for user_id, _, product in result if user_id == user
        ] == top_scores


def test_predict_churn_works_in_spark_session_with_observed_metrics(observed_session):
    visit_days = {"loyal": range(0, 42, 2), "gone": [0]}
    rows = [
        make_stored_event(user_id=user, timestamp=at(day=day))
        for user, days in visit_days.items()
        for day in days
    ]
    predictions_df = predict_churn(
        make_df(observed_session, "stored_events", rows), time_literal(at(day=28))
    )
    churned_user, retained_user = predictions_df.orderBy("user_id").collect()
    assert churned_user.churned and not retained_user.churned
    assert 0 < retained_user.probability < 0.5 < churned_user.probability < 1
