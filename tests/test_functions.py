import csv
import io
import itertools
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import make_df
from tillflow.functions import time
from tillflow.functions.measures import round_to_cents


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate ``expression`` over ``values`` in column ``x`` and return an input-to-result dict."""
    return dict(
        make_df(spark, {"x": data_type}, [{"x": value} for value in values])
        .select("x", expression)
        .collect()
    )


def test_parse_iso_time_converts_valid_timestamps_to_utc(spark):
    expected = {
        "2026-01-27T10:28:42.123456": datetime(2026, 1, 27, 10, 28, 42, 123456),
        "2026-01-27 10:28:42.5": datetime(2026, 1, 27, 10, 28, 42, 500000),
        "  2026-01-27T10:28:42Z ": datetime(2026, 1, 27, 10, 28, 42),
        "2026-01-27T10:28:42+02:00": datetime(2026, 1, 27, 8, 28, 42),
        "2026-01-27T23:28:42.000001-05:30": datetime(2026, 1, 28, 4, 58, 42, 1),
        "2026-01-27T10:28": datetime(2026, 1, 27, 10, 28),
        "2026-01-27T10": datetime(2026, 1, 27, 10),
        "2024-02-29": datetime(2024, 2, 29),
        "2026": datetime(2026, 1, 1),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    assert (
        evaluate_expression(spark, "string", expected, time.parse_iso_time(F.col("x")))
        == expected
    )


def test_parse_iso_time_returns_null_for_invalid_timestamps(spark):
    invalid_values = [
        *(
            None,
            "",
            " ",
            "now",
            "today",
            "epoch",
            "10:15:00",
            "T10:15:00",
            "3000000000",
            "2",
        ),
        *(
            "28/11/2025 10:15",
            "2026-1-2",
            "2025-02-29",
            "0000-00-00 00:00:00",
            "2026-01-27T24:00:00",
        ),
        *(
            "2026-01-27T10:00:60",
            "2026-01-27T10:00:00 UTC",
            "2026-01-27T10:00:00+25:00",
            "2026-01-27\n",
        ),
    ]
    assert evaluate_expression(
        spark, "string", invalid_values, time.parse_iso_time(F.col("x"))
    ) == dict.fromkeys(invalid_values)


def test_time_functions_ignore_session_time_zone(spark):
    in_dst_gap = datetime(2026, 3, 8, 2, 45, 30, 7)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 1)
    expression = F.struct(
        time.truncate_to_hour("x"),
        time.truncate_to_minute("x"),
        time.truncate_to_week("x"),
        time.to_utc_ntz(time.from_utc_ntz(F.col("x"))),
    )
    assert evaluate_expression(
        spark, "timestamp_ntz", [in_dst_gap, before_epoch], expression
    ) == {
        in_dst_gap: (
            datetime(2026, 3, 8, 2),
            datetime(2026, 3, 8, 2, 45),
            date(2026, 3, 2),
            in_dst_gap,
        ),
        before_epoch: (
            datetime(1969, 12, 31, 23),
            datetime(1969, 12, 31, 23, 59),
            date(1969, 12, 29),
            before_epoch,
        ),
    }


def test_round_to_cents_rounds_decimal_representation_half_up(spark):
    expected = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        99999999.994: Decimal("99999999.99"),
        99999999.995: None,
        float("-inf"): None,
        None: None,
    }
    assert (
        evaluate_expression(spark, "double", expected, round_to_cents("x")) == expected
    )
    assert list(
        evaluate_expression(
            spark, "double", [float("nan")], round_to_cents("x")
        ).values()
    ) == [None]
