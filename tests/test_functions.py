import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from ratemill.functions.rates import (
    deal_profit,
    motion,
    overflows,
    points,
    rate_from_points,
    rate_from_quote,
    side,
)
from ratemill.functions.times import (
    truncate_to_hour,
    month_before,
    seconds_between,
    tumbling_window_start,
)
from ratemill.schemas import RATE
from tests.support import parse_timestamp, values


@pytest.mark.parametrize(
    ("moment", "expected"),
    [
        ("2024-03-31 12:30", "2024-02-29 12:30"),
        ("2023-03-31 12:30", "2023-02-28 12:30"),
        ("2024-01-15 00:00", "2023-12-15 00:00"),
    ],
)
def test_month_before_clamps_to_month_end(moment, expected):
    assert month_before(parse_timestamp(moment)) == parse_timestamp(expected)


def test_hour_truncation_is_consistent_in_dst_gap_and_before_epoch(make):
    times = [
        "1969-12-31 23:59:59.999999",
        "03-31 02:00",
        "03-31 02:59:59.999999",
        "10-27 02:30",
    ]
    ticks = make.ticks(*[(time,) for time in times])
    expected = [
        parse_timestamp(time).replace(minute=0, second=0, microsecond=0)
        for time in times
    ]
    truncated_df = ticks.select(
        truncate_to_hour("datetime").alias("slow"),
        tumbling_window_start("datetime").alias("fast"),
    )
    assert values(truncated_df) == [(hour, hour) for hour in expected]


def test_seconds_between_ignores_session_timezone(make):
    df = make.forecasts(("03-31 01:30", None, None, "03-31 03:30:00.9"))
    assert df.select(seconds_between("datetime", "datetime_hour")).first()[0] == 7200


def test_quote_is_inverted_scaled_and_rounded_half_up(make):
    quotes = [(0.5, 100), (3.0, 2), (512.0, 1), (1e-5, 10), (0.0, 1), (0.5, None)]
    df = make.frame("quote float, scale int", quotes).select(
        rate_from_quote("quote", "scale")
    )
    expected = [
        Decimal("200"),
        Decimal("0.66666667"),
        Decimal("0.00195313"),
        None,
        None,
        None,
    ]
    assert [row[0] for row in df.collect()] == expected


def test_overflow_detection_is_exact_at_boundary(make):
    quotes = [1 / 99_999.999999995]
    for _ in range(4):
        quotes = [math.nextafter(quotes[0], 0), *quotes, math.nextafter(quotes[-1], 1)]
    df = make.frame(
        "quote double, scale int", [(q, sign) for q in quotes for sign in (1, -1)]
    )
    overflow_flags = df.select(
        overflows("quote", "scale"), rate_from_quote("quote", "scale").isNull()
    )
    assert set(values(overflow_flags)) == {(False, False), (True, True)}


def test_rate_points_conversion_round_trips(spark):
    random_points = expr("pmod(xxhash64(id), 19999999999999) - 9999999999999")
    rates = (
        spark.range(100_000)
        .select(random_points.alias("n"))
        .withColumn("rate", rate_from_points("n"))
    )
    assert rates.filter(points("rate") != col("n")).isEmpty()


def test_deal_side_and_profit_follow_forecast_direction(make):
    deals = make.frame(
        f"forecast {RATE}, opened {RATE}, closed {RATE}",
        [(11, 10, 10.5), (9, 10, 10.5), (10, 10, 10.5), (None, 10, 10.5)],
    ).select(
        motion("forecast", "opened"),
        side("forecast", "opened"),
        deal_profit("forecast", "opened", "closed", units=10),
    )
    assert [tuple(row) for row in deals.collect()] == [
        ("up", "buy", 5),
        ("down", "sell", -5),
        ("no motion", "none", 0),
        (None, "none", 0),
    ]
