"""Tests for the data marts, using small inputs with hand-calculated expected results."""

from ratemill.marts.deals import DEALS_VIEW, deals, deals_mart
from ratemill.marts.forecasts import effective_forecasts
from ratemill.marts.hourly import (
    HOURLY_VIEW,
    hourly_mart,
    hourly_rates_mart,
    hourly_series,
)
from tests.support import parse_timestamp, values


def test_hourly_gaps_are_filled_only_within_same_day(make):
    ticks = make.ticks(("03:10", "AAA", 1), ("03:05", "AAA", 9), ("20:40", "AAA", 2))
    series = values(hourly_series(ticks, make.daily()), "date_hour", "rate", "source")
    assert [hour for hour, _, _ in series] == [
        parse_timestamp(f"{hour:02}:00") for hour in range(24)
    ]
    assert [rate for _, rate, _ in series] == [1] * 20 + [2] * 4
    assert [source[0] for _, _, source in series] == list("bbbt" + "f" * 16 + "tfff")


def test_daily_rates_fill_only_days_without_ticks(make):
    daily = make.daily(
        ("03-01", "AAA", 1), ("03-01 15:00", "AAA", 2), ("03-02", "AAA", 3)
    )

    def get_fallback_rates(*ticks):
        series = hourly_series(make.ticks(*ticks), daily).filter("source = 'daily'")
        return set(values(series, "rate"))

    assert get_fallback_rates() == {1, 2, 3}
    assert get_fallback_rates(("10:00", "BBB", 5)) == {2, 3}
    assert get_fallback_rates((None, "BBB", 5)) == set()


def test_hourly_mart_spans_one_calendar_month_inclusive(make):
    daily = make.daily(
        *[(day, "AAA", 1) for day in ("02-28", "02-29", "03-31", "04-01")]
    )
    mart = hourly_mart(
        make.ticks(),
        daily,
        make.forecasts(),
        make.traded("AAA"),
        parse_timestamp("03-31 12:00"),
    )
    hours = values(mart, "date_hour")
    assert (hours[0], hours[-1], len(hours)) == (
        parse_timestamp("02-29 12:00"),
        parse_timestamp("03-31 12:00"),
        25,
    )


def test_hourly_mart_joins_forecasts_by_target_and_issue_hour(make):
    forecasts = make.forecasts(
        ("09:10", "AAA", 5, "10:00"),
        ("09:50", "AAA", 6, "10:00"),
        ("10:20", "AAA", 7, "11:00"),
        ("10:20", "AAA", 8, "12:00"),
    )
    ticks = make.ticks(("10:15", "AAA", 1), ("10:15", "NEW", 2))
    mart = hourly_mart(
        ticks, make.daily(), forecasts, make.traded("AAA"), parse_timestamp("10:30")
    )
    assert values(mart.filter("hour(date_hour) = 10").drop("date_hour")) == [
        (None, None, 2, None, None),
        ("AAA", 1, 1, 6, 7),
        ("AAA", 1, 1, 6, 8),
    ]


def test_forecast_with_null_timestamp_ranks_as_latest(make):
    forecasts = make.forecasts(("09:59", "AAA", 9, "10:00"), (None, "AAA", 1, "10:30"))
    assert values(effective_forecasts(forecasts), "rate", "n_superseded") == [(1, 1)]


def test_deals_follow_forecast_direction_and_settle_on_next_row(make):
    ticks = make.ticks(
        ("10:50", "AAA", 10),
        ("11:50", "AAA", 13),
        ("12:50", "AAA", 14),
        ("13:50", "AAA", 12),
    )
    forecasts = make.forecasts(
        ("10:55", "AAA", 11, "11:00"), ("11:55", "AAA", 11, "12:00")
    )
    mart = deals(ticks, forecasts, make.traded("AAA"), units=100)
    profit_columns = ["profit_predicted", "profit_fact", "profit_future"]
    assert values(
        mart, "date_hour", "motion_predicted", "motion_fact", *profit_columns
    ) == [
        (parse_timestamp("10:00"), None, None, None, None, 100),
        (parse_timestamp("11:00"), "up", "up", 100, 300, 200),
        (parse_timestamp("12:00"), "down", "up", 200, -100, None),
        (parse_timestamp("13:00"), None, "down", None, 0, None),
    ]


def test_gap_of_whole_days_plus_one_hour_settles_unless_strict(make):
    times = ["03-01 00:00", "03-01 01:00", "03-01 03:00", "03-02 03:00", "03-03 04:00"]
    tables = (
        make.ticks(*[(time, "AAA", 1) for time in times]),
        make.forecasts(),
        make.traded("AAA"),
    )

    def get_settled_hours(**options):
        return values(
            deals(*tables, **options).filter("profit_fact IS NOT NULL"), "date_hour"
        )

    assert get_settled_hours() == [
        parse_timestamp("03-01 01:00"),
        parse_timestamp("03-03 04:00"),
    ]
    assert get_settled_hours(strict_gap=True) == [parse_timestamp("03-01 01:00")]


def test_currency_name_truncates_scale_to_three_digits(make):
    currencies = make.currencies(
        *[(1, "AAA", False, n) for n in (1, 10000, None)], (2, "RUB", True, 1)
    )
    mart = deals(
        make.ticks(("10:00", "AAA", 1), ("10:00", "RUB", 1)),
        make.forecasts(),
        currencies,
    )
    assert values(mart, "currency_name") == [None, "AAA ()", "AAA (1)", "AAA (100)"]


def test_both_marts_are_registered_as_sql_views(spark, odd_dir):
    for view, job in {HOURLY_VIEW: hourly_rates_mart, DEALS_VIEW: deals_mart}.items():
        mart = job(spark, odd_dir)
        assert spark.sql(f"SELECT * FROM {view}").sameSemantics(mart)
