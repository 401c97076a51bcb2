"""Tests for reports, using inputs small enough to verify by hand. All responses are synthetic."""

from datetime import date

import pytest

from ratemill.feed.planning import compute_fetch_coverage, find_unlisted_codes
from ratemill.marts.deals import deals
from ratemill.trading.back_office import netted_orders, rebooked_deals
from ratemill.trading.ledger import opened_deals, get_settled_deals
from ratemill.trading.strategies import (
    compute_strategy_results,
    compute_threshold_results,
)
from tests.support import parse_timestamp, response, values

MILLION = 1_000_000


@pytest.fixture(scope="module")
def opened(make):
    """Return deals that buy at 100, buy at 102 and sell at 101, with a final close of 98."""
    closes = {10: 100, 11: 102, 12: 101, 13: 98}
    forecast_rates = {10: 101, 11: 102.01, 12: 99}
    ticks = make.ticks(*[(f"{hour}:30", "AAA", rate) for hour, rate in closes.items()])
    rows = [
        (f"{hour}:40", "AAA", rate, f"{hour + 1}:00")
        for hour, rate in forecast_rates.items()
    ]
    return opened_deals(ticks, make.forecasts(*rows), make.traded("AAA"))


def test_strategy_profit_sums_rate_changes_signed_by_deal_side(opened):
    assert values(
        compute_strategy_results(get_settled_deals(opened)).drop("currency")
    ) == [
        ("always_buy", 3, 1, (2 - 1 - 3) * MILLION),
        ("forecast", 3, 2, (2 - 1 + 3) * MILLION),
        ("hindsight", 3, 3, (2 + 1 + 3) * MILLION),
        ("momentum", 2, 1, (-1 + 3) * MILLION),
    ]


def test_excludes_deals_with_expected_return_below_threshold(opened):
    results = compute_threshold_results(
        get_settled_deals(opened), thresholds=[0, 100, 101, 500]
    ).drop("month_start")
    assert values(results) == [
        (0, 3, 2, 4 * MILLION, 604 * MILLION, pytest.approx(4e4 / 604)),
        (100, 2, 2, 5 * MILLION, 401 * MILLION, pytest.approx(5e4 / 401)),
        (101, 1, 1, 3 * MILLION, 199 * MILLION, pytest.approx(3e4 / 199)),
    ]


def test_netting_emits_no_order_between_consecutive_buys(opened):
    assert values(
        netted_orders(opened), "date_hour", "order_units", "position", "cash_rub"
    ) == [
        (parse_timestamp("10:00"), MILLION, MILLION, -100 * MILLION),
        (parse_timestamp("12:00"), -2 * MILLION, -MILLION, 202 * MILLION),
        (parse_timestamp("13:00"), MILLION, 0, -98 * MILLION),
    ]


def test_rebooking_without_spikes_can_flip_or_cancel_deals(make):
    series = {
        "AAA": {"10:10": 100, "10:50": 200, "11:10": 100, "11:50": 102},
        "BBB": {"09:10": 100, "10:50": 200, "11:10": 102},
        "CCC": {"10:10": 100, "11:10": 103, "11:50": 10, "12:10": 103},
    }
    ticks = make.ticks(
        *[(t, code, rate) for code in series for t, rate in series[code].items()]
    )
    forecasts = make.forecasts(*[("10:55", code, 101, "11:00") for code in series])
    assert values(
        rebooked_deals(ticks, forecasts, make.traded(*series)).drop("deal_hour")
    ) == [
        ("AAA", "sell", "open", 98 * MILLION, "buy", 2 * MILLION),
        ("BBB", "sell", "open", 98 * MILLION, None, None),
        ("CCC", "buy", "close", -90 * MILLION, "buy", 3 * MILLION),
    ]


def test_small_deal_profit_is_rounded_once(make):
    ticks = make.ticks(("10:30", "AAA", "1.00004"), ("11:30", "AAA", "1.00006"))
    mart = deals(
        ticks,
        make.forecasts(("10:40", "AAA", 2, "11:00")),
        make.traded("AAA"),
        units=100,
    )
    assert values(mart, "profit_fact") == [None, 0]


def test_fetch_coverage_includes_every_requested_day(make):
    history = make.history(
        ("03-01", response("2024-03-01", AAA=1, BBB=2, NIL=0)),
        ("03-01", response("2024-02-29", AAA=1, BBB=3)),
        ("03-01", response(None, CCC=1)),
        ("03-03", "{"),
        ("03-04", response("2024-03-04", AAA=1)),
    )
    assert values(compute_fetch_coverage(history, date(2024, 3, 3), days_back=2)) == [
        (date(2024, 3, 1), 3, 2, 1, 2, 1),
        (date(2024, 3, 2), 0, 0, 0, 0, 0),
        (date(2024, 3, 3), 1, 0, 0, 0, 0),
    ]


def test_unlisted_code_scale_raises_latest_rate_to_at_least_ten(make):
    messages = make.messages(
        response("2024-03-01T11:00Z", NEW=4, AAA=1, odd=0.0625, NIL=0),
        response("2024-03-01T10:00Z", NEW=0.5),
    )
    assert values(find_unlisted_codes(messages, make.traded("AAA"))) == [
        ("NEW", 2, parse_timestamp("10:00"), parse_timestamp("11:00"), 4, 100, True),
        (
            "odd",
            1,
            parse_timestamp("11:00"),
            parse_timestamp("11:00"),
            0.0625,
            1,
            False,
        ),
    ]
