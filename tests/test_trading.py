"""Test mart-to-ledger reconciliation and the challenger model backtest."""

from collections import defaultdict

import pytest

from ratemill.defaults import DEAL_UNITS
from ratemill.forecasting.momentum import forecast_from_lags
from ratemill.marts.deals import booked_deals
from ratemill.specs import spec_sql
from ratemill.trading.ledger import opened_deals, get_settled_deals
from ratemill.trading.reconciliation import find_profit_differences
from ratemill.trading.strategies import challenger_backtest
from tests.support import run_sql, values


def test_reconciliation_reports_cause_of_each_mart_ledger_difference(make):
    rising_rates = [("10:10", 1), ("11:10", 2)]
    series = {
        "OK": rising_rates,
        "TWO": rising_rates,
        "FAR": rising_rates,
        "GAP": [("10:10", 1), ("03-02 11:10", 2)],
        "NIL": [*rising_rates, ("11:20", None)],
    }
    ticks = make.ticks(
        *[(time, code, rate) for code in series for time, rate in series[code]]
    )
    forecasts = [
        ("10:30", code, 5, "12:00" if code == "FAR" else "11:00") for code in series
    ]
    currencies = make.traded(*series).union(make.currencies((9, "TWO", False, 10)))

    tables = ticks, make.forecasts(*forecasts), currencies
    differences = find_profit_differences(
        booked_deals(*tables), get_settled_deals(opened_deals(*tables))
    )
    assert values(differences, "currency", "cause", "difference") == [
        ("FAR", "other_forecast", DEAL_UNITS),
        ("GAP", "settled_late", DEAL_UNITS),
        ("NIL", "unpriced_close", -DEAL_UNITS),
        ("TWO", "listed_twice", DEAL_UNITS),
    ]


@pytest.mark.parametrize("data", ["odd_dir", "small_dir"])
def test_backtest_matches_sequential_deal_booking(request, spark, data):
    data_dir = request.getfixturevalue(data)
    forecasts = {
        row[:2]: row.forecast_rate
        for row in forecast_from_lags(spark, data_dir).collect()
    }
    expected = defaultdict(lambda: (0, 0, 0))
    for deal in run_sql(spec_sql("settled_deals"), data_dir).to_pylist():
        if (forecast := forecasts.get((deal["currency"], deal["deal_hour"]))) is None:
            continue
        stored_side = {"buy": 1, "sell": -1, "none": 0}[deal["side"]]
        new_side = (forecast > float(deal["open_rate"])) - (
            forecast < float(deal["open_rate"])
        )
        positions = {
            "stored": stored_side,
            "challenger": new_side,
            "agreed": new_side * (new_side == stored_side),
        }
        for strategy, position in positions.items():
            profit = position * (deal["close_rate"] - deal["open_rate"]) * DEAL_UNITS
            key = deal["currency"], strategy
            n_deals, n_wins, total_profit = expected[key]
            expected[key] = (
                n_deals + abs(position),
                n_wins + (profit > 0),
                total_profit + profit,
            )
    actual = {
        row[:2]: row[2:] for row in challenger_backtest(spark, data_dir).collect()
    }
    assert actual == expected and actual
