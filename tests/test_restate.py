"""Test rate restatement when a currency list update changes a scale."""

from datetime import date

import pytest

from ratemill.maintenance.restate import (
    edit_currency_list,
    replace_currency_list,
    scale_changes,
)
from ratemill.marts.deals import deals_mart
from ratemill.trading.ledger import settled_deals
from tests.support import parse_timestamp, stopping_at_change, values


@pytest.fixture
def listed(make):
    return lambda scale: make.currencies((1, "AAA", False, scale), (2, "BBB", False, 1))


def test_restates_only_codes_with_unique_old_and_new_scales(make):
    def make_currencies(**scales):
        rows = [
            (1, code, code == "RUB", scale) for code in scales for scale in scales[code]
        ]
        return make.currencies(*rows, (1, None, False, len(rows)))

    old = make_currencies(
        AAA=[1, 1], BBB=[1, 10], CCC=[None], DDD=[0], EEE=[5], FFF=[1], RUB=[1]
    )
    new = make_currencies(
        AAA=[100], BBB=[100], CCC=[100], DDD=[100], EEE=[5], NEW=[100], RUB=[100]
    )
    assert values(scale_changes(old, new)) == [("AAA", 1, 100)]


def test_restatement_rounds_half_up_and_skips_unaffected_partitions(
    make, store, listed
):
    store.currencies.append(listed(10))
    rates = ["0.00000015", "-0.00000015", "0.00000014", None]
    store.ticks.append(
        make.ticks(*[("10:00", "AAA", rate) for rate in rates], ("10:00", "BBB", 7))
    )
    store.ticks.append(make.ticks(("03-02", "BBB", 8), (None, "AAA", 90)))
    unaffected_folders = store.ticks.folders({date(2024, 3, 2)})

    edit_currency_list(store, listed(1))
    assert values(store.ticks.read(), "rate") == [None, -2e-8, 1e-8, 2e-8, 7, 8, 9]
    assert store.ticks.folders({date(2024, 3, 2)}) == unaffected_folders


@pytest.mark.parametrize("change", [1, 4, 7])
def test_interrupted_edit_is_completed_before_next_edit(make, store, listed, change):
    store.currencies.append(listed(1))
    store.ticks.append(make.ticks(("10:00", "AAA", 2), ("11:00", "AAA", 20_000)))
    store.daily.append(make.daily(("02-01", "AAA", 3)))
    store.forecasts.append(make.forecasts(("10:30", "AAA", 4, "11:00")))
    with stopping_at_change(change, after_it=True):
        edit_currency_list(store, listed(10))
    for _ in range(2):
        edit_currency_list(store, listed(100))

    tables = (
        store.ticks,
        store.daily,
        store.forecasts,
        store.set_aside("rates_current"),
    )
    assert [values(table.read(), "rate") for table in tables] == [
        [200],
        [300],
        [400],
        [20_000],
    ]
    assert values(store.currencies.read(), "scale") == [1, 100]


@pytest.mark.parametrize("book", [deals_mart, settled_deals])
def test_scale_change_preserves_past_profits_and_resizes_later_deals(
    spark, make, store, listed, book
):
    def append_tick_and_forecast(hour: int, rate: float) -> None:
        store.ticks.append(make.ticks((f"{hour}:10", "AAA", rate)))
        store.forecasts.append(
            make.forecasts((f"{hour}:20", "AAA", 2 * rate, f"{hour + 1}:00"))
        )

    def get_profits() -> list:
        booked_deals = book(spark, store.root).filter("profit_fact IS NOT NULL")
        return values(booked_deals, "profit_fact", "profit_predicted")

    store.currencies.append(listed(1))
    append_tick_and_forecast(10, 2)
    append_tick_and_forecast(11, 3)
    assert get_profits() == [(1e6, 2e6)]
    edit_currency_list(store, listed(100), parse_timestamp("11:30"))
    append_tick_and_forecast(12, 500)
    edit_currency_list(store, listed(10), parse_timestamp("12:30"))
    append_tick_and_forecast(13, 80)
    append_tick_and_forecast(14, 120)
    replace_currency_list(store, listed(10))
    assert get_profits() == [(1e6, 2e6), (2e6, 3e6), (40e6, 80e6), (300e6, 500e6)]
