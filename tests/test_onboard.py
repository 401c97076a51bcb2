"""Tests for onboarding currencies into a store. All responses are synthetic."""

from datetime import date

import pytest

from ratemill.feed.backfill import backfill
from ratemill.maintenance.onboard import onboard, tradable_codes
from tests.support import response, stopping_at_change, values

DATE_RANGE = date(2024, 3, 1), 5


def test_only_well_formed_codes_with_valid_quotes_are_tradable(make):
    quotes = {
        "N3W": 2,
        "NIL": 0,
        "BIG": 1e-4,
        "low": 1,
        "LONG": 1,
        "NEW\n": 1,
        "NUL": None,
    }
    messages = make.messages(response("2024-03-01", **quotes), response(None, OLD=1))
    assert values(tradable_codes(messages)) == [("N3W", 100)]


@pytest.mark.parametrize("change", [1, 4, 8])
def test_interrupted_onboarding_completes_on_retry_and_is_idempotent(
    make, store, change
):
    store.currencies.append(make.currencies((7, "AAA", False, 1)))
    store.ticks.append(
        make.ticks(("10:00", "AAA", 1), ("10:00", "NEW", 5), (None, None, 6))
    )
    store.forecasts.append(make.forecasts(("10:30", "NEW", 9, "11:00")))
    payload = response("2024-03-01", AAA=4, NEW=2, ADD=0.5)
    messages = make.messages(payload, payload)
    history = make.history(("03-01", payload))
    additions = make.frame(
        "currency string, scale int", [("NEW", 100), ("ADD", 1), ("AAA", 10)]
    )

    with stopping_at_change(change, after_it=True):
        onboard(store, additions, messages, history, *DATE_RANGE)
    onboard(store, additions, messages, history, *DATE_RANGE)
    revision = store.revision()
    onboard(store, additions, messages, history, *DATE_RANGE)
    assert store.revision() == revision

    currencies = values(store.currencies.read(), "id", "currency", "scale")
    assert currencies == [(7, "AAA", 1), (8, "ADD", 1), (9, "NEW", 100)]
    assert values(store.ticks.read(), "rate") == [1, 2, 2, 6, 50, 50]
    assert (
        values(store.daily.read(), "rate") == [2, 50]
        and store.forecasts.read().isEmpty()
    )
    quarantined_dfs = [
        store.set_aside(name).read() for name in ("rates_current", "rates_predicted")
    ]
    assert [values(df, "rate") for df in quarantined_dfs] == [[5], [9]]
    backfill(store.daily, history, store.currencies.read(), *DATE_RANGE)
    assert values(store.daily.read(), "rate") == [0.25, 2, 50]
