"""Test the changes table maintenance jobs make and that interrupted runs can be retried."""

from datetime import date

import pytest

from ratemill.maintenance.compact import compact
from ratemill.maintenance.load import load_dataset, load_tables, create_scratch_store
from ratemill.maintenance.merge import (
    changes_from_history,
    changes_from_messages,
    init_keyed_daily,
    init_keyed_ticks,
    upsert_rates,
)
from ratemill.maintenance.retire import retire
from ratemill.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    response,
    stopping_at_change,
    values,
)


def test_interrupted_load_completes_on_retry_and_quarantines_long_codes(
    spark, store, odd_dir
):
    data = Dataset(spark, odd_dir)
    with stopping_at_change(2):
        load_dataset(store, data, ["rates_daily"])
    for _ in range(2):
        load_dataset(store, data, ["rates_daily"])
    quarantined_df = store.set_aside("rates_daily").read()
    assert set(values(quarantined_df, "currency")) == {" AAA", "LONGER"}
    assert_same_rows(store.daily.read().unionByName(quarantined_df), data.daily)


def test_nothing_is_loaded_if_any_input_has_schema_mismatch(make, store):
    inputs = {
        "rates_daily": make.daily(("03-01", "AAA", 1)),
        "rates_current": make.daily(),
    }
    with pytest.raises(ValueError, match="expected the columns"):
        load_tables(store, inputs)
    assert store.daily.folders() == []


def test_scratch_store_preserves_long_codes(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    assert_same_rows(
        create_scratch_store(data, ["rates_daily"]).daily.read(), data.daily
    )


def test_message_upsert_updates_rates_without_rewriting_other_partitions(make, store):
    existing_rows = [
        ("10:00", "AAA", 1),
        ("10:00", "AAA", 3),
        ("02-01", "AAA", 1),
        (None, "AAA", 1),
    ]
    init_keyed_ticks(store.ticks, make.ticks(*existing_rows))
    unaffected_folders = store.ticks.folders({date(2024, 2, 1)})
    messages = make.messages(
        response("2024-03-01T10:00:00Z", AAA=0.125),
        response("2024-03-01T10:00:00Z", AAA=0.5),
        response("2024-03-01T11:00:00Z", AAA=0.25),
    )

    def run_upsert():
        merged = upsert_rates(
            store.ticks, changes_from_messages(messages, make.traded("AAA"))
        )
        return values(merged, "rate", "outcome")

    with stopping_at_change(1):
        run_upsert()
    assert run_upsert() == [(1, "kept"), (2, "updated"), (4, "inserted")]
    assert run_upsert() == [(1, "kept"), (2, "kept"), (4, "kept")]
    assert store.ticks.folders({date(2024, 2, 1)}) == unaffected_folders
    assert values(store.ticks.sibling("set_aside").read(), "datetime") == [None]


def test_history_upsert_keeps_latest_fetched_rate_per_day(make, store):
    init_keyed_daily(
        store.daily, make.daily(("03-01", "AAA", 9), ("03-01 15:00", "AAA", 7))
    )
    history = make.history(
        *[("03-01", response("2024-03-01", AAA=q)) for q in (0.25, 0.5)]
    )
    for old_rate, outcome in [(7, "updated"), (2, "kept")]:
        changes = changes_from_history(history, make.traded("AAA"), date(2024, 3, 1), 0)
        merged = upsert_rates(store.daily, changes)
        assert values(merged, "rate", "old_rate", "outcome") == [(2, old_rate, outcome)]


def test_compaction_removes_only_exact_duplicates_in_selected_partitions(make, store):
    for rate in (1, 2):
        store.ticks.append(
            make.ticks(("10:00", "A", rate), ("10:00", "A", 1), ("03-02", "A", 5))
        )
    with stopping_at_change(1):
        compact(store.ticks)
    compact(store.ticks, [date(2024, 3, 1)])
    assert values(store.ticks.read(), "rate") == [1, 2, 5, 5]
    assert len(store.ticks.folders({date(2024, 3, 1)})) == 1


@pytest.mark.parametrize("change", [1, 2, 3])
def test_archival_is_idempotent_after_failure_at_any_commit(make, store, change):
    ticks = store.ticks
    archive = store.ticks.sibling("archive")
    daily = store.daily
    expired_rows = [
        ("02-01 10:00", "A", 1),
        ("02-01 11:00", "A", 2),
        ("02-02 10:00", "A", 3),
    ]
    ticks.append(make.ticks(*expired_rows, ("03-01 00:00", "A", 4), (None, "A", 5)))
    daily.append(make.daily(("02-02 15:00", "A", 9)))
    with stopping_at_change(change):
        retire(ticks, archive, daily, date(2024, 3, 1))
    for _ in range(2):
        retire(ticks, archive, daily, date(2024, 3, 1))
    assert values(archive.read(), "rate") == [1, 2, 3]
    assert values(ticks.read(), "rate") == [4, 5]
    assert values(daily.read(), "date", "rate") == [
        (parse_timestamp("02-01"), 2),
        (parse_timestamp("02-02 15:00"), 9),
    ]
