"""Test that incremental mart refreshes match a full rebuild and leave most partitions untouched."""

from datetime import date, timedelta
from pathlib import Path

from ratemill.maintenance.compact import compact
from ratemill.maintenance.load import create_scratch_store
from ratemill.marts.deals import deals
from ratemill.marts.hourly import hourly_mart_of_store
from ratemill.marts.refresh import (
    deals_mart_table,
    hourly_mart_table,
    refresh_deals,
    write_deals_mart,
)
from ratemill.plans.sync import sync_marts
from ratemill.sources.dataset import Dataset
from ratemill.sources.table import folder_period
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    stages_run,
    stopping_at_change,
    values,
)


def _assert_in_sync(store, as_of):
    assert_same_rows(
        hourly_mart_table(store).read(), hourly_mart_of_store(store, as_of)
    )
    expected = deals(
        store.ticks.read(), store.forecasts.read(), store.currencies.read()
    )
    assert_same_rows(deals_mart_table(store).read(), expected)


def _get_rewritten_days(table, folders_before):
    return {
        folder_period(folder) for folder in set(table.folders()) ^ set(folders_before)
    }


def test_late_tick_idempotently_updates_next_deal_days_later(make, store):
    table = deals_mart_table(store)
    forecasts = make.forecasts()
    currencies = make.traded("AAA")
    ticks = [
        (f"03-{day:02} {hour}:00", "AAA", 1)
        for day, hour in [(1, 10), (5, 11), (9, 12)]
    ]
    write_deals_mart(table, make.ticks(*ticks), forecasts, currencies)
    folders_before = table.folders()
    late_ticks = make.ticks(("03-01 10:30", "AAA", 2))

    changes = refresh_deals(table, late_ticks, forecasts, currencies)
    assert values(changes, "date_hour", "outcome", "prev_rate_fact", "rate_fact") == [
        (parse_timestamp("03-01 10:00"), "added", None, 2),
        (parse_timestamp("03-01 10:00"), "removed", None, 1),
        (parse_timestamp("03-05 11:00"), "added", 2, 1),
        (parse_timestamp("03-05 11:00"), "removed", 1, 1),
    ]
    assert _get_rewritten_days(table, folders_before) == {
        date(2024, 3, 1),
        date(2024, 3, 5),
    }
    assert refresh_deals(table, late_ticks, forecasts, currencies).isEmpty()


def test_refresh_prunes_unneeded_partitions(make, store):
    table = deals_mart_table(store)
    forecasts = make.forecasts()
    currencies = make.traded("AAA")
    ticks = make.ticks(*[(f"03-0{day} 10:00", "AAA", 1) for day in (1, 2)])
    write_deals_mart(table, ticks, forecasts, currencies)
    (first_partition,) = table.folders({date(2024, 3, 1)})
    for file in Path(table.path, first_partition).glob("*.parquet"):
        file.write_text("spoiled on purpose, so that reading it fails")

    changes = refresh_deals(
        table, make.ticks(("03-03 11:00", "AAA", 2)), forecasts, currencies
    )
    assert values(changes, "prev_rate_fact", "rate_fact") == [(1, 2)]


def test_refresh_scans_stored_closes_once(spark, make, store):
    table = deals_mart_table(store)
    forecasts = make.forecasts()
    currencies = make.traded("A0")
    ticks = [
        (f"{hour:02}:00", f"A{code}", 1) for hour in range(24) for code in range(10)
    ]
    write_deals_mart(table, make.ticks(*ticks), forecasts, currencies)
    with stages_run(spark) as stages:
        refresh_deals(table, make.ticks(("10:30", "A0", 2)), forecasts, currencies)
    assert sum(stage.inputRecords() for stage in stages) // len(ticks) == 1


def test_sync_applies_all_change_types(spark, make, odd_dir):
    store = create_scratch_store(Dataset(spark, odd_dir))
    sync_marts(store, parse_timestamp("03-30 12:30"))
    hourly = hourly_mart_table(store)
    as_of = parse_timestamp("03-31 12:30")
    folders_before = hourly.folders()

    store.ticks.append(make.ticks(("03-04 09:00", "AAA", 33)))
    store.daily.append(make.daily(("03-10 15:00", "BBB", 44)))
    store.forecasts.append(
        make.forecasts(("03-24 13:59:59.999999", "AAA", 55, "03-24 14:00"))
    )
    compact(store.ticks, [date(2024, 2, 1)])
    sync_marts(store, as_of)
    _assert_in_sync(store, as_of)
    assert not _get_rewritten_days(hourly, folders_before) & {
        date(2024, 3, day) for day in (2, 3, 29)
    }

    synced_folders = hourly.folders(), deals_mart_table(store).folders()
    sync_marts(store, as_of)
    assert (hourly.folders(), deals_mart_table(store).folders()) == synced_folders


def test_sync_recovers_from_interruption_between_mart_commits(make, store):
    as_of = parse_timestamp("03-02 12:30")
    store.currencies.append(make.traded("AAA"))
    store.ticks.append(make.ticks(("10:00", "AAA", 1)))
    sync_marts(store, as_of)
    store.ticks.append(make.ticks(("11:00", "AAA", 2)))
    with stopping_at_change(2, after_it=True):
        sync_marts(store, as_of)
    sync_marts(store, as_of)
    _assert_in_sync(store, as_of)


def test_sync_skips_partitions_changed_only_by_compaction(make, store):
    as_of = parse_timestamp("03-04 12:30")
    marts = [hourly_mart_table(store), deals_mart_table(store)]
    store.currencies.append(make.traded("AAA"))
    store.ticks.append(
        make.ticks(*[(f"03-0{day} 10:00", "AAA", day) for day in (1, 1, 2, 3)])
    )
    sync_marts(store, as_of)
    folders_before = [mart.folders() for mart in marts]

    store.ticks.append(make.ticks(("03-03 11:00", "AAA", 5)))
    compact(store.ticks)
    store.ticks.append(make.ticks(("03-02 10:30", "AAA", 7)))
    sync_marts(store, as_of)
    _assert_in_sync(store, as_of)
    for mart, folders in zip(marts, folders_before):
        assert _get_rewritten_days(mart, folders) == {
            date(2024, 3, 2),
            date(2024, 3, 3),
        }


def test_sync_reads_each_tick_once_across_runs(spark, make, store):
    as_of = parse_timestamp("03-04 12:30")
    n_ticks = 2000

    def sync_and_count_tick_scans():
        with stages_run(spark) as stages:
            sync_marts(store, as_of)
        return sum(stage.inputRecords() for stage in stages) // n_ticks

    store.currencies.append(make.traded("AAA"))
    for start in ("03-01 10:00", "03-02 11:00"):
        times = [parse_timestamp(start) + timedelta(seconds=n) for n in range(n_ticks)]
        store.ticks.append(make.ticks(*[(time, "AAA", time.day) for time in times]))
        assert sync_and_count_tick_scans() == 1

    store.daily.append(make.daily(("03-02 15:00", "AAA", 4)))
    store.forecasts.append(make.forecasts(("03-01 10:30", "AAA", 3, "03-01 11:00")))
    assert sync_and_count_tick_scans() == 0
    _assert_in_sync(store, as_of)


def test_sync_skips_partitions_of_previously_superseded_forecasts(make, store):
    as_of = parse_timestamp("03-06 12:30")
    marts = [hourly_mart_table(store), deals_mart_table(store)]
    *earlier, latest = [
        (f"03-0{day} 10:30", "AAA", 10 + day, "03-05 11:00") for day in (1, 3, 5)
    ]
    store.currencies.append(make.traded("AAA"))
    store.ticks.append(
        make.ticks(*[(f"03-0{day} 10:00", "AAA", day) for day in range(1, 6)])
    )
    store.forecasts.append(make.forecasts(*earlier))
    sync_marts(store, as_of)
    folders_before = [mart.folders() for mart in marts]

    added_folders = store.forecasts.replace([], make.forecasts(latest))
    sync_marts(store, as_of)
    _assert_in_sync(store, as_of)
    store.forecasts.replace(added_folders)
    sync_marts(store, as_of)
    _assert_in_sync(store, as_of)
    for mart, folders in zip(marts, folders_before):
        assert min(_get_rewritten_days(mart, folders)) == date(2024, 3, 3)


def test_sync_handles_null_duplicate_and_deleted_ticks(make, store):
    as_of = parse_timestamp("03-04 12:30")
    store.currencies.append(make.traded("AAA", "AAA", "BBB"))
    store.daily.append(make.daily(*[(f"03-0{day}", "AAA", 9) for day in (1, 2, 3)]))
    store.forecasts.append(
        make.forecasts(("10:10", "AAA", 5, None), (None, "AAA", 6, "10:00"))
    )
    duplicates = [("10:00", "AAA", rate) for rate in (1, 1, 50, None)]
    store.ticks.append(
        make.ticks(*duplicates, ("10:00", "BBB", None), ("03-02 10:00", None, 2))
    )
    sync_marts(store, as_of)
    _assert_in_sync(store, as_of)

    store.ticks.append(make.ticks((None, "NEW", 3)))
    sync_marts(store, as_of)
    _assert_in_sync(store, as_of)

    store.ticks.replace(store.ticks.folders())
    sync_marts(store, as_of)
    _assert_in_sync(store, as_of)
