"""Compare tick table repair with a row-by-row reference implementation of its rules."""

from collections import Counter
from datetime import timedelta

import pytest

from ratemill.maintenance.repair import (
    classify_ticks,
    removed_ticks_table,
    repair_stored_ticks,
    repair_ticks,
)
from ratemill.sources.dataset import Dataset
from tests.support import parse_timestamp, stages_run, stopping_at_change, values


def _find_spikes(ticks: list[tuple]) -> set[tuple]:
    spikes = set()
    for prev_tick, tick, next_tick in zip(ticks, ticks[1:], ticks[2:]):
        low, high = sorted([prev_tick[2], next_tick[2]])
        if prev_tick[0] == next_tick[0] and not 95 * low <= 100 * tick[2] <= 105 * high:
            spikes.add(tick)
    return spikes


def _compute_expected_outcomes(dataset: Dataset) -> Counter:
    listed_codes = set(values(dataset.currencies, "currency")) - {None}
    outcomes, valid_ticks = Counter(), set()
    for time, code, rate, _ in dataset.ticks.collect():
        normalized = code and code.strip(" ").encode().upper().decode()
        tick = (
            (
                normalized
                if code not in listed_codes and normalized in listed_codes
                else code
            ),
            time,
            rate,
        )
        violations = {
            "no_time": time is None,
            "unlisted": tick[0] not in listed_codes,
            "bad_rate": rate is None or rate <= 0,
            "repeat": tick in valid_ticks,
        }
        if violation := next(filter(violations.get, violations), None):
            outcomes[*tick, violation] += 1
        else:
            valid_ticks.add(tick)
    retained_ticks = set({tick[:2]: tick for tick in sorted(valid_ticks)}.values())
    outcomes.update((*tick, "conflict") for tick in valid_ticks - retained_ticks)
    while spikes := _find_spikes(sorted(retained_ticks)):
        outcomes.update((*tick, "spike") for tick in spikes)
        retained_ticks -= spikes
    return outcomes + Counter((*tick, "kept") for tick in retained_ticks)


@pytest.mark.parametrize("data", ["undated_dir", "small_dir"])
def test_tick_outcome_is_first_violated_rule(request, spark, data):
    data_dir = request.getfixturevalue(data)
    actual = Counter(map(tuple, repair_stored_ticks(spark, data_dir).collect()))
    assert actual == _compute_expected_outcomes(Dataset(spark, data_dir))


def test_repair_is_idempotent_and_quarantines_once_after_interruption(make, store):
    masked_spike = [
        (f"10:0{n}", "AAA", rate) for n, rate in enumerate([10, 20, 90, 10])
    ]
    store.ticks.append(
        make.ticks(*masked_spike, ("10:00", " aaa", 10), ("10:05", "aaa", 10))
    )
    quarantine = removed_ticks_table(store)
    repair_args = store.ticks, make.traded("AAA"), quarantine

    with stopping_at_change(2):
        repair_ticks(*repair_args)
    store.ticks.append(make.ticks(("10:03", "AAA", 9)))
    repair_ticks(*repair_args)
    assert values(store.ticks.read(), "currency", "rate") == [("AAA", 10)] * 3
    assert values(quarantine.read(), "rate", "original_currency", "outcome") == [
        (9, "AAA", "conflict"),
        (10, "AAA", "repeat"),
        (20, "AAA", "spike"),
        (90, "AAA", "spike"),
    ]
    versions = store.ticks.version(), quarantine.version()
    repair_ticks(*repair_args)
    assert (store.ticks.version(), quarantine.version()) == versions


def test_detects_masked_spikes_across_days_without_reshuffling_all_ticks(spark, make):
    stable = [
        (parse_timestamp("02-01") + timedelta(seconds=10 * n), "AAA", 10)
        for n in range(20_000)
    ]
    rates = [10, 10, 10, 10, 20, 40, 80, 10, 10]
    sparse = [
        (parse_timestamp("03-01") + timedelta(days=n), "AAA", rate)
        for n, rate in enumerate(rates)
    ]
    with stages_run(spark) as stages:
        classified = classify_ticks(make.ticks(*stable, *sparse), make.traded("AAA"))
        removed = values(classified.filter("outcome <> 'kept'"), "rate", "outcome")
    assert removed == [(20, "spike"), (40, "spike"), (80, "spike")]
    records_written = sum(
        stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages
    )
    assert len(stable) < records_written < 3 * len(stable)
