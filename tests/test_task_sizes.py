"""Test that task count, not task size, grows with row count, and that results stay the same."""

from datetime import timedelta

import pytest

from ratemill.analytics.daily import daily_volatility, time_weighted_daily_rate
from ratemill.maintenance.load import create_rate_tables
from ratemill.operators import blocks, spread
from ratemill.quality.ticks import rate_spikes, stale_rate_runs, tick_coverage_daily
from ratemill.specs import spec_sql
from ratemill.trading.back_office import deals_on_spikes
from tests.support import (
    assert_same_table,
    parse_timestamp,
    run_sql,
    stages_run,
    write_dataset,
)

N_TICKS, ROWS_PER_TASK = 120, 3
JOBS = [
    tick_coverage_daily,
    stale_rate_runs,
    deals_on_spikes,
    rate_spikes,
    daily_volatility,
    time_weighted_daily_rate,
    create_rate_tables,
]
CROSS_BLOCK_JOBS = [
    stale_rate_runs,
    rate_spikes,
    daily_volatility,
    time_weighted_daily_rate,
]


@pytest.fixture(scope="module")
def hourly_dir(tmp_path_factory, spark):
    times = [parse_timestamp("00:00") + timedelta(hours=n) for n in range(N_TICKS)]
    return write_dataset(
        tmp_path_factory.mktemp("hourly"),
        rates_current=[
            (time, "AAA", 10 if n % 7 else 20) for n, time in enumerate(times)
        ],
        rates_predicted=[
            (time, "AAA", 11, time + timedelta(hours=1)) for time in times
        ],
        dim_currency=[(1, "AAA", False, 1)],
    )


@pytest.mark.parametrize("job", JOBS)
def test_task_count_scales_with_row_count(spark, hourly_dir, monkeypatch, job):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    with stages_run(spark) as stages:
        result = job(spark, hourly_dir).toArrow()
    assert max(stage.numCompleteTasks() for stage in stages) >= N_TICKS / ROWS_PER_TASK
    assert result.num_rows
    assert_same_table(result, run_sql(spec_sql(job.__name__), hourly_dir))


@pytest.mark.parametrize("job", CROSS_BLOCK_JOBS)
def test_cross_block_task_count_scales_with_row_count(
    spark, hourly_dir, monkeypatch, job
):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", ROWS_PER_TASK)
    df = job(spark, hourly_dir)
    with stages_run(spark) as stages:
        result = df.toArrow()
    assert sum(stage.shuffleReadRecords() >= N_TICKS for stage in stages) == 2
    for stage in stages:
        assert stage.shuffleReadRecords() <= ROWS_PER_TASK * stage.numCompleteTasks()
    assert_same_table(result, run_sql(spec_sql(job.__name__), hourly_dir))


def test_spike_free_hours_do_not_inflate_deal_rebooking_shuffle(spark, tmp_path):
    times = [parse_timestamp("00:00") + timedelta(hours=n) for n in range(N_TICKS)]
    data_dir = write_dataset(
        tmp_path,
        rates_current=[
            (time, "AAA", 20 if n == 50 else 10) for n, time in enumerate(times)
        ],
        rates_predicted=[
            (time, "AAA", 11, time + timedelta(hours=1)) for time in times
        ],
        dim_currency=[(1, "AAA", False, 1)],
    )
    df = deals_on_spikes(spark, data_dir)
    with stages_run(spark) as stages:
        result = df.toArrow()
    assert max(stage.shuffleReadRecords() for stage in stages) < N_TICKS / 10
    assert result.num_rows == 2
    assert_same_table(result, run_sql(spec_sql("deals_on_spikes"), data_dir))


def test_skewed_hour_detection_uses_bounded_number_of_counters(
    spark, hourly_dir, monkeypatch
):
    monkeypatch.setattr(blocks, "HOUR_COUNTERS", 4, raising=False)
    with stages_run(spark) as stages:
        time_weighted_daily_rate(spark, hourly_dir)
    assert max(stage.shuffleReadRecords() for stage in stages) == 4


def test_hour_counter_collisions_are_not_reported_as_skew(make, monkeypatch):
    monkeypatch.setattr(blocks, "HOUR_COUNTERS", 1)
    ticks = make.ticks(("09:00", "AAA", 1), ("09:30", "AAA", 1), ("10:00", "AAA", 1))
    assert tuple(blocks.hour_sizes(ticks, max_rows=2)) == (3, 2)
