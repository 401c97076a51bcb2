"""Test that thousands of distinct target times per currency and hour cause no join explosion."""

from datetime import timedelta
from random import Random

import pytest

from ratemill.functions.times import MICROS_PER_HOUR, tumbling_window_start
from ratemill.sources.dataset import Dataset
from ratemill.specs import spec_sql
from ratemill.streaming import forecast_errors
from ratemill.trading import known_forecasts
from tests.support import (
    assert_same_table,
    parse_timestamp,
    run_sql,
    stages_run,
    write_dataset,
)

N_FORECASTS, N_TICKS = 3000, 1500


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory, spark):
    rng = Random(6)

    def random_timestamp():
        return parse_timestamp("09:30") + timedelta(
            microseconds=rng.randrange(2 * MICROS_PER_HOUR)
        )

    forecasts = []
    for _ in range(N_FORECASTS):
        target = random_timestamp()
        horizon = timedelta(microseconds=int(2 ** rng.uniform(0, 33)))
        forecasts.append((target - horizon, "AAA", rng.randrange(1, 90), target))
    boundary_times = [
        row[i] for row in rng.sample(forecasts, N_TICKS // 3) for i in (0, 3)
    ]
    times = boundary_times + [
        random_timestamp() for _ in range(N_TICKS - len(boundary_times))
    ]
    ticks = [(time, "AAA", rng.randrange(1, 90)) for time in times]
    data_dir = tmp_path_factory.mktemp("crowded")
    return write_dataset(data_dir, rates_current=ticks, rates_predicted=forecasts)


@pytest.mark.parametrize(
    "job",
    [known_forecasts.ticks_with_known_forecast, forecast_errors.stream_forecast_errors],
)
def test_result_matches_brute_force_join(spark, crowded_dir, job):
    expected = run_sql(spec_sql(job.__name__), crowded_dir)
    assert_same_table(job(spark, crowded_dir).toArrow(), expected)


def test_active_forecast_candidate_count_is_bounded(spark, crowded_dir):
    events = known_forecasts._forecast_creation_events(
        Dataset(spark, crowded_dir).forecasts
    )
    times = events.select("date_hour", "currency", "datetime")
    assert (
        known_forecasts._active_forecast_candidates(events, times).count()
        <= 33 * N_FORECASTS
    )


def test_slice_fan_out_is_bounded(spark, crowded_dir):
    data = Dataset(spark, crowded_dir)
    forecasts = data.forecasts.selectExpr(
        "currency", "datetime_hour AS target_time", "true AS is_new"
    )
    ticks = data.ticks.withColumn("date_hour", tumbling_window_start("datetime"))
    slices = forecast_errors._explode_slices(forecasts)
    unscored = forecast_errors._unscored_ticks(
        slices, ticks.selectExpr("*", "true AS is_in_batch")
    )
    assert slices.count() <= 33 * N_FORECASTS and unscored.count() <= 33 * N_TICKS


def test_ticks_are_shuffled_once_regardless_of_slice_count(spark, crowded_dir):
    data = Dataset(spark, crowded_dir)
    forecasts = data.forecasts.toDF(
        "made_at", "currency", "forecast_rate", "target_time"
    )
    initial_state = [
        "true AS is_new",
        "0L AS n_ticks",
        "0D AS error_points",
        "NULL AS max_abs_error",
    ]
    slices = forecast_errors._explode_slices(forecasts.selectExpr("*", *initial_state))
    ticks = data.ticks.selectExpr("*", "true AS is_in_batch")
    hourly = ticks.withColumn("date_hour", tumbling_window_start("datetime"))
    n_rows = slices.count() + N_TICKS
    with stages_run(spark) as stages:
        forecast_errors._slice_errors(
            slices, hourly, n_rows, is_crowded=False
        ).toArrow()
    assert sum(stage.shuffleWriteRecords() for stage in stages) == n_rows
