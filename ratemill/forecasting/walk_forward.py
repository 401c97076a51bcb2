"""Walk-forward backtest of the forecast job, using point-in-time data for each past day."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, to_date, when

from ratemill.defaults import STORED_CLOCK
from ratemill.forecasting.tree import fit_tree, predict
from ratemill.functions.rates import exact_mean
from ratemill.functions.times import (
    truncate_to_day,
    month_before,
    next_full_hour,
    is_on_days,
    start_of_day,
    timestamp,
)
from ratemill.marts.hourly import (
    hours_from_daily,
    hours_from_ticks,
    filter_inputs_to_range,
    with_forecasts_and_ids,
)
from ratemill.operators.currencies import filter_traded_ids
from ratemill.session import map_concurrently
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize

BACKTEST_DAYS = 7


def _build_mart_snapshots(
    ticks: DataFrame,
    daily: DataFrame,
    forecasts: DataFrame,
    currencies: DataFrame,
    clocks: list[datetime],
) -> DataFrame:
    """Build the hourly mart rows for all ``clocks`` at once. They must share a time of day.

    A completed day is identical in every later snapshot and is built once. Only a clock's own
    ``day`` is built a second time, from the ticks up to the clock (``is_partial``).
    """
    start = month_before(clocks[0])
    end = next_full_hour(clocks[-1])
    ticks, daily, forecasts = filter_inputs_to_range(
        ticks, daily, forecasts, start, end
    )
    time_of_day = timestamp(clocks[0]) - timestamp(start_of_day(clocks[0]))
    partial_day_ticks = ticks.filter(
        is_on_days("datetime", [clock.date() for clock in clocks])
    ).filter(col("datetime") <= truncate_to_day("datetime") + time_of_day)

    def with_snapshot_columns(
        series: DataFrame, date_col: str, is_partial: bool
    ) -> DataFrame:
        day = to_date(date_col).alias("day")
        partial_flag = lit(is_partial).alias("is_partial")
        return series.select("date_hour", "currency", "rate", day, partial_flag)

    series = (
        with_snapshot_columns(hours_from_ticks(ticks), "date_hour", False)
        .unionByName(
            with_snapshot_columns(hours_from_daily(daily, ticks), "date", False)
        )
        .unionByName(
            with_snapshot_columns(
                hours_from_ticks(partial_day_ticks), "date_hour", True
            )
        )
    )
    return materialize(
        with_forecasts_and_ids(series, forecasts, currencies)
        .filter("rate IS NOT NULL AND currency_id IS NOT NULL")
        .select("currency_id", "date_hour", "rate", "day", "is_partial")
    )


def _forecast_as_of(snapshots: DataFrame, clock: datetime) -> DataFrame:
    """Train a tree on the mart as of ``clock`` and return its forecasts."""
    day = col("day")
    is_available = when(col("is_partial"), day == clock.date()).otherwise(
        day < clock.date()
    )
    in_lookback = col("date_hour").between(
        timestamp(month_before(clock)), timestamp(clock)
    )
    target_hour = timestamp(next_full_hour(clock))
    is_actual = ~col("is_partial") & (col("date_hour") == target_hour)
    currency_stats = snapshots.groupBy(
        timestamp(clock).alias("datetime"), "currency_id"
    ).agg(
        count_if(is_available & in_lookback).alias("n_train"),
        exact_mean(when(is_actual, col("rate"))).alias("actual_rate"),
    )
    model = fit_tree(snapshots.filter(is_available & in_lookback))
    return predict(model, currency_stats.withColumn("target", target_hour), "target")


def run_walk_forward(
    ticks: DataFrame,
    daily: DataFrame,
    forecasts: DataFrame,
    currencies: DataFrame,
    clock: datetime,
    days: int = BACKTEST_DAYS,
) -> DataFrame:
    """Return forecast and actual rates per traded id for each of the ``days`` before ``clock``.

    Each run is cut off at ``clock``'s time of day. It excludes later ticks and the daily rows from
    its own day onward.
    """
    clocks = [clock - timedelta(days=days_ago) for days_ago in range(days, 0, -1)]
    snapshots = _build_mart_snapshots(ticks, daily, forecasts, currencies, clocks)
    runs = map_concurrently(
        snapshots.sparkSession, lambda as_of: _forecast_as_of(snapshots, as_of), clocks
    )
    return filter_traded_ids(reduce(DataFrame.unionByName, runs), currencies).select(
        "datetime", "currency_id", "n_train", "forecast_rate", "actual_rate"
    )


def forecast_walk_forward(
    spark: SparkSession, data_dir: str, clock: datetime = STORED_CLOCK
) -> DataFrame:
    """Backtest the forecast job on each of the last seven days, returning forecasts and actuals."""
    dataset = Dataset(spark, data_dir)
    return run_walk_forward(
        dataset.ticks, dataset.daily, dataset.forecasts, dataset.currencies, clock
    )
