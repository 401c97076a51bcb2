"""The hourly mart: a gap-filled series of rates per currency and day, with their forecasts."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lag, lead, lit, sequence, to_date

from ratemill.defaults import STORED_CLOCK
from ratemill.functions.times import (
    hours,
    truncate_to_day,
    month_before,
    start_of_day,
    start_of_hour,
    timestamp,
)
from ratemill.marts.forecasts import effective_forecasts
from ratemill.operators.closes import close_series, hourly_closes
from ratemill.operators.ordered import history_window
from ratemill.sources.dataset import Dataset
from ratemill.sources.store import Store

HOURLY_VIEW = "hourly_rates_mart"


def hours_from_ticks(ticks: DataFrame) -> DataFrame:
    """Return 24 hourly rows for each currency and day with ticks, with each rate's ``source``.

    An hour with ticks uses its close ('tick'), which is forward-filled until the day's next close
    ('forward'). Hours before the day's first close are backward-filled from it ('backward'),
    which introduces look-ahead bias.
    """
    window = history_window()
    closes = close_series(ticks.filter("datetime IS NOT NULL")).select(
        "currency",
        "rate",
        expr("date_hour AS ticked"),
        truncate_to_day("date_hour").alias("day"),
        lag("date_hour").over(window).alias("ticked_before"),
        lead("date_hour").over(window).alias("ticked_after"),
    )
    fill_start = "if(ticked_before >= day, ticked, day)"
    fill_end = "least(ticked_after - INTERVAL 1 HOUR, day + INTERVAL 23 HOURS)"
    fill_hours = expr(f"explode(sequence({fill_start}, {fill_end}, INTERVAL 1 HOUR))")
    source = """CASE WHEN date_hour = ticked THEN 'tick'
                     WHEN date_hour > ticked THEN 'forward' ELSE 'backward' END AS source"""
    filled = closes.withColumn("date_hour", fill_hours)
    return filled.selectExpr("date_hour", "currency", "rate", source)


def hours_from_daily(daily: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return 24 hourly rows per daily row whose ``date`` is not midnight of a day with ticks.

    SQL NOT IN semantics apply, so a single tick with a null timestamp excludes every daily row.
    The broadcast subquery has only one row per calendar day.
    """
    tick_days = ticks.select(to_date("datetime").alias("day")).distinct()
    start = col("date")
    return daily.filter(~start.isin(tick_days.select(truncate_to_day("day")))).select(
        explode(sequence(start, start + hours(23), hours(1))).alias("date_hour"),
        "currency",
        "rate",
        lit("daily").alias("source"),
        "date",
    )


def hourly_series(ticks: DataFrame, daily: DataFrame) -> DataFrame:
    """Build hourly rates from ticks, falling back to the daily table for days without ticks."""
    return hours_from_ticks(ticks).unionByName(
        hours_from_daily(daily, ticks).drop("date")
    )


def filter_inputs_to_range(
    ticks: DataFrame,
    daily: DataFrame,
    forecasts: DataFrame,
    start: datetime,
    end: datetime,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keep rows that can affect the hours from ``start`` to ``end``, using pushdown filters."""
    event_time = col("datetime")
    first_day = start_of_day(start)
    end_day_exclusive = start_of_day(end) + timedelta(days=1)
    in_date_range = (event_time >= timestamp(first_day)) & (
        event_time < timestamp(end_day_exclusive)
    )
    first_hour = timestamp(start_of_hour(start))
    return (
        ticks.filter(in_date_range | event_time.isNull()),
        daily.filter(
            col("date").between(timestamp(start - timedelta(hours=23)), timestamp(end))
        ),
        forecasts.filter(
            (col("datetime_hour") >= first_hour)
            | (event_time >= first_hour)
            | event_time.isNull()
        ),
    )


def with_forecasts_and_ids(
    series: DataFrame, forecasts: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Join the forecast targeting each hour, the forecasts made in it, and the ``currency_id``.

    Multiple matches fan out into multiple rows. Unlisted currency codes become null.
    """
    effective = effective_forecasts(forecasts)
    by_target_time = effective.selectExpr(
        "currency", "target_time AS date_hour", "rate AS rate_predicted"
    )
    by_made_hour = effective.selectExpr(
        "currency", "made_hour AS date_hour", "rate AS rate_future"
    )
    currency_ids = currencies.selectExpr(
        "currency", "currency AS listed_code", "id AS currency_id"
    )
    return (
        series.join(by_target_time, ["date_hour", "currency"], "left")
        .join(by_made_hour, ["date_hour", "currency"], "left")
        .join(currency_ids, "currency", "left")
        .drop("currency")
        .withColumnRenamed("listed_code", "currency")
    )


def hourly_mart(
    ticks: DataFrame,
    daily: DataFrame,
    forecasts: DataFrame,
    currencies: DataFrame,
    clock: datetime,
) -> DataFrame:
    """Build the mart from one calendar month before ``clock`` to ``clock``, both inclusive."""
    start = month_before(clock)
    ticks, daily, forecasts = filter_inputs_to_range(
        ticks, daily, forecasts, start, clock
    )
    in_month = col("date_hour").between(timestamp(start), timestamp(clock))
    series = hourly_series(ticks, daily).filter(in_month)
    return with_forecasts_and_ids(series, forecasts, currencies).select(
        "date_hour", "currency", "currency_id", "rate", "rate_predicted", "rate_future"
    )


def mart_days(clock: datetime) -> set[date]:
    """Return the calendar days that the mart covers as of ``clock``."""
    first_day = month_before(clock).date()
    return {
        first_day + timedelta(days=n)
        for n in range((clock.date() - first_day).days + 1)
    }


def hourly_mart_of_store(store: Store, clock: datetime) -> DataFrame:
    """Build the mart from a store, pruning tick partitions dated outside the mart's month."""
    ticks = store.ticks.read_periods(mart_days(clock) | {None})
    return hourly_mart(
        ticks,
        store.daily.read(),
        store.forecasts.read(),
        store.currencies.read(),
        clock,
    )


def hourly_mart_of_dataset(dataset: Dataset, clock: datetime) -> DataFrame:
    ticks = dataset.read("rates_current", periods=mart_days(clock) | {None})
    return hourly_mart(
        ticks, dataset.daily, dataset.forecasts, dataset.currencies, clock
    )


def hourly_rates_mart(
    spark: SparkSession, data_dir: str, clock: datetime = STORED_CLOCK
) -> DataFrame:
    """Return the past month's gap-filled hourly rates with forecasts, and register a temp view."""
    hourly_mart_of_dataset(Dataset(spark, data_dir), clock).createOrReplaceTempView(
        HOURLY_VIEW
    )
    return spark.table(HOURLY_VIEW)


def hourly_series_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly series over the full history, with the ``source`` of each rate."""
    dataset = Dataset(spark, data_dir)
    return hourly_series(dataset.ticks, dataset.daily)


def hourly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last tick per currency and hour, resolving late and duplicate ticks."""
    closes = hourly_closes(Dataset(spark, data_dir).ticks)
    return closes.select("currency", "date_hour", "datetime", "rate")
