"""Hourly time series and chart indicators derived from ticks."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    stddev_samp,
    struct,
    unix_timestamp,
    when,
)

from ratemill.defaults import STORED_CLOCK
from ratemill.functions.rates import POINTS_PER_UNIT, points
from ratemill.functions.times import (
    hours,
    truncate_to_period,
    seconds_between,
    start_of_hour,
    timestamp,
)
from ratemill.operators.closes import (
    bar_aggregates,
    close_series,
    preaggregate_ticks,
    filter_valid_rates,
)
from ratemill.operators.currencies import filter_traded
from ratemill.operators.ordered import history_window
from ratemill.sources.dataset import Dataset

BAND_HOURS = 24
SMOOTHING_ALPHA = 0.3
# Far too small to affect any rate at double precision, but still well above underflow.
_NEGLIGIBLE_WEIGHT = 1e-100


def build_candles(ticks: DataFrame) -> DataFrame:
    """Build hourly, daily, weekly and monthly OHLC candles per currency in a single scan."""
    period_starts = {"hour": col("date_hour")} | {
        grain: truncate_to_period("date_hour", grain).cast("timestamp_ntz")
        for grain in ("day", "week", "month")
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    partial_bars = preaggregate_ticks(filter_valid_rates(ticks)).select(
        "*", inline(array(*periods))
    )
    bars = partial_bars.groupBy("period_start", "grain", "currency").agg(
        *bar_aggregates()
    )
    return bars.selectExpr(
        "currency",
        "grain",
        "period_start",
        "first_rate AS open_rate",
        "high_rate",
        "low_rate",
        "rate AS close_rate",
        "n_ticks",
    )


def get_hourly_asof_rates(
    ticks: DataFrame, currencies: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each traded currency's latest tick at or before each hour boundary up to ``as_of``."""
    last_hour = timestamp(start_of_hour(as_of))
    microsecond = expr("INTERVAL 1 MICROSECOND")
    eligible_ticks = filter_traded(filter_valid_rates(ticks), currencies).filter(
        col("datetime") <= last_hour
    )
    # Shift back one microsecond so a tick exactly on the hour closes the preceding hour.
    closes = close_series(
        eligible_ticks.withColumn("datetime", col("datetime") - microsecond)
    )
    intervals = closes.select(
        "currency",
        "rate",
        (col("datetime") + microsecond).alias("tick_time"),
        (col("date_hour") + hours(1)).alias("first"),
        coalesce(lead("date_hour").over(history_window()), last_hour).alias("last"),
    )
    return intervals.withColumn(
        "date_hour", explode(sequence("first", "last", hours(1)))
    ).select(
        "currency",
        "date_hour",
        "rate",
        "tick_time",
        seconds_between("tick_time", "date_hour").alias("age_seconds"),
    )


def compute_moving_bands(ticks: DataFrame, window_hours: int = BAND_HOURS) -> DataFrame:
    """Compute the mean, standard deviation and range of closes over a trailing time window."""
    trailing_window = history_window(time="seconds").rangeBetween(
        -3600 * (window_hours - 1), 0
    )
    closes = close_series(filter_valid_rates(ticks)).withColumns(
        {"seconds": unix_timestamp("date_hour"), "points": points("rate")}
    )
    return closes.select(
        "currency",
        "date_hour",
        "rate",
        count("*").over(trailing_window).cast("int").alias("n_hours"),
        (avg("points").over(trailing_window) / POINTS_PER_UNIT).alias("mean_rate"),
        (stddev_samp("points").over(trailing_window) / POINTS_PER_UNIT).alias(
            "sd_rate"
        ),
        F.min("rate").over(trailing_window).alias("low_rate"),
        F.max("rate").over(trailing_window).alias("high_rate"),
    )


def compute_smoothed_levels(
    ticks: DataFrame, alpha: float = SMOOTHING_ALPHA
) -> DataFrame:
    """Exponentially smooth each currency's closes: ``alpha * close + (1 - alpha) * prev_level``.

    The recurrence unrolls into a running sum of closes with geometrically increasing weights. To
    avoid overflow, the sum restarts in segments long enough for an earlier level to decay below
    double precision. Each segment therefore needs only the final sum of the previous segment.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1")
    decay = 1 - alpha
    segment_length = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay))
    index = col("index")
    segment_window = Window.partitionBy("currency", "stretch").orderBy("date_hour")
    decay_weight = F.pow(lit(decay), index % segment_length)
    weighted_rate = when(index == 0, 1.0).otherwise(alpha) * col("rate").cast("double")
    carryover = first("level_before").over(segment_window) * decay * decay_weight
    return (
        close_series(filter_valid_rates(ticks))
        .withColumn("index", row_number().over(history_window()) - 1)
        .withColumn("stretch", floor(index / segment_length))
        .withColumn(
            "own_level",
            F.sum(weighted_rate / decay_weight).over(segment_window) * decay_weight,
        )
        .withColumn(
            "level_before", lag("own_level", default=0.0).over(history_window())
        )
        .withColumn("smoothed_rate", col("own_level") + carryover)
        .withColumn("forecast_rate", lag("smoothed_rate").over(history_window()))
        .select("currency", "date_hour", "rate", "smoothed_rate", "forecast_rate")
    )


def rate_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC candles for every currency at four time grains, for rate charts."""
    return build_candles(Dataset(spark, data_dir).ticks)


def hourly_known_rates(
    spark: SparkSession, data_dir: str, clock: datetime = STORED_CLOCK
) -> DataFrame:
    """Return hourly as-of rates and their age, forward-filled across outages with no look-ahead."""
    dataset = Dataset(spark, data_dir)
    return get_hourly_asof_rates(dataset.ticks, dataset.currencies, clock)


def moving_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour mean, standard deviation and range of closes for trend charts."""
    return compute_moving_bands(Dataset(spark, data_dir).ticks)


def smoothed_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth closes, using each level as the baseline forecast of the next close."""
    return compute_smoothed_levels(Dataset(spark, data_dir).ticks)
