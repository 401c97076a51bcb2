"""As-of join from each tick to the latest known, unexpired forecast.

Forecasts are first reduced to change events marking when the effective forecast changes. Ticks and
change events are then sorted together per currency and hour, which avoids join fan-out.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from ratemill.functions.rates import motion
from ratemill.functions.times import (
    EPOCH,
    truncate_to_hour,
    hours,
    micros_between,
    tumbling_window_start,
    timestamp,
)
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize

TICKS_PER_SALT_BUCKET = 250_000
MAX_SKEWED_HOURS = 100_000

_HOUR_KEY = ["date_hour", "currency"]
_BEST_FORECAST_SQL = """max_by(forecast, struct(forecast.made_at, forecast.made_at - forecast.target_time,
                                   forecast.forecast_rate))"""


def _forecast_creation_events(forecasts: DataFrame) -> DataFrame:
    """Return one event per valid ``forecast``, with its creation time as ``datetime``."""
    forecast_sql = "struct(datetime AS made_at, datetime_hour AS target_time, rate AS forecast_rate)"
    return (
        forecasts.filter(
            "currency IS NOT NULL AND rate IS NOT NULL AND datetime < datetime_hour"
        )
        .withColumn("date_hour", tumbling_window_start("datetime"))
        .selectExpr(*_HOUR_KEY, "datetime", f"{forecast_sql} AS forecast")
    )


def _carry_forward_forecasts(
    creation_events: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Forward-fill the latest unexpired forecast per target to each hour start in the range."""
    target_window = Window.partitionBy("currency", "target_time").orderBy("date_hour")
    next_update_hour = lead("date_hour").over(target_window)
    expiry_hour = truncate_to_hour(expr("target_time - INTERVAL 1 MICROSECOND"))
    fill_bounds = {
        "first": greatest(col("date_hour") + hours(1), timestamp(first_hour)),
        "last": least(next_update_hour, expiry_hour, timestamp(last_hour)),
    }
    return (
        creation_events.filter("forecast.target_time > date_hour + INTERVAL 1 HOUR")
        .groupBy(*_HOUR_KEY, "forecast.target_time")
        .agg(expr(_BEST_FORECAST_SQL).alias("forecast"))
        .withColumns(fill_bounds)
        .filter("first <= last")
        .withColumn("date_hour", explode(sequence("first", "last", hours(1))))
        .selectExpr(*_HOUR_KEY, "date_hour AS datetime", "forecast")
    )


def _active_forecast_candidates(
    active_forecasts: DataFrame, lookup_times: DataFrame
) -> DataFrame:
    """Return a few active forecasts per lookup time, always including the top-ranked one.

    As in a centered interval tree, the hour is bisected recursively and each forecast is assigned
    to the first midpoint inside its validity interval. It is active from either endpoint to that
    midpoint, so a running maximum towards the midpoint answers every lookup in that half. Each
    forecast produces two rows, and each lookup time one per ``level`` in its hour (at most 33).
    """
    hour_end = col("date_hour") + hours(1)
    intervals = active_forecasts.withColumns(
        {
            "first": micros_between("date_hour", "datetime"),
            "last": micros_between("date_hour", least("forecast.target_time", hour_end))
            - 1,
        }
    ).withColumn("level", expr("length(bin(first ^ last)) - 1"))
    endpoints = intervals.selectExpr(
        *_HOUR_KEY, "level", "explode(array(first, last)) AS micros", "forecast"
    )
    probes = lookup_times.join(
        intervals.select(*_HOUR_KEY, "level").distinct(), _HOUR_KEY
    ).withColumn("micros", micros_between("date_hour", "datetime"))
    half_index = expr("shiftright(micros, level)")
    towards_midpoint = when(half_index % 2 == 0, col("micros")).otherwise(
        -col("micros")
    )
    running_window = Window.partitionBy(*_HOUR_KEY, "level", half_index).orderBy(
        towards_midpoint
    )
    return (
        endpoints.unionByName(probes, allowMissingColumns=True)
        .select(
            *_HOUR_KEY,
            "datetime",
            expr(_BEST_FORECAST_SQL).over(running_window).alias("forecast"),
        )
        .filter("datetime IS NOT NULL")
    )


def _forecast_change_events(
    forecasts: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Return the ``forecast`` effective from each ``datetime`` within its hour, or null if none.

    A new forecast takes effect immediately. The top-ranked active forecast only needs to be
    looked up when a forecast expires mid-hour.
    """
    creation_events = _forecast_creation_events(forecasts)
    active_forecasts = materialize(
        creation_events.unionByName(
            _carry_forward_forecasts(creation_events, first_hour, last_hour)
        )
    )
    expiries = (
        active_forecasts.filter("forecast.target_time < date_hour + INTERVAL 1 HOUR")
        .selectExpr(*_HOUR_KEY, "forecast.target_time AS datetime")
        .distinct()
    )
    expiry_candidates = _active_forecast_candidates(
        active_forecasts.join(expiries, _HOUR_KEY, "semi"), expiries
    )
    grouped_events = active_forecasts.unionByName(expiry_candidates).groupBy(
        "datetime", *_HOUR_KEY
    )
    return grouped_events.agg(expr(_BEST_FORECAST_SQL).alias("forecast"))


def _salt_skewed_hours(events: DataFrame, bucket_size: int) -> DataFrame:
    """Distribute the ticks of skewed hours across salt buckets and replicate change events to each.

    The bucket size is at least the hour's change count, so replication is linear in the tick count.
    """
    n_buckets_sql = f"ceil(count(is_tick) / greatest({bucket_size}, count_if(is_tick IS NULL))) AS lanes"
    skewed_hours = (
        events.groupBy(*_HOUR_KEY).agg(expr(n_buckets_sql)).filter("lanes > 1")
    )
    salts_sql = (
        "if(is_tick, array(pmod(xxhash64(serial), lanes)), sequence(0L, lanes - 1))"
    )
    return (
        events.withColumn("serial", monotonically_increasing_id())
        .join(broadcast(skewed_hours), _HOUR_KEY, "left")
        .fillna(1, "lanes")
        .withColumn("lane", explode(expr(salts_sql)))
    )


def with_known_forecast(
    ticks: DataFrame, forecasts: DataFrame, ticks_per_lane: int = TICKS_PER_SALT_BUCKET
) -> DataFrame:
    """Join each tick to the latest unexpired forecast as of its time and add the implied direction.

    Ties on creation time are broken by the nearest target time, then the highest rate.
    """
    ticks = ticks.filter("currency IS NOT NULL AND datetime IS NOT NULL").select(
        "currency",
        "datetime",
        "rate",
        tumbling_window_start("datetime").alias("date_hour"),
    )
    hourly_counts = ticks.groupBy(*_HOUR_KEY).count()
    first_hour, last_hour, n_ticks, max_ticks_per_hour = hourly_counts.selectExpr(
        "min(date_hour)",
        "max(date_hour)",
        "zeroifnull(sum(count))",
        "zeroifnull(max(count))",
    ).first()
    changes = _forecast_change_events(
        forecasts, first_hour or EPOCH, last_hour or EPOCH
    )
    events = ticks.withColumn("is_tick", lit(True)).unionByName(
        changes, allowMissingColumns=True
    )

    # Scale the bucket size with the input, so fewer than MAX_SKEWED_HOURS hours are broadcast.
    bucket_size = max(ticks_per_lane, n_ticks // MAX_SKEWED_HOURS)
    partition_keys = _HOUR_KEY
    if max_ticks_per_hour > bucket_size:
        events = _salt_skewed_hours(events, bucket_size)
        partition_keys = [*_HOUR_KEY, "lane"]

    running_window = (
        Window.partitionBy(partition_keys)
        .orderBy("datetime", asc_nulls_first("is_tick"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_change = last(expr("if(is_tick, NULL, struct(forecast))"), ignorenulls=True)
    return (
        events.withColumn("change", last_change.over(running_window))
        .filter("is_tick")
        .select("currency", "datetime", "rate", "change.forecast.*")
        .withColumn("motion", motion("forecast_rate", "rate"))
    )


def ticks_with_known_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tick with the forecast available to a trader at that point in time."""
    dataset = Dataset(spark, data_dir)
    return with_known_forecast(dataset.ticks, dataset.forecasts)
