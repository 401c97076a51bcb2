"""Aggregate ticks to the latest rate per period, breaking ties by highest rate (nulls last)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, to_date

from ratemill.functions.rates import points
from ratemill.functions.times import MICROS_PER_HOUR

# Relative to this origin, every timestamp is a non-negative integer number of microseconds.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
# The microsecond offset within an hour takes 32 bits, leaving 31 bits of a long for the rate.
_RATE_BAND_WIDTH = 1 << 31
_MIN_RATE_SENTINEL = -(10**15)


def filter_valid_rates(rates: DataFrame, time_col: str = "datetime") -> DataFrame:
    """Keep rows with a non-null timestamp, a non-null currency and a positive rate."""
    return rates.filter(f"{time_col} IS NOT NULL AND currency IS NOT NULL AND rate > 0")


def preaggregate_ticks(ticks: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate ticks to about one row per currency and ``date_hour`` before the shuffle.

    Each row summarises an hour's ticks within one rate band, about 21 units wide: the last tick
    (``datetime``, ``rate``), the ``first``, the earliest ``low`` and ``high`` (each as ``_time``
    and ``_rate``) and ``n_ticks``. Unused aggregates are pruned from the plan.

    Ranking by a (time, rate) struct would make Spark sort all ticks. Within a band, both values
    pack into one long, which allows a hash aggregate and leaves only its few output rows to sort.
    """
    micros = expr(f"(datetime - {_ORIGIN}) div INTERVAL 1 MICROSECOND")
    encoded_ticks = ticks.withColumns(
        {"micros": micros, "points": coalesce(points("rate"), lit(_MIN_RATE_SENTINEL))}
    )
    time_offset = f"micros % {MICROS_PER_HOUR}"
    rate_offset = f"pmod(points, {_RATE_BAND_WIDTH})"
    return (
        encoded_ticks.groupBy(
            expr(f"micros div {MICROS_PER_HOUR} AS hour_number"),
            expr(f"points - {rate_offset} AS band"),
            "currency",
            *keys,
        )
        .agg(
            expr("max(datetime) AS datetime"),
            expr(
                f"max_by(rate, coalesce({time_offset}, 0) * {_RATE_BAND_WIDTH} + {rate_offset}) AS rate"
            ),
            expr("min(datetime) AS first_time"),
            expr(
                f"min_by(rate, {time_offset} * {_RATE_BAND_WIDTH} - {rate_offset}) AS first_rate"
            ),
            expr(
                f"min_by(datetime, {rate_offset} * {MICROS_PER_HOUR} + {time_offset}) AS low_time"
            ),
            expr("min(rate) AS low_rate"),
            expr(
                f"max_by(datetime, {rate_offset} * {MICROS_PER_HOUR} - {time_offset}) AS high_time"
            ),
            expr("max(rate) AS high_rate"),
            expr("count(*) AS n_ticks"),
        )
        .selectExpr(
            f"{_ORIGIN} + hour_number * INTERVAL 1 HOUR AS date_hour",
            "* EXCEPT (hour_number, band)",
        )
    )


def latest(time_col: str = "datetime", rate_col: str = "rate") -> Column:
    """Return an aggregate expression for the latest rate, breaking ties by highest rate."""
    return expr(f"max(struct({time_col}, {rate_col})).{rate_col}")


def bar_aggregates() -> list[Column]:
    """Return aggregate expressions that merge :func:`preaggregate_ticks` rows into one OHLC bar."""
    return [
        expr("max(datetime) AS datetime"),
        latest().alias("rate"),
        expr("min(first_time) AS first_time"),
        expr(
            f"max(struct({_ORIGIN} - first_time, first_rate)).first_rate AS first_rate"
        ),
        expr("min_by(low_time, low_rate) AS low_time"),
        expr("min(low_rate) AS low_rate"),
        expr("max_by(high_time, high_rate) AS high_time"),
        expr("max(high_rate) AS high_rate"),
        expr("sum(n_ticks) AS n_ticks"),
    ]


def last_ticks(partial_aggregates: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up closes or pre-aggregated rows to the last tick and the tick count per ``keys``."""
    return partial_aggregates.groupBy(*keys).agg(
        expr("max(datetime) AS datetime"),
        latest().alias("rate"),
        expr("sum(n_ticks) AS n_ticks"),
    )


def hourly_closes(ticks: DataFrame) -> DataFrame:
    """Return the last tick per currency and ``date_hour``, partitioned by those join keys.

    Null currency codes and timestamps are grouped like any other value.
    """
    return last_ticks(preaggregate_ticks(ticks), "currency", "date_hour")


def close_series(ticks: DataFrame) -> DataFrame:
    """Return :func:`hourly_closes` partitioned so that per-currency windows avoid a shuffle."""
    return last_ticks(
        preaggregate_ticks(ticks).repartition("currency"), "currency", "date_hour"
    )


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Return the rate of the last valid tick per currency and ``rate_day``."""
    closes = last_ticks(
        preaggregate_ticks(filter_valid_rates(ticks)),
        to_date("date_hour").alias("rate_day"),
        "currency",
    )
    return closes.select("currency", "rate_day", "rate")


def daily_rates(daily: DataFrame) -> DataFrame:
    """Return the latest valid rate in the daily table per currency and ``rate_day``."""
    return (
        filter_valid_rates(daily, "date")
        .groupBy(to_date("date").alias("rate_day"), "currency")
        .agg(latest("date").alias("rate"))
    )
