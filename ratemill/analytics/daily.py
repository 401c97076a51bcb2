"""Daily metrics per currency: time-weighted average, volatility and top movers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lag,
    lit,
    row_number,
    sqrt,
    struct,
    to_date,
    zeroifnull,
)

from ratemill.functions.rates import log_return, motion, points
from ratemill.functions.times import (
    MICROS_PER_SECOND,
    hours,
    micros_between,
    truncate_to_day,
)
from ratemill.operators.blocks import (
    BLOCK_KEY,
    MAX_BLOCK_ROWS,
    block_window,
    distinct_ticks,
    hour_sizes,
)
from ratemill.operators.closes import daily_closes, filter_valid_rates
from ratemill.operators.currencies import filter_traded
from ratemill.operators.ordered import with_prev_rate
from ratemill.operators.spread import repartition_by_row_count
from ratemill.sources.dataset import Dataset

TOP_MOVERS = 5

# Narrowest types for a day's microseconds and rate * microseconds, to avoid losing decimal scale.
_DAY_MICROS_TYPE = "decimal(11,0)"
_AREA_TYPE = "decimal(24,8)"


def _aggregate_tick_intervals(
    ticks: DataFrame, max_block_rows: int, **measures: tuple[Callable, Column]
) -> DataFrame:
    """Aggregate measures over the intervals between ticks, per currency and ``rate_day``.

    Each measure pairs ``F.sum`` or ``F.max`` with an expression over ``prev_time``, ``prev_rate``,
    ``datetime`` and ``rate``. Intervals are pre-aggregated within each block, leaving one boundary
    interval per block to merge. The result also includes each day's ``first_time``, ``last_time``
    and ``last_rate``.
    """

    def build_lag_columns(
        time_col: str, rate_col: str, window: WindowSpec
    ) -> dict[str, Column]:
        return {
            "prev_time": lag(time_col).over(window),
            "prev_rate": lag(rate_col).over(window),
        }

    n_rows, _ = sizes = hour_sizes(filter_valid_rates(ticks), max_block_rows)
    block_stats = (
        distinct_ticks(ticks, max_block_rows, sizes)
        .withColumns(build_lag_columns("datetime", "rate", block_window()))
        .groupBy(*BLOCK_KEY)
        .agg(
            F.expr("min(datetime) AS datetime"),
            F.expr("min_by(rate, datetime) AS rate"),
            F.expr("max(datetime) AS last_time"),
            F.expr("max_by(rate, datetime) AS last_rate"),
            *[
                agg_func(expr).alias(name)
                for name, (agg_func, expr) in measures.items()
            ],
        )
    )
    day_window = Window.partitionBy("rate_day", "currency").orderBy("datetime")
    boundary_measures = struct(
        *[expr.alias(name) for name, (_, expr) in measures.items()]
    )
    return (
        repartition_by_row_count(
            block_stats.withColumn("rate_day", to_date("block")),
            n_rows,
            "rate_day",
            "currency",
        )
        .withColumns(build_lag_columns("last_time", "last_rate", day_window))
        .withColumn("part", explode(array(struct(*measures), boundary_measures)))
        .groupBy("currency", "rate_day")
        .agg(
            F.expr("min(datetime) AS first_time"),
            F.expr("max(last_time) AS last_time"),
            F.expr("max_by(last_rate, last_time) AS last_rate"),
            *[
                agg_func(f"part.{name}").alias(name)
                for name, (agg_func, _) in measures.items()
            ],
        )
    )


def time_weighted_rates(
    ticks: DataFrame, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Compute daily mean rates, weighting each tick by the time until the next tick or midnight."""
    daily_stats = _aggregate_tick_intervals(
        ticks,
        max_block_rows,
        n_steps=(F.sum, isnotnull("prev_time").cast("long")),
        area=(F.sum, col("prev_rate") * micros_between("prev_time", "datetime")),
    )
    midnight = truncate_to_day("rate_day") + hours(24)
    covered_micros = micros_between("first_time", midnight)
    last_tick_term = col("last_rate") * micros_between("last_time", midnight)
    weighted_sum = zeroifnull("area").cast(_AREA_TYPE) + last_tick_term
    return daily_stats.select(
        "currency",
        "rate_day",
        (col("n_steps") + 1).alias("n_ticks"),
        (covered_micros / MICROS_PER_SECOND).alias("covered_seconds"),
        (weighted_sum.cast(_AREA_TYPE) / covered_micros.cast(_DAY_MICROS_TYPE))
        .cast("double")
        .alias("weighted_rate"),
    )


def realised_volatility(
    ticks: DataFrame, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Compute the square root of each day's sum of squared tick-to-tick log returns."""
    tick_return = log_return("rate", "prev_rate")
    daily_stats = _aggregate_tick_intervals(
        ticks,
        max_block_rows,
        n_moves=(F.sum, isnotnull("prev_rate").cast("long")),
        n_up=(F.sum, (tick_return > 0).cast("long")),
        n_down=(F.sum, (tick_return < 0).cast("long")),
        squares=(F.sum, tick_return * tick_return),
        largest_move=(F.max, F.abs(tick_return)),
    )
    volatility = sqrt("squares").alias("volatility")
    return daily_stats.filter("n_moves > 0").select(
        "currency", "rate_day", "n_moves", "n_up", "n_down", volatility, "largest_move"
    )


def rank_top_movers(
    ticks: DataFrame, currencies: DataFrame, top_n: int = TOP_MOVERS
) -> DataFrame:
    """Rank each day's top gainers and losers among traded currencies by close-to-close change."""
    closes = filter_traded(daily_closes(ticks), currencies)
    relative_change = (points("rate") - points("prev_rate")) / points("prev_rate")
    rank_window = Window.partitionBy("rate_day", "motion").orderBy(
        F.abs("relative_change").desc(), "currency"
    )
    return (
        with_prev_rate(closes, "rate_day", lit(1))
        .filter("rate <> prev_rate")
        .withColumns(
            {"motion": motion("rate", "prev_rate"), "relative_change": relative_change}
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .selectExpr(
            "rate_day",
            "motion",
            "place",
            "currency",
            "prev_rate",
            "rate AS close_rate",
            "relative_change",
        )
    )


def time_weighted_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily average per currency, time-weighted to avoid bias from irregular polling."""
    return time_weighted_rates(Dataset(spark, data_dir).ticks)


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised volatility per currency and day."""
    return realised_volatility(Dataset(spark, data_dir).ticks)


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers for each day."""
    dataset = Dataset(spark, data_dir)
    return rank_top_movers(dataset.ticks, dataset.currencies)
