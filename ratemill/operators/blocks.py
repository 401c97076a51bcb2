"""Partition each currency's ticks into time blocks small enough for a single task.

Jobs that compare consecutive ticks do so within each block, then use one or two boundary rows per
block to combine the results: first within a day, then across days. Sparse data yields nearly as
many boundary rows as ticks, so the cross-block stages need as many tasks as the per-block stage.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from ratemill.functions.times import tumbling_window_start
from ratemill.operators.closes import filter_valid_rates
from ratemill.operators.spread import repartition_by_row_count
from ratemill.sources.scratch import materialize

TICK_COLUMNS = ("currency", "datetime", "rate")
BLOCK_KEY = ("block", "currency")
MAX_BLOCK_ROWS = 50_000
HOUR_COUNTERS = 1 << 18


def group_sizes(df: DataFrame, *keys: Column | str) -> tuple[int, int]:
    """Return the total row count and the size of the largest group by ``keys``."""
    counts = df.groupBy(*keys).count()
    return counts.agg(zeroifnull(F.sum("count")), zeroifnull(F.max("count"))).first()


def hour_sizes(ticks: DataFrame, max_rows: int) -> tuple[int, int]:
    """Return the total tick count and an upper bound on the count per currency and hour.

    Hours are hashed into a fixed number of buckets. They are counted individually only if a bucket
    exceeds ``max_rows``, so any bound above ``max_rows`` is exact.
    """
    hour_keys = tumbling_window_start("datetime"), "currency"
    n_rows, upper_bound = group_sizes(
        ticks, pmod(xxhash64(*hour_keys), lit(HOUR_COUNTERS))
    )
    return (
        (n_rows, upper_bound)
        if upper_bound <= max_rows
        else group_sizes(ticks, *hour_keys)
    )


def _minutes_of_skewed_hours(ticks_with_minute: DataFrame, max_rows: int) -> DataFrame:
    counts = ticks_with_minute.groupBy(*BLOCK_KEY, "minute").count()
    return (
        counts.withColumn(
            "in_hour", F.sum("count").over(Window.partitionBy(*BLOCK_KEY))
        )
        .filter(f"in_hour > {max_rows}")
        .selectExpr("currency", "minute", f"count > {max_rows} AS is_crowded")
    )


def partition_into_blocks(
    ticks: DataFrame,
    max_rows: int = MAX_BLOCK_ROWS,
    size_stats: tuple[int, int] | None = None,
) -> DataFrame:
    """Add a ``block`` start time to timestamped ticks and repartition by block and currency.

    A block is one clock hour of one currency. Hours with more than ``max_rows`` ticks are split
    into minutes, and oversized minutes into seconds, which have at most a million timestamps.

    If no hour is oversized, one shuffle serves both downstream grouping and per-block windows.
    Otherwise, ticks are deduplicated before the shuffle. Each row represents ``copies`` ticks.
    Pass a precomputed :func:`hour_sizes` result as ``size_stats`` to avoid a scan.
    """
    hourly_blocks = ticks.withColumn("block", tumbling_window_start("datetime"))
    n_rows, max_hour_size = size_stats or hour_sizes(ticks, max_rows)
    if max_hour_size <= max_rows:
        return repartition_by_row_count(hourly_blocks, n_rows, *BLOCK_KEY).selectExpr(
            "*", "1L AS copies"
        )

    ticks_with_minute = hourly_blocks.withColumn(
        "minute", tumbling_window_start("datetime", "1 minute")
    )
    minute_splits = materialize(_minutes_of_skewed_hours(ticks_with_minute, max_rows))
    is_oversized = col("is_crowded")
    second_start = tumbling_window_start("datetime", "1 second")
    sub_block_start = when(is_oversized, second_start).when(
        ~is_oversized, col("minute")
    )
    deduplicated = (
        ticks_with_minute.join(minute_splits, ["currency", "minute"], "left")
        .withColumn("block", coalesce(sub_block_start, "block"))
        .groupBy(hourly_blocks.columns)
        .agg(expr("count(*) AS copies"))
    )
    return repartition_by_row_count(deduplicated, n_rows, *BLOCK_KEY)


def distinct_ticks(
    ticks: DataFrame,
    max_rows: int = MAX_BLOCK_ROWS,
    size_stats: tuple[int, int] | None = None,
) -> DataFrame:
    """Deduplicate valid ticks by currency and time, keeping the highest rate, and add ``block``."""
    partitioned = partition_into_blocks(
        filter_valid_rates(ticks).select(*TICK_COLUMNS), max_rows, size_stats
    )
    return partitioned.groupBy(*BLOCK_KEY, "datetime").agg(expr("max(rate) AS rate"))


def block_window() -> WindowSpec:
    return Window.partitionBy(*BLOCK_KEY).orderBy("datetime")
