"""Quality checks on each currency's tick series: coverage, spikes and stale rates."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    lit,
    to_date,
)

from ratemill.functions.times import (
    truncate_to_hour,
    hours,
    truncate_to_day,
    seconds_between,
)
from ratemill.operators.blocks import (
    BLOCK_KEY,
    MAX_BLOCK_ROWS,
    TICK_COLUMNS,
    block_window,
    distinct_ticks,
    hour_sizes,
    partition_into_blocks,
)
from ratemill.operators.closes import filter_valid_rates
from ratemill.operators.ordered import with_lag_lead
from ratemill.operators.spread import repartition_by_row_count
from ratemill.sources.dataset import Dataset

SPIKE_THRESHOLD = Decimal("0.05")
STALE_HOURS = 2


def _block_coverage(ticks: DataFrame, max_block_rows: int) -> DataFrame:
    timestamp_stats = (
        partition_into_blocks(
            ticks.filter("currency IS NOT NULL").select(*TICK_COLUMNS), max_block_rows
        )
        .groupBy(*BLOCK_KEY, "datetime", "rate")
        .agg(expr("sum(copies) AS copies"))
        .groupBy(*BLOCK_KEY, "datetime")
        .agg(
            expr("sum(copies) AS n_ticks"),
            expr("sum(copies - 1) AS n_repeats"),
            expr("count(rate) > 1 AS is_conflict"),
            expr("sum(if(rate > 0, 0, copies)) AS n_bad_rates"),
        )
    )
    return (
        timestamp_stats.withColumn("time_before", lag("datetime").over(block_window()))
        .groupBy(*BLOCK_KEY)
        .agg(
            expr("sum(n_ticks) AS n_ticks"),
            expr("sum(n_repeats) AS n_repeats"),
            expr("count_if(is_conflict) AS n_conflicts"),
            expr("sum(n_bad_rates) AS n_bad_rates"),
            F.max(seconds_between("time_before", "datetime")).alias("inner_gap"),
            expr("min(datetime) AS first_time"),
            expr("max(datetime) AS last_time"),
        )
    )


def daily_coverage(ticks: DataFrame, max_block_rows: int = MAX_BLOCK_ROWS) -> DataFrame:
    """Count ticks, duplicates, conflicts, invalid rates and observed hours per currency and day.

    Also report the longest gap, including the gaps from the start of the day to the first tick
    and from the last tick to the end of the day.
    """
    day_window = Window.partitionBy("currency", "tick_day").orderBy("block")
    day_start = truncate_to_day("tick_day")
    longest_gap = greatest(
        F.max("inner_gap"),
        F.max(seconds_between("silent_since", "first_time")),
        seconds_between(F.max("last_time"), day_start + hours(24)),
    )
    count_cols = ("n_ticks", "n_repeats", "n_conflicts", "n_bad_rates")
    return (
        _block_coverage(ticks, max_block_rows)
        .withColumn("tick_day", to_date("block"))
        .withColumn(
            "silent_since", coalesce(lag("last_time").over(day_window), day_start)
        )
        .groupBy("currency", "tick_day")
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            expr("bit_count(bit_or(shiftleft(1, hour(block)))) AS hours_observed"),
            longest_gap.alias("longest_gap_seconds"),
        )
    )


def spikes(
    ticks: DataFrame,
    size: Decimal = SPIKE_THRESHOLD,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Find ticks above both adjacent ticks, or below both, by more than the fraction ``size``."""
    spike_up = f"rate > {1 + size} * prev_rate AND rate > {1 + size} * next_rate"
    spike_down = f"rate < {1 - size} * prev_rate AND rate < {1 - size} * next_rate"
    n_rows, _ = size_stats = hour_sizes(filter_valid_rates(ticks), max_block_rows)
    spike_ticks = with_lag_lead(
        distinct_ticks(ticks, max_block_rows, size_stats),
        keys=["currency"],
        blocks=[col("block"), to_date("block")],
        order=["datetime"],
        previous=["rate"],
        following=["rate", "datetime"],
        where=f"({spike_up}) OR ({spike_down})",
        n_rows=n_rows,
    )
    return spike_ticks.select(
        "currency",
        "datetime",
        "rate",
        "prev_rate",
        "next_rate",
        (truncate_to_hour("next_datetime") > col("datetime")).alias("is_hour_close"),
    )


def _merge_adjacent_runs(
    runs: DataFrame, partition_cols: list[str], is_stale: Column
) -> DataFrame:
    """Merge adjacent runs with the same rate within each ``partition_cols`` group.

    ``opens`` and ``ends`` flag the first and last run of the previous, finer partition; only these
    boundary runs can merge. Return the boundary runs of the new partition, plus the interior runs
    that satisfy ``is_stale``.
    """
    window = Window.partitionBy(partition_cols).orderBy("run_start")
    prev_rate = lag("rate").over(window)
    boundary_flags = {
        "starts_run": ~(col("opens") & prev_rate.eqNullSafe(col("rate"))),
        "opens": prev_rate.isNull(),
        "ends": lead("rate").over(window).isNull(),
    }
    return (
        runs.withColumns(boundary_flags)
        .withColumn("run", count_if("starts_run").over(window))
        .groupBy(*partition_cols, "run", "rate")
        .agg(
            expr("min(run_start) AS run_start"),
            expr("max(run_end) AS run_end"),
            expr("sum(n_ticks) AS n_ticks"),
            expr("max(opens) AS opens"),
            expr("max(ends) AS ends"),
        )
        .filter(col("opens") | col("ends") | is_stale)
    )


def stale_runs(
    ticks: DataFrame, min_hours: int = STALE_HOURS, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Find runs of consecutive ticks whose rate is unchanged for at least ``min_hours``.

    ``is_open`` flags a run containing the currency's latest tick. Runs are merged per block, then
    per day, and finally over the full history, by which point at most 26 runs per day remain.
    """
    if min_hours < 1:
        raise ValueError("runs shorter than an hour are not tracked")
    is_stale = col("run_end") >= col("run_start") + hours(min_hours)
    time, true = col("datetime"), lit(True)
    single_tick_run = {
        "run_start": time,
        "run_end": time,
        "n_ticks": lit(1),
        "opens": true,
        "ends": true,
    }
    n_rows, _ = size_stats = hour_sizes(filter_valid_rates(ticks), max_block_rows)
    runs = distinct_ticks(ticks, max_block_rows, size_stats).withColumns(
        single_tick_run
    )
    runs = _merge_adjacent_runs(runs, list(BLOCK_KEY), is_stale).withColumn(
        "day", to_date("block")
    )
    for partition_cols in (["day", "currency"], ["currency"]):
        runs = _merge_adjacent_runs(
            repartition_by_row_count(runs, n_rows, *partition_cols),
            partition_cols,
            is_stale,
        )
    runs = runs.filter(is_stale)
    return runs.selectExpr(
        "currency", "run_start", "run_end", "rate", "n_ticks", "ends AS is_open"
    )


def tick_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tick coverage and quality metrics per currency and day."""
    return daily_coverage(Dataset(spark, data_dir).ticks)


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report single-tick spikes of more than 5%, which would distort closes and deals."""
    return spikes(Dataset(spark, data_dir).ticks)


def stale_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods of two hours or more in which a currency's ticks all had the same rate."""
    return stale_runs(Dataset(spark, data_dir).ticks)
