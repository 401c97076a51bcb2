"""Performance metrics for the deals mart: profit totals, curves, rankings and hit rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    expr,
    greatest,
    grouping_id,
    lit,
    row_number,
    to_date,
    when,
)

from ratemill.functions.rates import sum_money
from ratemill.functions.times import truncate_to_period
from ratemill.marts.deals import filter_booked_deals, booked_deals_of_dataset
from ratemill.operators.ordered import history_window, with_running_aggregate
from ratemill.schemas import MONEY_TOTAL
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize

_ROLLUP_KEYS = ("currency_name", "month_start", "deal_day")
_ROLLUP_GRAINS = {
    "currency_day": _ROLLUP_KEYS,
    "currency_month": ("currency_name", "month_start"),
    "currency": ("currency_name",),
    "month": ("month_start",),
    "total": (),
}


def compute_profit_rollup(mart: DataFrame) -> DataFrame:
    """Roll up hours, wins, losses and profits by currency name, month and day to a grand total."""
    deals = filter_booked_deals(mart).select(
        "currency_name",
        truncate_to_period("date_hour", "month").alias("month_start"),
        to_date("date_hour").alias("deal_day"),
        "profit_predicted",
        "profit_fact",
    )
    # Spark's grouping sets emit no grand total for empty input, so add an all-null placeholder row.
    placeholder_row = mart.sparkSession.range(1, numPartitions=1).select()
    grain = lit(None)
    for name, keys in _ROLLUP_GRAINS.items():
        grouping_bits = "".join("0" if key in keys else "1" for key in _ROLLUP_KEYS)
        grain = when(grouping_id() == int(grouping_bits, 2), name).otherwise(grain)
    return (
        deals.unionByName(placeholder_row, allowMissingColumns=True)
        .groupingSets([list(keys) for keys in _ROLLUP_GRAINS.values()], *_ROLLUP_KEYS)
        .agg(
            grain.alias("grain"),
            expr("count(profit_fact) AS n_hours"),
            expr("count_if(profit_fact > 0) AS n_wins"),
            expr("count_if(profit_fact < 0) AS n_losses"),
            sum_money("profit_predicted").alias("profit_predicted"),
            sum_money("profit_fact").alias("profit_fact"),
        )
        .filter("n_hours > 0 OR grain = 'total'")
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def compute_profit_curve(mart: DataFrame) -> DataFrame:
    """Compute cumulative profit, running peak, drawdown and losing streak per currency name."""
    running_window = history_window("currency_name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_non_loss_position = F.max(expr("if(profit_fact < 0, 0, position)")).over(
        running_window
    )
    peak = greatest(F.max("cumulative_profit").over(running_window), lit(0))
    return (
        filter_booked_deals(mart)
        .select(
            "currency_name",
            "date_hour",
            "profit_fact",
            F.sum("profit_fact").over(running_window).alias("cumulative_profit"),
            count("*").over(running_window).alias("position"),
        )
        .withColumns({"peak_profit": peak, "streak_start": last_non_loss_position})
        .selectExpr(
            "* EXCEPT (position, streak_start)",
            f"CAST(peak_profit - cumulative_profit AS {MONEY_TOTAL}) AS drawdown",
            "position - streak_start AS losing_streak",
        )
    )


def build_scorecard(mart: DataFrame) -> DataFrame:
    """Summarize buys and sells per currency name, with the rank by total profit as ``place``."""
    profit_window = history_window("currency_name", "profit_fact")
    unbounded_window = profit_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median = row_number().over(profit_window) == ceil(
        count("*").over(unbounded_window) / 2
    )
    gains = "sum(greatest(profit_fact, 0))"
    losses = "-sum(least(profit_fact, 0))"
    currency_stats = materialize(
        filter_booked_deals(mart)
        .filter("motion_predicted IN ('up', 'down')")
        .withColumn("is_median", is_median)
        .groupBy("currency_name")
        .agg(
            expr("count(*) AS n_deals"),
            sum_money("profit_fact").alias("total_profit"),
            expr("max(profit_fact) AS best_profit"),
            expr("min(profit_fact) AS worst_profit"),
            expr("max(profit_fact) FILTER (WHERE is_median) AS median_profit"),
            expr("count_if(profit_fact > 0) / count(*) AS hit_rate"),
            expr(f"try_divide(double({gains}), double({losses})) AS profit_factor"),
        )
    )
    rank_input = currency_stats.selectExpr(
        "*", "bigint(total_profit * -100) AS cents_lost", "1L AS entry"
    )
    ranked = with_running_aggregate(
        rank_input, "n_ahead", F.sum, "entry", "cents_lost", block_bits=(28,)
    )
    return ranked.selectExpr(
        *currency_stats.columns, "coalesce(n_ahead, 0) + 1 AS place"
    )


def compute_confusion_matrix(mart: DataFrame) -> DataFrame:
    """Count actual up, down and flat moves per currency name and predicted direction."""
    hit_rate_sql = "avg(int(motion_fact = motion_predicted)) AS hit_rate"
    return (
        mart.filter("currency_name IS NOT NULL AND motion_fact IS NOT NULL")
        .groupBy("currency_name", "motion_predicted")
        .agg(
            expr("count_if(motion_fact = 'up') AS n_up"),
            expr("count_if(motion_fact = 'down') AS n_down"),
            expr("count_if(motion_fact = 'no motion') AS n_no_motion"),
            expr(hit_rate_sql),
            sum_money("profit_fact").alias("profit_fact"),
        )
        .fillna("no forecast", "motion_predicted")
    )


def profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual profit at five aggregation levels for the results dashboard."""
    return compute_profit_rollup(booked_deals_of_dataset(Dataset(spark, data_dir)))


def profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's cumulative profit and drawdown."""
    return compute_profit_curve(booked_deals_of_dataset(Dataset(spark, data_dir)))


def currency_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currencies by total profit to help decide which to keep trading."""
    return build_scorecard(booked_deals_of_dataset(Dataset(spark, data_dir)))


def motion_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of predicted versus actual direction for each currency."""
    return compute_confusion_matrix(booked_deals_of_dataset(Dataset(spark, data_dir)))
