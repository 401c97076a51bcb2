"""Backtest the ledger against baseline strategies, a challenger model and minimum-move thresholds."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from ratemill.defaults import HOLDOUT_START
from ratemill.forecasting.momentum import compute_lag_forecasts
from ratemill.functions.rates import (
    deal_size,
    direction,
    sum_money,
    multiply_by_deal_size,
)
from ratemill.functions.times import truncate_to_period
from ratemill.sources.dataset import Dataset
from ratemill.trading.ledger import get_opened_deals_from_dataset, get_settled_deals

# Minimum expected rate moves, in basis points (10,000 bp = 100%).
THRESHOLDS_BP = (0, 1, 2, 5, 10, 20, 50)
_BASIS_POINTS = 10_000


def _aggregate_strategy_result(strategy: str, position: Column, size: str) -> Column:
    """Aggregate deals, wins and profit for an hourly ``position`` (1 long, -1 short, 0 flat)."""
    profit = multiply_by_deal_size(position * expr("close_rate - open_rate"), size)
    return struct(
        lit(strategy).alias("strategy"),
        count_if(position != 0).alias("n_deals"),
        count_if(profit > 0).alias("n_wins"),
        sum_money(profit).alias("profit_fact"),
    )


def _aggregate_results_by_currency(
    hourly_df: DataFrame, positions: dict[str, Column]
) -> DataFrame:
    size = deal_size(hourly_df)
    results = array(
        *[
            _aggregate_strategy_result(name, position, size)
            for name, position in positions.items()
        ]
    )
    by_currency = hourly_df.groupBy("currency").agg(results.alias("results"))
    return by_currency.select("currency", inline("results"))


def compute_strategy_results(ledger: DataFrame) -> DataFrame:
    """Return per-currency results for four strategies over the same hours.

    'forecast' reproduces the ledger, 'momentum' follows the previous hour's move, and
    'always_buy' is a no-signal baseline. 'hindsight' uses the actual close as an upper bound.
    """
    is_consecutive_hour = expr("prev_hour = deal_hour - INTERVAL 1 HOUR")
    positions = {
        "forecast": direction("forecast_rate", "open_rate"),
        "momentum": when(
            is_consecutive_hour, direction("open_rate", "prev_rate")
        ).otherwise(0),
        "always_buy": lit(1),
        "hindsight": direction("close_rate", "open_rate"),
    }
    return _aggregate_results_by_currency(ledger, positions)


def compute_challenger_results(ledger: DataFrame, challenger: DataFrame) -> DataFrame:
    """Return per-currency results for two models over the settled hours that both forecast.

    ``challenger`` has one ``forecast_rate`` per currency and ``date_hour``. 'stored' uses the
    ledger's forecasts, 'challenger' uses the new ones, and 'agreed' trades only when both
    predict the same direction.
    """
    forecasts = challenger.selectExpr(
        "currency", "date_hour AS deal_hour", "forecast_rate AS new_rate"
    )
    stored_signal = direction("forecast_rate", "open_rate")
    new_signal = direction("new_rate", "open_rate")
    agreed_signal = when(stored_signal == new_signal, stored_signal).otherwise(0)
    positions = {
        "stored": stored_signal,
        "challenger": new_signal,
        "agreed": agreed_signal,
    }
    return _aggregate_results_by_currency(
        ledger.join(forecasts, ["currency", "deal_hour"]), positions
    )


def compute_threshold_results(
    ledger: DataFrame, thresholds: Sequence[int] = THRESHOLDS_BP
) -> DataFrame:
    """Return monthly results for deals with an expected move of at least ``min_move_bp``.

    ``break_even_bp`` is the transaction cost, on each leg's notional, at which profit is zero.
    """
    turnover = multiply_by_deal_size("open_rate + close_rate", deal_size(ledger))
    return (
        ledger.filter("side <> 'none'")
        .withColumn("min_move_bp", explode(lit(list(thresholds))))
        .filter(
            f"abs(forecast_rate - open_rate) * {_BASIS_POINTS} >= min_move_bp * open_rate"
        )
        .groupBy(
            truncate_to_period("deal_hour", "month").alias("month_start"), "min_move_bp"
        )
        .agg(
            expr("count(*) AS n_deals"),
            expr("count_if(profit_fact > 0) AS n_wins"),
            sum_money("profit_fact").alias("profit_fact"),
            sum_money(turnover).alias("turnover_rub"),
        )
        .withColumn(
            "break_even_bp",
            expr("double(profit_fact) / double(turnover_rub)") * _BASIS_POINTS,
        )
    )


def strategy_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the forecast strategy against model-free baselines and perfect hindsight."""
    return compute_strategy_results(
        get_settled_deals(get_opened_deals_from_dataset(Dataset(spark, data_dir)))
    )


def challenger_backtest(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Backtest the lag model on the holdout period to decide whether to switch to it."""
    dataset = Dataset(spark, data_dir)
    challenger = compute_lag_forecasts(dataset.ticks, dataset.currencies, holdout_start)
    return compute_challenger_results(
        get_settled_deals(get_opened_deals_from_dataset(dataset)), challenger
    )


def deal_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep expected-move thresholds to show which stay profitable at a given transaction cost."""
    return compute_threshold_results(
        get_settled_deals(get_opened_deals_from_dataset(Dataset(spark, data_dir)))
    )
