"""Exposure and value at risk (VaR) for the ledger's deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    collect_list,
    expr,
    flatten,
    size,
    to_date,
    unix_date,
)

from ratemill.functions.rates import deal_size, sum_money, multiply_by_deal_size
from ratemill.operators.ordered import history_window
from ratemill.schemas import MONEY, MONEY_TOTAL
from ratemill.sources.dataset import Dataset
from ratemill.trading.ledger import get_opened_deals_from_dataset, get_settled_deals

HISTORY_DAYS = 30
# One in N deals is expected to breach the VaR limit; 20 gives a 95% confidence level.
VAR_TAIL_DENOMINATOR = 20


def compute_exposure(deals: DataFrame) -> DataFrame:
    """Compute hourly buy and sell exposure in the base currency, and the largest position."""
    hourly = (
        deals.filter("side <> 'none'")
        .withColumn(
            "amount", multiply_by_deal_size("open_rate", deal_size(deals)).cast(MONEY)
        )
        .groupBy("deal_hour")
        .agg(
            expr("count_if(side = 'buy') AS n_buys"),
            expr("count_if(side = 'sell') AS n_sells"),
            sum_money(expr("if(side = 'buy', amount, NULL)")).alias("bought_rub"),
            sum_money(expr("if(side = 'sell', amount, NULL)")).alias("sold_rub"),
            expr("min(struct(-amount, currency, amount)) AS largest"),
        )
    )
    return hourly.selectExpr(
        "* EXCEPT (largest)",
        f"CAST(sold_rub - bought_rub AS {MONEY_TOTAL}) AS net_cash_rub",
        "largest.currency AS largest_currency",
        "double(largest.amount) / double(bought_rub + sold_rub) AS largest_share",
    )


def compute_value_at_risk(
    ledger: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute historical VaR, expected shortfall and the breach count per currency and day.

    A currency has at most one deal per hour, so arrays are bounded at 24 profits per day and
    ``24 * history_days`` per lookback window. Profits are collected as integer cents.
    """
    lookback_window = history_window(time=unix_date("deal_day")).rangeBetween(
        -history_days, -1
    )
    lower_tail = expr(
        f"slice(sort_array(history), 1, ceil(size(history) / {VAR_TAIL_DENOMINATOR}))"
    )
    return (
        ledger.filter("side <> 'none'")
        .groupBy("currency", to_date("deal_hour").alias("deal_day"))
        .agg(expr("collect_list(bigint(profit_fact * 100)) AS today"))
        .withColumn("history", flatten(collect_list("today").over(lookback_window)))
        .filter(size("history") >= VAR_TAIL_DENOMINATOR)
        .withColumn("tail", lower_tail)
        .withColumn("threshold", array_max("tail"))
        .selectExpr(
            "currency",
            "deal_day",
            "bigint(size(history)) AS n_history",
            f"CAST(-threshold * 0.01 AS {MONEY}) AS loss_limit",
            "aggregate(tail, 0L, (loss, cents) -> loss - cents) / (100 * size(tail))"
            " AS expected_shortfall",
            "bigint(size(today)) AS n_deals",
            "bigint(size(filter(today, cents -> cents < threshold))) AS n_breaches",
        )
    )


def hourly_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exposure of each hour's deals across all currencies."""
    return compute_exposure(get_opened_deals_from_dataset(Dataset(spark, data_dir)))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's 95% one-hour VaR over a 30-day lookback, backtested daily."""
    return compute_value_at_risk(
        get_settled_deals(get_opened_deals_from_dataset(Dataset(spark, data_dir)))
    )
