"""The deal ledger: one deal per traded currency and hour, settled exactly one hour later.

Unlike the deals mart, it ignores ticks without a valid rate, uses only next-hour forecasts, and
does not fan out on duplicates in the currency list.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lag, lead, least

from ratemill.functions.rates import deal_profit, deal_size, expected_profit, side
from ratemill.functions.times import tumbling_window_start
from ratemill.operators.closes import (
    bar_aggregates,
    preaggregate_ticks,
    latest,
    filter_valid_rates,
)
from ratemill.operators.currencies import filter_traded, with_past_sizes
from ratemill.operators.ordered import history_window
from ratemill.sources.dataset import Dataset


def next_hour_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return forecasts for the next full hour, pre-aggregated by creation hour (``date_hour``)."""
    non_null_forecasts = forecasts.filter("rate IS NOT NULL").withColumn(
        "made_hour", tumbling_window_start("datetime")
    )
    return preaggregate_ticks(
        non_null_forecasts.filter("datetime_hour = made_hour + INTERVAL 1 HOUR")
    ).selectExpr(
        "currency", "date_hour", "datetime AS forecast_time", "rate AS forecast_rate"
    )


def _hourly_bars_with_forecasts(ticks: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Build hourly bars with their latest forecast, partitioned by currency in a single shuffle."""
    return (
        preaggregate_ticks(filter_valid_rates(ticks))
        .unionByName(next_hour_forecasts(forecasts), allowMissingColumns=True)
        .repartition("currency")
        .groupBy("currency", "date_hour")
        .agg(
            *bar_aggregates(),
            latest("forecast_time", "forecast_rate").alias("forecast_rate"),
        )
        .filter("rate IS NOT NULL")
    )


def opened_deals(
    ticks: DataFrame, forecasts: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return one row per traded currency and ``deal_hour`` that has a close and a forecast.

    The ``close_`` columns describe the currency's next hour with ticks, regardless of the gap, and
    the ``prev_`` columns describe its previous one.
    """
    window = history_window()
    deals = filter_traded(
        _hourly_bars_with_forecasts(ticks, forecasts), currencies
    ).select(
        "currency",
        expr("date_hour AS deal_hour"),
        side("forecast_rate", "rate").alias("side"),
        expr("rate AS open_rate"),
        "forecast_rate",
        "first_rate",
        lag("date_hour").over(window).alias("prev_hour"),
        lag("rate").over(window).alias("prev_rate"),
        lead("date_hour").over(window).alias("close_hour"),
        *[
            lead(name).over(window).alias(f"close_{name}")
            for name in (
                "rate",
                "n_ticks",
                "low_rate",
                "low_time",
                "high_rate",
                "high_time",
            )
        ],
    )
    return with_past_sizes(deals.filter("forecast_rate IS NOT NULL"), currencies)


def with_profits(deals: DataFrame) -> DataFrame:
    """Add predicted and actual profit columns from the open, forecast and close rates."""
    size = deal_size(deals)
    return deals.withColumns(
        {
            "profit_predicted": expected_profit("forecast_rate", "open_rate", size),
            "profit_fact": deal_profit(
                "forecast_rate", "open_rate", "close_rate", size
            ),
        }
    )


def get_settled_deals(deals: DataFrame) -> DataFrame:
    """Filter opened deals to those with a close exactly one hour later and add their profits."""
    return with_profits(deals.filter("close_hour = deal_hour + INTERVAL 1 HOUR"))


def get_unsettled_deals(deals: DataFrame) -> DataFrame:
    """Return buys and sells with no close one hour later, valued at the next available close."""
    unsettled = deals.filter(
        "side <> 'none' AND NOT close_hour <=> deal_hour + INTERVAL 1 HOUR"
    )
    return with_profits(unsettled).selectExpr(
        "currency",
        "deal_hour",
        "side",
        "open_rate",
        "close_hour AS resume_hour",
        "close_rate AS resume_rate",
        "profit_fact AS late_profit",
    )


def compute_excursions(deals: DataFrame) -> DataFrame:
    """Compute the maximum adverse and favorable excursion of each settled buy and sell.

    Both cover the settlement hour. Profit is monotonic in the rate, so its low and high suffice.
    """
    profit_at_low = deal_profit(
        "forecast_rate", "open_rate", "close_low_rate", deal_size(deals)
    )
    profit_at_high = deal_profit(
        "forecast_rate", "open_rate", "close_high_rate", deal_size(deals)
    )
    return (
        get_settled_deals(deals)
        .filter("side <> 'none'")
        .select(
            "currency",
            "deal_hour",
            "side",
            "profit_fact",
            col("close_n_ticks").alias("n_ticks"),
            least(profit_at_low, profit_at_high).alias("worst_profit"),
            greatest(profit_at_low, profit_at_high).alias("best_profit"),
            expr("if(side = 'buy', close_low_time, close_high_time) AS worst_time"),
        )
    )


def get_opened_deals_from_dataset(dataset: Dataset) -> DataFrame:
    return opened_deals(dataset.ticks, dataset.forecasts, dataset.currencies)


def settled_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of deals settled one hour after they were opened."""
    return get_settled_deals(
        get_opened_deals_from_dataset(Dataset(spark, data_dir))
    ).select(
        "currency",
        "deal_hour",
        "side",
        "open_rate",
        "forecast_rate",
        "close_rate",
        "profit_predicted",
        "profit_fact",
    )


def unsettled_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals left open by a gap in the ticks, with the profit from closing them late."""
    return get_unsettled_deals(get_opened_deals_from_dataset(Dataset(spark, data_dir)))


def deal_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's lowest and highest unrealized profit before settlement."""
    return compute_excursions(get_opened_deals_from_dataset(Dataset(spark, data_dir)))
