"""Point-in-time snapshot of rates and trade signals for the trader's rate board."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from ratemill.defaults import STORED_CLOCK
from ratemill.functions.rates import expected_profit, side
from ratemill.functions.times import next_full_hour, timestamp
from ratemill.operators.closes import preaggregate_ticks, latest, filter_valid_rates
from ratemill.operators.currencies import traded
from ratemill.sources.dataset import Dataset


def build_rate_board(
    ticks: DataFrame, forecasts: DataFrame, currencies: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each traded currency's latest rate, 24-hour change and trade signal at ``as_of``."""
    event_time = col("datetime")
    is_known = event_time <= timestamp(as_of)
    known_ticks = filter_valid_rates(ticks).filter(is_known)
    flagged_ticks = known_ticks.withColumn(
        "is_day_old", event_time <= timestamp(as_of - timedelta(hours=24))
    )
    rates = (
        preaggregate_ticks(flagged_ticks, "is_day_old")
        .groupBy("currency")
        .agg(
            F.max("datetime").alias("tick_time"),
            latest().alias("rate"),
            expr(
                "max(if(is_day_old, struct(datetime, rate), NULL)).rate AS rate_day_ago"
            ),
        )
    )
    is_for_next_hour = col("datetime_hour") == timestamp(next_full_hour(as_of))
    latest_forecasts = (
        forecasts.filter(is_known & is_for_next_hour & isnotnull("rate"))
        .groupBy("currency")
        .agg(latest().alias("forecast_rate"))
    )
    currency_codes = (
        traded(currencies).filter("currency IS NOT NULL").select("currency").distinct()
    )
    return (
        currency_codes.join(rates, "currency", "left")
        .join(latest_forecasts, "currency", "left")
        .select(
            "currency",
            "tick_time",
            "rate",
            "rate_day_ago",
            expr("rate - rate_day_ago AS rate_change"),
            "forecast_rate",
            side("forecast_rate", "rate").alias("side"),
            expected_profit("forecast_rate", "rate").alias("profit_future"),
        )
    )


def rate_board(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_CLOCK
) -> DataFrame:
    """Build the rate board with each currency's latest rate, 24-hour change and trade signal."""
    dataset = Dataset(spark, data_dir)
    return build_rate_board(dataset.ticks, dataset.forecasts, dataset.currencies, as_of)
