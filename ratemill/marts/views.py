"""Publish both marts as temporary views and query them together with SQL."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratemill.defaults import STORED_CLOCK
from ratemill.marts.deals import DEALS_VIEW, deals, deals_mart
from ratemill.marts.hourly import HOURLY_VIEW, hourly_mart_of_store, hourly_rates_mart
from ratemill.sources.store import Store

_COVERAGE_SQL = f"""
WITH hours AS (
    SELECT currency, date_hour, count(rate_predicted) > 0 AS has_forecast
    FROM {HOURLY_VIEW} WHERE currency IS NOT NULL GROUP BY ALL
), ticked AS (
    SELECT currency, date_hour, count(profit_fact) > 0 AS is_booked
    FROM {DEALS_VIEW} WHERE currency_name IS NOT NULL GROUP BY ALL
)
SELECT currency, to_date(date_hour) AS rate_day,
       count(*) AS n_hours,
       count_if(has_forecast) AS n_forecast,
       count(is_booked) AS n_ticked,
       count_if(is_booked) AS n_booked,
       min(date_hour) FILTER (WHERE NOT has_forecast) AS first_missing
FROM hours LEFT JOIN ticked USING (currency, date_hour)
GROUP BY ALL
"""


def publish_marts(store: Store, clock: datetime) -> None:
    """Register both marts as lazily evaluated views over the store's current state."""
    hourly_mart_of_store(store, clock).createOrReplaceTempView(HOURLY_VIEW)
    mart = deals(store.ticks.read(), store.forecasts.read(), store.currencies.read())
    mart.createOrReplaceTempView(DEALS_VIEW)


def coverage_of_published_marts(spark: SparkSession) -> DataFrame:
    """Count the hours with a forecast, a tick and a booked result per currency and day."""
    return spark.sql(_COVERAGE_SQL)


def forecast_coverage_daily(
    spark: SparkSession, data_dir: str, clock: datetime = STORED_CLOCK
) -> DataFrame:
    """Publish both marts and report daily coverage of forecasts and booked results."""
    hourly_rates_mart(spark, data_dir, clock)
    deals_mart(spark, data_dir)
    return coverage_of_published_marts(spark)
