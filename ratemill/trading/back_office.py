"""Back-office processing of the ledger: order netting and deal rebooking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from ratemill.functions.rates import deal_size, direction
from ratemill.functions.times import truncate_to_hour, tumbling_window_start
from ratemill.operators.spread import required_tasks
from ratemill.quality.ticks import spikes
from ratemill.schemas import MONEY
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize
from ratemill.trading.ledger import (
    opened_deals,
    get_opened_deals_from_dataset,
    get_settled_deals,
)

_DEAL_KEY = ["currency", "deal_hour"]


def netted_orders(deals: DataFrame) -> DataFrame:
    """Net the closing and opening legs of opened deals into one order per currency and hour.

    A deal is closed at the currency's next available close, regardless of the gap. Back-to-back
    deals on the same side offset, so only hours in which the ``position`` changes are returned.
    """
    legs_sql = """stack(2,
        deal_hour, open_rate, units, units,
        close_hour, close_rate, -units, 0L
    ) AS (date_hour, rate, units, position)"""
    return (
        deals.filter("side <> 'none'")
        .withColumn(
            "units", direction("forecast_rate", "open_rate") * expr(deal_size(deals))
        )
        .selectExpr("currency", legs_sql)
        .filter("date_hour IS NOT NULL")
        .groupBy("currency", "date_hour", "rate")
        .agg(F.sum("position").alias("position"), F.sum("units").alias("order_units"))
        .filter("order_units <> 0")
        .withColumn("cash_rub", expr("-order_units * rate").cast(MONEY))
    )


def _filter_to_deal_hours(rates: DataFrame, deals: DataFrame) -> DataFrame:
    """Filter ticks or forecasts to the only hours these deals depend on: open and settlement."""
    deal_hours_sql = (
        "explode(array(deal_hour, deal_hour + INTERVAL 1 HOUR)) AS deal_hour"
    )
    deal_hours = deals.selectExpr("currency", deal_hours_sql)
    if required_tasks(deal_hours.count()) == 1:
        deal_hours = broadcast(deal_hours)
    rates_with_hour = rates.withColumn("deal_hour", tumbling_window_start("datetime"))
    return materialize(
        rates_with_hour.join(deal_hours, _DEAL_KEY, "semi").select(rates.columns)
    )


def rebooked_deals(
    ticks: DataFrame, forecasts: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return deals that opened or settled on a spike, with results recomputed without spikes.

    A spike can also determine a deal's side, or be the only tick in its hour. ``corrected_side``
    and ``corrected_profit`` are null if no settled deal remains once spikes are removed.
    """
    spike_ticks = materialize(spikes(ticks))
    open_close_sql = "stack(2, date_hour, 'open', date_hour - INTERVAL 1 HOUR, 'close')"
    affected_deals = materialize(
        spike_ticks.filter("is_hour_close")
        .withColumn("date_hour", truncate_to_hour("datetime"))
        .selectExpr("currency", f"{open_close_sql} AS (deal_hour, role)")
        .groupBy(*_DEAL_KEY)
        .agg(expr("if(count(*) = 1, max(role), 'both') AS spike_at"))
    )
    ticks = _filter_to_deal_hours(ticks, affected_deals)
    forecasts = _filter_to_deal_hours(forecasts, affected_deals)
    clean_ticks = ticks.join(spike_ticks, ["currency", "datetime", "rate"], "anti")
    corrected = get_settled_deals(
        opened_deals(clean_ticks, forecasts, currencies)
    ).selectExpr(
        *_DEAL_KEY, "side AS corrected_side", "profit_fact AS corrected_profit"
    )
    return (
        get_settled_deals(opened_deals(ticks, forecasts, currencies))
        .join(affected_deals, _DEAL_KEY)
        .select(*_DEAL_KEY, "side", "spike_at", "profit_fact")
        .join(corrected, _DEAL_KEY, "left")
    )


def net_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the netted orders that execute the hourly deals with minimal turnover."""
    return netted_orders(get_opened_deals_from_dataset(Dataset(spark, data_dir)))


def deals_on_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals priced on an erroneous tick, with their corrected profits."""
    dataset = Dataset(spark, data_dir)
    return rebooked_deals(dataset.ticks, dataset.forecasts, dataset.currencies)
