"""Incrementally update the deal ledger from tick and forecast streams.

A deal depends on its latest open, forecast and close rates. Each rate is stored with its
timestamp, so late-arriving data can correct the deal without rereading earlier ticks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date, when
from pyspark.sql.streaming import StreamingQuery

from ratemill.functions.rates import sum_money, side
from ratemill.operators.closes import preaggregate_ticks, latest, filter_valid_rates
from ratemill.operators.currencies import filter_traded
from ratemill.schemas import MONEY, RATE
from ratemill.session import map_concurrently
from ratemill.sources.dataset import Dataset
from ratemill.sources.store import Store
from ratemill.sources.table import Table
from ratemill.streaming.runner import (
    LIVE_GRAIN,
    REPLAY_GRAIN,
    Run,
    start_incremental_aggregation,
    tagged_union,
)
from ratemill.trading.ledger import next_hour_forecasts, with_profits

_RATE_KINDS = ("open", "forecast", "close")


def ledger_table(store: Store, grain: str = LIVE_GRAIN) -> Table:
    """Return the ledger table. ``side`` is null until all three of a deal's rates have arrived."""
    rate_columns = ", ".join(
        f"{kind}_time timestamp_ntz, {kind}_rate {RATE}" for kind in _RATE_KINDS
    )
    columns = (
        f"currency string, deal_hour timestamp_ntz, side string, {rate_columns}, "
        f"profit_predicted {MONEY}, profit_fact {MONEY}"
    )
    return store.table("deal_ledger", columns, "deal_hour", grain)


def _rates_in_batch(batch: DataFrame) -> DataFrame:
    """Extract rates by deal hour. Each close opens its hour's deal and settles the previous one."""
    open_close_sql = """stack(2,
        date_hour, datetime, rate, NULL, NULL,
        date_hour - INTERVAL 1 HOUR, NULL, NULL, datetime, rate
    ) AS (deal_hour, open_time, open_rate, close_time, close_rate)"""
    ticks = batch.filter("is_tick")
    forecasts = batch.filter("NOT is_tick")
    closes = preaggregate_ticks(filter_valid_rates(ticks)).selectExpr(
        "currency", open_close_sql
    )
    deal_forecasts = next_hour_forecasts(forecasts).withColumnRenamed(
        "date_hour", "deal_hour"
    )
    return closes.unionByName(deal_forecasts, allowMissingColumns=True)


def _settle(rates: DataFrame) -> DataFrame:
    deals = rates.groupBy("deal_hour", "currency").agg(
        *[F.max(f"{kind}_time").alias(f"{kind}_time") for kind in _RATE_KINDS],
        *[
            latest(f"{kind}_time", f"{kind}_rate").alias(f"{kind}_rate")
            for kind in _RATE_KINDS
        ],
    )
    is_complete = expr(" AND ".join(f"{kind}_rate IS NOT NULL" for kind in _RATE_KINDS))
    side_if_complete = when(is_complete, side("forecast_rate", "open_rate"))
    return with_profits(deals).withColumn("side", side_if_complete)


def start_settlement(
    ticks: DataFrame,
    forecasts: DataFrame,
    currencies: DataFrame,
    table: Table,
    run: Run,
) -> StreamingQuery:
    """Incrementally maintain the ledger of settled deals over all input received so far."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return filter_traded(_rates_in_batch(batch), currencies)

    return start_incremental_aggregation(
        tagged_union(ticks, forecasts), table, aggregate_batch, _settle, run
    )


def read_ledger(table: Table) -> DataFrame:
    return table.read().filter("side IS NOT NULL")


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Count deals by side and sum profits per currency and day."""
    return ledger.groupBy("currency", to_date("deal_hour").alias("deal_day")).agg(
        expr("count_if(side = 'buy') AS n_buys"),
        expr("count_if(side = 'sell') AS n_sells"),
        expr("count_if(side = 'none') AS n_none"),
        sum_money("profit_predicted").alias("profit_predicted"),
        sum_money("profit_fact").alias("profit_fact"),
    )


def stream_deal_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ticks and forecasts into the live ledger and return its daily totals."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    ticks, forecasts = map_concurrently(
        spark, dataset.replay, ["rates_current", "rates_predicted"]
    )
    table = ledger_table(store, REPLAY_GRAIN)
    run = Run.once(store, "settlement")
    start_settlement(
        ticks, forecasts, dataset.currencies, table, run
    ).awaitTermination()
    return daily_totals(read_ledger(table))
