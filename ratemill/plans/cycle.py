"""Run the pipeline once, end to end, from raw responses to the published deals."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratemill.defaults import BACKFILL_DAYS, BACKFILL_END, QUEUE_CLOCK
from ratemill.feed.backfill import backfill
from ratemill.forecasting.tree import append_forecast
from ratemill.maintenance.load import create_scratch_store
from ratemill.marts.deals import DEALS_VIEW
from ratemill.marts.hourly import hourly_mart_of_store
from ratemill.marts.views import publish_marts
from ratemill.sources.dataset import Dataset
from ratemill.sources.store import Store
from ratemill.streaming.ingest import start_ingest
from ratemill.streaming.runner import Run


def forecast_store(store: Store, clock: datetime) -> None:
    """Train on the store's hourly mart and append next-hour forecasts, once per ``clock`` value."""
    mart = hourly_mart_of_store(store, clock)
    append_forecast(store.forecasts, mart, store.currencies.read(), clock)


def run_cycle(
    store: Store,
    messages: DataFrame,
    history: DataFrame,
    clock: datetime,
    backfill_end: date,
    backfill_days: int,
) -> DataFrame:
    """Ingest the message stream, backfill, forecast, publish both marts and return the deals.

    Every step is atomic and idempotent, so the cycle can safely be rerun after an interruption
    at any point.
    """
    ingest_query = start_ingest(
        messages, store.currencies.read, store.ticks, Run.once(store, "ingest")
    )
    try:
        backfill(
            store.daily, history, store.currencies.read(), backfill_end, backfill_days
        )
        ingest_query.awaitTermination()
    finally:
        ingest_query.stop()
    forecast_store(store, clock)
    publish_marts(store, clock)
    return store.spark.table(DEALS_VIEW)


def trading_cycle(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = QUEUE_CLOCK,
    backfill_end: date = BACKFILL_END,
    backfill_days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Run the pipeline once on copies of the stored tables and return the deals mart."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(dataset)
    messages = dataset.stream("rate_messages")
    return run_cycle(
        store, messages, dataset.history, clock, backfill_end, backfill_days
    )
