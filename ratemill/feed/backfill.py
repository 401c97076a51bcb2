"""Backfill the daily rates table from historical feed responses."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ratemill.defaults import BACKFILL_DAYS, BACKFILL_END
from ratemill.feed.decode import decode_responses
from ratemill.feed.screen import LoadStats, validate_responses, write_accepted
from ratemill.operators.difference import row_difference
from ratemill.sources.database import DatabaseTable
from ratemill.sources.dataset import Dataset
from ratemill.sources.store import Store
from ratemill.sources.table import Table

log = logging.getLogger(__name__)


def is_in_backfill_range(end: date, days_back: int) -> Column:
    return col("snapshot_date").between(end - timedelta(days=days_back), end)


def validate_history(
    history: DataFrame, currencies: DataFrame, end: date, days_back: int
) -> DataFrame:
    """Validate the responses fetched for ``end`` and the preceding ``days_back`` days."""
    responses = history.filter(is_in_backfill_range(end, days_back))
    return validate_responses(responses, currencies, "body").withColumnRenamed(
        "datetime", "date"
    )


def _overwrite_snapshots(
    daily_table: Table, rates: DataFrame, history: DataFrame, in_range: Column
) -> None:
    """Overwrite rows by ``snapshot_date``, as a response's date may differ from the request's."""
    stale_partitions = daily_table.folders() and daily_table.folders(
        daily_table.periods_of(daily_table.read().filter(in_range))
    )
    if stale_partitions:
        valid_responses = decode_responses(history.filter(in_range), "body").filter(
            "problem IS NULL"
        )
        fetched_dates = valid_responses.select("snapshot_date").distinct()
        rates = rates.unionByName(
            daily_table.read(stale_partitions).join(
                fetched_dates, "snapshot_date", "anti"
            )
        )
    daily_table.replace(stale_partitions, rates)


def _insert_missing_rates(daily_table: DatabaseTable, rates: DataFrame) -> None:
    """Insert missing rows only, as a database table does not track which backfill wrote a row."""
    changes = row_difference(daily_table.read(), rates.drop("snapshot_date"))
    daily_table.append(changes.filter("outcome = 'added'"))


def backfill(
    daily_table: Table | DatabaseTable,
    history: DataFrame,
    currencies: DataFrame,
    end: date,
    days_back: int,
) -> LoadStats:
    """Write rates for the requested days, overwriting earlier backfills of those days.

    A day with no valid response is treated as not fetched, so a feed outage never deletes data.
    Rows for other days and rows not written by a backfill are preserved. For a database table,
    only missing rows are inserted. The operation is idempotent in both cases.
    """

    def write_rates(rates: DataFrame) -> None:
        if isinstance(daily_table, DatabaseTable):
            _insert_missing_rates(daily_table, rates)
        else:
            _overwrite_snapshots(
                daily_table, rates, history, is_in_backfill_range(end, days_back)
            )

    validated = validate_history(history, currencies, end, days_back)
    fetched_rates = validated.select(
        "date", "currency", "rate", "snapshot_date", "reason"
    )
    stats = write_accepted(fetched_rates, write_rates)
    log.info("%d days back from %s: %s", days_back, end, stats)
    return stats


def backfill_daily_rates(
    spark: SparkSession,
    data_dir: str,
    end: date = BACKFILL_END,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Load historical responses into a new daily table, the fallback where no ticks exist."""
    dataset = Dataset(spark, data_dir)
    daily_table = Store.scratch(spark).daily
    backfill(daily_table, dataset.history, dataset.currencies, end, days_back)
    return daily_table.read().drop("snapshot_date")
