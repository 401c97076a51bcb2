"""Archive ticks that the hourly mart no longer needs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratemill.defaults import STORED_CLOCK
from ratemill.functions.times import truncate_to_day, month_before
from ratemill.maintenance.load import create_scratch_store
from ratemill.operators.closes import daily_closes, filter_valid_rates
from ratemill.sources.dataset import Dataset
from ratemill.sources.table import Table, folder_period


def missing_day_closes(ticks: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the ticks' daily closes, dated at midnight, for which ``daily`` has no valid rate."""
    existing_keys = (
        filter_valid_rates(daily, "date")
        .selectExpr("currency", "to_date(date) AS rate_day")
        .distinct()
    )
    missing_closes = daily_closes(ticks).join(
        existing_keys, ["rate_day", "currency"], "left_anti"
    )
    return missing_closes.select(
        truncate_to_day("rate_day").alias("date"), "currency", "rate"
    )


def _drop_archived_folders(ticks: Table, archive: Table) -> None:
    """Drop the most recently archived folders from the live table, if still present."""
    archived_folders = set(archive.version().notes.get("copied", [])).intersection(
        ticks.folders()
    )
    if archived_folders:
        ticks.replace(archived_folders)


def retire(ticks: Table, archive: Table, daily: Table, cutoff_date: date) -> None:
    """Archive the days before ``cutoff_date`` and preserve their closes in the daily table.

    The archive records the source folders in the same commit as their rows. If a run is
    interrupted before dropping those folders, the next run completes it without duplicating rows.
    """
    _drop_archived_folders(ticks, archive)
    expired_folders = [
        name
        for name in ticks.folders()
        if (folder_period(name) or date.max) < cutoff_date
    ]
    if not expired_folders:
        return
    expired_ticks = ticks.read(expired_folders)
    daily.append(missing_day_closes(expired_ticks, daily.read()))
    archive.replace([], expired_ticks, notes={"copied": expired_folders}, arranged=True)
    _drop_archived_folders(ticks, archive)


def retire_old_ticks(
    spark: SparkSession, data_dir: str, clock: datetime = STORED_CLOCK
) -> DataFrame:
    """Archive ticks older than the mart's one-month window in a scratch store.

    Returns the daily rows, labelled by ``source``.
    """
    store = create_scratch_store(
        Dataset(spark, data_dir), ["rates_current", "rates_daily"]
    )
    daily = store.daily
    existing_folders = store.daily.folders()
    retire(
        store.ticks, store.ticks.sibling("archive"), daily, month_before(clock).date()
    )
    added = daily.read(set(daily.folders()).difference(existing_folders)).withColumn(
        "source", lit("ticks")
    )
    existing = daily.read(existing_folders).withColumn("source", lit("stored"))
    return existing.unionByName(added).drop("snapshot_date")
