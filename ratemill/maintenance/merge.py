"""Upserts into keyed rate tables, where a correction replaces the stored rate for its key."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, struct

from ratemill.defaults import BACKFILL_DAYS, BACKFILL_END
from ratemill.feed.backfill import validate_history
from ratemill.feed.screen import filter_accepted, ticks_from_messages
from ratemill.functions.times import truncate_to_day
from ratemill.operators.closes import latest
from ratemill.schemas import RATE
from ratemill.session import run_concurrently
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize
from ratemill.sources.store import Store
from ratemill.sources.table import Step, Table


def _init_keyed_table(
    table: Table, df: DataFrame, key_time: Column, rate_agg: Column
) -> None:
    """Overwrite ``table`` with one rate per currency and ``key_time``. Reruns are no-ops."""
    has_key = isnotnull(table.time_column) & isnotnull("currency")
    deduplicated = (
        df.filter(has_key)
        .groupBy(key_time.alias(table.time_column), "currency")
        .agg(rate_agg.alias("rate"))
    )
    step = Step("start keyed")
    table.sibling("set_aside").append(df.filter(~has_key), step)
    table.overwrite(table.fit(deduplicated), step)


def init_keyed_ticks(table: Table, ticks: DataFrame) -> None:
    """Initialize ``table`` with the highest rate per currency and time, quarantining null keys."""
    _init_keyed_table(table, ticks, col("datetime"), F.max("rate"))


def init_keyed_daily(table: Table, daily: DataFrame) -> None:
    """Initialize ``table`` with the latest rate per currency and day, quarantining null keys."""
    _init_keyed_table(table, daily, truncate_to_day("date"), latest("date"))


def upsert_rates(table: Table, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` (one non-null rate per key), rewriting only the affected partitions.

    Returns the whole table with each key's ``old_rate`` and its ``outcome``: 'inserted',
    'updated' or 'kept'. Columns missing from ``changes`` keep their stored values. The upsert is
    idempotent: reapplying the same changes reports every row as 'kept'.
    """
    join_keys = [table.time_column, "currency"]
    value_columns = changes.drop(*join_keys).columns
    changes = changes.withColumnsRenamed(
        {name: f"new_{name}" for name in value_columns}
    )
    affected_folders = table.folders(table.periods_of(changes))
    unaffected_folders = set(table.folders()).difference(affected_folders)

    existing = table.read(affected_folders).selectExpr(
        "*", "rate AS old_rate", "true AS was_stored"
    )
    outcome = """CASE WHEN was_stored IS NULL THEN 'inserted'
                      WHEN new_rate IS NULL OR new_rate = old_rate THEN 'kept'
                      ELSE 'updated' END"""
    merged = (
        existing.join(changes, join_keys, "full")
        .withColumns({name: coalesce(f"new_{name}", name) for name in value_columns})
        .withColumn("outcome", expr(outcome))
    )
    audited_table = table.with_columns(f"old_rate {RATE}, outcome string")
    new_folders = audited_table.replace(affected_folders, audited_table.fit(merged))
    unchanged = table.read(unaffected_folders).selectExpr(
        "*", "rate AS old_rate", "'kept' AS outcome"
    )
    return audited_table.read(new_folders).unionByName(unchanged)


def changes_from_messages(messages: DataFrame, currencies: DataFrame) -> DataFrame:
    """Build upserts for a keyed tick table, keeping the latest message for each key."""
    ticks_by_key = ticks_from_messages(messages, currencies).groupBy(
        "datetime", "currency"
    )
    return materialize(ticks_by_key.agg(latest("msg_offset").alias("rate")))


def changes_from_history(
    history: DataFrame, currencies: DataFrame, end: date, days_back: int
) -> DataFrame:
    """Build backfill upserts for a keyed daily table, keeping the latest fetch for each key."""
    latest_fetch = F.max(struct("fetched_at", "fetch_id", "rate", "snapshot_date"))
    return materialize(
        filter_accepted(validate_history(history, currencies, end, days_back))
        .groupBy(truncate_to_day("date").alias("date"), "currency")
        .agg(*[latest_fetch[name].alias(name) for name in ("rate", "snapshot_date")])
    )


def merge_new_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert queued messages into a keyed copy of the tick table and return each key's outcome."""
    dataset = Dataset(spark, data_dir)
    table = Store.scratch(spark).ticks
    changes, _ = run_concurrently(
        spark,
        lambda: changes_from_messages(dataset.messages, dataset.currencies),
        lambda: init_keyed_ticks(table, dataset.ticks),
    )
    return upsert_rates(table, changes).select(
        "currency", "datetime", "rate", "outcome"
    )


def upsert_daily_rates(
    spark: SparkSession,
    data_dir: str,
    end: date = BACKFILL_END,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Upsert a backfill into a keyed copy of the daily table and return each key's outcome."""
    dataset = Dataset(spark, data_dir)
    table = Store.scratch(spark).daily
    changes, _ = run_concurrently(
        spark,
        lambda: changes_from_history(
            dataset.history, dataset.currencies, end, days_back
        ),
        lambda: init_keyed_daily(table, dataset.daily),
    )
    merged = upsert_rates(table, changes)
    return merged.selectExpr(
        "currency", "to_date(date) AS rate_day", "rate", "old_rate", "outcome"
    )
