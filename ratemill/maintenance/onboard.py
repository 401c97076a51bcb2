"""Onboard new currencies and backfill their history from the retained feed responses."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from ratemill.defaults import BACKFILL_DAYS, BACKFILL_END
from ratemill.feed.backfill import validate_history
from ratemill.feed.decode import extract_raw_quotes
from ratemill.feed.screen import filter_accepted, ticks_from_messages
from ratemill.functions.rates import overflows
from ratemill.maintenance.load import create_scratch_store
from ratemill.maintenance.restate import RATE_TABLES
from ratemill.session import map_concurrently
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialized
from ratemill.sources.store import Store
from ratemill.sources.table import Step

NEW_SCALE = 100


def tradable_codes(messages: DataFrame, scale: int = NEW_SCALE) -> DataFrame:
    """Return the well-formed codes that would yield a valid tick at ``scale``, with that scale."""
    return (
        extract_raw_quotes(messages)
        .withColumn("scale", lit(scale))
        .filter(col("currency").rlike(r"^[A-Z0-9]{3}\z") & ~overflows("quote", "scale"))
        .filter("datetime IS NOT NULL AND quote > 0")
        .select("currency", "scale")
        .distinct()
    )


def _new_currency_rows(additions: DataFrame, currencies: DataFrame) -> DataFrame:
    """Build rows for unlisted codes, assigning ids in code order after the current maximum."""
    max_id = currencies.agg(F.max("id")).first()[0] or 0
    return (
        additions.filter("currency IS NOT NULL")
        .join(currencies, "currency", "anti")
        .groupBy("currency")
        .agg(F.max("scale").alias("scale"), lit(False).alias("is_basic"))
        .withColumn(
            "id", row_number().over(Window.orderBy("currency")).cast("long") + max_id
        )
    )


def _load_history(
    store: Store,
    table_name: str,
    new_currencies: DataFrame,
    backfill: DataFrame,
    step: Step,
) -> None:
    """Replace the new currencies' rows with ``backfill``, rewriting only partitions with any."""
    table = store[table_name]
    if table.has_done(step):
        return
    affected_folders = table.folders(
        table.periods_of(table.read().join(new_currencies, "currency", "semi"))
    )
    existing = table.read(affected_folders)
    store.set_aside(table_name).append(
        existing.join(new_currencies, "currency", "semi"), step
    )
    table.replace(
        affected_folders,
        existing.join(new_currencies, "currency", "anti").unionByName(
            table.fit(backfill)
        ),
        step,
    )


def onboard(
    store: Store,
    additions: DataFrame,
    messages: DataFrame,
    history: DataFrame,
    end: date,
    days_back: int,
) -> None:
    """Add each ``currency`` in ``additions`` at its ``scale``; backfill its ticks and daily rates.

    Codes that are already listed are skipped. Existing rows for a new code have an unknown scale
    and are quarantined. Ingestion must have consumed ``messages`` and stay paused during the run.

    The new currency rows are staged first and committed last, so the next run resumes an
    interrupted one and nothing is loaded twice.
    """
    currency_table = store.currencies
    staging_table = store.currencies.sibling("onboarding")
    step = Step("onboarding", currency_table.version().number)
    is_resuming = staging_table.has_done(step)
    if not is_resuming:
        with materialized(
            staging_table.fit(_new_currency_rows(additions, currency_table.read()))
        ) as new_rows:
            if new_rows.isEmpty():
                return
            staging_table.overwrite(new_rows, step)

    new_currencies = staging_table.read()
    backfills = {
        "rates_current": ticks_from_messages(messages, new_currencies),
        "rates_daily": filter_accepted(
            validate_history(history, new_currencies, end, days_back)
        ),
        "rates_predicted": store.forecasts.read([]),
    }
    map_concurrently(
        store.spark,
        lambda name: _load_history(store, name, new_currencies, backfills[name], step),
        backfills,
    )
    currency_table.append(new_currencies)
    if is_resuming:
        onboard(store, additions, messages, history, end, days_back)


def _compare_counts_by_code(before: DataFrame, after: DataFrame) -> DataFrame:
    combined = before.selectExpr("currency", "NULL AS rate", "false AS is_after").union(
        after.selectExpr("currency", "rate", "true")
    )
    return combined.groupBy("currency").agg(
        expr("count_if(NOT is_after) AS rows_before"),
        expr("count_if(is_after) AS rows_after"),
        expr("CAST(sum(rate) AS decimal(30,8)) AS rate_sum"),
    )


def onboard_currencies(
    spark: SparkSession,
    data_dir: str,
    scale: int = NEW_SCALE,
    end: date = BACKFILL_END,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Onboard every quoted but unlisted code in a scratch store and compare the row counts."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(dataset)
    codes = tradable_codes(dataset.messages, scale)
    onboard(store, codes, dataset.messages, dataset.history, end, days_back)
    new_currencies = store.currencies.read().join(
        dataset.currencies, "currency", "anti"
    )
    new_ids = new_currencies.selectExpr("currency", "id AS new_id")

    def build_table_report(name: str) -> DataFrame:
        counts = _compare_counts_by_code(dataset.read(name), store[name].read())
        return new_ids.join(counts, "currency", "right").select(
            lit(name).alias("table_name"), "*"
        )

    return reduce(DataFrame.union, map(build_table_report, RATE_TABLES))
