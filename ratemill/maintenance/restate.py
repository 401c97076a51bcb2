"""Edit the currency list without booking false profits.

A rate is the price of ``scale`` units. After a scale change, new ticks are no longer comparable
with stored ones, and the jump between them would count as a gain or a loss. To prevent this, stored
rates are restated and past deals are resized by the inverse factor.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    expr,
    lit,
    struct,
    transform,
    when,
)

from ratemill.functions.times import timestamp, utc_now
from ratemill.operators.currencies import traded, with_past_sizes
from ratemill.schemas import RATE
from ratemill.session import map_concurrently
from ratemill.sources.scratch import materialized
from ratemill.sources.store import Store
from ratemill.sources.table import Step

RATE_TABLES = ("rates_current", "rates_daily", "rates_predicted")


def _unambiguous_scales(currencies: DataFrame, alias: str) -> DataFrame:
    by_currency = traded(currencies).groupBy("currency")
    return by_currency.agg(
        expr(f"if(min(scale) = max(scale), min(scale), NULL) AS {alias}")
    )


def scale_changes(old_currencies: DataFrame, new_currencies: DataFrame) -> DataFrame:
    """Return the traded codes whose scale differs between two currency lists, with both scales.

    Codes without exactly one positive scale in each list are excluded, because the scale of their
    stored rates cannot be determined.
    """
    scales = _unambiguous_scales(old_currencies, "old_scale").join(
        _unambiguous_scales(new_currencies, "new_scale"), "currency"
    )
    return scales.filter("old_scale <> new_scale AND old_scale > 0 AND new_scale > 0")


def restate_table(
    store: Store, table_name: str, changes: DataFrame, step: Step
) -> None:
    """Rescale a table's rates once per ``step``, rewriting only partitions with a changed code.

    Rows whose new rate would overflow are quarantined unchanged.
    """
    table = store[table_name]
    if table.has_done(step):
        return
    affected_folders = table.folders(
        table.periods_of(table.read().join(changes, "currency", "left_semi"))
    )
    rescaled_sql = (
        f"if(old_scale IS NULL, rate, try_cast(rate * new_scale / old_scale AS {RATE}))"
    )
    rates = table.read(affected_folders).join(changes, "currency", "left")
    overflows = expr(f"rate IS NOT NULL AND {rescaled_sql} IS NULL")
    store.set_aside(table_name).append(table.fit(rates.filter(overflows)), step)
    restated = rates.filter(~overflows).withColumn("rate", expr(rescaled_sql))
    table.replace(affected_folders, table.fit(restated), step, arranged=True)


def _record_past_sizes(
    currencies: DataFrame, changes: DataFrame, clock: datetime
) -> DataFrame:
    """Record in ``past_sizes`` that deals before ``clock`` were made at the old scales."""
    latest_period = struct(timestamp(clock).alias("until"), lit(1.0).alias("factor"))
    periods = array_append(coalesce("past_sizes", array()), latest_period)
    ratio = col("old_scale") / col("new_scale")
    scaled_periods = transform(
        periods, lambda period: period.withField("factor", period["factor"] * ratio)
    )
    past_sizes = when(ratio.isNotNull(), scaled_periods).otherwise(col("past_sizes"))
    return currencies.join(changes, "currency", "left").withColumn(
        "past_sizes", past_sizes
    )


def replace_currency_list(store: Store, new_currencies: DataFrame) -> None:
    """Overwrite the store's currency list, leaving stored rates and past deals unchanged."""
    store.currencies.overwrite(
        with_past_sizes(new_currencies.drop("past_sizes"), store.currencies.read())
    )


def edit_currency_list(
    store: Store, new_currencies: DataFrame, clock: datetime | None = None
) -> None:
    """Restate stored rates at the scales in ``new_currencies``, then overwrite the currency list.

    Profits are preserved for deals in hours that began before ``clock`` (default: now).

    Ingest, backfill and forecast jobs must be paused during the run. The edit is staged first, so
    an interrupted edit is completed before the next begins, and no rate is rescaled twice.
    """
    currency_table = store.currencies
    staging_table = store.currencies.sibling("pending")
    step = Step("list edit", currency_table.version().number)
    old_currencies = currency_table.read()
    is_resuming = staging_table.has_done(step)
    with_size_history = with_past_sizes(
        new_currencies.drop("past_sizes"), old_currencies
    )
    resized = _record_past_sizes(
        with_size_history,
        scale_changes(old_currencies, new_currencies),
        clock or utc_now(),
    )
    staging_table.overwrite(staging_table.fit(resized), step)
    with materialized(scale_changes(old_currencies, staging_table.read())) as changes:
        if not changes.isEmpty():
            map_concurrently(
                store.spark,
                lambda name: restate_table(store, name, changes, step),
                RATE_TABLES,
            )
    currency_table.overwrite(staging_table.read())
    if is_resuming:
        edit_currency_list(store, new_currencies, clock)


def rates_after_edit(store: Store, changes: DataFrame) -> DataFrame:
    """Return every rate in the store with its ``outcome``: 'restated', 'kept' or 'set_aside'."""

    def read_rate_outcomes(name: str) -> DataFrame:
        stored = store[name].read().join(changes, "currency", "left")
        outcome = expr("if(old_scale IS NULL, 'kept', 'restated')")
        quarantined = (
            store.set_aside(name).read().withColumn("outcome", lit("set_aside"))
        )
        rates = stored.withColumn("outcome", outcome).unionByName(
            quarantined, allowMissingColumns=True
        )
        time_sql = f"{store[name].time_column} AS time"
        return rates.selectExpr(
            f"'{name}' AS table_name", time_sql, "currency", "rate", "outcome"
        )

    return reduce(DataFrame.unionByName, map(read_rate_outcomes, RATE_TABLES))
