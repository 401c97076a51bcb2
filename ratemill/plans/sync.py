"""Sync a store's persisted marts with changes in its source tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_date, when

from ratemill.functions.times import truncate_to_hour, start_of_hour, timestamp
from ratemill.maintenance.compact import resolve_compacted_folders
from ratemill.marts.deals import DEAL_COLUMNS
from ratemill.marts.forecasts import effective_forecasts
from ratemill.marts.hourly import hourly_mart, mart_days
from ratemill.marts.refresh import (
    deals_mart_table,
    hourly_mart_table,
    refresh_deals,
    refresh_hourly,
    write_deals_mart,
    write_hourly_mart,
    read_stored_closes,
)
from ratemill.session import run_concurrently
from ratemill.sources.store import TABLE_NAMES, Store
from ratemill.sources.table import folder_period


def _collect_distinct_days(df: DataFrame, *time_exprs: str) -> set[date]:
    days = df.selectExpr(f"explode(array({', '.join(time_exprs)})) AS time").select(
        to_date("time")
    )
    return {row[0] for row in days.dropna().distinct().collect()}


def _affected_forecast_times(changed: DataFrame, unchanged: DataFrame) -> DataFrame:
    """Return the timestamps of changed forecasts and of the top-ranked unchanged one per target.

    A target is the currency and hour of a changed forecast. Its other unchanged forecasts are
    superseded both before and after the change, so they never appear in a mart.
    """
    target_key = struct(
        "currency", truncate_to_hour("datetime_hour").alias("hour")
    ).alias("target")
    candidates = unchanged.select("*", target_key).join(
        changed.select(target_key).distinct(), "target", "semi"
    )
    effective_times = effective_forecasts(candidates).select("made_hour", "target_time")
    return changed.select("datetime", "datetime_hour").union(effective_times)


def sync_marts(store: Store, clock: datetime) -> None:
    """Refresh both stored marts to match a full rebuild, rewriting as few days as possible.

    Changes are detected by comparing each table's folders with those recorded by the last
    successful run. The marts are fully rebuilt on the first run, after an interrupted run and after
    a change to the currency dimension. Only the deals mart reads ticks: it is refreshed first, and
    the hourly mart is derived from its stored closes.
    """
    hourly_table = hourly_mart_table(store)
    deals_table = deals_mart_table(store)
    previous_inputs = deals_table.version().notes.get("inputs")
    current_inputs = {name: store[name].folders() for name in TABLE_NAMES}
    daily, forecasts, currencies = (
        store[name].read(current_inputs[name])
        for name in ("rates_daily", "rates_predicted", "dim_currency")
    )

    def get_tick_folders(days) -> set[str]:
        return {
            folder
            for folder in current_inputs["rates_current"]
            if folder_period(folder) in days
        }

    def read_changed_rows(name: str) -> DataFrame:
        return store[name].read(set(previous_inputs[name]) ^ set(current_inputs[name]))

    if (
        previous_inputs == current_inputs
        and hourly_table.version().notes["clock"] == clock.isoformat()
    ):
        return
    deals_table.replace([], notes={"inputs": None})
    if (
        not previous_inputs
        or previous_inputs["dim_currency"] != current_inputs["dim_currency"]
    ):
        write_deals_mart(
            deals_table,
            store.ticks.read(current_inputs["rates_current"]),
            forecasts,
            currencies,
        )
        recent_closes = read_stored_closes(deals_table, mart_days(clock) | {None})
        write_hourly_mart(
            hourly_table,
            hourly_mart(recent_closes, daily, forecasts, currencies, clock),
            clock,
        )
    else:
        synced_folders = resolve_compacted_folders(
            store.ticks, previous_inputs["rates_current"]
        )
        appended_folders = set(current_inputs["rates_current"]).difference(
            synced_folders
        )
        replaced_days = set(
            map(
                folder_period,
                synced_folders.difference(current_inputs["rates_current"]),
            )
        )
        old_folders = set(previous_inputs["rates_predicted"])
        new_folders = set(current_inputs["rates_predicted"])
        unchanged_forecasts = (
            forecasts
            if old_folders == new_folders
            else store.forecasts.read(old_folders & new_folders)
        )
        affected_times = _affected_forecast_times(
            read_changed_rows("rates_predicted"), unchanged_forecasts
        )
        forecast_days, daily_rate_days = run_concurrently(
            store.spark,
            lambda: _collect_distinct_days(affected_times, "datetime", "datetime_hour"),
            lambda: _collect_distinct_days(
                read_changed_rows("rates_daily"), "date", "date + INTERVAL 23 HOURS"
            ),
        )
        if appended_folders or replaced_days or forecast_days:
            new_ticks = store.ticks.read(
                appended_folders | get_tick_folders(replaced_days)
            )
            refresh_deals(
                deals_table,
                new_ticks,
                forecasts,
                currencies,
                replaced_days,
                forecast_days,
            )
        refresh_hourly(
            hourly_table,
            changed_days=replaced_days
            | forecast_days
            | daily_rate_days
            | set(map(folder_period, appended_folders)),
            read_ticks=lambda days: read_stored_closes(deals_table, days),
            daily=daily,
            forecasts=forecasts,
            currencies=currencies,
            clock=clock,
        )
    deals_table.replace([], notes={"inputs": current_inputs})


def stored_marts(store: Store) -> DataFrame:
    """Union both stored marts, labelling rows by ``mart`` and filling missing columns with null."""
    hourly = hourly_mart_table(store).read().withColumn("mart", lit("hourly"))
    deals = deals_mart_table(store).read().withColumn("mart", lit("deals"))
    key_cols = ["mart", "date_hour", "currency", "currency_id", "currency_name"]
    metric_cols = ["rate", *(name for name in DEAL_COLUMNS if name not in key_cols)]
    return hourly.unionByName(deals, allowMissingColumns=True).select(
        *key_cols, *metric_cols
    )


def mart_freshness(store: Store, clock: datetime) -> DataFrame:
    """Report the time range, control totals and this hour's forecast per mart and currency."""
    is_current_hour = col("date_hour") == timestamp(start_of_hour(clock))
    return (
        stored_marts(store)
        .groupBy(timestamp(clock).alias("read_at"), "mart", "currency")
        .agg(
            expr("count(*) AS n_rows"),
            expr("min(date_hour) AS first_hour"),
            expr("max(date_hour) AS last_hour"),
            expr("CAST(sum(coalesce(rate, rate_fact)) AS decimal(30,8)) AS rate_sum"),
            expr("count(rate_future) AS n_forecast"),
            F.max(when(is_current_hour, col("rate_future"))).alias("next_rate"),
        )
    )
