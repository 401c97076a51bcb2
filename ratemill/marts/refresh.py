"""Persist the marts as tables and refresh them incrementally by day partition."""

from collections.abc import Callable, Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, collect_set, lag

from ratemill.defaults import QUEUE_CLOCK, STORED_CLOCK
from ratemill.feed.screen import ticks_from_messages
from ratemill.functions.times import month_before, is_on_days
from ratemill.marts.deals import DEAL_COLUMNS, currency_names, build_deal_details
from ratemill.marts.hourly import hourly_mart, hourly_mart_of_dataset, mart_days
from ratemill.operators.closes import preaggregate_ticks
from ratemill.operators.difference import row_difference
from ratemill.operators.ordered import history_window
from ratemill.schemas import DEALS_MART, HOURLY_MART
from ratemill.session import run_concurrently
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize, materialized
from ratemill.sources.store import Store
from ratemill.sources.table import Table, folder_period

Days = Collection[date | None]

_TICK_COLUMNS = ("datetime", "currency", "rate")


def hourly_mart_table(store: Store) -> Table:
    return store.table("hourly_mart", HOURLY_MART, "date_hour")


def write_hourly_mart(table: Table, mart: DataFrame, clock: datetime) -> None:
    """Overwrite ``table`` with the full hourly mart and record the ``clock`` it was built for."""
    table.replace(table.folders(), mart, notes={"clock": clock.isoformat()})


def _days_affected_by_clock(old_clock: datetime, new_clock: datetime) -> set[date]:
    """Return the days that fully or partially enter or leave the mart's one-month window."""
    if old_clock == new_clock:
        return set()
    boundary_days = {
        ts.date()
        for ts in (
            month_before(old_clock),
            old_clock,
            month_before(new_clock),
            new_clock,
        )
    }
    return (mart_days(old_clock) ^ mart_days(new_clock)) | boundary_days


def refresh_hourly(
    table: Table,
    changed_days: Days,
    read_ticks: Callable[[Days], DataFrame],
    daily: DataFrame,
    forecasts: DataFrame,
    currencies: DataFrame,
    clock: datetime,
) -> set[date]:
    """Advance the stored hourly mart to ``clock`` and rebuild the days whose input changed.

    Rates are never forward-filled across midnight, so a tick affects only its own day. The
    exception is a tick with a null timestamp (day ``None``), which excludes all daily rows.
    ``read_ticks`` returns either all ticks or just the closes for the given days.

    Returns the days that were rewritten or dropped.
    """
    window_days = mart_days(clock)
    old_clock = datetime.fromisoformat(table.version().notes["clock"])
    stale_days = _days_affected_by_clock(old_clock, clock)
    stale_days |= (
        window_days if None in changed_days else window_days.intersection(changed_days)
    )
    if stale_days:
        mart = hourly_mart(
            read_ticks(stale_days & window_days | {None}),
            daily,
            forecasts,
            currencies,
            clock,
        )
        updated_rows = mart.filter(is_on_days("date_hour", stale_days))
        table.replace(
            table.folders(stale_days), updated_rows, notes={"clock": clock.isoformat()}
        )
    return stale_days


def deals_mart_table(store: Store) -> Table:
    """Return the deals mart table, which also stores hourly closing ticks for later refreshes."""
    schema = f"{DEALS_MART}, tick_code string, close_time timestamp_ntz"
    return store.table("deals_mart", schema, "date_hour")


def write_deals_mart(
    table: Table, ticks: DataFrame, forecasts: DataFrame, currencies: DataFrame
) -> None:
    """Build the full deals mart and overwrite ``table`` with it."""
    deal_details = build_deal_details(ticks, forecasts, currencies, by_day=True)
    table.replace(table.folders(), table.fit(deal_details), arranged=True)
    _load_name_day_index(table)


def read_stored_closes(table: Table, days: Days) -> DataFrame:
    """Read the closing ticks for ``days`` from the stored deals mart; may contain duplicates.

    Every currency code and hour has a close, including null ones, so building either mart from
    the closes gives the same result as building it from all ticks.
    """
    return table.read_periods(days).selectExpr(
        "close_time AS datetime", "tick_code AS currency", "rate_fact AS rate"
    )


def _load_name_day_index(mart: Table) -> DataFrame:
    """Update and return the small index of (currency name, day) pairs in the stored deals mart.

    The index records which mart folders it covers. Only days whose folders have changed are
    reindexed, and this happens before it is returned, so an interrupted run cannot leave it stale.
    """
    index = Table(mart.spark, f"{mart.path}_days", "currency_name string, day date")
    folders = mart.folders()
    changed_folders = set(folders).symmetric_difference(
        index.version().notes.get("describes", [])
    )
    if changed_days := set(map(folder_period, changed_folders)):
        new_entries = mart.read_periods(changed_days).selectExpr(
            "currency_name", "to_date(date_hour) AS day"
        )
        entries = (
            index.read()
            .filter(~is_on_days("day", changed_days))
            .union(new_entries.distinct())
        )
        index.replace(index.folders(), entries, notes={"describes": folders})
    return index.read()


def _plan_deal_refresh(
    name_day_index: DataFrame, new_closes: DataFrame, changed_days: Days
) -> tuple[Days, Days]:
    """Return the days to rewrite and the input days required to rebuild them.

    A change propagates to the next day with a row for the same currency name, regardless of the
    gap. Rebuilding a day in turn requires the previous such day for each of its currency names.
    """
    stored_days = name_day_index.withColumn("is_new", is_on_days("day", changed_days))
    new_days = new_closes.selectExpr(
        "currency_name", "to_date(datetime) AS day", "true AS is_new"
    )
    grouped_days = stored_days.unionByName(new_days).groupBy("currency_name", "day")
    name_window = history_window("currency_name", asc_nulls_last("day"))
    day_dependencies = (
        grouped_days.agg(F.max("is_new").alias("is_new"))
        .withColumns(
            {
                "affected": col("is_new")
                | lag("is_new", default=False).over(name_window),
                "day_before": lag("day").over(name_window),
            }
        )
        .groupBy("day")
        .agg(
            F.max("affected").alias("affected"),
            collect_set("day_before").alias("days_before"),
        )
        .filter("affected")
        .collect()
    )
    affected_days = {row.day for row in day_dependencies}
    return affected_days, affected_days.union(
        *(row.days_before for row in day_dependencies)
    )


def refresh_deals(
    table: Table,
    new_ticks: DataFrame,
    forecasts: DataFrame,
    currencies: DataFrame,
    replaced_days: Days = (),
    forecast_days: Days = (),
) -> DataFrame:
    """Merge ``new_ticks`` into the stored deals mart and return the removed and added rows.

    Stored closes substitute for all earlier ticks, so the tick table is never read and replaying
    ticks is idempotent. ``replaced_days`` are the days whose ticks were replaced; ``new_ticks``
    must contain every tick for those days. ``forecast_days`` are the days whose forecasts
    changed; they require no ticks.
    """
    with materialized(
        preaggregate_ticks(new_ticks).select(*_TICK_COLUMNS)
    ) as new_closes:
        keyed_closes = new_closes.withColumnRenamed("currency", "tick_code")
        named_closes = keyed_closes.join(
            currency_names(currencies), "tick_code", "left"
        )
        affected_days, input_days = _plan_deal_refresh(
            _load_name_day_index(table), named_closes, {*replaced_days, *forecast_days}
        )
        closes = read_stored_closes(
            table, set(input_days).difference(replaced_days)
        ).unionByName(new_closes)
        # Forecasts made before the first input day neither apply to it nor supersede any that do.
        first_day = min(filter(None, input_days), default=date.max)
        recent_forecasts = forecasts.filter(
            f"datetime >= TIMESTAMP_NTZ '{first_day}' OR datetime IS NULL"
        )
        deal_details = build_deal_details(
            closes, recent_forecasts, currencies, by_day=True
        )
        updated_rows = deal_details.filter(is_on_days("date_hour", affected_days))

        stale_folders = table.folders(affected_days)
        new_folders = table.replace(
            stale_folders, table.fit(updated_rows), arranged=True
        )
    return row_difference(
        table.read(stale_folders).select(*DEAL_COLUMNS),
        table.read(new_folders).select(*DEAL_COLUMNS),
    )


def _queued_ticks(dataset: Dataset) -> DataFrame:
    return materialize(
        ticks_from_messages(dataset.messages, dataset.currencies).select(*_TICK_COLUMNS)
    )


def refresh_hourly_mart(
    spark: SparkSession,
    data_dir: str,
    old_clock: datetime = STORED_CLOCK,
    clock: datetime = QUEUE_CLOCK,
) -> DataFrame:
    """Write the hourly mart, refresh it with the queued ticks and a later clock, and return it."""
    dataset = Dataset(spark, data_dir)
    table = hourly_mart_table(Store.scratch(spark))
    new_ticks, _ = run_concurrently(
        spark,
        lambda: _queued_ticks(dataset),
        lambda: write_hourly_mart(
            table, hourly_mart_of_dataset(dataset, old_clock), old_clock
        ),
    )
    ticks = dataset.ticks.select(*_TICK_COLUMNS).unionByName(new_ticks)
    refresh_hourly(
        table,
        changed_days=table.periods_of(new_ticks.selectExpr("datetime AS date_hour")),
        read_ticks=lambda days: ticks.filter(is_on_days("datetime", days)),
        daily=dataset.daily,
        forecasts=dataset.forecasts,
        currencies=dataset.currencies,
        clock=clock,
    )
    return table.read()


def refresh_deals_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deals mart, refresh it with the queued ticks, and return the changed rows."""
    dataset = Dataset(spark, data_dir)
    table = deals_mart_table(Store.scratch(spark))
    new_ticks, _ = run_concurrently(
        spark,
        lambda: _queued_ticks(dataset),
        lambda: write_deals_mart(
            table, dataset.ticks, dataset.forecasts, dataset.currencies
        ),
    )
    return refresh_deals(table, new_ticks, dataset.forecasts, dataset.currencies)
