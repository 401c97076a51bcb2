"""The deals mart: every hour with ticks closes the previous deal and opens the next one.

A deal buys if the forecast made in the hour is above the hour's close and sells if it is
below. Its profit or loss is booked on the row that closes it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, expr, lag, to_date, when

from ratemill.defaults import DEAL_UNITS
from ratemill.functions.rates import (
    deal_size,
    direction,
    expected_profit,
    round_to_cents,
    motion,
)
from ratemill.marts.forecasts import effective_forecasts
from ratemill.operators.closes import hourly_closes
from ratemill.operators.currencies import traded, with_past_sizes
from ratemill.operators.ordered import with_lag_lead
from ratemill.sources.dataset import Dataset

DEALS_VIEW = "deals_mart"
DEAL_COLUMNS = (
    "date_hour",
    "currency_name",
    "prev_rate_fact",
    "rate_predicted",
    "rate_fact",
    "rate_future",
    "motion_predicted",
    "motion_fact",
    "motion_future",
    "profit_predicted",
    "profit_fact",
    "profit_future",
    "currency",
)
# Columns needed from the previous row to settle its deal.
_LAG_COLUMNS = ("date_hour", "rate_fact", "rate_future")


def currency_names(currencies: DataFrame) -> DataFrame:
    """Return a ``currency_name``, like 'XKT (100)', for each traded row of the currency list.

    The join key is ``tick_code``. Names truncate the scale to its first three digits.
    """
    names = traded(currencies).selectExpr(
        "currency AS tick_code",
        "currency",
        "concat(currency, ' (', coalesce(left(string(scale), 3), ''), ')') AS currency_name",
    )
    return with_past_sizes(names, currencies)


def _deal_hours(ticks: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Left-join the hourly closes of each ``tick_code`` to the forecasts made in the same hour."""
    closes = hourly_closes(ticks).selectExpr(
        "currency AS tick_code",
        "date_hour",
        "datetime AS close_time",
        "rate AS rate_fact",
    )
    hourly_forecasts = effective_forecasts(forecasts).selectExpr(
        "currency AS tick_code",
        "made_hour AS date_hour",
        "target_hour",
        "rate AS rate_future",
    )
    return closes.join(hourly_forecasts, ["tick_code", "date_hour"], "left")


def _order_within_name() -> list[Column]:
    return [asc_nulls_last(name) for name in ("date_hour", "tick_code", "target_hour")]


def _settle(df: DataFrame, units: int, strict_gap: bool) -> DataFrame:
    """Add cash legs, rate movements and profits. Requires the lagged ``_LAG_COLUMNS`` in ``df``."""
    gap_hours_sql = "(date_hour - prev_date_hour) div INTERVAL 1 HOUR"
    settles_previous = expr(
        f"{gap_hours_sql} = 1" if strict_gap else f"{gap_hours_sql} % 24 = 1"
    )
    prev_rates = {
        "prev_rate_fact": when(settles_previous, col("prev_rate_fact")),
        "rate_predicted": when(settles_previous, col("prev_rate_future")),
    }
    size = deal_size(df, "date_hour", units)
    prev_size = deal_size(df, "prev_date_hour", units)
    prev_position = direction("rate_predicted", "prev_rate_fact") * expr(prev_size)
    positions = {
        "next_amount_cur": direction("rate_future", "rate_fact") * expr(size),
        "prev_input_cur": when(settles_previous, prev_position),
    }
    cash_legs = {
        "next_amount_rub": round_to_cents("-next_amount_cur * zeroifnull(rate_fact)"),
        "prev_input_rub": round_to_cents(
            "-prev_input_cur * zeroifnull(prev_rate_fact)"
        ),
        "prev_output_rub": round_to_cents("prev_input_cur * rate_fact"),
        "prev_output_cur": expr("-prev_input_cur"),
    }
    metrics = {
        "motion_predicted": motion("rate_predicted", "prev_rate_fact"),
        "motion_fact": motion("rate_fact", "prev_rate_fact"),
        "motion_future": motion("rate_future", "rate_fact"),
        "profit_predicted": expected_profit(
            "rate_predicted", "prev_rate_fact", prev_size
        ),
        "profit_fact": round_to_cents(
            "prev_input_cur * (rate_fact - coalesce(prev_rate_fact, rate_fact))"
        ),
        "profit_future": expected_profit("rate_future", "rate_fact", size),
    }
    return (
        df.withColumns(prev_rates)
        .withColumns(positions)
        .withColumns(cash_legs)
        .withColumns(metrics)
    )


def build_deal_details(
    ticks: DataFrame,
    forecasts: DataFrame,
    currencies: DataFrame,
    units: int = DEAL_UNITS,
    strict_gap: bool = False,
    by_day: bool = False,
) -> DataFrame:
    """Build the mart's rows with their intermediate columns: the closing tick and the cash legs.

    A row settles the previous row for its ``currency_name`` if the gap is one hour plus any number
    of whole days, or exactly one hour with ``strict_gap``. An hour without a forecast opens a
    zero-size deal, which settles at 0. With ``by_day``, rows are rebalanced by day for writing;
    this happens before the derived columns are added, to keep the shuffle small.
    """
    # All unlisted codes share a null name, so the date range does not bound a name's row count.
    df = with_lag_lead(
        _deal_hours(ticks, forecasts).join(
            currency_names(currencies), "tick_code", "left"
        ),
        keys=["currency_name"],
        blocks=[to_date("date_hour")],
        order=_order_within_name(),
        previous=_LAG_COLUMNS,
    )
    if by_day:
        df = (
            df.withColumn("day", to_date("date_hour"))
            .hint("rebalance", "day")
            .drop("day")
        )
    return _settle(df, units, strict_gap)


def deals(
    ticks: DataFrame,
    forecasts: DataFrame,
    currencies: DataFrame,
    units: int = DEAL_UNITS,
    strict_gap: bool = False,
) -> DataFrame:
    """Build the full-history mart from the published columns of :func:`build_deal_details`."""
    return build_deal_details(ticks, forecasts, currencies, units, strict_gap).select(
        *DEAL_COLUMNS
    )


def filter_booked_deals(mart: DataFrame) -> DataFrame:
    """Keep rows with a currency name and an actual profit (at most one per name and hour)."""
    return mart.filter("currency_name IS NOT NULL AND profit_fact IS NOT NULL")


def booked_deals(
    ticks: DataFrame,
    forecasts: DataFrame,
    currencies: DataFrame,
    units: int = DEAL_UNITS,
) -> DataFrame:
    """Build only the rows of :func:`build_deal_details` that pass :func:`filter_booked_deals`.

    Duplicates in the currency list only add unbooked rows, so names are deduplicated. Each series
    then needs no splitting into blocks, and reports grouped by name need no further shuffle.
    """
    currency_window = Window.partitionBy("currency_name").orderBy(*_order_within_name())
    df = (
        _deal_hours(ticks, forecasts)
        .join(currency_names(currencies).distinct(), "tick_code")
        .withColumns(
            {f"prev_{name}": lag(name).over(currency_window) for name in _LAG_COLUMNS}
        )
    )
    return filter_booked_deals(_settle(df, units, strict_gap=False))


def booked_deals_of_dataset(dataset: Dataset) -> DataFrame:
    return booked_deals(dataset.ticks, dataset.forecasts, dataset.currencies)


def deals_mart(
    spark: SparkSession, data_dir: str, units: int = DEAL_UNITS
) -> DataFrame:
    """Return hourly deals with predicted and actual profits, and register them as a temp view."""
    dataset = Dataset(spark, data_dir)
    deals(
        dataset.ticks, dataset.forecasts, dataset.currencies, units
    ).createOrReplaceTempView(DEALS_VIEW)
    return spark.table(DEALS_VIEW)


def deal_cash_legs(
    spark: SparkSession, data_dir: str, units: int = DEAL_UNITS
) -> DataFrame:
    """Return the cash legs of the deals that each mart row opens and closes."""
    dataset = Dataset(spark, data_dir)
    return build_deal_details(
        dataset.ticks, dataset.forecasts, dataset.currencies, units
    ).select(
        "date_hour",
        "currency_name",
        "next_amount_rub",
        "next_amount_cur",
        "prev_input_rub",
        "prev_input_cur",
        "prev_output_rub",
        "prev_output_cur",
    )
