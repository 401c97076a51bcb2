"""Column expressions for comparing rates and computing profit from rate changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, log, try_divide

from ratemill.defaults import DEAL_UNITS
from ratemill.schemas import MONEY, MONEY_TOTAL, RATE

# Rates have eight decimal places; a point is one unit in the last place.
POINTS_PER_UNIT = 100_000_000
_RATE_OVERFLOW_THRESHOLD = 99_999.999999995


def _invert_quote(quote: str, scale: str) -> Column:
    return expr(f"try_divide(1D, double({quote})) * {scale}")


def rate_from_quote(quote: str, scale: str) -> Column:
    """Convert a quote to base units per ``scale`` units of the currency, or null on overflow."""
    return _invert_quote(quote, scale).try_cast(RATE)


def overflows(quote: str, scale: str) -> Column:
    """Check whether the quote's rate overflows ``RATE``, avoiding the expensive decimal cast."""
    return F.abs(_invert_quote(quote, scale)) >= _RATE_OVERFLOW_THRESHOLD


def points(rate: str) -> Column:
    """Convert a rate to integer points. The cast through double is lossless for 13 digits."""
    return expr(f"bigint(rint(double({rate}) * {POINTS_PER_UNIT}))")


def rate_from_points(points_col: str) -> Column:
    return (col(points_col).cast("decimal(13,0)") / POINTS_PER_UNIT).cast(RATE)


def log_return(new: str, old: str) -> Column:
    """Return ln(new / old) for positive rates, using points so equal ratios give equal returns."""
    return log(points(new) / points(old))


def motion(new: str, old: str) -> Column:
    """Classify a rate change as 'up', 'down' or 'no motion', or null if either rate is null."""
    return expr(f"""CASE WHEN {new} > {old} THEN 'up'
                 WHEN {new} < {old} THEN 'down'
                 WHEN {new} = {old} THEN 'no motion' END""")


def side(forecast: str, rate: str) -> Column:
    """Return 'buy' if the forecast is above the rate, 'sell' if below, and 'none' otherwise."""
    return expr(
        f"if({forecast} > {rate}, 'buy', if({forecast} < {rate}, 'sell', 'none'))"
    )


def direction(forecast: str, rate: str) -> Column:
    """Return :func:`side` encoded as 1 (buy), -1 (sell) or 0 (none)."""
    return expr(f"if({forecast} > {rate}, 1, if({forecast} < {rate}, -1, 0))")


def round_to_cents(amount: str) -> Column:
    """Round the value of a SQL expression to cents."""
    return expr(f"CAST({amount} AS {MONEY})")


def deal_size(
    deals: DataFrame, hour_col: str = "deal_hour", units: int = DEAL_UNITS
) -> str:
    """Return SQL for the size (the rate multiplier) of a deal opened in ``hour_col``.

    The size is ``units`` unless ``past_sizes`` shows that the rate has since been restated. It is
    then adjusted to preserve the deal's currency amount, and therefore its profit.
    """
    if "past_sizes" not in deals.columns:
        return f"{units}L"
    factor = f"get(filter(past_sizes, past -> {hour_col} < past.until), 0).factor"
    return f"coalesce(bigint(rint({units} * {factor})), {units})"


def multiply_by_deal_size(amount: Column | str, size: int | str) -> Column:
    """Multiply a rate, or a difference or sum of rates, by the deal size without precision loss."""
    amount = expr(amount) if isinstance(amount, str) else amount
    return amount.cast("decimal(14,8)") * expr(f"bigint({size})")


def expected_profit(forecast: str, rate: str, units: int | str = DEAL_UNITS) -> Column:
    """Return the profit of a buy or sell opened at ``rate``, assuming the forecast is correct."""
    return multiply_by_deal_size(f"abs({forecast} - {rate})", units).cast(MONEY)


def deal_profit(
    forecast: str, open_rate: str, close_rate: str, units: int | str = DEAL_UNITS
) -> Column:
    """Return the open-to-close profit of a deal in the forecast's direction."""
    unit_profit = direction(forecast, open_rate) * expr(f"{close_rate} - {open_rate}")
    return multiply_by_deal_size(unit_profit, units).cast(MONEY)


def sum_money(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def exact_mean(value: Column | str) -> Column:
    """Aggregate function: return the mean of decimals as a double.

    The sum is exact, so the result does not depend on row order.
    """
    return try_divide(F.sum(value).cast("double"), count(value))
