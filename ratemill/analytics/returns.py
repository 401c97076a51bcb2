"""Daily log returns used by the co-movement analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_date, when

from ratemill.functions.rates import log_return
from ratemill.operators.closes import daily_rates
from ratemill.operators.ordered import with_prev_rate

# Absolute daily log returns above this threshold are assumed to come from mistyped rates.
MAX_RETURN = 0.1


def compute_daily_returns(daily: DataFrame) -> DataFrame:
    """Compute the log return (``move``) for each currency and epoch ``day`` that has a rate.

    ``move`` is null if the return is unavailable or its magnitude exceeds ``MAX_RETURN``.
    """
    daily_return = log_return("rate", "prev_rate")
    return with_prev_rate(daily_rates(daily), "rate_day", lit(1)).select(
        "currency",
        unix_date("rate_day").alias("day"),
        when(F.abs(daily_return) <= MAX_RETURN, daily_return).alias("move"),
    )
