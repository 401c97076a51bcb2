"""Cross rates and betas against the anchor currency, defined as the one with the most ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull

from ratemill.functions.rates import log_return
from ratemill.functions.times import hours, truncate_to_period
from ratemill.operators.closes import close_series, hourly_closes, filter_valid_rates
from ratemill.operators.currencies import traded
from ratemill.operators.ordered import with_prev_rate
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize

MIN_COMMON_HOURS = 5


def _join_anchor(closes: DataFrame, value_col: str) -> DataFrame:
    """Join each non-anchor close to the ``anchor`` currency's ``value_col`` for the same hour.

    The closes are materialized so that finding the anchor does not rescan the ticks.
    """
    closes = materialize(closes.select("currency", "date_hour", "n_ticks", value_col))
    tick_counts = closes.groupBy("currency").agg(F.sum("n_ticks").alias("total"))
    anchor_row = tick_counts.orderBy(desc("total"), "currency").first()
    is_anchor = col("currency") == (anchor_row and anchor_row.currency)
    non_null_closes = closes.filter(isnotnull(value_col))
    anchor_closes = non_null_closes.filter(is_anchor).selectExpr(
        "date_hour", "currency AS anchor", f"{value_col} AS anchor_{value_col}"
    )
    return non_null_closes.filter(~is_anchor).join(anchor_closes, "date_hour")


def compute_cross_rates(ticks: DataFrame, currencies: DataFrame) -> DataFrame:
    """Compute anchor units per unit of each other traded currency, for hours with both closes."""
    scales = traded(currencies).filter("scale > 0").groupBy("currency").min("scale")
    prices = (
        hourly_closes(filter_valid_rates(ticks))
        .join(scales.toDF("currency", "scale"), "currency")
        .withColumn("price", expr("double(rate) / scale"))
    )
    return _join_anchor(prices, "price").selectExpr(
        "currency", "date_hour", "anchor", "price / anchor_price AS cross_rate"
    )


def compute_monthly_betas(
    ticks: DataFrame, min_hours: int = MIN_COMMON_HOURS
) -> DataFrame:
    """Regress each currency's hourly log returns on the anchor's, per month.

    Beta and correlation are null if the anchor's returns are constant. Otherwise, a currency with
    constant returns has a beta of 0 and a null correlation.
    """
    closes = with_prev_rate(
        close_series(filter_valid_rates(ticks)), "date_hour", hours(1)
    )
    moments = (
        _join_anchor(closes.withColumn("move", log_return("rate", "prev_rate")), "move")
        .groupBy(
            "currency",
            truncate_to_period("date_hour", "month").alias("month_start"),
            "anchor",
        )
        .agg(
            expr("count(*) AS n_hours"),
            expr("covar_pop(move, anchor_move) AS covariance"),
            expr("var_pop(move) AS variance"),
            expr("var_pop(anchor_move) AS anchor_variance"),
            expr("min(move) < max(move) AS varies"),
            expr("min(anchor_move) < max(anchor_move) AS anchor_varies"),
        )
    )
    return moments.filter(col("n_hours") >= min_hours).selectExpr(
        "currency",
        "month_start",
        "anchor",
        "n_hours",
        "CASE WHEN anchor_varies THEN if(varies, covariance / anchor_variance, 0) END AS beta",
        """CASE WHEN anchor_varies AND varies
                THEN covariance / sqrt(variance * anchor_variance) END AS correlation""",
    )


def cross_rates_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert hourly closes from the base currency to the most active currency."""
    dataset = Dataset(spark, data_dir)
    return compute_cross_rates(dataset.ticks, dataset.currencies)


def hedge_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's monthly beta and correlation against the anchor, for hedging."""
    return compute_monthly_betas(Dataset(spark, data_dir).ticks)
