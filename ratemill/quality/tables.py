"""Cross-table quality checks: currency codes, missing days and source reconciliation."""

from datetime import date, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    when,
    zeroifnull,
)

from ratemill.defaults import BACKFILL_END
from ratemill.operators.closes import daily_closes, daily_rates, filter_valid_rates
from ratemill.operators.currencies import filter_traded, normalize_code
from ratemill.operators.ordered import history_window
from ratemill.sources.dataset import Dataset

RECONCILIATION_TOLERANCE = Decimal("0.005")

_CODE_STATUS_SQL = """
CASE WHEN currency IS NULL THEN 'no_code'
     WHEN n_listed = 0 THEN 'unlisted'
     WHEN n_listed > 1 THEN 'listed_twice'
     WHEN is_incomplete THEN 'incomplete'
     WHEN is_basic THEN 'basic'
     WHEN n_ticks = 0 THEN 'no_ticks'
     ELSE 'ok' END"""


def code_audit(
    ticks: DataFrame, daily: DataFrame, forecasts: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return each code's row counts per table and its ``status`` against the currency dimension.

    An unlisted code gets a ``suggestion`` if it matches a listed one when trimmed and upper-cased.
    """
    currency_groups = currencies.withColumn(
        "is_incomplete", expr("id IS NULL OR is_basic IS NULL OR scale IS NULL")
    ).groupBy("currency", "is_incomplete", "is_basic")
    groups = {
        "n_ticks": ticks.groupBy("currency"),
        "n_daily": daily.groupBy("currency"),
        "n_forecasts": forecasts.groupBy("currency"),
        "n_listed": currency_groups,
    }
    counts = [group.agg(count("*").alias(name)) for name, group in groups.items()]
    codes = (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts)
        .groupBy("currency")
        .agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in groups],
            F.max("is_incomplete").alias("is_incomplete"),
            F.max("is_basic").alias("is_basic"),
        )
        .select("currency", *groups, expr(_CODE_STATUS_SQL).alias("status"))
    )
    normalized_code = when(col("status") == "unlisted", normalize_code())
    listed_codes = currencies.selectExpr("currency AS suggestion").distinct()
    return codes.join(listed_codes, normalized_code == col("suggestion"), "left")


def uncovered_ranges(
    ticks: DataFrame, daily: DataFrame, currencies: DataFrame, end_date: date
) -> DataFrame:
    """Find date ranges with no rate, from each traded currency's first day through ``end_date``."""
    tick_days = filter_valid_rates(ticks).selectExpr(
        "currency", "to_date(datetime) AS day"
    )
    daily_days = filter_valid_rates(daily, "date").selectExpr(
        "currency", "to_date(date) AS day"
    )
    covered_days = (
        tick_days.unionByName(daily_days).filter(col("day") <= end_date).distinct()
    )
    next_covered_day = coalesce(
        lead("day").over(history_window(time="day")), lit(end_date + timedelta(1))
    )
    return (
        filter_traded(covered_days, currencies)
        .withColumn("resumes", next_covered_day)
        .selectExpr(
            "currency",
            "day + 1 AS first_day",
            "resumes - 1 AS last_day",
            "datediff(resumes, day) - 1 AS n_days",
        )
        .filter("n_days > 0")
    )


def reconciliation(
    ticks: DataFrame, daily: DataFrame, tolerance: Decimal = RECONCILIATION_TOLERANCE
) -> DataFrame:
    """Compare each day's last tick to its daily rate, with ``tolerance`` relative to that rate."""
    from_ticks = daily_closes(ticks).selectExpr(
        "currency", "rate_day", "rate AS tick_rate"
    )
    from_daily = daily_rates(daily).withColumnRenamed("rate", "daily_rate")
    status_sql = f"""CASE WHEN daily_rate IS NULL THEN 'ticks_only'
                      WHEN tick_rate IS NULL THEN 'daily_only'
                      WHEN abs(tick_rate - daily_rate) <= {tolerance} * daily_rate THEN 'agree'
                      ELSE 'differ' END AS status"""
    return from_ticks.join(from_daily, ["rate_day", "currency"], "full").selectExpr(
        "currency",
        "rate_day",
        "tick_rate",
        "daily_rate",
        "tick_rate - daily_rate AS difference",
        status_sql,
    )


def currency_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit codes against the currency dimension to find those the marts drop or duplicate."""
    dataset = Dataset(spark, data_dir)
    return code_audit(
        dataset.ticks, dataset.daily, dataset.forecasts, dataset.currencies
    )


def missing_daily_ranges(
    spark: SparkSession, data_dir: str, through: date = BACKFILL_END
) -> DataFrame:
    """Report date ranges in which a traded currency has no rate, for planning backfills."""
    dataset = Dataset(spark, data_dir)
    return uncovered_ranges(dataset.ticks, dataset.daily, dataset.currencies, through)


def reconcile_daily_with_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily rates with ticks, flagging mismatches and days missing from one source."""
    dataset = Dataset(spark, data_dir)
    return reconciliation(dataset.ticks, dataset.daily)
