"""Approximate quantiles and distinct counts using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg, lit, to_date, xxhash64

from ratemill.functions.times import truncate_to_period
from ratemill.operators.closes import filter_valid_rates
from ratemill.operators.quantiles import approximate_quantiles
from ratemill.sources.dataset import Dataset
from ratemill.sources.store import Store
from ratemill.sources.table import Table

# 2 ** 15 registers use 16 kB per day and give a standard error of 0.6%.
_REGISTER_BITS = 15


def compute_monthly_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each currency's rates per month."""
    by_month = filter_valid_rates(ticks).groupBy(
        "currency", truncate_to_period("datetime", "month").alias("month_start")
    )
    return by_month.agg(
        expr("count(*) AS n_ticks"),
        *approximate_quantiles("rate", p01=0.01, p50=0.5, p99=0.99)
    )


def sketch_table(store: Store) -> Table:
    """Return the table for :func:`build_daily_sketches`. Sketches of new ticks can be appended."""
    return store.table(
        "tick_sketches", "day date, n_rows bigint, sketch binary", "day", "month"
    )


def build_daily_sketches(ticks: DataFrame) -> DataFrame:
    """Compute each day's row count and a HyperLogLog sketch of its (currency, datetime) pairs."""
    sketch = hll_sketch_agg(xxhash64("currency", "datetime"), _REGISTER_BITS)
    return (
        ticks.filter("currency IS NOT NULL AND datetime IS NOT NULL")
        .groupBy(to_date("datetime").alias("day"))
        .agg(expr("count(*) AS n_rows"), sketch.alias("sketch"))
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct tick counts per day, per month and in total."""
    agg_exprs = (
        expr("coalesce(sum(n_rows), 0) AS n_rows"),
        expr("coalesce(hll_sketch_estimate(hll_union_agg(sketch)), 0) AS n_distinct"),
    )
    total = sketches.agg(*agg_exprs)
    estimates = total.selectExpr("'total' AS grain", "date(NULL) AS period_start", "*")
    for grain in ("day", "month"):
        period_counts = sketches.groupBy(
            truncate_to_period("day", grain).alias("period_start")
        ).agg(*agg_exprs)
        estimates = estimates.unionByName(period_counts.withColumn("grain", lit(grain)))
    return estimates


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles per currency, for use as plausibility bounds on new ticks."""
    return compute_monthly_quantiles(Dataset(spark, data_dir).ticks)


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches, then estimate distinct tick counts from the stored sketches alone."""
    table = sketch_table(Store.scratch(spark))
    table.append(build_daily_sketches(Dataset(spark, data_dir).ticks))
    return estimate_distinct_counts(table.read())
