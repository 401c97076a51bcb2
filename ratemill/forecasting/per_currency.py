"""One regression tree on time per currency, all fitted in a single pass.

A future hour exceeds every split threshold, so it always falls in the rightmost leaf. Only the
splits on the path to that leaf are computed, each from running sums over the currency's hours.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, struct

from ratemill.defaults import STORED_CLOCK
from ratemill.forecasting.tree import MAX_DEPTH
from ratemill.functions.rates import POINTS_PER_UNIT, points
from ratemill.functions.times import next_full_hour, timestamp
from ratemill.marts.hourly import hourly_mart_of_dataset
from ratemill.operators.currencies import filter_traded_ids
from ratemill.operators.ordered import history_window
from ratemill.sources.dataset import Dataset

# Reduction in squared error from splitting the leaf just before the row's hour.
_SPLIT_GAIN_SQL = """
CASE WHEN tail.n = leaf.n THEN 0
     WHEN tail.n < leaf.n THEN pow(tail.mean - leaf.mean, 2) * tail.n * leaf.n / (leaf.n - tail.n)
END"""


def fit_rightmost_leaves(examples: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Return ``n_train`` and the overall, last-hour and rightmost-leaf mean rates per id."""
    currency_window = Window.partitionBy("currency_id")
    suffix_window = history_window("currency_id", desc("date_hour"))
    n = F.sum("n").over(suffix_window)
    total = F.sum("total").over(suffix_window)
    splits_df = (
        examples.groupBy("currency_id", "date_hour")
        .agg(expr("count(*) AS n"), F.sum(points("rate").cast("double")).alias("total"))
        .select(
            "currency_id",
            struct(n.alias("n"), (total / n / POINTS_PER_UNIT).alias("mean")).alias(
                "tail"
            ),
        )
        .withColumn("leaf", F.max("tail").over(currency_window))
    )
    for _ in range(max_depth):
        splits_df = splits_df.withColumn(
            "leaf",
            expr(f"max_by(tail, struct({_SPLIT_GAIN_SQL}, tail.n))").over(
                currency_window
            ),
        )
    return splits_df.groupBy("currency_id").agg(
        expr("max(tail.n) AS n_train"),
        expr("max_by(tail.mean, tail.n) AS mean_rate"),
        expr("min_by(tail.mean, tail.n) AS last_rate"),
        expr("max(leaf.mean) AS forecast_rate"),
    )


def compute_per_currency_forecast(
    mart: DataFrame, currencies: DataFrame, clock: datetime
) -> DataFrame:
    """Forecast the next full hour for each traded currency id from its own hourly mart rows."""
    examples = filter_traded_ids(mart.filter("rate IS NOT NULL"), currencies)
    return fit_rightmost_leaves(examples).select(
        "currency_id",
        timestamp(next_full_hour(clock)).alias("datetime_hour"),
        "n_train",
        "mean_rate",
        "last_rate",
        "forecast_rate",
    )


def forecast_per_currency(
    spark: SparkSession, data_dir: str, clock: datetime = STORED_CLOCK
) -> DataFrame:
    """Forecast with one tree per currency, so that currencies do not compete for 32 leaves."""
    dataset = Dataset(spark, data_dir)
    return compute_per_currency_forecast(
        hourly_mart_of_dataset(dataset, clock), dataset.currencies, clock
    )
