"""Evaluate stored forecasts against actual rates, and the shared tree model on a holdout set."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, inline, sqrt, var_pop

from ratemill.defaults import HOLDOUT_START, STORED_CLOCK
from ratemill.forecasting.tree import materialize_training_examples, fit_tree, predict
from ratemill.functions.rates import exact_mean
from ratemill.functions.times import truncate_to_period, timestamp
from ratemill.session import map_concurrently
from ratemill.sources.dataset import Dataset
from ratemill.trading.ledger import get_opened_deals_from_dataset, get_settled_deals

DEPTHS = (2, 5, 8, 12)


def compute_weekly_accuracy(ledger: DataFrame) -> DataFrame:
    """Compute forecast errors per currency and week, compared with a naive no-change baseline."""
    error = expr("forecast_rate - close_rate")
    naive_error = expr("open_rate - close_rate")
    abs_error = F.abs(error).cast("double")
    return ledger.groupBy(
        "currency", truncate_to_period("deal_hour", "week").alias("week_start")
    ).agg(
        expr("count(*) AS n_hours"),
        exact_mean(error).alias("bias"),
        exact_mean(F.abs(error)).alias("mae"),
        sqrt(avg(abs_error * abs_error)).alias("rmse"),
        avg(abs_error / col("close_rate")).alias("mape"),
        exact_mean(F.abs(naive_error)).alias("naive_mae"),
        (F.sum(F.abs(error)) < F.sum(F.abs(naive_error))).alias("beats_naive"),
    )


def evaluate_holdout(examples: DataFrame, holdout_start: datetime) -> DataFrame:
    """Compute the tree's holdout errors per currency ID, against a last-known-rate baseline."""
    is_training = col("date_hour") < timestamp(holdout_start)
    training = examples.filter(is_training)
    training_stats = (
        training.groupBy("currency_id", "date_hour")
        .agg(expr("count(*) AS n"), exact_mean("rate").alias("rate"))
        .groupBy("currency_id")
        .agg(expr("sum(n) AS n_train"), expr("max_by(rate, date_hour) AS last_rate"))
    )
    return (
        predict(fit_tree(training), examples.filter(~is_training), "date_hour")
        .join(training_stats, "currency_id")
        .groupBy("currency_id", "n_train")
        .agg(
            expr("count(*) AS n_test"),
            expr("max(last_rate) AS last_rate"),
            expr("avg(abs(last_rate - rate)) AS naive_mae"),
            expr("max(forecast_rate) AS forecast_rate"),
            expr("avg(abs(forecast_rate - rate)) AS mae"),
            expr("sqrt(avg(pow(forecast_rate - rate, 2))) AS rmse"),
        )
    )


def evaluate_depths(
    examples: DataFrame, holdout_start: datetime, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Return one row of error metrics per tree depth; ``is_best`` marks the lowest test RMSE.

    The trees are trained concurrently and scored in a single pass. The baseline always predicts
    the mean training rate. The result is empty if either the training or the test set is empty.
    """
    df = examples.withColumn("is_test", col("date_hour") >= timestamp(holdout_start))
    training = df.filter("NOT is_test")
    trees = map_concurrently(
        df.sparkSession, lambda depth: fit_tree(training, depth), depths
    )
    for depth, tree in zip(depths, trees):
        df = predict(tree, df, "date_hour").withColumnRenamed(
            "forecast_rate", f"tree_{depth}"
        )

    scores = [
        expr(
            f"""named_struct(
                'test_rmse', sqrt(avg(pow(tree_{depth} - rate, 2)) FILTER (WHERE is_test)),
                'max_depth', {depth},
                'train_rmse', sqrt(avg(pow(tree_{depth} - rate, 2)) FILTER (WHERE NOT is_test)))"""
        )
        for depth in depths
    ]
    test_rate = expr("if(is_test, rate, NULL)")
    training_rate = expr("if(is_test, NULL, rate)")
    drift = exact_mean(test_rate) - exact_mean(training_rate)
    summary = df.agg(
        expr("count_if(NOT is_test) AS n_train"),
        expr("count_if(is_test) AS n_test"),
        sqrt(var_pop(test_rate) + drift * drift).alias("baseline_rmse"),
        array(*scores).alias("scores"),
    )
    return (
        summary.filter("n_test > 0")
        .select("*", inline("scores"))
        .selectExpr(
            "max_depth",
            "n_train",
            "n_test",
            "baseline_rmse",
            "train_rmse",
            "test_rmse",
            "max_depth = array_min(scores).max_depth AS is_best",
        )
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly errors of the stored forecasts and whether they beat a no-change baseline."""
    return compute_weekly_accuracy(
        get_settled_deals(get_opened_deals_from_dataset(Dataset(spark, data_dir)))
    )


def forecast_holdout(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = STORED_CLOCK,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Evaluate the shared tree on the holdout week against a last-known-rate baseline."""
    return evaluate_holdout(
        materialize_training_examples(Dataset(spark, data_dir), clock), holdout_start
    )


def forecast_depth_tuning(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = STORED_CLOCK,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Tune the shared tree's maximum depth by its RMSE on the holdout week."""
    return evaluate_depths(
        materialize_training_examples(Dataset(spark, data_dir), clock), holdout_start
    )
