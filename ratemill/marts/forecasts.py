"""Deduplicate stored forecasts to the latest one per currency and target hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct

from ratemill.functions.times import truncate_to_hour
from ratemill.sources.dataset import Dataset


def effective_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast for each currency and ``target_hour``.

    A null ``datetime`` ranks as the latest. Ties are broken by the highest rate, then by the
    earliest ``target_time``, the forecast's exact target timestamp within the hour.
    """
    sort_key = struct(
        isnull("datetime"),
        "datetime",
        "rate",
        col("target_hour") - col("datetime_hour"),
        "datetime_hour",
    )
    return (
        forecasts.withColumn("target_hour", truncate_to_hour("datetime_hour"))
        .groupBy("target_hour", "currency")
        .agg(
            F.max(sort_key).alias("winner"),
            expr("count(*) - 1 AS n_superseded"),
            F.min("rate").alias("low_rate"),
            F.max("rate").alias("high_rate"),
        )
        .select(
            "currency",
            "target_hour",
            col("winner.datetime_hour").alias("target_time"),
            truncate_to_hour("winner.datetime").alias("made_hour"),
            "winner.rate",
            "n_superseded",
            "low_rate",
            "high_rate",
        )
    )


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast, superseded count and rate range per currency and hour."""
    return effective_forecasts(Dataset(spark, data_dir).forecasts).drop("target_time")
