"""Heartbeat stream for triggering time-driven jobs."""

from pyspark.sql import DataFrame, SparkSession


def heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Emit one row per micro-batch, numbered by ``value``. Missed triggers are not replayed."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
