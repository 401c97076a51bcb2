"""Feed reliability metrics: invalid, duplicate and late messages, and outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, min_by

from ratemill.feed.decode import decode_responses
from ratemill.functions.times import (
    epoch_micros,
    truncate_to_hour,
    micros_between,
    seconds_between,
)
from ratemill.operators.ordered import with_running_aggregate
from ratemill.operators.quantiles import approximate_quantiles
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize

LATE_SECONDS = 60
OUTAGE_SECONDS = 60


def with_quote_time(messages: DataFrame) -> DataFrame:
    """Add ``quote_time``: the response's event time, or null if the response is invalid."""
    quote_time = "if(problem IS NULL, datetime, NULL) AS quote_time"
    return decode_responses(messages).selectExpr(*messages.columns, quote_time)


def hourly_health(messages: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Count invalid, duplicate, late and out-of-order messages per publish hour.

    A message is a duplicate if an earlier offset has the same payload, and out of order if an
    earlier offset has a later event time. Only the SHA-256 digest of each payload is shuffled.
    """
    message_metadata = materialize(
        with_quote_time(messages).select(
            "msg_offset",
            truncate_to_hour("msg_time").alias("msg_hour"),
            "quote_time",
            expr(f"msg_time - quote_time > INTERVAL {late_seconds} SECONDS AS is_late"),
            expr("unhex(sha2(msg_value, 256)) AS digest"),
        )
    )
    original_counts = (
        message_metadata.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(min_by("msg_hour", "msg_offset").alias("msg_hour"))
        .groupBy("msg_hour")
        .agg(expr("count(*) AS n_original"))
    )
    without_digest = message_metadata.withColumn("has_value", isnotnull("digest")).drop(
        "digest"
    )
    counts = (
        with_running_aggregate(
            without_digest,
            "newest_before",
            F.max,
            "quote_time",
            "msg_offset",
            block_bits=(18, 36),
        )
        .groupBy("msg_hour")
        .agg(
            expr("count(*) AS n_messages"),
            expr("count_if(quote_time IS NULL) AS n_unusable"),
            expr("count_if(has_value) AS n_with_value"),
            expr("count_if(is_late) AS n_late"),
            expr("count_if(quote_time < newest_before) AS n_out_of_order"),
        )
    )
    return counts.join(original_counts, "msg_hour", "left").selectExpr(
        "msg_hour",
        "n_messages",
        "n_unusable",
        "n_with_value - coalesce(n_original, 0) AS n_resent",
        "n_late",
        "n_out_of_order",
    )


def outages(messages: DataFrame, threshold_seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """Find long gaps between valid messages and count the invalid messages in each gap."""
    timestamps = materialize(
        with_quote_time(messages)
        .groupBy("msg_time")
        .agg(expr("count(quote_time) > 0 AS usable"), expr("count(*) AS n_messages"))
        .select(
            epoch_micros("msg_time").alias("micros"),
            expr("if(usable, msg_time, NULL) AS usable_time"),
            expr("if(usable, 0, n_messages) AS n_unusable"),
        )
    )
    return (
        with_running_aggregate(
            timestamps, "outage_start", F.max, "usable_time", "micros", block_bits=(32,)
        )
        .groupBy("outage_start")
        .agg(
            F.max("usable_time").alias("outage_end"),
            F.sum("n_unusable").alias("n_unusable"),
        )
        .filter(f"outage_end - outage_start > INTERVAL {threshold_seconds} SECONDS")
        .select(
            "outage_start",
            "outage_end",
            seconds_between("outage_start", "outage_end").alias("gap_seconds"),
            "n_unusable",
        )
    )


def delay_quantiles(messages: DataFrame) -> DataFrame:
    """Compute daily quantiles of event-to-enqueue latency for valid responses, in milliseconds."""
    delays = (
        with_quote_time(messages)
        .filter("quote_time IS NOT NULL")
        .withColumn("micros", micros_between("quote_time", "msg_time"))
        .selectExpr(
            "to_date(msg_time) AS msg_day",
            "(micros - pmod(micros, 1000)) div 1000 AS ms",
        )
    )
    return delays.groupBy("msg_day").agg(
        expr("count(*) AS n_messages"),
        F.max("ms").alias("max_ms"),
        *approximate_quantiles("ms", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
    )


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of the queue's invalid, duplicate, late and out-of-order messages."""
    return hourly_health(Dataset(spark, data_dir).messages)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods of over a minute in which the feed delivered no valid messages."""
    return outages(Dataset(spark, data_dir).messages)


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed latency percentiles, for choosing the allowed lateness of ticks."""
    return delay_quantiles(Dataset(spark, data_dir).messages)
