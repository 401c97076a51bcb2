"""Publish polled responses to the queue as JSON messages for ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_size,
    col,
    from_json,
    map_from_entries,
    map_values,
    reverse,
    size,
    struct,
    to_json,
    transform,
    when,
)

from ratemill.feed.decode import PAYLOAD_SCHEMA, parse_iso_time
from ratemill.functions.times import to_millisecond_text
from ratemill.sources.dataset import Dataset
from ratemill.sources.queues import FolderQueue, Queue
from ratemill.sources.scratch import scratch_folder

_VALUE_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}


def _quotes_by_code(entries: Column) -> Column:
    """Map each currency in ``entries`` to its last quote, replacing NaN and infinity with null."""
    codes = entries["currency"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(codes), entry["currency"]) + index == size(
            entries
        )

    def nullify_non_finite_quote(entry: Column) -> Column:
        quote = entry["quote"]
        return entry.withField("quote", when(F.abs(quote) < float("inf"), quote))

    has_unique_codes = size(array_distinct(array_compact(codes))) == size(entries)
    deduplicated = when(has_unique_codes, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )
    return map_from_entries(transform(deduplicated, nullify_non_finite_quote))


def messages_from_polls(polls: DataFrame) -> DataFrame:
    """Build one message per poll, including failed polls, keyed by the poll timestamp."""
    response = col("response").withField(
        "rates", _quotes_by_code(col("response.rates"))
    )
    payload = struct("meta", response.alias("response"))
    return polls.select(
        col("poll_id").alias("msg_offset"),
        col("polled_at").alias("msg_time"),
        to_millisecond_text("polled_at").cast("binary").alias("msg_key"),
        to_json(payload, _VALUE_JSON_OPTIONS).cast("binary").alias("msg_value"),
    )


def describe_messages(messages: DataFrame) -> DataFrame:
    """Decode message keys and values to strings and add summary columns for each payload."""
    decoded = messages.selectExpr(
        "msg_offset AS poll_id",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
    )
    quotes = map_values("payload.response.rates")
    return decoded.withColumn("payload", from_json("msg_value", PAYLOAD_SCHEMA)).select(
        *decoded.columns,
        col("payload.meta.code").alias("status_code"),
        parse_iso_time(col("payload.response.date")).alias("quote_time"),
        array_size(quotes).alias("n_quotes"),
        array_max(quotes).alias("max_quote"),
    )


def publish_rate_messages(
    spark: SparkSession, data_dir: str, queue: Queue | None = None
) -> DataFrame:
    """Publish all polls to a queue (a new directory by default) and summarize its contents."""
    queue = queue or FolderQueue(spark, scratch_folder(spark, "queue"))
    queue.publish(messages_from_polls(Dataset(spark, data_dir).polls))
    return describe_messages(queue.read())
