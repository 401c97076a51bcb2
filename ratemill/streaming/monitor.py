"""Streaming health metrics for the rate feed, aggregated per time window.

Backlogged messages arrive out of order, so a watermark would drop them. Instead, the metrics are
sums and a maximum, which each micro-batch merges into the stored aggregates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, minute
from pyspark.sql.streaming import StreamingQuery

from ratemill.functions.times import truncate_to_hour, minutes
from ratemill.operators.spread import ensure_parallelism
from ratemill.quality.feed import LATE_SECONDS, with_quote_time
from ratemill.sources.dataset import Dataset
from ratemill.sources.store import Store
from ratemill.sources.table import Table
from ratemill.streaming.runner import Run, start_incremental_aggregation

WINDOW_MINUTES = 5


def feed_heartbeat_table(store: Store) -> Table:
    columns = (
        "window_start timestamp_ntz, n_messages bigint, n_unusable bigint, n_late bigint, "
        "newest_quote timestamp_ntz"
    )
    return store.table("feed_pulse", columns, "window_start", "month")


def feed_pulse(messages: DataFrame) -> DataFrame:
    """Compute total, unusable and late message counts and the latest quote time per window.

    Windows are based on ``msg_time``. Messages without one are grouped under a null window.
    """
    window_index = floor(minute("msg_time") / WINDOW_MINUTES)
    window_start = truncate_to_hour("msg_time") + window_index * minutes(WINDOW_MINUTES)
    return (
        with_quote_time(ensure_parallelism(messages))
        .groupBy(window_start.alias("window_start"))
        .agg(
            expr("count(*) AS n_messages"),
            expr("count_if(quote_time IS NULL) AS n_unusable"),
            expr(
                f"count_if(msg_time - quote_time > INTERVAL {LATE_SECONDS} SECONDS) AS n_late"
            ),
            expr("max(quote_time) AS newest_quote"),
        )
    )


def start_feed_pulse(messages: DataFrame, table: Table, run: Run) -> StreamingQuery:
    """Incrementally maintain :func:`feed_pulse` in ``table``, regardless of arrival order."""

    def merge_partials(partials: DataFrame) -> DataFrame:
        counts = [
            F.sum(name).alias(name) for name in ("n_messages", "n_unusable", "n_late")
        ]
        latest_quote_time = F.max("newest_quote").alias("newest_quote")
        return partials.groupBy("window_start").agg(*counts, latest_quote_time)

    return start_incremental_aggregation(
        messages, table, feed_pulse, merge_partials, run
    )


def stream_feed_pulse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message queue and count unusable and late messages per five-minute window."""
    store = Store.scratch(spark)
    messages = Dataset(spark, data_dir).replay("rate_messages")
    table = feed_heartbeat_table(store)
    start_feed_pulse(messages, table, Run.once(store, "monitor")).awaitTermination()
    return table.read()
