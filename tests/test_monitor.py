"""Tests for the feed monitor across restarts. All responses are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratemill import schemas
from ratemill.sources.queues import FolderQueue
from ratemill.specs import spec_sql
from ratemill.streaming.monitor import feed_heartbeat_table, start_feed_pulse
from ratemill.streaming.runner import Run
from tests.support import (
    assert_same_table,
    parse_timestamp,
    response,
    run_sql,
    stopping_at_change,
    values,
)

FEED_RESPONSE = response("2024-03-31T02:00:00Z", AAA=0.5)


@pytest.fixture
def send(spark, make, store, tmp_path):
    queue = FolderQueue(spark, str(tmp_path / "queue"))
    run = Run.once(store, "monitor")

    def publish_and_run_monitor(*messages):
        rows = [(0, f"03-31 {time}", None, payload) for time, payload in messages]
        queue.publish(make.frame(schemas.MESSAGES, rows).coalesce(1))
        start_feed_pulse(
            queue.stream(run.checkpoint), feed_heartbeat_table(store), run
        ).awaitTermination()

    return publish_and_run_monitor


def test_window_aggregates_accumulate_across_restarts(store, send):
    with stopping_at_change(1, after_it=True):
        send(("02:01", FEED_RESPONSE), ("02:05", None))
    send(("02:04:59", FEED_RESPONSE), ("02:02", "{"), ("09:00", FEED_RESPONSE))
    assert values(feed_heartbeat_table(store).read()) == [
        (parse_timestamp("03-31 02:00"), 3, 1, 1, parse_timestamp("03-31 02:00")),
        (parse_timestamp("03-31 02:05"), 1, 1, 0, None),
        (parse_timestamp("03-31 09:00"), 1, 0, 1, parse_timestamp("03-31 02:00")),
    ]


def test_out_of_order_backlog_loses_no_messages_across_batches(
    spark, store, tmp_path, small_dir
):
    messages = pq.read_table(f"{small_dir}/rate_messages.parquet")
    shuffled = messages.take(Random(0).sample(range(len(messages)), len(messages)))
    backlog_dir = tmp_path / "backlog"
    backlog_dir.mkdir()
    for batch_index, batch in enumerate(shuffled.to_batches(len(messages) // 4)):
        pq.write_table(pa.table(batch), backlog_dir / f"{batch_index}.parquet")
    reader = spark.readStream.schema(schemas.MESSAGES).option("maxFilesPerTrigger", 1)
    monitor_args = (
        reader.parquet(str(backlog_dir)),
        feed_heartbeat_table(store),
        Run.once(store, "monitor"),
    )

    with stopping_at_change(2, after_it=True):
        start_feed_pulse(*monitor_args).awaitTermination()
    start_feed_pulse(*monitor_args).awaitTermination()
    heartbeat_df = feed_heartbeat_table(store).read()
    assert sum(values(heartbeat_df, "n_messages")) == len(messages)
    assert_same_table(
        heartbeat_df.toArrow(), run_sql(spec_sql("stream_feed_pulse"), small_dir)
    )
