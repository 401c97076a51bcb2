"""Tests for streaming ingestion across failures and restarts. All responses are synthetic."""

import logging

import pytest

from ratemill.feed.screen import LoadStats, quarantine_table
from ratemill.sources.queues import (
    FolderQueue,
    StartPosition,
    messages_from_kafka,
    messages_to_kafka,
)
from ratemill.streaming.ingest import start_distinct_ingest, start_ingest
from ratemill.streaming.runner import Run, drain
from tests.support import parse_timestamp, response, stopping_at_change, values


@pytest.fixture
def queue(spark, tmp_path):
    return FolderQueue(spark, str(tmp_path / "queue"))


@pytest.fixture
def send(make, queue):
    def publish_rates(*rates, date="2024-03-01T10:00:00Z"):
        payloads = [response(date, AAA=1 / rate) if rate else "{" for rate in rates]
        queue.publish(make.messages(*payloads).coalesce(1))

    return publish_rates


@pytest.fixture
def work_off(make, store, queue):
    def run_ingest(job=start_ingest, start=StartPosition.EARLIEST, **options):
        run = Run.once(store, "ingest")
        messages = queue.stream(run.checkpoint, start)
        job(
            messages, lambda: make.traded("AAA"), store.ticks, run, **options
        ).awaitTermination()
        return values(store.ticks.read(), "rate")

    return run_ingest


@pytest.mark.parametrize("after_it", [False, True])
def test_batch_is_stored_exactly_once_on_failure_before_or_after_write(
    send, work_off, after_it
):
    send(1, 1)
    with stopping_at_change(1, after_it):
        work_off()
    send(2)
    assert work_off() == [1, 1, 2]


def test_rejects_are_counted_and_quarantined(store, send, work_off, caplog):
    send(1, None, -1)
    with caplog.at_level(logging.INFO, "ratemill"):
        assert work_off(quarantine=quarantine_table(store)) == [1]
    assert (
        str(LoadStats(accepted=1, rejected_responses=1, rejected_quotes=1))
        in caplog.text
    )
    assert values(quarantine_table(store).read(), "reason") == [
        "not_json",
        "not_positive",
    ]


def test_latest_start_position_skips_backlog_only_on_first_run(send, work_off):
    send(1)
    assert work_off(start=StartPosition.LATEST) == []
    send(2)
    assert work_off(start=StartPosition.LATEST) == [2]


def test_distinct_ingest_deduplicates_across_restarts_and_timezones(send, work_off):
    send(1, 1, 2)
    assert work_off(start_distinct_ingest) == [1, 2]
    send(2, 4, date="2024-03-01T13:00:00+03:00")
    assert work_off(start_distinct_ingest) == [1, 2, 4]


def test_currency_dimension_update_applies_from_next_batch(make, store, queue, send):
    run = Run(store.checkpoint("ingest"), "0 seconds")
    currency_table = store.currencies
    currency_table.append(make.traded("AAA"))
    query = start_ingest(
        queue.stream(run.checkpoint), currency_table.read, store.ticks, run
    )
    try:
        send(2)
        drain(query)
        currency_table.replace(
            currency_table.folders(), make.currencies((1, "AAA", False, 100))
        )
        send(2)
        drain(query)
    finally:
        query.stop()
    assert values(store.ticks.read(), "rate") == [2, 200]


def test_kafka_round_trip_preserves_message_offset_and_uses_utc(spark):
    messages = spark.sql("VALUES (77L, X'01', X'02'), (NULL, NULL, NULL)")
    records = messages_to_kafka(
        messages.toDF("msg_offset", "msg_key", "msg_value")
    ).selectExpr("*", "5L AS offset", "TIMESTAMP '2024-03-31 02:30:00Z' AS timestamp")
    assert values(messages_from_kafka(records)) == [
        (5, parse_timestamp("03-31 02:30"), None, None),
        (77, parse_timestamp("03-31 02:30"), b"\x01", b"\x02"),
    ]
