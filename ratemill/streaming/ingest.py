"""Ingest JSON responses from the message queue into the tick table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ratemill.feed.screen import (
    LoadStats,
    filter_accepted,
    rejected,
    validate_responses,
    write_accepted,
)
from ratemill.operators.spread import ensure_parallelism
from ratemill.schemas import conform_to_schema
from ratemill.sources.database import DatabaseTable
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import cached
from ratemill.sources.store import Store
from ratemill.sources.table import Step, Table
from ratemill.streaming.runner import Run, insert_if_absent

log = logging.getLogger(__name__)

_TICK_COLUMNS = ["datetime", "currency", "rate"]


def _append_accepted(
    validated: DataFrame, ticks: Table | DatabaseTable, step: Step
) -> LoadStats:
    if ticks.has_done(step):
        return LoadStats()
    conformed = conform_to_schema(validated, f"{ticks.schema}, reason string")
    return write_accepted(conformed, lambda df: ticks.append(df, step))


def ingest_batch(
    messages: DataFrame, currencies: DataFrame, ticks: Table | DatabaseTable, step: Step
) -> LoadStats:
    """Append the messages' ticks and count rejected rows, unless ``step`` is already committed.

    The table may also declare ``scale``, ``msg_offset`` or ``msg_time`` as lineage columns.
    """
    return _append_accepted(validate_responses(messages, currencies), ticks, step)


def _for_each_batch(
    write_ticks: Callable[[DataFrame, Step], None],
    messages: DataFrame,
    read_currencies: Callable[[], DataFrame],
    run: Run,
    quarantine: Table | None,
) -> StreamingQuery:
    """Parse each batch once and write it. If quarantining, cache it without accepted payloads."""

    def process_batch(batch: DataFrame, step: Step) -> None:
        validated = validate_responses(ensure_parallelism(batch), read_currencies())
        if quarantine:
            rejected_payload = expr("if(reason IS NULL, NULL, msg_value)")
            with cached(
                validated.withColumn("msg_value", rejected_payload)
            ) as cached_df:
                quarantine.append(rejected(cached_df, batch.columns), step)
                write_ticks(cached_df, step)
        else:
            write_ticks(validated, step)

    return run.start(messages, process_batch)


def start_ingest(
    messages: DataFrame,
    read_currencies: Callable[[], DataFrame],
    ticks: Table | DatabaseTable,
    run: Run,
    quarantine: Table | None = None,
) -> StreamingQuery:
    """Write each message's ticks exactly once, and log rejection counts per batch.

    The currency list is reloaded for each batch, so edits apply without a restart. Rejected rows
    are written to ``quarantine`` if provided.
    """

    def append_ticks(validated: DataFrame, step: Step) -> None:
        log.info("batch %d: %s", step.number, _append_accepted(validated, ticks, step))

    return _for_each_batch(append_ticks, messages, read_currencies, run, quarantine)


def start_distinct_ingest(
    messages: DataFrame,
    read_currencies: Callable[[], DataFrame],
    ticks: Table,
    run: Run,
    quarantine: Table | None = None,
) -> StreamingQuery:
    """Like :func:`start_ingest`, but deduplicate ticks within each batch and against the table."""

    def insert_new_ticks(validated: DataFrame, step: Step) -> None:
        distinct_ticks = filter_accepted(validated).select(_TICK_COLUMNS).distinct()
        insert_if_absent(ticks, distinct_ticks, _TICK_COLUMNS, step)

    return _for_each_batch(insert_new_ticks, messages, read_currencies, run, quarantine)


def ingest_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue's JSON snapshots into a new table of ticks for traded currencies."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    messages = data.stream("rate_messages")
    run = Run.once(store, "ingest")
    start_ingest(messages, lambda: data.currencies, store.ticks, run).awaitTermination()
    return store.ticks.read().select(_TICK_COLUMNS)


def stream_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole queue into a tick table, deduplicating redelivered snapshots."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    messages = data.replay("rate_messages")
    run = Run.once(store, "ingest")
    start_distinct_ingest(
        messages, lambda: data.currencies, store.ticks, run
    ).awaitTermination()
    return store.ticks.read().select(_TICK_COLUMNS)
