"""Long-running service that runs the publisher, ingestion and hourly forecast concurrently."""

from collections.abc import Callable
from datetime import datetime, timedelta
from threading import Lock
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemill.defaults import TRIGGER_INTERVAL, STORED_CLOCK
from ratemill.feed.publish import messages_from_polls
from ratemill.forecasting.tree import compute_next_hour_forecast
from ratemill.functions.times import EPOCH, utc_now
from ratemill.maintenance.load import create_scratch_store
from ratemill.marts.deals import DEALS_VIEW
from ratemill.marts.hourly import HOURLY_VIEW, hourly_mart_of_store
from ratemill.marts.views import publish_marts
from ratemill.plans.sync import sync_marts
from ratemill.session import run_concurrently
from ratemill.sources.beats import heartbeat_stream
from ratemill.sources.dataset import Dataset
from ratemill.sources.queues import FolderQueue, Queue
from ratemill.sources.scratch import scratch_folder
from ratemill.sources.store import DatabaseStore, Store
from ratemill.sources.table import Step
from ratemill.streaming.ingest import start_ingest
from ratemill.streaming.runner import Run, drain

_POLL_SECONDS = 0.1
_STATUS_SQL = f"""
WITH rates AS (
    SELECT currency, count(DISTINCT date_hour) AS n_hours, max(struct(date_hour, rate)) AS last
    FROM {HOURLY_VIEW} WHERE currency IS NOT NULL GROUP BY currency
), deals AS (
    SELECT currency, currency_name, count(profit_fact) AS n_booked,
           coalesce(sum(profit_fact), 0) AS profit_fact,
           max(struct(date_hour, rate_future, motion_future)) AS last
    FROM {DEALS_VIEW} WHERE currency_name IS NOT NULL GROUP BY currency, currency_name
)
SELECT currency, currency_name, coalesce(n_hours, 0) AS n_hours,
       rates.last.date_hour AS rate_hour, rates.last.rate,
       deals.last.date_hour AS deal_hour, deals.last.rate_future, deals.last.motion_future,
       n_booked, profit_fact
FROM deals LEFT JOIN rates USING (currency)
"""


def start_publisher(messages: DataFrame, queue: Queue, run: Run) -> StreamingQuery:
    """Publish a message stream at least once: the last batch may be republished after a crash."""
    return run.start(messages, lambda batch, _: queue.publish(batch))


def forecast_step(clock: datetime) -> Step:
    """Return the idempotency marker for the forecast made in ``clock``'s hour."""
    return Step("hourly forecast", (clock - EPOCH) // timedelta(hours=1))


class Service:
    """Context manager that runs the streaming queries for one store.

    The publisher writes ``polled_messages``, if given, to the queue, and the ingest query stores
    their ticks. A third query retrains whenever ``clock`` enters a new hour, so training never
    blocks ingestion. It also refreshes the marts after every change: as views for this session
    and as stored tables for other sessions. Database mart tables are handled by ``export_marts``.
    """

    def __init__(
        self,
        store: Store,
        polled_messages: DataFrame | None,
        queue: Queue,
        clock: Callable[[], datetime] = utc_now,
        cadence: str = TRIGGER_INTERVAL,
    ):
        self.store = store
        self.polled = polled_messages
        self.queue = queue
        self.clock, self.cadence = clock, cadence
        self.queries: list[StreamingQuery] = []
        self._refreshing = Lock()
        self._is_running = False
        self._published = None
        self._current_as_of = float("-inf")

    def __enter__(self) -> "Service":
        store = self.store
        register_query = self.queries.append
        publish_run, ingest_run, refresh_run = (
            Run(store.checkpoint(job), self.cadence)
            for job in ("publish", "ingest", "refresh")
        )
        messages = self.queue.stream(ingest_run.checkpoint)
        self._is_running = True
        try:
            if self.polled is not None:
                register_query(start_publisher(self.polled, self.queue, publish_run))
            register_query(
                start_ingest(messages, store.currencies.read, store.ticks, ingest_run)
            )
            register_query(
                refresh_run.start(heartbeat_stream(store.spark), self._on_beat)
            )
        except Exception:
            self.stop()
            raise
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def stop(self) -> None:
        """Stop all queries after any running refresh. Interrupted batches replay on restart."""
        with self._refreshing:
            self._is_running = False
        while self.queries:
            self.queries.pop().stop()

    def catch_up(self) -> None:
        """Block until all available polls are published and all messages are ingested."""
        for query in self.queries[:-1]:
            drain(query)

    def await_marts(self) -> None:
        """Block until a background refresh syncs the marts with the current clock and tables."""
        requested_at = monotonic()
        while self._current_as_of < requested_at:
            if self.queries[-1].awaitTermination(_POLL_SECONDS):
                raise RuntimeError("the service has stopped")

    def _refresh(self) -> None:
        store, now = self.store, self.clock()
        step = forecast_step(now)
        if not store.forecasts.has_done(step):
            mart = hourly_mart_of_store(store, now)
            store.forecasts.append(
                compute_next_hour_forecast(mart, store.currencies.read(), now), step
            )
        if (state := (step, store.revision())) != self._published:
            publish_marts(store, now)
            if not isinstance(store, DatabaseStore):
                sync_marts(store, now)
            self._published = state

    def _on_beat(self, heartbeat: DataFrame, step: Step) -> None:
        with self._refreshing:
            if self._is_running:
                started_at = monotonic()
                self._refresh()
                self._current_as_of = started_at


def service_status(spark: SparkSession) -> DataFrame:
    """Query the published marts for each traded currency's latest rate, latest deal and results."""
    return spark.sql(_STATUS_SQL)


def run_live_service(
    spark: SparkSession, data_dir: str, cadence: str = TRIGGER_INTERVAL
) -> DataFrame:
    """Run the service on copies of the tables until all queued messages and polls are processed.

    The clock is simulated: it stays at ``STORED_CLOCK`` for the first forecast and the backlog,
    then advances to the last poll time. Returns the final :func:`service_status`.
    """
    dataset = Dataset(spark, data_dir)
    queue = FolderQueue(spark, scratch_folder(spark, "queue"))
    store, polled_messages, last_polled_at, _ = run_concurrently(
        spark,
        lambda: create_scratch_store(dataset),
        lambda: messages_from_polls(dataset.stream("rate_polls")),
        lambda: dataset.read("rate_polls").agg(F.max("polled_at")).first()[0]
        or STORED_CLOCK,
        lambda: queue.publish(dataset.read("rate_messages")),
    )
    with Service(
        store, polled_messages, queue, lambda: STORED_CLOCK, cadence
    ) as service:
        service.catch_up()
        service.clock = lambda: last_polled_at
        service.await_marts()
        return service_status(spark)
