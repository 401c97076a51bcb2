"""Shared streaming utilities for running micro-batches and merging them into a stored table.

Ticks may arrive weeks late and must still be counted, so no watermark could safely evict Spark's
own state. Tick jobs keep their state in the stored table instead, so a batch only rewrites the
partitions it affects and executors hold no state between batches.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratemill.defaults import TRIGGER_INTERVAL
from ratemill.sources.scratch import cached
from ratemill.sources.store import Store
from ratemill.sources.table import Step, Table

# A live batch rewrites one day. A replay batch spans weeks, where daily partitions only add files.
LIVE_GRAIN = "day"
REPLAY_GRAIN = "week"

# Set in each stream's own session, so that AQE can coalesce a small cached batch into few tasks.
_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger settings for a streaming job.

    Without a ``cadence``, the job processes the available input and stops. ``prepare`` transforms
    each micro-batch into the job's input, so it can read the current state of other tables.
    """

    checkpoint: str
    cadence: str | None = TRIGGER_INTERVAL
    prepare: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def once(cls, store: Store, job_name: str) -> "Run":
        return cls(store.checkpoint(job_name), cadence=None)

    def start(
        self, stream: DataFrame, handler: Callable[[DataFrame, Step], None]
    ) -> StreamingQuery:
        """Call ``handler`` for each micro-batch. A retried batch receives the same step.

        The step includes the checkpoint's query ID, so batches from a job restarted with a new
        checkpoint are not mistaken for ones already committed.
        """

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            batch.sparkSession.conf.set(_COALESCE_CACHED, "true")
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            prepared = self.prepare(batch) if self.prepare else batch
            handler(prepared, Step(f"stream {query_id or self.checkpoint}", batch_id))

        trigger = (
            {"processingTime": self.cadence} if self.cadence else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(on_batch)
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
            .start()
        )


def drain(query: StreamingQuery) -> None:
    """Block until a running query has processed all input that arrived before this call.

    Waits twice, because a source poll that began before this call can end the first wait early.
    """
    query.processAllAvailable()
    query.processAllAvailable()


def start_incremental_aggregation(
    stream: DataFrame,
    table: Table,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_partials: Callable[[DataFrame], DataFrame],
    run: Run,
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Incrementally maintain an aggregate of the whole stream in ``table``.

    ``aggregate_batch`` reduces a batch to partial aggregates. ``merge_partials`` merges them with
    the affected partitions, which are then overwritten in the same commit as the batch's step.
    If a partial aggregate contributes to several rows, ``expand`` replicates it after caching.
    """

    def merge_batch(batch: DataFrame, step: Step) -> None:
        with cached(aggregate_batch(batch)) as aggregated:
            partials = expand(aggregated) if expand else aggregated
            affected_partitions = table.folders(table.periods_of(partials))
            combined = partials.unionByName(
                table.read(affected_partitions), allowMissingColumns=True
            )
            table.replace(
                affected_partitions, table.fit(merge_partials(combined)), step
            )

    return run.start(stream, merge_batch)


def tagged_union(ticks: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union both streams with an ``is_tick`` flag, so that they share one checkpoint."""
    return ticks.selectExpr("*", "true AS is_tick").unionByName(
        forecasts.selectExpr("*", "false AS is_tick")
    )


def insert_if_absent(
    table: Table, df: DataFrame, key_columns: list[str], step: Step
) -> None:
    """Append rows whose key is not yet in the table. ``df`` must be unique on ``key_columns``.

    Only the input's time range is scanned, and only rows with matching timestamps are shuffled.
    """
    with cached(df) as incoming:
        timestamps = incoming.select(table.time_column).distinct()
        existing = table.read_around(incoming).join(
            timestamps, table.time_column, "left_semi"
        )
        table.append(table.fit(incoming.join(existing, key_columns, "left_anti")), step)
