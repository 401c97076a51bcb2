"""Sessionize ticks into periods in which a currency was quoted without a long gap."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from ratemill.functions.times import minutes, tumbling_window_start
from ratemill.operators.ordered import history_window
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import cached
from ratemill.sources.store import Store
from ratemill.sources.table import Step, Table, folder_period
from ratemill.streaming.runner import Run

MAX_PAUSE_MINUTES = 30


def session_table(store: Store) -> Table:
    """Return the session table, partitioned by end time so ticks never affect earlier periods."""
    columns = "currency string, session_start timestamp_ntz, session_end timestamp_ntz, n_ticks bigint"
    return store.table("quote_sessions", columns, "session_end", "month")


def _partial_sessions(ticks: DataFrame) -> DataFrame:
    """Build one partial session per currency and window. A window is too short to contain a gap."""
    return (
        ticks.filter("datetime IS NOT NULL AND currency IS NOT NULL")
        .groupBy(
            "currency",
            tumbling_window_start("datetime", f"{MAX_PAUSE_MINUTES} minutes").alias(
                "slot"
            ),
        )
        .agg(
            expr("min(datetime) AS session_start"),
            expr("max(datetime) AS session_end"),
            expr("count(*) AS n_ticks"),
        )
        .drop("slot")
    )


def _merge_sessions(partials: DataFrame) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``MAX_PAUSE_MINUTES`` apart."""
    window = history_window(time="session_start")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > max_prev_end + minutes(MAX_PAUSE_MINUTES)
    return (
        partials.withColumn("after_pause", is_new_session)
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy("currency", "session")
        .agg(
            expr("min(session_start) AS session_start"),
            expr("max(session_end) AS session_end"),
            expr("sum(n_ticks) AS n_ticks"),
        )
        .drop("session")
    )


def start_sessions(ticks: DataFrame, table: Table, run: Run) -> StreamingQuery:
    """Maintain each currency's sessions. A late tick that bridges two sessions merges them."""

    def merge_batch(batch: DataFrame, step: Step) -> None:
        with cached(_partial_sessions(batch)) as partials:
            min_mergeable_end = col("session_start") - minutes(MAX_PAUSE_MINUTES)
            first_period = min(
                table.periods_of(partials.withColumn("session_end", min_mergeable_end)),
                default=date.max,
            )
            affected_partitions = [
                folder
                for folder in table.folders()
                if folder_period(folder) >= first_period
            ]
            table.replace(
                affected_partitions,
                _merge_sessions(partials.unionByName(table.read(affected_partitions))),
                step,
            )

    return run.start(ticks, merge_batch)


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ticks and return sessions split on gaps of more than 30 minutes."""
    store = Store.scratch(spark)
    ticks = Dataset(spark, data_dir).replay("rates_current")
    table = session_table(store)
    start_sessions(ticks, table, Run.once(store, "sessions")).awaitTermination()
    return table.read()
