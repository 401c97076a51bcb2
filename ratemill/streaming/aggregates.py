"""Incremental aggregates (closes, sliding statistics and alerts) that handle late ticks."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, to_date, window
from pyspark.sql.streaming import StreamingQuery

from ratemill.functions.rates import POINTS_PER_UNIT, points
from ratemill.functions.times import tumbling_window_start
from ratemill.operators.closes import (
    preaggregate_ticks,
    daily_rates,
    last_ticks,
    filter_valid_rates,
)
from ratemill.schemas import RATE
from ratemill.sources.dataset import Dataset
from ratemill.sources.store import Store
from ratemill.sources.table import Table
from ratemill.streaming.runner import (
    LIVE_GRAIN,
    REPLAY_GRAIN,
    Run,
    start_incremental_aggregation,
)

WINDOW = "1 hour"
SLIDE = "15 minutes"
ALERT_THRESHOLD = Decimal("0.02")


def close_table(store: Store, grain: str = LIVE_GRAIN) -> Table:
    schema = (
        f"currency string, date_hour timestamp_ntz, datetime timestamp_ntz, rate {RATE}, "
        "n_ticks bigint"
    )
    return store.table("hourly_closes", schema, "date_hour", grain)


def start_hourly_closes(ticks: DataFrame, table: Table, run: Run) -> StreamingQuery:
    """Maintain the latest tick and the tick count per currency and hour."""

    def preaggregate(batch: DataFrame) -> DataFrame:
        return table.fit(
            preaggregate_ticks(
                batch.filter("datetime IS NOT NULL AND currency IS NOT NULL")
            )
        )

    def combine(closes: DataFrame) -> DataFrame:
        return last_ticks(closes, "currency", "date_hour")

    return start_incremental_aggregation(ticks, table, preaggregate, combine, run)


def window_table(store: Store, grain: str = LIVE_GRAIN) -> Table:
    schema = (
        "currency string, window_start timestamp_ntz, window_end timestamp_ntz, n_ticks bigint, "
        f"low_rate {RATE}, high_rate {RATE}, mean_rate double, total_points double"
    )
    return store.table("sliding_rates", schema, "window_start", grain)


def start_sliding_rates(ticks: DataFrame, table: Table, run: Run) -> StreamingQuery:
    """Maintain the count, min, max and mean of valid tick rates over sliding windows.

    Ticks are pre-aggregated per slide interval, so only partial aggregates are expanded into
    windows. Partitioning them by currency and day lets the copies be combined before the shuffle.
    """

    def preaggregate(batch: DataFrame) -> DataFrame:
        slide = tumbling_window_start("datetime", SLIDE).alias("slide")
        by_slide = filter_valid_rates(batch).groupBy("currency", slide)
        partials = by_slide.agg(
            expr("count(*) AS n_ticks"),
            expr("min(rate) AS low_rate"),
            expr("max(rate) AS high_rate"),
            F.sum(points("rate").cast("double")).alias("total_points"),
        )
        return partials.repartition("currency", to_date("slide"))

    def assign_windows(partials: DataFrame) -> DataFrame:
        return partials.withColumn(
            "window_start", window("slide", WINDOW, SLIDE)["start"]
        )

    def combine(partials: DataFrame) -> DataFrame:
        return partials.groupBy("currency", "window_start").agg(
            expr(f"window_start + INTERVAL {WINDOW} AS window_end"),
            expr("sum(n_ticks) AS n_ticks"),
            expr("min(low_rate) AS low_rate"),
            expr("max(high_rate) AS high_rate"),
            expr(f"sum(total_points) / sum(n_ticks) / {POINTS_PER_UNIT} AS mean_rate"),
            expr("sum(total_points) AS total_points"),
        )

    return start_incremental_aggregation(
        ticks, table, preaggregate, combine, run, expand=assign_windows
    )


def alert_table(store: Store, grain: str = LIVE_GRAIN) -> Table:
    schema = (
        f"currency string, date_hour timestamp_ntz, motion string, reference_rate {RATE}, "
        f"first_time timestamp_ntz, extreme_rate {RATE}, n_ticks bigint"
    )
    return store.table("rate_alerts", schema, "date_hour", grain)


def start_rate_alerts(
    ticks: DataFrame,
    read_daily: Callable[[], DataFrame],
    table: Table,
    run: Run,
    threshold: Decimal = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Maintain one alert per currency, hour and direction with a threshold breach.

    A breach is a tick whose relative change from the previous day's daily rate exceeds
    ``threshold``. The daily rate is whatever ``read_daily`` returns when the tick arrives.
    """
    direction_sql = f"""CASE WHEN rate > {1 + threshold} * reference_rate THEN 'up'
                        WHEN rate < {1 - threshold} * reference_rate THEN 'down' END"""

    def combine(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy("currency", "date_hour", "motion").agg(
            expr("max(reference_rate) AS reference_rate"),
            expr("min(first_time) AS first_time"),
            expr(
                "if(motion = 'up', max(extreme_rate), min(extreme_rate)) AS extreme_rate"
            ),
            expr("sum(n_ticks) AS n_ticks"),
        )

    def preaggregate(batch: DataFrame) -> DataFrame:
        reference_rates = daily_rates(read_daily()).selectExpr(
            "currency", "rate_day + 1 AS day", "rate AS reference_rate"
        )
        breaches = (
            filter_valid_rates(batch)
            .withColumn("day", to_date("datetime"))
            .join(reference_rates, ["currency", "day"])
            .withColumn("motion", expr(direction_sql))
            .filter("motion IS NOT NULL")
            .withColumns(
                {"date_hour": tumbling_window_start("datetime"), "n_ticks": lit(1)}
            )
            .withColumnsRenamed({"datetime": "first_time", "rate": "extreme_rate"})
        )
        return combine(breaches)

    return start_incremental_aggregation(ticks, table, preaggregate, combine, run)


def stream_hourly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ticks into a table of hourly closes, updating it as late ticks arrive."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    ticks = data.replay("rates_current")
    table = close_table(store, REPLAY_GRAIN)
    start_hourly_closes(ticks, table, Run.once(store, "closes")).awaitTermination()
    return table.read()


def stream_sliding_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ticks and return statistics over one-hour windows with a 15-minute slide."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    ticks = data.replay("rates_current")
    table = window_table(store, REPLAY_GRAIN)
    start_sliding_rates(ticks, table, Run.once(store, "windows")).awaitTermination()
    return table.read().drop("total_points")


def stream_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ticks and return alerts for moves of more than 2% from the previous day."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    ticks = data.replay("rates_current")
    table = alert_table(store, REPLAY_GRAIN)
    run = Run.once(store, "alerts")
    start_rate_alerts(ticks, lambda: data.daily, table, run).awaitTermination()
    return table.read()
