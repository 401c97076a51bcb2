"""Score forecasts against the ticks in their target hour, regardless of arrival order.

Each batch updates the scores in two ways: its ticks are scored against all forecasts, and ticks
stored by earlier batches are scored against its new forecasts.

Target times need not be aligned to the hour. Each clock hour is therefore recursively halved into
*slices* (dyadic intervals), and a target hour decomposes into at most 33 of them: one if it starts
on the hour, two if at half past. A tick belongs to one slice of each size in use, regardless of
the number of targets.
"""

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    call_function,
    col,
    collect_set,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from ratemill.functions.rates import POINTS_PER_UNIT, points
from ratemill.functions.times import (
    MICROS_PER_HOUR,
    truncate_to_hour,
    hours,
    micros_between,
    truncate_to_period,
    tumbling_window_start,
)
from ratemill.operators.blocks import BLOCK_KEY, MAX_BLOCK_ROWS, group_sizes
from ratemill.operators.closes import filter_valid_rates
from ratemill.operators.spread import repartition_by_row_count, required_tasks
from ratemill.schemas import RATE
from ratemill.session import map_concurrently, run_concurrently
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import cached
from ratemill.sources.store import Store
from ratemill.sources.table import Step, Table
from ratemill.streaming.runner import LIVE_GRAIN, REPLAY_GRAIN, Run, tagged_union

_FORECAST_KEY = ["currency", "made_at", "target_time", "forecast_rate"]
_HOUR_KEY = ["date_hour", "currency"]
# A cohort is a group of forecasts with the same unscored ticks: all ticks in a slice for new
# forecasts, and only the current batch's ticks for existing ones.
_COHORT_KEY = [*_HOUR_KEY, "is_new", "level", "slice"]
# An hour has 2 ** 32 steps, each shorter than a microsecond, and a slice spans 2 ** level steps.
_HOUR_BITS = 32
# A band spans 2 ** 16 points, which bounds the number of distinct rates in it.
_BAND_BITS = 16


def score_table(store: Store, grain: str = LIVE_GRAIN) -> Table:
    """Return the score table of all forecasts seen; ``n_ticks`` is 0 until a tick matches."""
    schema = (
        f"currency string, made_at timestamp_ntz, target_time timestamp_ntz, forecast_rate {RATE}, "
        "n_ticks bigint, error_points double, max_abs_error decimal(14,8)"
    )
    return store.table("forecast_scores", schema, "target_time", grain)


def seen_ticks_table(store: Store, grain: str = LIVE_GRAIN) -> Table:
    """Return the state table of past ticks and their ``batch``, used to score later forecasts."""
    schema = (
        f"currency string, date_hour timestamp_ntz, datetime timestamp_ntz, rate {RATE}, "
        "batch string"
    )
    return store.table("seen_ticks", schema, "date_hour", grain)


def _overlapped_hours(forecasts: DataFrame) -> DataFrame:
    """Explode each forecast into the one or two clock hours that its target hour overlaps."""
    start = truncate_to_hour("target_time")
    hour_starts = when(col("target_time") == start, array(start)).otherwise(
        array(start, start + hours(1))
    )
    return forecasts.withColumn("date_hour", explode(hour_starts))


def _step_in_hour(time_col: str, hour_col: str) -> Column:
    """Return the step index in the hour, reducing the fraction by 1024 to avoid long overflow."""
    scaled = micros_between(hour_col, time_col) * (1 << _HOUR_BITS - 10)
    return call_function("div", scaled, lit(MICROS_PER_HOUR >> 10))


def _explode_slices(forecasts: DataFrame) -> DataFrame:
    """Explode each forecast into one row per slice of the hour starting at ``target_time``.

    That hour covers the remainder of one clock hour and the first ``steps`` of the next. Each
    part has one slice per set bit in its length.
    """

    def build_slices_sql(hour: str, length: str, index: str) -> str:
        levels = (
            f"filter(sequence(0, {_HOUR_BITS}), level -> bit_get({length}, level) = 1)"
        )
        return f"transform({levels}, level -> struct({hour} date_hour, level, {index} slice))"

    head = build_slices_sql(
        "hour", f"{1 << _HOUR_BITS} - steps", "shiftright(steps - 1, level) + 1"
    )
    tail = build_slices_sql(
        "hour + INTERVAL 1 HOUR", "steps", "shiftright(steps, level) - 1"
    )
    full_hour = f"array(struct(hour date_hour, {_HOUR_BITS} level, 0L slice))"
    return (
        forecasts.withColumn("hour", truncate_to_hour("target_time"))
        .withColumn("steps", _step_in_hour("target_time", "hour"))
        .selectExpr(
            *forecasts.columns,
            f"inline(if(steps = 0, {full_hour}, concat({head}, {tail})))",
        )
    )


def _unscored_ticks(slices: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the rate of every tick that each cohort has not yet been scored against."""
    levels = slices.select("date_hour", "currency", "is_new", "level").distinct()
    return (
        ticks.join(levels, ["date_hour", "currency"])
        .filter("is_new OR is_in_batch")
        .withColumn("step", _step_in_hour("datetime", "date_hour"))
        .selectExpr(*levels.columns, "shiftright(step, level) AS slice", "rate")
    )


def _union_with_tick_buckets(scores: DataFrame, buckets: DataFrame) -> DataFrame:
    """Union forecasts with per-``rate`` buckets of ``n`` ticks that sum to ``total`` points."""
    forecasts = scores.selectExpr("*", "forecast_rate AS rate", "0L AS n")
    combined = forecasts.unionByName(buckets, allowMissingColumns=True)
    return combined.withColumn("total", expr("double(n)") * points("rate"))


def _split_into_rate_bands(df: DataFrame) -> DataFrame:
    """Split cohorts into narrow rate bands, each with buckets for all lower and higher ticks."""
    banded = df.withColumn("band", shiftright(points("rate"), _BAND_BITS))
    band_stats = banded.groupBy(*_COHORT_KEY, "band").agg(
        expr("sum(n) AS n"),
        expr("sum(total) AS total"),
        expr("min(if(n > 0, rate, NULL)) AS low"),
        expr("max(if(n > 0, rate, NULL)) AS high"),
    )

    def aggregate_preceding_bands(order: Column, extreme_rate: Column) -> Column:
        window = Window.partitionBy(_COHORT_KEY).orderBy(order)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        aggregates = {"rate": extreme_rate, "n": F.sum("n"), "total": F.sum("total")}
        return struct(
            *[agg.over(window).alias(name) for name, agg in aggregates.items()]
        )

    below = aggregate_preceding_bands(asc("band"), F.min("low"))
    above = aggregate_preceding_bands(desc("band"), F.max("high"))
    with_buckets = band_stats.withColumn("heaps", array(below, above))
    buckets = with_buckets.select(*_COHORT_KEY, "band", inline("heaps")).filter("n > 0")
    return banded.unionByName(buckets, allowMissingColumns=True)


def _union_with_unscored_ticks(
    slices: DataFrame, ticks: DataFrame, n_rows: int
) -> DataFrame:
    """Like :func:`_union_with_tick_buckets` with one bucket per unscored tick, for unskewed data.

    Each tick is shuffled once, by hour and currency, and only then replicated to its cohorts.
    """
    score_columns = [name for name in slices.columns if name not in _COHORT_KEY]
    forecasts = slices.select(
        *_HOUR_KEY,
        struct("is_new", "level").alias("kind"),
        struct("slice", *score_columns).alias("own"),
    )
    combined = ticks.select(*_HOUR_KEY, "is_in_batch", "datetime", "rate").unionByName(
        forecasts, allowMissingColumns=True
    )
    return (
        repartition_by_row_count(combined, n_rows, *_HOUR_KEY)
        .withColumn("kinds", collect_set("kind").over(Window.partitionBy(_HOUR_KEY)))
        .selectExpr("*", "inline(if(kind IS NULL, kinds, array(kind)))")
        .filter("kind IS NOT NULL OR is_new OR is_in_batch")
        .withColumn("step", _step_in_hour("datetime", "date_hour"))
        .withColumn("slice", expr("coalesce(own.slice, shiftright(step, level))"))
        .selectExpr(
            *_COHORT_KEY,
            *[f"own.{name}" for name in score_columns],
            "coalesce(own.forecast_rate, rate) AS rate",
            "bigint(kind IS NULL) AS n",
        )
        .withColumn("total", expr("double(n)") * points("rate"))
    )


def _slice_errors(
    slices: DataFrame, ticks: DataFrame, n_rows: int, is_crowded: bool
) -> DataFrame:
    """Compute forecast errors against each slice's unscored ticks, without a pairwise join.

    Forecasts and ticks are sorted together by rate, so running sums give each forecast's total
    absolute error against lower and higher ticks. Skewed cohorts are sorted per band, in parallel.
    """
    if is_crowded:
        buckets = (
            _unscored_ticks(slices, ticks)
            .groupBy(*_COHORT_KEY, "rate")
            .agg(expr("count(*) AS n"))
        )
        df = _split_into_rate_bands(_union_with_tick_buckets(slices, buckets))
        keys = [*_COHORT_KEY, "band"]
    else:
        df = _union_with_unscored_ticks(slices, ticks, n_rows)
        keys = _COHORT_KEY

    by_rate = Window.partitionBy(keys).orderBy("rate")
    running_window = by_rate.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = by_rate.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stats = {
        "points": points("rate").cast("double"),
        "n_all": F.sum("n").over(full_window),
        "n_below": F.sum("n").over(running_window),
        "sum_all": F.sum("total").over(full_window),
        "sum_below": F.sum("total").over(running_window),
        "low": expr("min(if(n > 0, rate, NULL))").over(full_window),
        "high": expr("max(if(n > 0, rate, NULL))").over(full_window),
    }
    return (
        df.withColumns(stats)
        .filter("made_at IS NOT NULL")
        .selectExpr(
            *_FORECAST_KEY,
            "n_ticks",
            "error_points",
            "n_all",
            "points * (2 * n_below - n_all) + (sum_all - 2 * sum_below) AS distance",
            "greatest(max_abs_error, rate - low, high - rate) AS max_abs_error",
        )
    )


def _add_errors(
    errors: DataFrame, period: Column, n_rows: int, max_period_rows: int
) -> DataFrame:
    """Add per-slice errors to each score, in the same shuffle that partitions by ``period``.

    Periods are salted into as many buckets as the largest period needs tasks.
    """
    salt = pmod(xxhash64(*_FORECAST_KEY), lit(required_tasks(max_period_rows)))
    return (
        repartition_by_row_count(
            errors.withColumns({"period": period, "lane": salt}),
            n_rows,
            "period",
            "lane",
        )
        .groupBy("period", "lane", *_FORECAST_KEY)
        .agg(
            expr("max(n_ticks) + sum(n_all) AS n_ticks"),
            expr("max(error_points) + sum(distance) AS error_points"),
            expr("max(max_abs_error) AS max_abs_error"),
        )
        .drop("period", "lane")
    )


def _deduplicate_scores(forecasts: DataFrame) -> DataFrame:
    """Return one row per forecast: its stored score, or an empty score flagged ``is_new``."""
    return forecasts.groupBy(_FORECAST_KEY).agg(
        expr("count(n_ticks) = 0 AS is_new"),
        expr("coalesce(max(n_ticks), 0) AS n_ticks"),
        expr("coalesce(max(error_points), 0) AS error_points"),
        expr("max(max_abs_error) AS max_abs_error"),
    )


def _hour_sizes(ticks: DataFrame, forecasts: DataFrame) -> tuple[int, int]:
    combined = ticks.selectExpr("currency", "date_hour AS block").unionByName(
        forecasts.select(
            "currency", tumbling_window_start("target_time").alias("block")
        )
    )
    return group_sizes(combined, *BLOCK_KEY)


def _affected_folders(
    scores: Table, new_ticks: DataFrame, new_forecasts: DataFrame
) -> list[str]:
    """List the score folders for periods that may match new ticks or receive new forecasts."""
    candidate_hours = new_ticks.selectExpr(
        "explode(array(date_hour - INTERVAL 1 HOUR, date_hour))"
    )
    return scores.folders(
        scores.periods_of(new_forecasts.select("target_time").union(candidate_hours))
    )


def _score_batch(
    new_ticks: DataFrame,
    new_forecasts: DataFrame,
    scores: Table,
    seen_ticks: Table,
    step: Step,
    max_rows: int,
) -> None:
    """Append a cached batch's ticks to ``seen_ticks`` and update ``scores``."""
    # Run this first to populate the cache. Concurrent jobs could otherwise each read the source.
    stored_ticks = seen_ticks.read_periods(
        seen_ticks.periods_of(_overlapped_hours(new_forecasts))
    )
    stale_folders, _ = run_concurrently(
        scores.spark,
        lambda: _affected_folders(scores, new_ticks, new_forecasts),
        lambda: seen_ticks.append(new_ticks, step),
    )
    old_ticks = stored_ticks.filter(col("batch") != step.label)
    ticks = new_ticks.selectExpr("*", "true AS is_in_batch").unionByName(
        old_ticks.selectExpr("*", "false AS is_in_batch")
    )
    forecasts = new_forecasts.unionByName(scores.read(stale_folders))
    period = truncate_to_period("target_time", scores.grain)
    (n_rows, max_hour_rows), period_sizes = run_concurrently(
        scores.spark,
        lambda: _hour_sizes(ticks, forecasts),
        lambda: group_sizes(forecasts, period),
    )
    slices = _explode_slices(_deduplicate_scores(forecasts))
    is_crowded = max_hour_rows > max_rows
    # Only the plan for skewed hours reads the slices more than once.
    with cached(slices) if is_crowded else nullcontext():
        errors = _slice_errors(slices, ticks, n_rows, is_crowded)
        scores.replace(
            stale_folders,
            _add_errors(errors, period, *period_sizes),
            step,
            arranged=True,
        )


def start_scoring(
    ticks: DataFrame,
    forecasts: DataFrame,
    scores: Table,
    seen_ticks: Table,
    run: Run,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> StreamingQuery:
    """Maintain the total and maximum absolute error of each distinct forecast."""
    column_mapping = {
        "datetime": "made_at",
        "datetime_hour": "target_time",
        "rate": "forecast_rate",
    }

    def process_batch(batch: DataFrame, step: Step) -> None:
        derived_columns = {
            "date_hour": tumbling_window_start("datetime"),
            "batch": lit(step.label),
        }
        new_ticks = seen_ticks.fit(
            filter_valid_rates(batch.filter("is_tick")).withColumns(derived_columns)
        )
        new_forecasts = (
            batch.filter("NOT is_tick").dropna().withColumnsRenamed(column_mapping)
        )
        with cached(batch):
            _score_batch(
                new_ticks,
                scores.fit(new_forecasts),
                scores,
                seen_ticks,
                step,
                max_block_rows,
            )

    return run.start(tagged_union(ticks, forecasts), process_batch)


def read_scores(scores: Table) -> DataFrame:
    """Return the mean and maximum absolute error of forecasts with at least one matching tick."""
    mae_sql = f"error_points / n_ticks / {POINTS_PER_UNIT} AS mean_abs_error"
    scored = scores.read().filter("n_ticks > 0")
    return scored.selectExpr(*_FORECAST_KEY, "n_ticks", mae_sql, "max_abs_error")


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ticks and forecasts as two streams, and score each forecast over its target hour."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    ticks, forecasts = map_concurrently(
        spark, data.replay, ["rates_current", "rates_predicted"]
    )
    scores = score_table(store, REPLAY_GRAIN)
    seen_ticks = seen_ticks_table(store, REPLAY_GRAIN)
    start_scoring(
        ticks, forecasts, scores, seen_ticks, Run.once(store, "scoring")
    ).awaitTermination()
    return read_scores(scores)
