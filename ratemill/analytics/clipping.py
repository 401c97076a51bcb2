"""Iterative sigma clipping for a daily reference rate that is robust to mistyped ticks.

Rates are converted to integer points so that comparisons at the clipping bounds are exact.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_set,
    element_at,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    rint,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    to_date,
    transform,
    when,
)

from ratemill.functions.rates import POINTS_PER_UNIT, points, rate_from_points
from ratemill.operators.closes import filter_valid_rates
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize

SIGMAS = 3
# Number of values from each tail of a day's histogram to collect into one row for clipping passes.
TAIL_SIZE = 256

_GROUP_KEYS = ["currency", "rate_day"]
_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return transform(array(value), func)[0]


def _moment_terms(value: Column, frequency: Column) -> dict[str, Column]:
    """Return a histogram entry's contribution to the daily count, sum and sum of squares."""
    total = value.cast("decimal(13, 0)") * frequency
    return {"n": frequency, "total": total, "squares": total * value}


def _clip_bounds(sums: Column) -> Column:
    """Compute the inclusive integer bounds within ``SIGMAS`` standard deviations of the mean.

    The mean is ``int_mean + rem / n``, and ``ssd`` is the sum of squared deviations from
    ``int_mean``. Floating-point estimates of ``floor`` and ``ceiling`` can be off by one, so each
    candidate offset ``d`` is checked against

        (n - 1) * (d - rem / n) ** 2 <= SIGMAS ** 2 * (ssd - rem ** 2 / n)

    rearranged to use integer arithmetic with no intermediate value exceeding 38 digits.
    """
    n, total = sums["n"], sums["total"]
    int_mean = _div(total, n)
    rem = (total % n).cast(_INTEGER_DECIMAL_TYPE)
    ssd = sums["squares"] - int_mean * (total + rem)
    corrected_ssd = greatest(ssd.cast("double") - rem**2 / n, lit(0))
    max_deviation = SIGMAS * sqrt(corrected_ssd / greatest(n - 1, lit(1)))

    def is_inlier(d: Column) -> Column:
        numerator = 2 * rem * d + (SIGMAS**2 + 1) * rem * rem - _div(rem * rem, n)
        ceil_quotient = _div(numerator, n) + (numerator % n > 0).cast("int")
        integer_term = (
            (n - 1).cast(_INTEGER_DECIMAL_TYPE) * d * d - 2 * rem * d - SIGMAS**2 * ssd
        )
        return integer_term + ceil_quotient <= 0

    def find_bound(side: int) -> Column:
        estimate = rint(rem.cast("double") / n + side * max_deviation).cast("long")
        return int_mean + element_at(
            F.filter(sequence(estimate - 1, estimate + 1), is_inlier), -side
        )

    return _named_struct(floor=find_bound(-1), ceiling=find_bound(1))


def _is_within_bounds(value: Column, bounds: Column) -> Column:
    return value.between(bounds["floor"], bounds["ceiling"])


def _compute_daily_stats(histogram: DataFrame) -> DataFrame:
    """Compute the moment ``sums``, range and next clipping ``limits`` per currency and day."""
    terms = _moment_terms(col("points"), col("copies"))
    daily_stats = histogram.groupBy(*_GROUP_KEYS).agg(
        expr("coalesce(max(n_ticks), sum(copies)) AS n_ticks"),
        F.max("n_rounds").alias("n_rounds"),
        _named_struct(**{name: F.sum(term) for name, term in terms.items()}).alias(
            "sums"
        ),
        F.min("points").alias("low"),
        F.max("points").alias("high"),
    )
    return daily_stats.withColumn("limits", _bind_once(col("sums"), _clip_bounds))


def _collect_tails(histogram: DataFrame, tail_size: int) -> DataFrame:
    """Collect each day's ``tails``: values <= ``low_tail_end`` or >= ``high_tail_end``.

    Spark applies the rank limit within each task, which avoids shuffling the remaining values.
    """
    side, value = col("side"), col("points")
    tail_window = Window.partitionBy(*_GROUP_KEYS, side).orderBy((side * value).desc())
    return (
        histogram.withColumn("side", explode(lit([-1, 1])))
        .withColumn("rank", row_number().over(tail_window))
        .filter(col("rank") <= tail_size)
        .groupBy(*_GROUP_KEYS)
        .agg(
            collect_set(struct("points", "copies")).alias("tails"),
            F.max(when(side < 0, value)).alias("low_tail_end"),
            F.min(when(side > 0, value)).alias("high_tail_end"),
        )
    )


def _iterate_clip_bounds() -> Column:
    """Return a day's ``floor`` and ``ceiling`` after as many ``passes`` as its tails allow.

    As long as all clipped values are in the collected tails, the next bounds can be computed by
    subtracting those values from the daily sums.
    """

    def subtract_entry(sums: Column, entry: Column) -> Column:
        terms = _moment_terms(entry["points"], entry["copies"])
        return _named_struct(
            **{name: sums[name] - term for name, term in terms.items()}
        )

    def run_pass(state: Column, pass_number: Column) -> Column:
        def tighten_bounds(bounds: Column) -> Column:
            def is_newly_clipped(value: Column) -> Column:
                return _is_within_bounds(value, state) & ~_is_within_bounds(
                    value, bounds
                )

            tightened = _named_struct(
                floor=greatest(state["floor"], bounds["floor"]),
                ceiling=least(state["ceiling"], bounds["ceiling"]),
                passes=pass_number + 1,
            )
            return when(exists("tails.points", is_newly_clipped), tightened).otherwise(
                state
            )

        clipped = F.filter(
            "tails", lambda entry: ~_is_within_bounds(entry["points"], state)
        )
        next_state = _bind_once(
            aggregate(clipped, "sums", subtract_entry, _clip_bounds), tighten_bounds
        )
        is_within_tails = (state["floor"] <= col("low_tail_end")) & (
            state["ceiling"] >= col("high_tail_end")
        )
        return when(
            (state["passes"] == pass_number) & is_within_tails, next_state
        ).otherwise(state)

    initial_state = col("limits").withField("passes", lit(1))
    return aggregate(sequence(lit(1), size("tails")), initial_state, run_pass)


def _clip_histograms(
    histogram: DataFrame, unconverged_days: DataFrame, tail_size: int
) -> DataFrame:
    """Apply at least one more clipping pass to the histograms of the unconverged days."""
    bins = histogram.select(*_GROUP_KEYS, "points", "copies")
    tails = _collect_tails(bins.join(unconverged_days, _GROUP_KEYS, "semi"), tail_size)
    updated = unconverged_days.join(tails, _GROUP_KEYS).withColumn(
        "limits", _iterate_clip_bounds()
    )
    bounds = updated.selectExpr(
        *_GROUP_KEYS, "limits", "n_ticks", "n_rounds + limits.passes AS n_rounds"
    )
    inliers = bins.join(materialize(bounds), _GROUP_KEYS).filter(
        _is_within_bounds(col("points"), col("limits"))
    )
    return inliers.select(histogram.columns)


def compute_clipped_means(ticks: DataFrame, tail_size: int = TAIL_SIZE) -> DataFrame:
    """Compute the sigma-clipped mean and range of the deduplicated ticks per currency and day.

    Each pass removes ticks more than three standard deviations from the mean of the remaining
    ticks, until a pass removes none. One scan of the unconverged days' histograms covers all
    passes that stay within ``tail_size`` values of either end. ``tail_size`` does not affect the
    result, and a day's ticks are never collected into a single task.
    """
    if tail_size < 1:
        raise ValueError("tail_values must be positive")
    valid_ticks = filter_valid_rates(ticks).select(
        "currency", "datetime", points("rate").alias("points")
    )
    histogram = (
        valid_ticks.distinct()
        .groupBy("currency", to_date("datetime").alias("rate_day"), "points")
        .agg(expr("count(*) AS copies"))
        .selectExpr("*", "bigint(NULL) AS n_ticks", "0 AS n_rounds")
    )
    is_converged = expr("low >= limits.floor AND high <= limits.ceiling")
    converged_dfs = []
    while True:
        histogram = materialize(histogram)
        daily_stats = materialize(_compute_daily_stats(histogram))
        converged_dfs.append(daily_stats.filter(is_converged))
        if (unconverged_days := daily_stats.filter(~is_converged)).isEmpty():
            break
        histogram = _clip_histograms(histogram, unconverged_days, tail_size)

    return reduce(DataFrame.unionByName, converged_dfs).select(
        *_GROUP_KEYS,
        "n_ticks",
        col("sums.n").alias("n_kept"),
        "n_rounds",
        expr(f"double(sums.total) / sums.n / {POINTS_PER_UNIT} AS mean_rate"),
        rate_from_points("low").alias("low_rate"),
        rate_from_points("high").alias("high_rate"),
    )


def clipped_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily reference rate per currency, using sigma clipping to drop mistyped ticks."""
    return compute_clipped_means(Dataset(spark, data_dir).ticks)
