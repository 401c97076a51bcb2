"""Window operations that avoid moving an entire ordered series into a single partition.

Each series is split into blocks that are processed in parallel. Dependencies between blocks are
resolved from one or two rows per block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lag,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from ratemill.operators.spread import repartition_by_row_count


def history_window(
    key: str = "currency", time: Column | str = "date_hour"
) -> WindowSpec:
    """Return a time-ordered window per key, for data aggregated to one or two rows per hour.

    Such a series is bounded in size (at most 8,784 hours a year) regardless of tick volume.
    For finer-grained data, use :func:`with_lag_lead` or :func:`with_running_aggregate`.
    """
    return Window.partitionBy(key).orderBy(time)


def with_prev_rate(closes: DataFrame, period_col: str, interval: Column) -> DataFrame:
    """Add ``prev_rate``: the currency's close one ``interval`` earlier, or null if missing."""
    window = history_window(time=period_col)
    is_adjacent = lag(period_col).over(window) + interval == col(period_col)
    return closes.withColumn("prev_rate", when(is_adjacent, lag("rate").over(window)))


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[Column],
    order: Sequence[Column | str],
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    where: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute ``lag`` and ``lead`` per key, moving only block boundary rows into a single task.

    Adds ``prev_x`` for each column ``x`` in ``previous`` and ``next_x`` for each in
    ``following``. ``blocks`` are ordered from fine to coarse, each level nested in the next. They
    must be non-decreasing along the series; null blocks sort last. The first and last rows of each
    block are resolved within the next coarser block, and finally across the whole series.

    Interior rows are shuffled only once. ``where`` filters the result and should match few of them:
    matches are carried along with the boundary rows, which avoids sorting their blocks again.
    If the row count ``n_rows`` is given, cross-block stages scale in task count, not task size.
    """
    offset_specs = [(f"prev_{name}", lag(name), "_opens") for name in previous]
    offset_specs += [(f"next_{name}", lead(name), "_ends") for name in following]
    boundary_flags = {
        "_opens": lag(lit(False), 1, True),
        "_ends": lead(lit(False), 1, True),
    }
    is_boundary = col("_opens") | col("_ends")

    def resolve_boundaries(level_df: DataFrame, *parent_block: Column) -> DataFrame:
        # Interior rows stay partitioned by their finest block; boundary rows share a null `_lane`.
        partition_cols = dict(
            zip(
                ("_lane", "_within"),
                (when(~is_boundary, struct("_block")), *parent_block),
            )
        )
        level_df = level_df.withColumns(partition_cols)
        if n_rows is not None:
            level_df = repartition_by_row_count(
                level_df, n_rows, *partition_cols, *keys
            )
        cross_block_window = Window.partitionBy(*partition_cols, *keys).orderBy(
            asc_nulls_last("_block"), "_last"
        )
        resolved_cols = {
            name: when(col(flag_col), expr.over(cross_block_window)).otherwise(
                col(name)
            )
            for name, expr, flag_col in offset_specs
        }
        updated_flags = {
            name: col(name) & flag.over(cross_block_window)
            for name, flag in boundary_flags.items()
        }
        return level_df.withColumns(resolved_cols | updated_flags).drop(*partition_cols)

    finest_block, *coarser_blocks = blocks
    block_window = Window.partitionBy("_block", *keys).orderBy(*order)
    window_exprs = {name: expr for name, expr, _ in offset_specs} | boundary_flags
    windowed_df = (
        df.withColumn("_block", finest_block)
        .withColumns(
            {name: expr.over(block_window) for name, expr in window_exprs.items()}
        )
        .withColumn("_last", col("_ends"))
    )
    result = windowed_df.filter(is_boundary | F.expr(where or "false"))
    for block in coarser_blocks:
        result = resolve_boundaries(result, block).filter(
            is_boundary | F.expr(where or "true")
        )
    result = resolve_boundaries(result)
    result = (
        result.filter(where)
        if where
        else result.union(windowed_df.filter(~is_boundary))
    )
    return result.drop("_block", "_last", *boundary_flags)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    position_col: str,
    block_bits: Sequence[int],
) -> DataFrame:
    """Add ``output_col``: ``agg_func(value_col)`` over all rows at lower positions, null if none.

    ``agg_func`` must be ``F.sum``, ``F.min`` or ``F.max``, and ``position_col`` a non-null integer.
    Each block spans ``2 ** block_bits[0]`` positions. Block aggregates are recursively grouped into
    blocks using the remaining entries, so only the top level runs in a single task.
    """
    preceding_window = Window.orderBy(position_col).rangeBetween(
        Window.unboundedPreceding, -1
    )
    if not block_bits:
        return df.withColumn(output_col, agg_func(value_col).over(preceding_window))

    bits, *coarser_bits = block_bits
    block_col = f"_block_{bits}"
    df = df.withColumns({block_col: shiftright(position_col, bits), "_own": lit(True)})
    block_aggs = df.groupBy(block_col).agg(
        F.min(position_col).alias(position_col), agg_func(value_col).alias(value_col)
    )
    prefix_aggs = with_running_aggregate(
        block_aggs, output_col, agg_func, value_col, position_col, coarser_bits
    ).select(
        block_col,
        (col(position_col) - 1).alias(position_col),
        col(output_col).alias(value_col),
    )
    return (
        df.unionByName(prefix_aggs, allowMissingColumns=True)
        .withColumn(
            output_col,
            agg_func(value_col).over(preceding_window.partitionBy(block_col)),
        )
        .filter("_own")
        .drop(block_col, "_own")
    )
