"""Repartition data that is too large or too expensive to process with its default partitioning."""

from math import ceil

from pyspark.sql import DataFrame

# A task can run several sorts and aggregations on this many narrow rows in a few hundred MB.
ROWS_PER_TASK = 500_000
# One task reads responses about as fast as this many tasks can parse them.
_PARSERS_PER_READER = 16


def ensure_parallelism(source: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores; otherwise return it unchanged.

    Without this, a single-partition queue or one highly compressed file would have all its JSON
    processed by a single task.
    """
    n_cores = source.sparkSession.sparkContext.defaultParallelism
    n_partitions = source.rdd.getNumPartitions()
    if not 0 < 2 * n_partitions <= n_cores:
        return source
    return source.repartition(min(n_cores, n_partitions * _PARSERS_PER_READER))


def required_tasks(n_rows: int) -> int:
    """Return the minimum number of tasks needed to hold ``n_rows`` rows in memory."""
    return max(ceil(n_rows / ROWS_PER_TASK), 1)


def required_partitions(df: DataFrame, n_rows: int) -> int:
    """Return :func:`required_tasks` rounded up to a multiple of the core count."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return ceil(required_tasks(n_rows) / n_cores) * n_cores


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``n_rows``.

    Spark sizes partitions by compressed bytes and caps their number at the session's shuffle
    partition count, which can leave millions of narrow rows in one task.
    """
    return df.repartition(required_partitions(df, n_rows), *keys)
