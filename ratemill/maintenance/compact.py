"""Compact appended ticks into daily partitions, removing duplicates from retried batches."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, to_date

from ratemill.functions.times import truncate_to_hour
from ratemill.operators.blocks import MAX_BLOCK_ROWS, group_sizes
from ratemill.operators.spread import required_partitions
from ratemill.sources.dataset import Dataset
from ratemill.sources.store import Store
from ratemill.sources.table import Table, folder_period


def write_compacted(
    table: Table, ticks: DataFrame, old_folders: Collection[str] = ()
) -> list[str]:
    """Write ticks without exact duplicates and return the new folders.

    Ticks that differ only in rate are all kept. A single range shuffle on time both co-locates
    duplicates and clusters rows by day. Rows are deduplicated before the shuffle only when a
    (currency, hour) group is skewed.
    """
    time_col = table.time_column
    n_rows, max_group_size = group_sizes(ticks, truncate_to_hour(time_col), "currency")
    if max_group_size > MAX_BLOCK_ROWS:
        return table.replace(old_folders, ticks.distinct())
    range_cols = [time_col, *(name for name in ticks.columns if name != time_col)]
    partitioned_df = ticks.repartitionByRange(
        required_partitions(ticks, n_rows), *range_cols
    )
    return table.replace(old_folders, partitioned_df.distinct(), arranged=True)


def compact(table: Table, days: Collection[date | None] | None = None) -> None:
    """Compact the given days (all by default) in place. Ingestion can append concurrently."""
    input_folders = table.folders(days)
    output_folders = write_compacted(table, table.read(input_folders), input_folders)
    table.replace([], notes={"compacted": [input_folders, output_folders]})


def resolve_compacted_folders(table: Table, folders: Collection[str]) -> set[str]:
    """Map ``folders`` from an earlier table version to their compacted replacements, if any.

    A day's folders are replaced only if the last compaction read exactly those folders for that day.
    """
    input_folders, output_folders = table.version().notes.get("compacted", ([], []))
    mismatched_days = set(
        map(folder_period, set(input_folders).symmetric_difference(folders))
    )
    replacements = {
        folder
        for folder in output_folders
        if folder_period(folder) not in mismatched_days
    }
    return replacements | {
        folder for folder in folders if folder_period(folder) in mismatched_days
    }


def compaction_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return daily row counts before and after compaction, with two control totals for the output."""
    day = to_date("datetime").alias("tick_day")
    before_stats = before_df.groupBy(day).agg(expr("count(*) AS rows_before"))
    after_stats = after_df.groupBy(day, "currency").agg(
        expr("count(*) AS rows_after"), expr("sum(rate) AS rate_sum")
    )
    return (
        before_stats.unionByName(after_stats, allowMissingColumns=True)
        .groupBy("tick_day")
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
            count("currency").alias("n_currencies"),
            F.sum("rate_sum").cast("decimal(30,8)").alias("rate_sum"),
        )
    )


def compact_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ticks, write them partitioned by day and return a daily compaction report."""
    ticks = Dataset(spark, data_dir).ticks
    table = Store.scratch(spark).ticks
    write_compacted(table, ticks)
    return compaction_report(ticks, table.read())
