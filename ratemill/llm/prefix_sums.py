"""Distributed prefix sums over a whole table, without moving it into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from ratemill.llm.tasks import save


def prefix_sums(
    df: DataFrame, order: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Compute each row's global position and exclusive prefix sum in ascending ``order``.

    Returns the input ``row`` as a struct, with ``weight``, ``rows_before``, ``weight_before`` and
    ``total_weight``. Tied rows get consecutive positions.

    Rows are range-partitioned and sorted. The partition totals, one row each, are accumulated and
    broadcast as offsets for the running sums within each partition. The partitions are
    materialized first, because Spark resamples the range boundaries on every recomputation.
    """
    keyed = df.select(
        struct("*").alias("row"),
        weight.cast("long").alias("weight"),
        # Break ties by input partition id so that a long run of equal keys can span ranges.
        struct(*order, spark_partition_id()).alias("key"),
    )
    partitioned = save(
        keyed.repartitionByRange("key")
        .sortWithinPartitions("key")
        .select(
            "row",
            "weight",
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("place"),
        )
    )

    offset_window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("range")
        .agg(count("*").alias("n_rows"), F.sum("weight").alias("weight"))
        .select(
            "range",
            zeroifnull(F.sum("n_rows").over(offset_window)).alias("row_offset"),
            zeroifnull(F.sum("weight").over(offset_window)).alias("weight_offset"),
            F.sum("weight").over(Window.partitionBy()).alias("total_weight"),
        )
    )

    running_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumns(
        {
            "rank": row_number().over(running_window),
            "running": F.sum("weight").over(running_window),
        }
    )
    return local_sums.join(broadcast(offsets), "range").selectExpr(
        "row",
        "weight",
        "row_offset + rank - 1 AS rows_before",
        "weight_offset + running - weight AS weight_before",
        "total_weight",
    )
