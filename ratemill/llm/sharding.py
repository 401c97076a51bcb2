"""Split a corpus into contiguous shards of nearly equal size to balance load across readers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, expr, length, lit

from ratemill.llm.corpus import Corpus, encode_utf8
from ratemill.llm.prefix_sums import prefix_sums

N_SHARDS = 16
# Capped because one row per shard is broadcast.
MAX_SHARDS = 1 << 20


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus one separator byte. A null text has size 1."""
    return length(encode_utf8()).cast("long") + 1


def assign_shards(
    df: DataFrame,
    n_shards: int = N_SHARDS,
    size: Column | None = None,
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and consecutive.

    Rows are sorted by ``order`` and their cumulative size is split into equal ranges. Each row is
    assigned to the range containing its midpoint, so a shard deviates from the target size by less
    than the largest row. A shard can be empty only if a row exceeds the target size.

    ``size`` must be positive and defaults to :func:`record_size`. The default order is by
    ``doc_id``, nulls first, then by size and checksum. Duplicate rows each get their own slot.
    Existing ``shard`` and ``slot`` columns are replaced, and all other columns are preserved.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be between 1 and {MAX_SHARDS}")
    size = record_size() if size is None else size
    cumulative = prefix_sums(df, order or ["doc_id", size, crc32(encode_utf8())], size)

    doubled_midpoint = "CAST(2 * weight_before + weight AS decimal(20))"
    shard = expr(f"CAST({doubled_midpoint} * {n_shards} DIV (2 * total_weight) AS int)")
    sharded = cumulative.withColumn("shard", shard)
    offsets = sharded.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    input_cols = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    slot = col("rows_before") - col("first_row")
    return sharded.join(broadcast(offsets), "shard").select(
        *input_cols, "shard", slot.alias("slot")
    )


def write_shards(documents: DataFrame, path: str, n_shards: int = N_SHARDS) -> None:
    """Write one Parquet partition ``shard=N`` per shard, with each file sorted by ``slot``."""
    sharded = assign_shards(documents, n_shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def shard_manifest(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum for verification.

    ``law`` records the sharding strategy, which balances bytes. ``grown_shard``, a row's shard
    after adding one more shard, is null because doing so shifts every boundary.
    """
    records = Corpus(spark, data_dir).documents.select(
        "doc_id", record_size().alias("size"), crc32(encode_utf8()).alias("text_crc32")
    )
    return assign_shards(records, n_shards, col("size"), records.columns).select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
