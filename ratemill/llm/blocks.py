"""NumPy arrays stored as compressed Spark rows, for jobs with one record per word of a corpus.

Shuffling a row costs about twenty bytes and a microsecond, more than the word it represents.
Records with the same destination are therefore packed into one *block*, at a few bytes per record.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ratemill.llm.tasks import arrow_schema, freeze_imports, use_small_batches

BLOCK_TYPE = "array<binary>"
_COUNTERS_PER_BLOCK = 1 << 16
_BYTES_PER_BATCH = 1 << 20
# Sized so that a tile stays in the CPU cache while its bytes are transposed.
_RECORDS_PER_TILE = 1 << 14


def _iter_tile_slices(n_records: int) -> Iterator[slice]:
    return (
        slice(start, start + _RECORDS_PER_TILE)
        for start in range(0, n_records, _RECORDS_PER_TILE)
    )


def pack(records: np.ndarray) -> list[bytes]:
    """Compress each byte plane separately, so that sorted or small values compress well."""
    record_bytes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize)
    )
    planes = np.empty(record_bytes.shape[::-1], np.uint8)
    for tile in _iter_tile_slices(len(record_bytes)):
        planes[:, tile] = record_bytes[tile].T
    # All-zero planes are stored empty, except the first, whose length gives the record count.
    keep_mask = [True, *planes[1:].max(axis=1, initial=0).tolist()]
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(plane) if keep else b""
        for plane, keep in zip(planes, keep_mask)
    ]


def unpack(block: list[bytes], dtype: np.dtype | type) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = {
        offset: np.frombuffer(decompress(plane), np.uint8)
        for offset, plane in enumerate(block)
        if plane
    }
    record_bytes = np.zeros((len(planes[0]), len(block)), np.uint8)
    for tile in _iter_tile_slices(len(record_bytes)):
        for offset, plane in planes.items():
            record_bytes[tile, offset] = plane[tile]
    return record_bytes.view(dtype).ravel()


def partition_records(
    records: np.ndarray, shards: np.ndarray
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(shard, block)`` for each non-empty shard, preserving record order within it."""
    order = np.argsort(shards, kind="stable")
    sizes = np.bincount(shards)
    nonempty_shards = np.flatnonzero(sizes)
    for shard, indices in zip(
        nonempty_shards.tolist(),
        np.split(order, np.cumsum(sizes[nonempty_shards])[:-1]),
    ):
        yield shard, pack(records.take(indices, axis=0))


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def map_partition_rows(
    df: DataFrame, map_fn: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``map_fn``, which yields a few large rows."""
    use_small_batches(df.sparkSession)
    row_type = pa.struct(arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        results = map_fn(iter_batch_rows(batches))
        batch_size = 1
        while rows := list(islice(results, batch_size)):
            batch = pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
            batch_size = max(
                min(2 * batch_size, len(rows) * _BYTES_PER_BATCH // batch.nbytes), 1
            )
            yield batch

    return df.mapInArrow(map_batches, schema)


def sum_counters(
    df: DataFrame, n_counters: int, update_fn: Callable[..., None]
) -> np.ndarray:
    """Accumulate a fixed-size counter array by calling ``update_fn(counters, *row)`` on each row.

    Each task updates its own array. Spark sums the partial arrays slice by slice, so the driver
    collects only one copy of each counter regardless of the number of tasks.
    """

    def count_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        counters = np.zeros(n_counters, np.int64)
        for row in partition:
            update_fn(counters, *row)
        for start in range(0, n_counters, _COUNTERS_PER_BLOCK):
            if (values := counters[start : start + _COUNTERS_PER_BLOCK]).any():
                yield start, pack(values)

    def merge_counts(blocks: Iterator[tuple]) -> Iterator[tuple]:
        sums = {}
        for start, block in blocks:
            sums[start] = sums.get(start, 0) + unpack(block, np.int64)
        return ((start, pack(values)) for start, values in sums.items())

    schema = f"start bigint, block {BLOCK_TYPE}"
    sums_df = map_partition_rows(
        map_partition_rows(df, count_partition, schema).repartition("start"),
        merge_counts,
        schema,
    )
    counters = np.zeros(n_counters, np.int64)
    for start, block in sums_df.collect():
        counters[start : start + _COUNTERS_PER_BLOCK] = unpack(block, np.int64)
    return counters
