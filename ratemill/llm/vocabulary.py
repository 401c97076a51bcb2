"""Build a sharded vocabulary and encode texts as word ids with a distributed join.

Words are byte sequences delimited by ASCII whitespace. Every word seen more than once gets an id.
Each chunk of texts sends each distinct word to its shard only once, so frequent words cause no
skew, and the vocabulary is never collected in one place.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    desc,
    inline,
    lit,
    zeroifnull,
)

from ratemill.llm.blocks import BLOCK_TYPE, map_partition_rows, pack, unpack
from ratemill.llm.corpus import digest, encode_utf8
from ratemill.llm.tasks import save
from ratemill.sources.scratch import materialized

UNKNOWN, BEGIN, END, FIRST_WORD = range(4)
# Use one shard per shuffle partition, or more if a shard would be too large for a task.
WORDS_PER_SHARD = 1 << 20
# Approximate number of words a task sorts and routes to shards at a time.
WORDS_PER_CHUNK = 1 << 20
# Text indices within a chunk must fit in 16 bits.
TEXTS_PER_CHUNK = 1 << 16
# A batch of texts is tokenized once it reaches either this count or this size in bytes.
_TEXTS_PER_SPLIT = 1 << 8
_BYTES_PER_SPLIT = 1 << 18

TEXT_DTYPE = np.dtype(
    [("digest", "V16"), ("n_words", "<i8"), ("n_unknown", "<i8"), ("weight", "<i8")]
)
_ENTRY_DTYPE = np.dtype([("id", "<u4"), ("weight", "<i4")])
SHARDS_SCHEMA = f"shard int, block {BLOCK_TYPE}"
ROUTED_SCHEMA = f"shard int, lane bigint, chunk bigint, block {BLOCK_TYPE}"
# Sentinel shard ids for a chunk's metadata and position blocks, and sentinel chunk ids for a
# shard's word and weight blocks. All sort before the real ids.
_ROSTER, _PLACES = _WORDS, _WEIGHTS = -2, -1


@dataclass(frozen=True)
class Vocabulary:
    """A sharded vocabulary. ``shards`` holds one block of words per shard, ordered by word id."""

    shards: DataFrame
    n_shards: int
    n_known: int
    n_seen_once: int


def iter_chunks(
    items: Iterable[tuple],
    target_length: int = WORDS_PER_CHUNK,
    max_items: int = TEXTS_PER_CHUNK,
) -> Iterator[list[tuple]]:
    """Batch tuples until their trailing arrays total ``target_length`` or there are ``max_items``."""
    chunk, total_length = [], 0
    for item in items:
        chunk.append(item)
        total_length += len(item[-1])
        if total_length >= target_length or len(chunk) == max_items:
            yield chunk
            chunk, total_length = [], 0
    if chunk:
        yield chunk


def map_groups(
    df: DataFrame, keys: list[str], sort_cols: list[str], func: Callable, schema: str
) -> DataFrame:
    """Stream each group's sorted ``(*sort_cols, block)`` rows through ``func(*keys, rows)``."""

    def process_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(partition, lambda row: row[: len(keys)]):
            yield from func(*key, (row[len(keys) :] for row in group))

    partitioned_df = df.select(*keys, *sort_cols, "block").repartition(*keys)
    return map_partition_rows(
        partitioned_df.sortWithinPartitions(*keys, *sort_cols),
        process_partition,
        schema,
    )


def _pack_words(words: Iterable[bytes]) -> list[bytes]:
    return pack(np.frombuffer(b" ".join(words), np.uint8))


def _split_words(texts: Iterable[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Split texts like ``bytes.split``, returning per-text word counts and a flat array of words.

    Avoids creating a Python object per word. The system memory pool lets NumPy reuse the memory.
    """
    stripped = pa.array([text.strip() or None for text in texts], pa.binary()).view(
        pa.string()
    )
    words = pc.ascii_split_whitespace(stripped, memory_pool=pa.system_memory_pool())
    return np.diff(words.offsets.to_numpy()), words.values.view(pa.binary())


def _unpack_words(block: list[bytes]) -> pa.Array:
    return _split_words([unpack(block, np.uint8).tobytes()])[1]


def _pack_words_by_shard(
    words: pa.Array, shards: np.ndarray
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(shard, block)`` for each non-empty shard. ``words`` must be sorted by shard."""
    sizes = np.bincount(shards)
    word_lists = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), words
    )
    for shard, joined in enumerate(pc.binary_join(word_lists, b" ").to_pylist()):
        if joined:
            yield shard, _pack_words([joined])


def _ranks(
    requests: Iterable[tuple], known_words: pa.Array
) -> Iterator[tuple[int, np.ndarray]]:
    """For each ``(chunk, block)``, yield its 1-based indices into ``known_words`` (0 if unknown)."""
    pool = pa.system_memory_pool()
    for batch in iter_chunks(
        (chunk_id, _unpack_words(block)) for chunk_id, block in requests
    ):
        chunk_ids, words = zip(*batch)
        indices = pc.index_in(pa.chunked_array(words), known_words, memory_pool=pool)
        ranks = indices.fill_null(-1).to_numpy() + 1
        yield from zip(chunk_ids, np.split(ranks, np.cumsum(list(map(len, words)))))


def count_words(
    documents: DataFrame, words_per_shard: int = WORDS_PER_SHARD
) -> Vocabulary:
    """Build a sharded vocabulary from the documents' word counts.

    Words seen only once stay unknown, so a model can estimate the out-of-vocabulary rate.
    """

    def count_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        pool = pa.system_memory_pool()
        batches = iter_chunks(partition, _BYTES_PER_SPLIT, _TEXTS_PER_SPLIT)
        for chunk in iter_chunks(
            _split_words(map(itemgetter(0), texts)) for texts in batches
        ):
            counts = pc.value_counts(
                pa.chunked_array([batch_words for _, batch_words in chunk]),
                memory_pool=pool,
            )
            words, frequencies = (
                field.to_numpy(zero_copy_only=False) for field in counts.flatten()
            )
            yield words.tolist(), frequencies

    def pack_shards(partition: Iterator[tuple]) -> Iterator[tuple]:
        for shard, group in groupby(partition, itemgetter(0)):
            yield shard, _pack_words(map(itemgetter(1), group))

    partial_counts = map_partition_rows(
        documents.select(encode_utf8()),
        count_partition,
        "word array<binary>, n array<bigint>",
    )
    words = partial_counts.select(inline(arrays_zip("word", "n")))
    with materialized(words.groupBy("word").agg(F.sum("n").alias("n"))) as counts:
        agg_exprs = (
            zeroifnull(F.sum("n")),
            count_if(col("n") > 1),
            count_if(col("n") == 1),
        )
        n_words, n_known, n_seen_once = counts.agg(*agg_exprs).first()
        n_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_shards = max(ceil(n_words / words_per_shard), n_partitions)
        known_words = counts.filter("n > 1").withColumn(
            "shard", (F.crc32("word") % n_shards).cast("int")
        )
        # Sort frequent words first so they get small ids, which compress well.
        sorted_words = known_words.repartition("shard").sortWithinPartitions(
            "shard", desc("n"), "word"
        )
        shards = save(
            map_partition_rows(
                sorted_words.select("shard", "word"), pack_shards, SHARDS_SCHEMA
            )
        )
    return Vocabulary(shards, n_shards, n_known, n_seen_once)


def _tokenize_texts(texts: list[tuple]) -> tuple[np.ndarray, pa.Array]:
    """Return the ``TEXT_DTYPE`` metadata and the words for a batch of ``(digest, text)`` rows."""
    metadata = np.zeros(len(texts), TEXT_DTYPE)
    metadata["digest"] = np.frombuffer(
        b"".join(key for key, _ in texts), TEXT_DTYPE["digest"]
    )
    metadata["n_words"], words = _split_words(map(itemgetter(1), texts))
    return metadata, words


def _dictionary_encode(
    words: Iterable[pa.Array], lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words and the dictionary-encoded texts, with begin and end markers."""
    pool = pa.system_memory_pool()
    encoded = pc.dictionary_encode(pa.concat_arrays(words, pool), memory_pool=pool)
    ends = np.cumsum(lengths + 3) - 1
    local_ids = np.full(ends[-1] + 1, FIRST_WORD, np.uint32)
    local_ids[ends - lengths - 2], local_ids[ends - lengths - 1], local_ids[ends] = (
        BEGIN,
        BEGIN,
        END,
    )
    local_ids[local_ids == FIRST_WORD] = FIRST_WORD + encoded.indices.to_numpy()
    return encoded.dictionary.to_numpy(zero_copy_only=False), local_ids


def _build_lookup_requests(
    documents: DataFrame, n_shards: int, skip_copies: bool
) -> DataFrame:
    """Emit each chunk's text metadata, distinct words by shard, and each word's index into them."""

    def emit_requests(partition: Iterator[tuple]) -> Iterator[tuple]:
        if skip_copies:
            partition = (
                next(duplicates) for _, duplicates in groupby(partition, itemgetter(0))
            )
        batches = map(
            _tokenize_texts, iter_chunks(partition, _BYTES_PER_SPLIT, _TEXTS_PER_SPLIT)
        )
        chunks = iter_chunks(batches, max_items=TEXTS_PER_CHUNK // _TEXTS_PER_SPLIT)
        for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            metadata = np.concatenate([batch_metadata for batch_metadata, _ in chunk])
            words, local_ids = _dictionary_encode(
                [batch_words for _, batch_words in chunk], metadata["n_words"]
            )
            shards = np.fromiter(map(crc32, words), np.uint32) % n_shards
            order = np.argsort(
                shards.astype(np.min_scalar_type(n_shards)), kind="stable"
            )
            positions = np.arange(FIRST_WORD + len(words), dtype=np.uint32)
            positions[FIRST_WORD + order] = positions[FIRST_WORD:].copy()
            yield _ROSTER, chunk_id, chunk_id, pack(metadata)
            yield _PLACES, chunk_id, chunk_id, pack(positions.take(local_ids))
            sorted_words = pa.array(words, pa.binary()).take(order)
            for shard, block in _pack_words_by_shard(sorted_words, shards[order]):
                yield shard, 0, chunk_id, block

    # Sorting enables deduplication and keeps chunk boundaries deterministic across task retries.
    keyed_df = documents.select(digest().alias("digest"), encode_utf8().alias("text"))
    return map_partition_rows(
        keyed_df.sortWithinPartitions("digest"), emit_requests, ROUTED_SCHEMA
    )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    weights: DataFrame | None = None,
    skip_copies: bool = False,
) -> DataFrame:
    """Encode documents as one row per ``chunk``, with ``texts`` (``TEXT_DTYPE``) and ``ids`` blocks.

    Each text's ids are preceded by two begin markers and followed by an end marker. ``weights`` has
    one block per shard with a 32-bit integer per word; a text's weight is the sum over its known
    words. With ``skip_copies``, texts are deduplicated within each partition.
    """
    n_shards = vocabulary.n_shards

    def look_up_words(
        shard: int, lane: int, blocks: Iterator[tuple]
    ) -> Iterator[tuple]:
        known_words = pa.array([], pa.binary())
        entries = np.array([(UNKNOWN, 0)], _ENTRY_DTYPE)
        for section, rows in groupby(blocks, lambda row: min(row[0], 0)):
            if shard in (_ROSTER, _PLACES):
                yield from ((shard, lane, *row) for row in rows)
            elif section == _WORDS:
                known_words = _unpack_words(next(rows)[1])
                ids = (FIRST_WORD + np.arange(len(known_words))) * n_shards + shard
                if ids[-1] > np.iinfo(np.uint32).max:
                    raise OverflowError(
                        "the ids of the vocabulary need more than 32 bits"
                    )
                entries = entries.repeat(1 + len(known_words))
                entries["id"][1:] = ids
            elif section == _WEIGHTS:
                entries["weight"][1:] = unpack(next(rows)[1], np.int32)
            else:
                for chunk_id, ranks in _ranks(rows, known_words):
                    yield shard, lane, chunk_id, pack(entries.take(ranks))

    def assemble_chunk(chunk_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        blocks = map(itemgetter(1), rows)
        metadata = unpack(next(blocks), TEXT_DTYPE)
        positions = unpack(next(blocks), np.uint32)
        markers = np.array([(marker, 0) for marker in range(FIRST_WORD)], _ENTRY_DTYPE)
        entries = np.concatenate(
            [markers, *(unpack(block, _ENTRY_DTYPE) for block in blocks)]
        ).take(positions)
        offsets = np.cumsum(metadata["n_words"] + 3) - (metadata["n_words"] + 3)
        metadata["n_unknown"] = np.add.reduceat(
            entries["id"] == UNKNOWN, offsets, dtype=np.int64
        )
        metadata["weight"] = np.add.reduceat(entries["weight"], offsets, dtype=np.int64)
        yield chunk_id, pack(metadata), pack(entries["id"])

    lookup_input = _build_lookup_requests(documents, n_shards, skip_copies)
    for chunk_id, table in ((_WORDS, vocabulary.shards), (_WEIGHTS, weights)):
        if table is not None:
            routed_df = table.withColumns({"lane": lit(0), "chunk": lit(chunk_id)})
            lookup_input = lookup_input.unionByName(routed_df)
    lookup_results = map_groups(
        lookup_input, ["shard", "lane"], ["chunk"], look_up_words, ROUTED_SCHEMA
    )
    output_schema = f"chunk bigint, texts {BLOCK_TYPE}, ids {BLOCK_TYPE}"
    return map_groups(
        lookup_results, ["chunk"], ["shard"], assemble_chunk, output_schema
    )
