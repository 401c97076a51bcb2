"""Train a sharded trigram model with interpolated modified Kneser-Ney smoothing.

As in Chen and Goodman (1998), each order discounts every count and assigns the discounted mass,
as a *backoff* weight, to the next lower order, which uses continuation counts (the number of
distinct left neighbours):

    p(w | u v) = backoff(u v) * (surplus(u v w) + p(w | v))

where the *surplus* is a trigram's discounted count divided by its context's total discount. Both
values are sharded by their last two words, so one lookup of ``u v w`` returns its surplus, the
bigram count of ``v w``, and the backoff weight for the next word. No trigrams are pruned.

Every word that occurs more than once has its own counts. Singletons are counted as one unknown
token, whose probability they share equally with out-of-vocabulary words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, zeroifnull

from ratemill.llm.blocks import (
    BLOCK_TYPE,
    partition_records,
    map_partition_rows,
    pack,
    unpack,
)
from ratemill.llm.keys import HashIndex, stable_argsort
from ratemill.llm.tasks import save, workspace
from ratemill.llm.vocabulary import (
    BEGIN,
    END,
    FIRST_WORD,
    SHARDS_SCHEMA,
    UNKNOWN,
    WORDS_PER_SHARD,
    Vocabulary,
    count_words,
    encode,
    iter_chunks,
    map_groups,
)
from ratemill.sources.scratch import materialized

# Number of rounds used to shuffle the shards. Each frees its shuffle files before the next starts.
SHUFFLE_ROUNDS = 2
# Log-probabilities are summed in fixed point so that results do not depend on partitioning.
UNITS_PER_NAT = 1 << 20

COUNT_DTYPE = np.dtype([("pair", "<u8"), ("word", "<u4"), ("n", "<i8")])
_WEIGHT_DTYPE = np.dtype([("pair", "<u8"), ("word", "<u4"), ("weight", "<f4")])
# A pair ``v w`` with its count of distinct preceding words ``u``; each ``u`` has a trigram record.
PAIR_DTYPE = np.dtype([("pair", "<u8"), ("n", "<u4"), ("log_backoff", "<f4")])
TRIGRAM_DTYPE = np.dtype([("word", "<u4"), ("surplus", "<f4")])
# Per word: continuation count, number of bigrams with count 1, 2 and 3+, and total excess over 3.
WORD_DTYPE = np.dtype(
    [("id", "<u4"), ("neighbours", "<u4"), ("by_count", "<u4", 3), ("excess", "<i8")]
)
WORDS, PAIRS, TRIGRAMS = range(-3, 0)

_SECTIONS_SCHEMA = f"shard int, section int, block {BLOCK_TYPE}"
_COUNTS_OF_COUNTS_SCHEMA = "n1 bigint, n2 bigint, n3 bigint, n4 bigint"


def pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack two 32-bit word ids into a 64-bit *pair*, which serves as the shard key."""
    halves = np.empty((len(first), 2), "<u4")
    halves[:, 1], halves[:, 0] = first, second
    return halves.view("<u8").ravel()


def unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> 32).astype(np.uint32), pairs.astype(np.uint32)


def hash_to_shards(pairs: np.ndarray, n_shards: int) -> np.ndarray:
    hashes = pairs * np.uint64(0x9E3779B97F4A7C15)
    hashes >>= 32
    hashes *= n_shards
    hashes >>= 32
    return hashes.astype(np.min_scalar_type(n_shards))


def sorted_indices_for_round(
    pairs: np.ndarray, n_shards: int, round_idx: int
) -> np.ndarray:
    """Return the indices of the pairs whose shards belong to this shuffle round, sorted by pair."""
    indices = np.flatnonzero(
        hash_to_shards(pairs, n_shards) % SHUFFLE_ROUNDS == round_idx
    )
    return indices.take(stable_argsort(*unpack_pairs(pairs.take(indices))))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))


def trigram_keys(group_sizes: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Build a packed (pair index, word id) key per trigram. Trigrams must be grouped by pair."""
    return pack_pairs(
        np.repeat(np.arange(len(group_sizes), dtype=np.uint32), group_sizes), word_ids
    )


def estimate_discounts(counts_of_counts: Iterable[int]) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the counts-of-counts n1 to n4.

    Falls back to half of each count when there is too little data for a valid estimate.
    """
    n = np.array(list(counts_of_counts), float)
    counts = np.arange(1.0, 4.0)
    if n.all():
        discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (discounts > 0).all():
            return np.append(0, discounts)
    return np.append(0, counts / 2)


@dataclass(frozen=True)
class LowerOrderParams:
    """Global parameters for computing bigram probability terms from ``WORD_DTYPE`` records."""

    bigram_discounts: np.ndarray
    unigram_discounts: np.ndarray
    n_bigrams: int
    even_share: float

    def totals(self, word_stats: np.ndarray) -> np.ndarray:
        return (word_stats["by_count"] @ np.arange(1, 4) + word_stats["excess"]).clip(
            min=1
        )

    def backoffs(self, word_stats: np.ndarray) -> np.ndarray:
        discount_mass = sum(
            word_stats["by_count"][:, n] * self.bigram_discounts[n + 1]
            for n in range(3)
        )
        return np.where(discount_mass > 0, discount_mass / self.totals(word_stats), 1.0)

    def unigrams(self, word_stats: np.ndarray) -> np.ndarray:
        discounts = self.unigram_discounts.take(word_stats["neighbours"], mode="clip")
        return (word_stats["neighbours"] - discounts) / max(
            self.n_bigrams, 1
        ) + self.even_share


@dataclass(frozen=True)
class TrigramModel:
    """A sharded Kneser-Ney trigram model.

    ``shards`` holds three sorted blocks per shard, keyed by ``section``: words, pairs and trigrams.

    A text's baseline log-probability assumes that all its pairs are unseen. It is the sum of
    ``word_weights`` (each word's unigram probability and backoff), ``log_unknown`` per unknown word
    and ``log_marks``. The shards provide the adjustment for each known pair and trigram.
    """

    vocabulary: Vocabulary
    lower_orders: LowerOrderParams
    shards: DataFrame
    word_weights: DataFrame
    log_unknown: float
    log_marks: float

    @property
    def n_shards(self) -> int:
        return self.vocabulary.n_shards


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    """Return the number of counts equal to 1, 2, 3 and 4."""
    return np.bincount(counts.clip(max=5), minlength=6)[1:5].tolist()


def _sum_counts_of_counts(df: DataFrame, *extra_cols: str) -> tuple[int, ...]:
    return df.agg(
        *(zeroifnull(F.sum(name)) for name in ("n1", "n2", "n3", "n4", *extra_cols))
    ).first()


def _sort_records(records: np.ndarray) -> np.ndarray:
    return records.take(
        stable_argsort(*unpack_pairs(records["pair"]), records["word"].copy())
    )


def _concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes to avoid a separate pass per field."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    records = _sort_records(_concat_records(partial_counts))
    pairs = records["pair"]
    words = records["word"]
    is_last = np.ones(len(records), bool)
    is_last[:-1] = (pairs[1:] != pairs[:-1]) | (words[1:] != words[:-1])
    ends = np.flatnonzero(is_last)
    merged = records.take(ends)
    merged["n"] = np.diff(np.cumsum(records["n"]).take(ends), prepend=0)
    return merged


def _count_trigrams(encoded: DataFrame, n_shards: int) -> DataFrame:
    """Count trigrams ``u v w``, sharded by context ``u v``, with counts-of-counts for each shard.

    Counts are pre-aggregated per chunk before the shuffle, so frequent trigrams do not cause skew.
    """

    def count_chunks(chunks: Iterator[tuple]) -> Iterator[tuple]:
        for (block,) in chunks:
            ids = unpack(block, np.uint32)
            idx = np.flatnonzero(ids != BEGIN)
            records = np.ones(len(idx), COUNT_DTYPE)
            records["pair"], records["word"] = (
                pack_pairs(ids[idx - 2], ids[idx - 1]),
                ids[idx],
            )
            records = _merge_counts([records])
            yield from partition_records(
                records, hash_to_shards(records["pair"], n_shards)
            )

    def aggregate_shard(shard: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
        totals = np.empty(0, COUNT_DTYPE)
        for chunk in iter_chunks((unpack(block, COUNT_DTYPE),) for (block,) in blocks):
            totals = _merge_counts([totals, *(records for (records,) in chunk)])
        yield shard, pack(totals), *_counts_of_counts(totals["n"])

    partial_counts = map_partition_rows(
        encoded.select("ids"), count_chunks, SHARDS_SCHEMA
    )
    return map_groups(
        partial_counts,
        ["shard"],
        [],
        aggregate_shard,
        f"{SHARDS_SCHEMA}, {_COUNTS_OF_COUNTS_SCHEMA}",
    )


def _compute_trigram_weights(
    counts: DataFrame, discounts: np.ndarray, n_shards: int, round_idx: int
) -> DataFrame:
    """Compute each context's surpluses and backoff, and reshard them by their last two words.

    No word follows the end token, so the backoff of ``v w`` is encoded as the trigram ``END v w``.
    """

    def compute_weights(shards: Iterator[tuple]) -> Iterator[tuple]:
        for (block,) in shards:
            trigrams = unpack(block, COUNT_DTYPE)
            (u, v), w, n = (
                unpack_pairs(trigrams["pair"]),
                trigrams["word"],
                trigrams["n"],
            )
            context_starts, context_sizes = find_runs(trigrams["pair"])
            trigram_discounts = discounts.take(n, mode="clip")
            discount_mass = np.add.reduceat(trigram_discounts, context_starts)
            surpluses = (n - trigram_discounts) / np.repeat(
                discount_mass, context_sizes
            )
            log_backoffs = np.log(discount_mass / np.add.reduceat(n, context_starts))
            pairs = np.append(pack_pairs(v, w), trigrams["pair"][context_starts])
            indices = sorted_indices_for_round(pairs, n_shards, round_idx)
            records = np.empty(len(indices), _WEIGHT_DTYPE)
            records["pair"] = pairs[indices]
            records["word"] = np.append(
                u, np.full(len(context_starts), END, np.uint32)
            )[indices]
            records["weight"] = np.append(surpluses, log_backoffs)[indices]
            yield from partition_records(
                records, hash_to_shards(records["pair"], n_shards)
            )

    def merge_blocks(shard: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
        records = _sort_records(
            _concat_records([unpack(block, _WEIGHT_DTYPE) for (block,) in blocks])
        )
        starts, _ = find_runs(records["pair"])
        is_trigram = records["word"] != END
        n = np.add.reduceat(is_trigram, starts, dtype=np.uint32)
        log_backoffs = np.add.reduceat(
            np.where(is_trigram, 0, records["weight"]), starts
        )
        pairs = np.rec.fromarrays(
            [records["pair"][starts], n, log_backoffs], PAIR_DTYPE
        )
        trigrams = np.rec.fromarrays(
            [records[f][is_trigram] for f in ("word", "weight")], TRIGRAM_DTYPE
        )
        yield shard, pack(pairs), pack(trigrams), *_counts_of_counts(n)

    weights = map_partition_rows(counts.select("block"), compute_weights, SHARDS_SCHEMA)
    schema = f"shard int, pairs {BLOCK_TYPE}, trigrams {BLOCK_TYPE}, {_COUNTS_OF_COUNTS_SCHEMA}"
    return map_groups(weights, ["shard"], [], merge_blocks, schema)


def _count_neighbours(ngrams: DataFrame, n_shards: int) -> DataFrame:
    """Compute partial word statistics per n-gram shard (``sender``), partitioned by word id."""

    def compute_partial_stats(shards: Iterator[tuple]) -> Iterator[tuple]:
        for source_shard, block in shards:
            pairs = unpack(block, PAIR_DTYPE)
            all_ids = np.concatenate(unpack_pairs(pairs["pair"]))
            ids = np.sort(all_ids)
            ids = ids[find_runs(ids)[0]]
            indices, _ = HashIndex(ids).find(all_ids)
            (v, w), n = indices.reshape(2, -1), pairs["n"].astype(np.int64)
            stats = np.zeros(len(ids), WORD_DTYPE)
            stats["id"], stats["neighbours"] = ids, np.bincount(
                w[n > 0], minlength=len(ids)
            )
            by_count = np.bincount(4 * v + n.clip(max=3), minlength=4 * len(ids))
            stats["by_count"] = by_count.reshape(-1, 4)[:, 1:]
            np.add.at(stats["excess"], v[n > 3], n[n > 3] - 3)
            for shard, shard_block in partition_records(stats, ids % n_shards):
                yield shard, shard_block, source_shard

    return map_partition_rows(
        ngrams.select("shard", "pairs"),
        compute_partial_stats,
        f"{SHARDS_SCHEMA}, sender int",
    )


def _aggregate_word_stats(partial_stats: DataFrame) -> DataFrame:
    """Sum the partial ``WORD_DTYPE`` records for each vocabulary shard.

    Each output row also holds the shard's special token records, totals and counts-of-counts.
    """

    def aggregate_shard(shard: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
        totals = np.empty(0, WORD_DTYPE)
        for chunk in iter_chunks((unpack(block, WORD_DTYPE),) for (block,) in blocks):
            stats = _concat_records([totals, *(records for (records,) in chunk)])
            stats = stats.take(stable_argsort(stats["id"]))
            starts, _ = find_runs(stats["id"])
            totals = stats.take(starts)
            for field in WORD_DTYPE.names[1:]:
                totals[field] = np.add.reduceat(stats[field], starts)
        special_tokens = totals[totals["id"] < FIRST_WORD]
        continuation_counts = totals["neighbours"]
        summary = int(continuation_counts.sum()), np.count_nonzero(continuation_counts)
        yield shard, pack(
            totals
        ), special_tokens.tobytes(), *summary, *_counts_of_counts(continuation_counts)

    schema = f"{SHARDS_SCHEMA}, marks binary, n_bigrams bigint, n_preceded bigint, {_COUNTS_OF_COUNTS_SCHEMA}"
    return map_groups(partial_stats, ["shard"], [], aggregate_shard, schema)


def _route_word_stats(partial_stats: DataFrame, word_stats: DataFrame) -> DataFrame:
    """Send each n-gram shard the aggregated statistics for the words in its pairs."""

    def lookup_totals(_: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
        totals = unpack(next(blocks)[1], WORD_DTYPE)
        ids = totals["id"].copy()
        for source_shard, block in blocks:
            yield source_shard, pack(
                totals.take(np.searchsorted(ids, unpack(block, WORD_DTYPE)["id"]))
            )

    def merge_blocks(shard: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
        records = _concat_records([unpack(block, WORD_DTYPE) for (block,) in blocks])
        yield shard, WORDS, pack(records.take(stable_argsort(records["id"])))

    combined = partial_stats.unionByName(
        word_stats.select("shard", "block", lit(-1).alias("sender"))
    )
    routed_stats = map_groups(
        combined, ["shard"], ["sender"], lookup_totals, SHARDS_SCHEMA
    )
    return map_groups(routed_stats, ["shard"], [], merge_blocks, _SECTIONS_SCHEMA)


def _estimate_lower_orders(
    ngrams: DataFrame, word_stats: DataFrame, vocab_size: int
) -> LowerOrderParams:
    *counts_of_counts, n_bigrams, n_preceded = _sum_counts_of_counts(
        word_stats, "n_bigrams", "n_preceded"
    )
    discounts = estimate_discounts(counts_of_counts)
    discount_mass = discounts[1:] @ [
        *counts_of_counts[:2],
        n_preceded - sum(counts_of_counts[:2]),
    ]
    uniform_prob = (discount_mass / n_bigrams if n_bigrams else 1) / vocab_size
    return LowerOrderParams(
        estimate_discounts(_sum_counts_of_counts(ngrams)),
        discounts,
        n_bigrams,
        uniform_prob,
    )


def _compute_word_weights(
    word_stats: DataFrame, lower_orders: LowerOrderParams
) -> DataFrame:
    def compute_weights(shards: Iterator[tuple]) -> Iterator[tuple]:
        for shard, block in shards:
            records = unpack(block, WORD_DTYPE)
            known_words = records[records["id"] >= FIRST_WORD]
            log_weights = np.log(
                lower_orders.unigrams(known_words) * lower_orders.backoffs(known_words)
            )
            yield shard, pack(np.rint(log_weights * UNITS_PER_NAT).astype(np.int32))

    return map_partition_rows(
        word_stats.select("shard", "block"), compute_weights, SHARDS_SCHEMA
    )


def _compute_special_token_weights(
    word_stats: DataFrame, lower_orders: LowerOrderParams, n_singletons: int
) -> tuple[float, float]:
    """Return the log weights of an unknown word and of the begin and end tokens combined."""
    special_tokens = np.zeros(FIRST_WORD, WORD_DTYPE)
    for (raw_bytes,) in (
        word_stats.select("marks").filter(length("marks") > 0).collect()
    ):
        records = np.frombuffer(raw_bytes, WORD_DTYPE)
        special_tokens[records["id"]] = records
    unigrams = lower_orders.unigrams(special_tokens)
    backoffs = lower_orders.backoffs(special_tokens)
    unknown_weight = unigrams[UNKNOWN] * backoffs[UNKNOWN] / (n_singletons + 1)
    return log(unknown_weight), log(backoffs[BEGIN] * unigrams[END])


def train_trigram_model(
    documents: DataFrame, words_per_shard: int = WORDS_PER_SHARD
) -> TrigramModel:
    """Train a model on all trigrams in the ``text`` column, treating null as empty.

    Empty input gives a uniform model. Only a few aggregates are collected to the driver. A pair
    has at most one record per word, regardless of its frequency.
    """
    spark = documents.sparkSession
    with workspace(spark) as save_temp:
        vocabulary = count_words(documents, words_per_shard)
        n_shards = vocabulary.n_shards
        with materialized(encode(documents, vocabulary)) as encoded:
            counts = save_temp(_count_trigrams(encoded, n_shards))
        discounts = estimate_discounts(_sum_counts_of_counts(counts))
        weights_by_round = [
            save(_compute_trigram_weights(counts, discounts, n_shards, i))
            for i in range(SHUFFLE_ROUNDS)
        ]
    ngrams = reduce(DataFrame.union, weights_by_round)
    with workspace(spark) as save_temp:
        partial_stats = save_temp(_count_neighbours(ngrams, n_shards))
        word_stats = save_temp(_aggregate_word_stats(partial_stats))
        shards = save(_route_word_stats(partial_stats, word_stats))
        lower_orders = _estimate_lower_orders(
            ngrams, word_stats, FIRST_WORD + vocabulary.n_known
        )
        word_weights = save(_compute_word_weights(word_stats, lower_orders))
        log_unknown, log_boundary = _compute_special_token_weights(
            word_stats, lower_orders, vocabulary.n_seen_once
        )
    for section, column in ((PAIRS, "pairs"), (TRIGRAMS, "trigrams")):
        shards = shards.union(ngrams.select("shard", lit(section), column))
    return TrigramModel(
        vocabulary, lower_orders, shards, word_weights, log_unknown, log_boundary
    )
