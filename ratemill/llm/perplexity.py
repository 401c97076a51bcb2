"""Score texts by joining their trigrams against a sharded model too large for a single task.

Each chunk of texts gets its word ids and weights from the vocabulary, then sends trigram lookup
requests to the shards that own them. Each shard returns one partial log-probability sum per text,
and the results are aggregated by chunk. Texts are shuffled only as word ids, and neither the model
nor a shard's requests are ever collected in one place.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    from_json,
    inline,
    lit,
    sequence,
)

from ratemill.llm import kneser_ney as kn
from ratemill.llm.blocks import (
    partition_records,
    map_partition_rows,
    pack,
    sum_counters,
    unpack,
)
from ratemill.llm.corpus import split_by_text_hash
from ratemill.llm.keys import HashIndex
from ratemill.llm.tasks import save, workspace
from ratemill.llm.vocabulary import END, ROUTED_SCHEMA, TEXT_DTYPE, encode, map_groups

# Number of passes used to score the corpus. Each frees its shuffle files before the next starts.
PASSES = 3
# To limit skew, a shard with more lookups than this, or than twice the mean, is replicated into
# subshards (the ``lane`` column) that split its load.
LOOKUPS_PER_SUBSHARD = 1 << 22

_LOOKUP_REQUEST_DTYPE = np.dtype([("pair", "<u8"), ("word", "<u4"), ("text", "<u2")])
_LOOKUP_RESULT_DTYPE = np.dtype([("text", "<u2"), ("gain", "<i8")])
# Sentinel shard id for a chunk's text manifest, so that it sorts before the lookup results.
_MANIFEST_MARKER = -1


def _pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs ``v w`` within a chunk's texts and the position of each ``v``.

    A text's two begin tokens also form a pair, which provides the backoff for its first word.
    """
    positions = np.flatnonzero(ids != END)
    return kn.pack_pairs(ids[:-1], ids[1:]).take(positions), positions


class _ModelShard:
    """An indexed model shard that computes log-probability gains of known over unseen n-grams."""

    def __init__(
        self, blocks: Iterable[list[bytes]], lower_orders: kn.LowerOrderParams
    ):
        word_stats, pairs, trigrams = map(
            unpack, blocks, (kn.WORD_DTYPE, kn.PAIR_DTYPE, kn.TRIGRAM_DTYPE)
        )
        self._pairs = HashIndex(pairs["pair"])
        n = pairs["n"]
        self._trigrams = HashIndex(kn.trigram_keys(n, trigrams["word"]))
        self._surpluses = trigrams["surplus"].copy()
        self._log_backoffs = pairs["log_backoff"].copy()
        (v, _), (w, _) = map(
            HashIndex(word_stats["id"]).find, kn.unpack_pairs(pairs["pair"])
        )
        discounts = lower_orders.bigram_discounts.take(n, mode="clip")
        self._kept = (n - discounts) / lower_orders.totals(word_stats)[v]
        self._if_unknown = (
            lower_orders.backoffs(word_stats)[v] * lower_orders.unigrams(word_stats)[w]
        )

    def answer(self, requests: np.ndarray) -> np.ndarray:
        pair_idx, is_known = self._pairs.find(requests["pair"].copy())
        pair_hits = np.flatnonzero(is_known)
        pair_idx = pair_idx[pair_hits]
        u = requests["word"].take(pair_hits)
        text_idx = requests["text"].take(pair_hits)
        trigram_idx, has_surplus = self._trigrams.find(kn.pack_pairs(pair_idx, u))
        extra_mass = self._kept[pair_idx]
        trigram_hits = np.flatnonzero(has_surplus)
        extra_mass[trigram_hits] += self._surpluses[trigram_idx[trigram_hits]]
        gains = (
            np.log1p(extra_mass / self._if_unknown[pair_idx])
            + self._log_backoffs[pair_idx]
        )
        text_gains = np.bincount(text_idx, np.rint(gains * kn.UNITS_PER_NAT))
        text_idx = np.flatnonzero(text_gains)
        results = np.empty(len(text_idx), _LOOKUP_RESULT_DTYPE)
        results["text"], results["gain"] = text_idx, text_gains[text_idx]
        return results


def _plan_subshards(
    encoded: DataFrame, n_shards: int, lookups_per_subshard: int
) -> list[int]:
    """Return the number of subshards each shard needs for its lookup load."""

    def count_lookups(loads: np.ndarray, block: list[bytes]) -> None:
        pairs, _ = _pairs(unpack(block, np.uint32))
        loads += np.bincount(kn.hash_to_shards(pairs, n_shards), minlength=n_shards)

    loads = sum_counters(encoded.select("ids"), n_shards, count_lookups)
    return (
        (1 + loads // min(lookups_per_subshard, 2 * loads.mean() + 1))
        .astype(int)
        .tolist()
    )


def _build_lookup_requests(
    encoded: DataFrame, subshard_counts: list[int], round_idx: int
) -> DataFrame:
    def build_requests(chunks: Iterator[tuple]) -> Iterator[tuple]:
        for chunk, block in chunks:
            ids = unpack(block, np.uint32)
            pairs, positions = _pairs(ids)
            indices = kn.sorted_indices_for_round(
                pairs, len(subshard_counts), round_idx
            )
            requests = np.empty(len(indices), _LOOKUP_REQUEST_DTYPE)
            positions = positions[indices]
            requests["pair"], requests["word"] = pairs[indices], ids[positions - 1]
            # Every token but END starts a pair, so the count of skipped positions is the text index.
            requests["text"] = positions - indices
            task_id, chunk_idx = divmod(chunk, 1 << 32)
            for shard, shard_block in partition_records(
                requests, kn.hash_to_shards(requests["pair"], len(subshard_counts))
            ):
                yield shard, (task_id + chunk_idx) % subshard_counts[
                    shard
                ], chunk, shard_block

    return map_partition_rows(
        encoded.select("chunk", "ids"), build_requests, ROUTED_SCHEMA
    )


def _answer(
    encoded: DataFrame,
    model: kn.TrigramModel,
    subshard_counts: list[int],
    round_idx: int,
) -> DataFrame:
    """Run lookups as a sort-merge join, sorting each subshard's model data before its requests."""
    lower_orders = model.lower_orders

    def process_requests(
        shard: int, subshard: int, rows: Iterator[tuple]
    ) -> Iterator[tuple]:
        sections = dict(islice(rows, 3))
        if kn.WORDS in sections:
            model_shard = _ModelShard(sections.values(), lower_orders)
            for chunk, block in rows:
                yield shard, subshard, chunk, pack(
                    model_shard.answer(unpack(block, _LOOKUP_REQUEST_DTYPE))
                )

    n_subshards = from_json(lit(str(subshard_counts)), "array<bigint>")[col("shard")]
    subshard = explode(sequence(lit(0), n_subshards - 1)).alias("lane")
    round_shards = model.shards.filter(col("shard") % kn.SHUFFLE_ROUNDS == round_idx)
    replicas = round_shards.select(
        "shard", subshard, col("section").alias("chunk"), "block"
    )
    combined = _build_lookup_requests(encoded, subshard_counts, round_idx).unionByName(
        replicas
    )
    return map_groups(
        combined, ["shard", "lane"], ["chunk"], process_requests, ROUTED_SCHEMA
    )


def _aggregate_text_scores(
    encoded: DataFrame, lookup_results: list[DataFrame], model: kn.TrigramModel
) -> DataFrame:
    log_unknown = model.log_unknown
    log_boundary = model.log_marks

    def aggregate_chunk(_: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        blocks = map(itemgetter(1), rows)
        texts = unpack(next(blocks), TEXT_DTYPE)
        scaled_log_probs = texts["weight"].copy()
        for block in blocks:
            results = unpack(block, _LOOKUP_RESULT_DTYPE)
            scaled_log_probs[results["text"]] += results["gain"]
        log_probs = (
            scaled_log_probs / kn.UNITS_PER_NAT
            + texts["n_unknown"] * log_unknown
            + log_boundary
        )
        perplexities = np.exp(-log_probs / (texts["n_words"] + 1))
        yield texts["digest"].tolist(), texts["n_words"].tolist(), perplexities.tolist()

    manifests = encoded.select(
        "chunk", lit(_MANIFEST_MARKER).alias("shard"), col("texts").alias("block")
    )
    combined = reduce(
        DataFrame.union,
        (df.select(manifests.columns) for df in lookup_results),
        manifests,
    )
    schema = "digest array<binary>, n_words array<bigint>, perplexity array<double>"
    chunk_scores = map_groups(combined, ["chunk"], ["shard"], aggregate_chunk, schema)
    return chunk_scores.select(inline(arrays_zip(*chunk_scores.columns)))


def compute_text_perplexities(
    documents: DataFrame,
    model: kn.TrigramModel,
    passes: int = PASSES,
    questions_per_lane: int = LOOKUPS_PER_SUBSHARD,
) -> DataFrame:
    """Return ``digest``, ``n_words`` and ``perplexity`` for each distinct ``text``.

    Null is treated as empty. Perplexity is per word, counting the end token as a word. It does not
    depend on ``passes`` or ``questions_per_lane`` (the target number of lookups per subshard).
    """

    def score_split(split: DataFrame) -> DataFrame:
        with workspace(documents.sparkSession) as save_temp:
            encoded = save_temp(
                encode(split, model.vocabulary, model.word_weights, skip_copies=True)
            )
            subshard_counts = _plan_subshards(
                encoded, model.n_shards, questions_per_lane
            )
            lookup_results = [
                save_temp(_answer(encoded, model, subshard_counts, i))
                for i in range(kn.SHUFFLE_ROUNDS)
            ]
            return save(_aggregate_text_scores(encoded, lookup_results, model))

    splits = split_by_text_hash(documents.select("text"), passes)
    return reduce(DataFrame.union, map(score_split, splits)).distinct()
