"""Detect benchmark questions and answers in training data to prevent test set leakage.

Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A
*window* is a word n-gram of a benchmark item; an item with fewer than n words is a single window.
Windows are indexed in an Aho-Corasick automaton, which finds all matches in one pass over a text.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from math import ceil

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    decode,
    encode,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
)

from ratemill.llm.corpus import Corpus, digest, encode_utf8
from ratemill.llm.sharding import assign_shards, record_size
from ratemill.llm.tasks import make_arrow_udf, save, share, with_struct_fields
from ratemill.operators.spread import ensure_parallelism

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# Each item byte adds at most one 50-byte automaton node for every window that covers it.
MAX_AUTOMATON_ITEM_BYTES = 1 << 19
# Long items are split into chunks of this many windows, so that they can span several automata.
WINDOWS_PER_CHUNK = 512

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_SEPARATORS = bytes(code for code in range(128) if not _WORD_PATTERN.match(chr(code)))
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_PASSAGES_TYPE = (
    "array<struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint>>"
)
_MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, items array<string>, passages {_PASSAGES_TYPE}"
)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _to_match_string(words: list[bytes]) -> str:
    """Join words, one character per byte, padding with spaces so that only whole words match."""
    return f" {b' '.join(words).decode('latin-1')} "


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_char_offsets(
    text: bytes, ranges: list[list[int]]
) -> list[tuple[int, int, int, int]]:
    """Extend each word range with its start and end code point offsets in the original text."""
    if not ranges:
        return []
    boundary_indices = {index for start, end in ranges for index in (start, end - 1)}
    words = enumerate(_WORD_PATTERN.finditer(text.decode(errors="replace")))
    spans = {index: word.span() for index, word in words if index in boundary_indices}
    return [(start, end, spans[start][0], spans[end - 1][1]) for start, end in ranges]


class WindowMatcher:
    """Aho-Corasick matcher for the windows of benchmark items, given as (id, UTF-8 text) pairs."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window_words: int):
        item_ids_by_window = defaultdict(set)
        for item_id, text in items:
            words = _words(text)
            n_windows = max(len(words) - window_words + 1, 1) if words else 0
            for start in range(n_windows):
                item_ids_by_window[
                    _to_match_string(words[start : start + window_words])
                ].add(item_id)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, window in enumerate(item_ids_by_window):
            self._automaton.add_word(window, window_id)
        self._automaton.make_automaton()
        self._lengths = [window.count(" ") - 1 for window in item_ids_by_window]
        self._owners = [tuple(ids - {None}) for ids in item_ids_by_window.values()]

    def _occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the window id and exclusive end word index of each match."""
        if not self._owners:
            return
        match_string = _to_match_string(words)
        prev_offset = 0
        end_word = 0
        for end_offset, window_id in self._automaton.iter(match_string):
            end_word += match_string.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            yield window_id, end_word

    def scan(self, text: bytes, prior_matches: list[dict] | None) -> tuple:
        """Find matches in a text and merge them with any ``prior_matches`` from other matchers."""
        words, window_ids, item_ids, ranges = _words(text), set(), set(), []
        for matches in prior_matches or ():
            item_ids.update(matches["items"])
            ranges += [
                (passage["first_word"], passage["end_word"])
                for passage in matches["passages"]
            ]
        for window_id, end_word in self._occurrences(words):
            window_ids.add(window_id)
            ranges.append((end_word - self._lengths[window_id], end_word))
        ranges = _merge_ranges(ranges)
        item_ids.update(*(self._owners[window_id] for window_id in window_ids))
        n_hit = sum(end - start for start, end in ranges)
        return len(words), n_hit, sorted(item_ids), _add_char_offsets(text, ranges)


def _chunk_items(items: DataFrame, window_words: int) -> DataFrame:
    """Split each item's ``text`` into overlapping chunks, with every window in exactly one."""
    latin1_text = decode(encode_utf8(), "ISO-8859-1")
    words = regexp_extract_all(latin1_text, lit(r"[0-9A-Za-z\x80-\xff]+"), 0)

    def build_chunk(start: Column) -> Column:
        chunk_words = F.slice("words", start, WINDOWS_PER_CHUNK + window_words - 1)
        return encode(array_join(chunk_words, " "), "ISO-8859-1").cast("string")

    n_windows = greatest(size("words") - window_words + 1, lit(1))
    chunk_starts = sequence(lit(1), n_windows, lit(WINDOWS_PER_CHUNK))
    return items.withColumn("words", words).select(
        "item_id", explode(transform(chunk_starts, build_chunk)).alias("text")
    )


def _split_by_size(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split items into shards, each of which may exceed ``max_bytes`` by less than one row."""
    n_shards = ceil((items.agg(F.sum(record_size())).first()[0] or 0) / max_bytes)
    if n_shards <= 1:
        return [items]
    sharded = save(assign_shards(items, n_shards, order=["item_id", "text"]))
    return [sharded.filter(col("shard") == shard_id) for shard_id in range(n_shards)]


def _scan_for_matches(
    shard: DataFrame, window_words: int, prior_matches: Column
) -> Column:
    """Match ``text`` against one shard of items and merge the result with ``prior_matches``."""
    spark = shard.sparkSession
    matcher = share(
        spark,
        WindowMatcher(shard.select("item_id", encode_utf8()).collect(), window_words),
    )
    return make_arrow_udf(
        spark, lambda *row: matcher.value.scan(*row), _MATCHES_SCHEMA
    )(encode_utf8(), prior_matches)


def _collect_matches_by_text(
    documents: DataFrame, scans: Iterable[Column]
) -> DataFrame:
    """Return the ``digest`` and list of scan results for each text with at least one match."""

    def run_scan(scan: Column) -> DataFrame:
        scanned = documents.select(
            digest().alias("digest"), explode(array(scan)).alias("found")
        )
        return save(scanned.filter("found.n_hit > 0").distinct())

    hits = reduce(DataFrame.union, map(run_scan, scans))
    return save(hits.groupBy("digest").agg(collect_list("found").alias("findings")))


def with_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_item_bytes: int = MAX_AUTOMATON_ITEM_BYTES,
) -> DataFrame:
    """Add the overlap between ``text`` and the benchmark ``fields``, such as question and answer.

    ``n_words`` is the word count and ``n_hit`` the number of words covered by a matching window.
    ``items`` lists the matching ``item_id`` values as sorted strings. ``passages`` are the maximal
    runs of matched words, where ``text[start:end]`` is the original wording. Existing columns with
    these names are replaced, and rows are evaluated independently. Null text has no words. Benchmark
    rows sharing an id count as one item; rows with a null id match but are omitted from ``items``.

    The documents are not shuffled. If the benchmark, or a single item such as a whole book, exceeds
    ``automaton_item_bytes``, it is split across several scans, each with an automaton of that size,
    and their hits are joined back to the documents. The result is the same.
    """
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    *prior_shards, last_shard = _split_by_size(
        _chunk_items(items, window_words), automaton_item_bytes
    )
    df, prior_matches = documents, lit(None).cast(f"array<struct<{_MATCHES_SCHEMA}>>")
    if prior_shards:
        scans = (
            _scan_for_matches(shard, window_words, prior_matches)
            for shard in prior_shards
        )
        hits = _collect_matches_by_text(documents, scans)
        df = documents.join(hits, digest(documents["text"]) == hits["digest"], "left")
        df = df.withColumn("items", hits["findings"]).drop(
            hits["digest"], hits["findings"]
        )
        prior_matches = col("items")
    matches = _scan_for_matches(last_shard, window_words, prior_matches)
    return with_struct_fields(df, matches, "n_words", "n_hit", "items", "passages")


def is_contaminated(min_hit_percent: int = MIN_HIT_PERCENT) -> Column:
    """Flag documents that have benchmark hits covering at least ``min_hit_percent`` of words."""
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_hit_percent * col("n_words"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows contaminated by the benchmark's ``text``, preserving all input columns."""
    hits = with_benchmark_hits(
        documents.select(struct("*").alias("row"), "text"), benchmark
    )
    return hits.filter(~is_contaminated()).select("row.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and hash of the matching item ids."""
    corpus = Corpus(spark, data_dir)
    documents = ensure_parallelism(corpus.documents.select("doc_id", "text"))
    return with_benchmark_hits(documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
