"""Word shingling and a global rarest-first shingle ordering for prefix filtering."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from ratemill.llm.blocks import sum_counters
from ratemill.llm.corpus import encode_utf8

_SHINGLE_COUNTERS = 1 << 22
_WORD_COUNTERS = 1 << 20


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash per word, after ASCII lowercasing and splitting on ASCII whitespace."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window of ``width`` words.

    A non-empty input shorter than ``width`` produces a single shingle.
    """
    width = min(width, len(words))
    n_shingles = len(words) - width + 1
    hashes = words[:n_shingles]
    for offset in range(1, width):
        mixed = (hashes ^ hashes >> 32) * np.uint64(0x9E3779B97F4A7C15)
        hashes = (mixed ^ mixed >> 29) + words[offset : offset + n_shingles]
    return hashes.view(np.int64)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the distinct shingles of a text, sorted by hash."""
    hashes = np.sort(shingle_hashes(word_hashes(text), width))
    return hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]


@dataclass(frozen=True)
class ShingleRarity:
    """Orders shingles by document frequency, then by word frequency, then by hash.

    Prefix filtering is exact under any fixed order. This one makes it efficient by keeping shared
    passages and common phrases out of the prefixes. It uses 5 MB regardless of corpus size.
    """

    width: int
    shingle_levels: np.ndarray
    word_levels: np.ndarray

    def ranked(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of a text, rarest first."""
        words = word_hashes(text)
        shingles, positions = np.unique(
            shingle_hashes(words, self.width), return_index=True
        )
        levels = self.word_levels[words % _WORD_COUNTERS]
        cumulative = np.append(0, np.cumsum(levels, dtype=np.int64))
        word_level = (
            cumulative[positions + min(self.width, len(words))] - cumulative[positions]
        )
        shingle_level = self.shingle_levels[shingles % _SHINGLE_COUNTERS].astype(
            np.int64
        )
        return shingles[np.argsort(shingle_level << 32 | word_level, kind="stable")]


def compute_shingle_rarity(documents: DataFrame, width: int) -> ShingleRarity:
    """Estimate word and shingle frequencies over the ``text`` column using hashed counters."""

    def update_counters(counters: np.ndarray, text: bytes) -> None:
        words = word_hashes(text)
        # Fancy-indexed += increments once per text, whereas np.add.at counts every occurrence.
        counters[shingle_hashes(words, width) % _SHINGLE_COUNTERS] += 1
        np.add.at(
            counters[_SHINGLE_COUNTERS:], words.view(np.int64) % _WORD_COUNTERS, 1
        )

    counters = sum_counters(
        documents.select(encode_utf8()),
        _SHINGLE_COUNTERS + _WORD_COUNTERS,
        update_counters,
    )
    shingle_counts, word_counts = np.split(counters, [_SHINGLE_COUNTERS])
    # Rare shingles collide about evenly, so only counts well above that noise indicate repetition.
    median, p90 = np.percentile(
        shingle_counts.astype(np.float32), [50, 90], overwrite_input=True
    )
    thresholds = median + 2 * (p90 - median + 1) * 2.0 ** np.arange(32)
    shingle_levels = np.zeros(len(shingle_counts), np.uint8)
    for threshold in thresholds:
        shingle_levels += shingle_counts > threshold
    return ShingleRarity(
        width, shingle_levels, (4 * np.log2(word_counts + 1)).astype(np.uint8)
    )
