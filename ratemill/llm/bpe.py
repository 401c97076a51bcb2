"""Byte-pair encoding (BPE) for a vocabulary in the ``tokenizer.json`` format.

The file's own normalizer and pre-tokenizer split text into pieces, so that Unicode classes match
those used to train the vocabulary. This module applies the merges within each piece.
"""

import json
import os
import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

from tokenizers import Tokenizer

# Cache sizes per Python worker. Re-splitting a word is cheaper than re-merging a piece.
REMEMBERED_WORDS = 170_000
REMEMBERED_PIECES = 340_000

# A word with its leading Unicode whitespace. Only Python treats U+001C to U+001F as whitespace.
_SPACED_WORD = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# Fast path: most words are a space, Latin-1 letters and an optional period or comma, and can be
# mapped to base symbols character by character.
_LATIN = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"( [{_LATIN}]+)([.,]?)")
_PROBE_TEXT = "It's 2024,  so:\n\nOne.\t Two \n"
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def resolve_tokenizer_path(name: str) -> Path:
    """Return ``name`` if it is an absolute path, otherwise resolve it under ``TOKENIZER_DIR``."""
    return (
        Path(name) if os.path.isabs(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


class BoundedCache(dict):
    """A size-limited memoization cache for short string keys.

    When full, it evicts the newest quarter of its entries, as frequent words tend to appear early.
    """

    MAX_KEY_LENGTH = 40

    def __init__(self, function: Callable[[str], object], max_entries: int):
        super().__init__()
        self._function = function
        self._max_entries = max_entries

    def __missing__(self, key: str):
        value = self._function(key)
        if len(key) <= self.MAX_KEY_LENGTH:
            if len(self) >= self._max_entries:
                for _ in range(1 + len(self) // 4):
                    self.popitem()
            self[key] = value
        return value


class BpeTokenizer:
    """A BPE vocabulary with its merge ranks. Raises ValueError for an unsupported tokenizer."""

    def __init__(self, path: str | Path):
        content = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(content)
        spec = json.loads(content)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if (
            model["type"] != "BPE"
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
            )
        ):
            raise ValueError(f"{path} is not a plain byte-pair vocabulary")

        self.ids: dict[str, int] = model["vocab"]
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        self.decoder: str | None = (spec["decoder"] or {}).get("type")
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        if not self._pre_tokenizer:
            raise ValueError(f"{path} does not cut texts into pieces")
        self._spelling = {
            ord(char): "".join(self._cut(char)) for char in f" {_LATIN}.,"
        }
        probe = f"{_PROBE_TEXT} {_LATIN}. {_LATIN[::-1]},"
        if self._cut(probe) != [
            piece for word in self.words(probe) for piece in self.pieces(word)
        ]:
            raise ValueError(f"{path} does not cut texts at the edges of words")

    def words(self, text: str) -> list[str]:
        """Split text into special tokens and words, which are tokenized independently."""
        first, *rest = self._special.split(text)
        words = _SPACED_WORD.findall(first)
        for special_token, plain_text in zip(rest[::2], rest[1::2]):
            words += [special_token, *_SPACED_WORD.findall(plain_text)]
        return words

    def _cut(self, text: str) -> list[str]:
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def pieces(self, word: str) -> list[str]:
        """Normalize and pre-tokenize a word into base-symbol pieces that merges cannot cross."""
        if match := _PLAIN_WORD.fullmatch(word):
            return [part.translate(self._spelling) for part in match.groups() if part]
        return self._cut(word)

    def symbols(self, piece: str) -> list[str]:
        """Split a piece into its initial symbols, dropping out-of-vocabulary characters."""
        characters = [*piece[:-1], piece[-1:] + self._word_end]
        return list(filter(self.ids.__contains__, characters))

    def merge(self, symbols: list[str]) -> int:
        """Apply merges in place, lowest rank first and then leftmost, and return the merge count.

        The symbols form a doubly linked list, and a symbol merged into its left neighbour becomes
        the empty string. A heap holds the ranks of adjacent pairs. An entry is skipped as stale if
        the pair now at its position has a different rank. Runs in O(n log n) time.
        """
        get_rank, end = self._ranks.get, len(symbols)
        ranks = enumerate(map(get_rank, pairwise(symbols)))
        heap = [(rank, left) for left, rank in ranks if rank is not None]
        heapify(heap)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        n_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if right == end or get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = ""
            before = prev_index[left]
            after = next_index[right]
            next_index[left], prev_index[after] = after, left
            n_merges += 1
            if (
                before >= 0
                and (rank := get_rank((symbols[before], merged))) is not None
            ):
                heappush(heap, (rank, before))
            if after < end and (rank := get_rank((merged, symbols[after]))) is not None:
                heappush(heap, (rank, left))
        return n_merges
