"""Test BPE token counting, encoding and decoding against the tokenizers library."""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ratemill.llm.bpe import BpeTokenizer, BoundedCache, resolve_tokenizer_path
from ratemill.llm.token_counts import TokenCounter, token_counts, with_token_counts
from ratemill.llm.token_ids import (
    Codec,
    token_round_trip,
    with_decoded_text,
    with_token_ids,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    hex_digest,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import values

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x1f\x85\xa0\u2003\u200b\u3000'.,!<|>07²aAsSΣßİé\u0301\u0323😀漢\U00016ea0",
    *["  ", " the", " The", " Ÿl", "'s", "'LL", "aaaa", "ababab", "</w>"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def encode_with_reference(name: str, texts: list) -> list[list[int]]:
    encodings = load_reference_tokenizer(name).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def texts(small_dir):
    corpus_texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    return [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|> b",
        " word" * 512,
        " word" * 513,
        *corpus_texts,
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_tokenizer_matches_reference_on_fuzzed_input(name):
    rng = random.Random(0)
    samples = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(10_000)
    ]
    expected = encode_with_reference(name, samples)
    tokenizer = BpeTokenizer(resolve_tokenizer_path(name))
    codec = Codec(tokenizer)
    counter = TokenCounter(tokenizer)
    assert [codec.encode(text.encode()).tolist() for text in samples] == expected
    assert [counter.count(text.encode()) for text in samples] == list(
        map(len, expected)
    )

    truncated_ids = [ids[:3] for ids in expected]
    decoded = codec.decode(pa.array(truncated_ids, pa.list_(pa.int32()))).to_pylist()
    assert decoded == load_reference_tokenizer(name).decode_batch(
        truncated_ids, skip_special_tokens=False
    )


def test_token_counts_match_reference(spark, texts, tmp_path):
    counts = token_counts(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert values(counts) == [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 512)
        for doc_id, (text, ids) in enumerate(
            zip(texts, encode_with_reference(BYTE_LEVEL, texts))
        )
    ]


def test_round_trip_digests_match_reference(spark, texts, tmp_path):
    digests = token_round_trip(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    id_lists = encode_with_reference(WORD_LEVEL, texts)
    decoded = load_reference_tokenizer(WORD_LEVEL).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert values(digests) == [
        (doc_id, len(ids), hex_digest(" ".join(map(str, ids))), hex_digest(text))
        for doc_id, (ids, text) in enumerate(zip(id_lists, decoded))
    ]


def test_byte_level_round_trip_is_lossless(numbered):
    path = resolve_tokenizer_path(BYTE_LEVEL)
    documents = add_conflicting_columns(
        numbered(EDGE_CASE_TEXTS), "token_ids", "decoded", "n_tokens"
    )
    duplicated = documents.union(documents)
    rows = collect_sorted_by_id(
        with_token_counts(
            with_decoded_text(with_token_ids(duplicated, path), path), path
        )
    )
    assert [row.decoded for row in rows[::2]] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert all(
        row.n_tokens == len(row.token_ids) and row["a.b"] == "a.b" for row in rows
    )
    assert rows[::2] == rows[1::2]


def test_invalid_token_ids_decode_to_null(make):
    id_lists = [[64], None, [64, None], [-1], [10**6], []]
    encoded = make.frame("doc_id int, token_ids array<int>", list(enumerate(id_lists)))
    rows = collect_sorted_by_id(
        with_decoded_text(encoded, resolve_tokenizer_path(BYTE_LEVEL))
    )
    assert [row.decoded for row in rows] == ["a", None, None, None, None, ""]


@pytest.mark.parametrize("query", [token_counts, token_round_trip])
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).isEmpty()


def test_cache_limits_entry_count_and_key_length():
    cache = BoundedCache(len, max_entries=3)
    assert [cache["x" * n] for n in range(100)] == list(range(100))
    assert len(cache) <= 3 and max(map(len, cache)) <= BoundedCache.MAX_KEY_LENGTH


@pytest.mark.parametrize(
    "part, option", [("model", "byte_fallback"), ("pre_tokenizer", "use_regex")]
)
def test_rejects_unsupported_tokenizer_config(tmp_path, part, option):
    config = json.loads(resolve_tokenizer_path(BYTE_LEVEL).read_text(encoding="utf-8"))
    config[part][option] = not config[part][option]
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="changed.json"):
        BpeTokenizer(tmp_path / "changed.json")
