"""Exact token counts for budgeting a training run without generating token ids."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ratemill.llm.bpe import (
    REMEMBERED_PIECES,
    REMEMBERED_WORDS,
    BpeTokenizer,
    BoundedCache,
    resolve_tokenizer_path,
)
from ratemill.llm.corpus import Corpus, encode_utf8
from ratemill.llm.tasks import make_arrow_udf, share
from ratemill.operators.spread import ensure_parallelism

CONTEXT_TOKENS = 512


class TokenCounter:
    """Counts the tokens in each piece as its number of initial symbols minus its BPE merges."""

    def __init__(self, tokenizer: BpeTokenizer):
        self._pairs = tokenizer
        self._by_word = BoundedCache(self._count_word, REMEMBERED_WORDS)
        self._by_piece = BoundedCache(self._count_piece, REMEMBERED_PIECES)

    def _count_piece(self, piece: str) -> int:
        symbols = self._pairs.symbols(piece)
        return len(symbols) - self._pairs.merge(symbols)

    def _count_word(self, word: str) -> int:
        if word in self._pairs.special_ids:
            return 1
        return sum(map(self._by_piece.__getitem__, self._pairs.pieces(word)))

    def count(self, text: bytes) -> int:
        words = self._pairs.words(text.decode(errors="replace"))
        return sum(map(self._by_word.__getitem__, words))


def with_token_counts(documents: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Add or replace ``n_tokens``, the untruncated token count of ``text`` for a tokenizer file.

    Null text has zero tokens. No special tokens are added, but any that appear literally in the
    text count as one token each. Rows are processed independently, without a shuffle.
    """
    spark = documents.sparkSession
    counter_bc = share(spark, TokenCounter(BpeTokenizer(tokenizer)))
    count_udf = make_arrow_udf(
        spark, lambda text: counter_bc.value.count(text), "bigint"
    )
    return documents.withColumn("n_tokens", count_udf(encode_utf8()))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    documents = ensure_parallelism(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    )
    return with_token_counts(documents, resolve_tokenizer_path(tokenizer)).select(
        "doc_id",
        length(encode_utf8()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )
