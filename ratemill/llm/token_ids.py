"""Encode text to token ids for model training, and decode token ids back to text."""

from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size

from ratemill.llm.bpe import (
    REMEMBERED_PIECES,
    REMEMBERED_WORDS,
    BpeTokenizer,
    BoundedCache,
    resolve_tokenizer_path,
)
from ratemill.llm.corpus import Corpus, encode_utf8
from ratemill.llm.tasks import (
    make_arrow_udf,
    share,
    use_small_batches,
    with_struct_fields,
)
from ratemill.operators.spread import ensure_parallelism

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def _bytes_by_symbol() -> dict[str, int]:
    """Map byte-level symbols to bytes. Visible bytes keep their code point; others use U+0100 up."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


class Codec:
    """Encodes text by applying BPE merges, and decodes ids by concatenating their tokens."""

    def __init__(self, tokenizer: BpeTokenizer):
        if tokenizer.decoder == "ByteLevel":
            symbol_to_byte = _bytes_by_symbol()
            self._separator = b""
            id_to_bytes = {
                token_id: bytes(map(symbol_to_byte.get, token))
                for token, token_id in tokenizer.ids.items()
            }
        elif tokenizer.decoder is None:
            self._separator = b" "
            id_to_bytes = {
                token_id: token.encode() for token, token_id in tokenizer.ids.items()
            }
        else:
            raise ValueError(f"the decoder {tokenizer.decoder} is not supported")
        id_to_bytes |= {
            token_id: token.encode()
            for token, token_id in tokenizer.special_ids.items()
        }
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._pairs = tokenizer
        # Cache ids as packed integers so they can be concatenated without a per-token loop.
        self._by_word = BoundedCache(self._encode_word, REMEMBERED_WORDS)
        self._by_piece = BoundedCache(self._encode_piece, REMEMBERED_PIECES)

    def _encode_piece(self, piece: str) -> bytes:
        symbols = self._pairs.symbols(piece)
        self._pairs.merge(symbols)
        return array(
            "i", [self._pairs.ids[token] for token in symbols if token]
        ).tobytes()

    def _encode_word(self, word: str) -> bytes:
        if word in self._pairs.special_ids:
            return array("i", [self._pairs.special_ids[word]]).tobytes()
        return b"".join(map(self._by_piece.__getitem__, self._pairs.pieces(word)))

    def encode(self, text: bytes) -> np.ndarray:
        words = self._pairs.words(text.decode(errors="replace"))
        return np.frombuffer(b"".join(map(self._by_word.__getitem__, words)), np.int32)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.values
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._strings)))
        tokens = self._strings.take(pc.if_else(in_range, ids, None))
        token_lists = type(id_lists).from_arrays(id_lists.offsets, tokens)
        texts = pc.if_else(
            id_lists.is_valid(), pc.binary_join(token_lists, self._separator), None
        )
        decoded = [text and text.decode(errors="replace") for text in texts.to_pylist()]
        return pa.array(decoded, pa.string())


def with_token_ids(documents: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Add or replace ``token_ids``, the untruncated encoding of ``text`` for a tokenizer file.

    Null text yields an empty list. No special tokens are added, but any that appear literally in
    the text map to their ids. Rows are processed independently, without a shuffle.
    """
    spark = documents.sparkSession
    codec_bc = share(spark, Codec(BpeTokenizer(tokenizer)))
    encode_udf = make_arrow_udf(
        spark, lambda text: codec_bc.value.encode(text), "array<int>"
    )
    return documents.withColumn("token_ids", encode_udf(encode_utf8()))


def with_decoded_text(encoded_df: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``token_ids``, including special tokens.

    If the tokenizer file has no decoder, the raw tokens are joined with spaces. Invalid UTF-8 is
    replaced with U+FFFD. A null list, or one containing a null or unknown id, decodes to null.
    """
    use_small_batches(encoded_df.sparkSession)
    codec_bc = share(encoded_df.sparkSession, Codec(BpeTokenizer(tokenizer)))

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return codec_bc.value.decode(id_lists)

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def with_round_trip(documents: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Combine :func:`with_token_ids` and :func:`with_decoded_text` in a single Python UDF call."""
    use_small_batches(documents.sparkSession)
    codec_bc = share(documents.sparkSession, Codec(BpeTokenizer(tokenizer)))

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = pa.array(
            list(map(codec_bc.value.encode, texts.to_pylist())), pa.list_(pa.int32())
        )
        return pa.StructArray.from_arrays(
            [ids, codec_bc.value.decode(ids)], ["token_ids", "decoded"]
        )

    return with_struct_fields(
        documents, round_trip_udf(encode_utf8()), "token_ids", "decoded"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return hashes of each document's token ids and decoded text, for comparing tokenizer runs."""
    documents = ensure_parallelism(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    )
    ids_string = array_join(col("token_ids").cast("array<string>"), " ")
    return with_round_trip(documents, resolve_tokenizer_path(tokenizer)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
