"""Text corpus tables and the column expressions shared by all corpus operators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@dataclass(frozen=True)
class Corpus:
    """A folder with one ``<table>.parquet`` per table, each with at least the columns above."""

    spark: SparkSession
    folder: str

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    @property
    def documents(self) -> DataFrame:
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        return self._read("benchmark")

    @property
    def conversations(self) -> DataFrame:
        return self._read("conversations")


def null_to_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def digest(text: Column | str = "text") -> Column:
    """Hash text to a 16-byte join key, treating null as an empty string."""
    return unhex(substring(sha2(encode_utf8(text), 256), 1, 32))


def split_by_text_hash(df: DataFrame, n_parts: int) -> list[DataFrame]:
    """Hash-partition rows by ``text`` into DataFrames that can be processed sequentially."""
    part_id = pmod(xxhash64(encode_utf8()), lit(n_parts))
    return [df.filter(part_id == i) for i in range(n_parts)]


def is_held_out() -> Column:
    """Flag a deterministic 25% of ids as held out from training. False for a null id."""
    hash_bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return hash_bucket.eqNullSafe(2)
