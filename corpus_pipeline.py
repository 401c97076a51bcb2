"""Filter a corpus by toxicity and quality, then deduplicate, decontaminate and tokenize it.

    spark-submit corpus_pipeline.py CORPUS OUTPUT

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
contains ``labels`` and ``benchmark``. Filter stages return the retained rows with all columns
unchanged. See each operator's docstring for how it handles nulls and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from ratemill.llm.bpe import resolve_tokenizer_path
from ratemill.llm.corpus import Corpus
from ratemill.llm.decontamination import remove_contaminated
from ratemill.llm.jaccard import SimilarityConfig, remove_near_duplicates
from ratemill.llm.quality import remove_low_quality
from ratemill.llm.tasks import save
from ratemill.llm.token_ids import DEFAULT_TOKENIZER, with_round_trip
from ratemill.llm.toxicity import drop_toxic_documents
from ratemill.operators.spread import ensure_parallelism
from ratemill.session import start_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold for their language."""
    return drop_toxic_documents(docs, Corpus(spark, sf_dir).labels)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents: those with no words or low similarity to the trusted set."""
    return remove_low_quality(docs, Corpus(spark, sf_dir).labels)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return remove_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, min_percent=80)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return remove_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs, returning the decoded text in place of the original."""
    encoded_df = with_round_trip(docs, resolve_tokenizer_path(DEFAULT_TOKENIZER))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet for the next to read."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = save(stage(spark, ensure_parallelism(docs), sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(start_session(), arguments.corpus).write.parquet(arguments.output)
