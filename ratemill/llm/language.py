"""Language identification with support for multilingual documents.

Following Lui, Lau and Baldwin (2014), a text is a bag of byte n-grams, each drawn from one of its
languages. Expectation-maximisation estimates the languages' proportions, and a language is added
to the document's set only if it raises the likelihood by more than a penalty.
"""

import string
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from ratemill.llm.blocks import sum_counters
from ratemill.llm.corpus import Corpus, is_held_out, encode_utf8
from ratemill.llm.tasks import make_arrow_udf, share, with_struct_fields
from ratemill.operators.spread import ensure_parallelism

UNDETERMINED = "und"
NGRAM_BYTES = (2, 4)
# N-grams are hashed into buckets. More languages mean fewer buckets, to stay within MAX_CELLS.
MAX_BUCKET_BITS = 18
MAX_CELLS = 1 << 23
MAX_LANGUAGES = 1024
# Interpolation weight of the background n-gram distribution (the mean over all languages).
SMOOTHING = 0.01
# Log-likelihood gain required to add a language to a text of n n-grams: a * log(n) + b * n.
PENALTY_PER_LOG_NGRAM = 2.0
PENALTY_PER_NGRAM = 0.01
MAX_ITERATIONS, TOLERANCE = 100, 2e-3

_NOT_LETTERS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_LETTERS_ONLY_TABLE = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))
_MIXTURE_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang:string,share:double>>"
)


def _ngram_buckets(text: str, bits: int) -> np.ndarray:
    """Hash a text's byte n-grams into buckets, after lowercasing and single-spacing its words."""
    words = text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    padded = b" " + b" ".join(words) + b"   "
    four_grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    ngrams = np.concatenate(
        [four_grams & np.uint32(256**length - 1) for length in NGRAM_BYTES]
    )
    return ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)


def fit_mixture(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the language mixture weights by EM and return them with the log-likelihood.

    ``likelihoods`` has one row per n-gram and one column per language.
    """
    frequencies = counts / counts.sum()
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1], np.float32)
    for _ in range(MAX_ITERATIONS):
        prev_weights = weights
        weights = weights * (frequencies / (likelihoods @ weights) @ likelihoods)
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break
    return weights, float(counts @ np.log(likelihoods @ weights))


def select_languages(likelihoods: np.ndarray, counts: np.ndarray) -> dict[int, float]:
    """Greedily select a document's languages and return their mixture weights by column index.

    Candidates are tried in descending order of weight in the full mixture. That mixture also gives
    an upper bound on any subset's gain, which usually stops the search after the first language.
    """
    n_ngrams = float(counts.sum())
    penalty = PENALTY_PER_LOG_NGRAM * log(n_ngrams) + PENALTY_PER_NGRAM * n_ngrams
    full_weights, max_loglik = fit_mixture(likelihoods, counts)
    top_lang, *candidates = np.argsort(-full_weights, kind="stable").tolist()
    selected, weights, best_loglik = (
        [top_lang],
        [1.0],
        float(counts @ np.log(likelihoods[:, top_lang])),
    )
    for candidate in candidates:
        if max_loglik - best_loglik <= penalty:
            break
        new_weights, new_loglik = fit_mixture(
            likelihoods[:, [*selected, candidate]], counts
        )
        if new_loglik - best_loglik > penalty:
            selected, weights, best_loglik = (
                [*selected, candidate],
                new_weights.tolist(),
                new_loglik,
            )
    return {
        lang_idx: weight / sum(weights) for lang_idx, weight in zip(selected, weights)
    }


@dataclass(frozen=True)
class LanguageModel:
    """Per-language likelihoods of each n-gram bucket, relative to the mean over ``languages``."""

    languages: list[str]
    likelihoods: np.ndarray

    def identify(self, text_bytes: bytes) -> tuple[str, float, list[tuple[str, float]]]:
        text = text_bytes.decode(errors="replace")
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, []
        bits = len(self.likelihoods).bit_length() - 1
        buckets, counts = np.unique(_ngram_buckets(text, bits), return_counts=True)
        likelihoods = self.likelihoods.take(buckets, axis=0)
        counts = counts.astype(np.float32)
        weights = select_languages(likelihoods, counts)

        # N-grams overlap, so scale the log-likelihoods down to count each byte only once.
        log_likelihoods = counts @ np.log(likelihoods) / sum(NGRAM_BYTES)
        posterior = np.exp(log_likelihoods - log_likelihoods.max())
        confidence = min(float(posterior[list(weights)].sum() / posterior.sum()), 1.0)
        ranked = sorted(weights, key=lambda lang_idx: (-weights[lang_idx], lang_idx))
        mixture = [
            (self.languages[lang_idx], round(weights[lang_idx], 4))
            for lang_idx in ranked
        ]
        return mixture[0][0], round(weights[ranked[0]] * confidence, 4), mixture


def _count_ngrams(examples: DataFrame, languages: list[str], bits: int) -> np.ndarray:
    """Count n-grams by language and bucket, pre-aggregating in each task before the shuffle."""
    offsets = {lang: lang_idx << bits for lang_idx, lang in enumerate(languages)}

    def update_counters(counters: np.ndarray, lang: str, text: bytes) -> None:
        buckets = _ngram_buckets(text.decode(errors="replace"), bits)
        np.add.at(counters[offsets[lang] :], buckets, 1)

    return sum_counters(examples, len(languages) << bits, update_counters).reshape(
        len(languages), -1
    )


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train on all rows with a non-null ``lang`` and a letter in ``text``, including duplicates."""
    valid_docs = documents.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    examples = valid_docs.select("lang", encode_utf8().alias("text"))
    lang_rows = examples.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    languages = sorted(row.lang for row in lang_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not languages:
        return LanguageModel([], np.ones((1, 0), np.float32))

    bits = min(MAX_BUCKET_BITS, (MAX_CELLS // len(languages)).bit_length() - 1)
    counts = _count_ngrams(examples, languages, bits)
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    mean = frequencies.mean(axis=0) + 1 / counts.sum()
    likelihoods = (1 - SMOOTHING) * frequencies / mean + SMOOTHING
    return LanguageModel(languages, np.ascontiguousarray(likelihoods.T, np.float32))


def with_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``languages`` detected in each full ``text`` with their shares, largest first.

    ``lang_pred`` is the top language, with ties broken alphabetically. ``score`` is its share times
    the confidence in the selected set, so it is low for mixed and very short texts. A null text, a
    text with no letters or an empty model gives ``und``, 0 and no languages. Existing columns with
    these names are replaced. Rows are classified independently, without a shuffle.
    """
    spark = documents.sparkSession
    broadcast_model = share(spark, model)
    identify_udf = make_arrow_udf(
        spark, lambda text: broadcast_model.value.identify(text), _MIXTURE_SCHEMA
    )
    return with_struct_fields(
        documents, identify_udf(encode_utf8()), "lang_pred", "score", "languages"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% held-out split."""
    documents = ensure_parallelism(
        Corpus(spark, data_dir).documents.select("doc_id", "text", "lang")
    )
    model = train_language_model(documents.filter(~is_held_out()))
    return with_languages(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        to_json("languages").alias("languages"),
    )
