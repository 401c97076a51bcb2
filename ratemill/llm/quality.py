"""Filter low-quality documents by their perplexity under a model trained on trusted text.

This only detects improbable text. A text that just repeats a frequent word usually passes.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    percentile,
    pmod,
    when,
    xxhash64,
)

from ratemill.llm.corpus import Corpus, digest, split_by_text_hash
from ratemill.llm.kneser_ney import TrigramModel, train_trigram_model
from ratemill.llm.perplexity import PASSES, compute_text_perplexities
from ratemill.llm.tasks import save, workspace
from ratemill.operators.spread import ensure_parallelism

# One in this many trusted texts is held out of training, to measure how unseen good text scores.
CALIBRATION_MODULUS = 10
MIN_CALIBRATION_TEXTS = 50


@dataclass(frozen=True)
class ThresholdQuantiles:
    """The quantiles that determine each language's perplexity threshold."""

    # Quantile of the calibration texts. Perplexity above it times the tolerance is an outlier.
    trusted: float = 0.99
    tolerance: float = 2.0
    # Quantile of all distinct texts: the minimum fraction kept if there are few calibration texts.
    corpus: float = 0.5


def _is_calibration(text_digest: Column) -> Column:
    return pmod(xxhash64(text_digest), lit(CALIBRATION_MODULUS)) == 0


def _train_on_trusted(documents: DataFrame, trusted_ids: DataFrame) -> TrigramModel:
    """Train on deduplicated trusted texts, excluding the calibration set.

    Texts are selected in multiple passes, as in scoring.
    """
    candidates = documents.select("doc_id", "text").filter(col("text").isNotNull())
    training_splits = [
        split.filter(~_is_calibration(digest()))
        .join(trusted_ids, "doc_id", "semi")
        .select("text")
        for split in split_by_text_hash(candidates, PASSES)
    ]
    with workspace(documents.sparkSession) as save_temp:
        deduped_splits = [save_temp(texts.distinct()) for texts in training_splits]
        return train_trigram_model(reduce(DataFrame.union, deduped_splits))


def compute_perplexity_thresholds(
    scored: DataFrame, quantiles: ThresholdQuantiles = ThresholdQuantiles()
) -> DataFrame:
    """Compute the ``limit`` per ``lang`` from ``digest``, ``perplexity`` and ``is_calibration``.

    For a language with few calibration texts, the threshold is at least the calibration quantile
    pooled over all languages, and at least its own corpus quantile. Other languages use only their
    calibration texts, however much of their corpus is low quality. Quantiles are exact over
    log-perplexities rounded to three decimals, which keeps the histograms small.
    """
    log_perplexity = F.round(log("perplexity"), 3).alias("level")
    texts = scored.groupBy("lang", "digest", log_perplexity).agg(
        F.max("is_calibration").alias("calibrates")
    )
    trusted_quantile = percentile(
        when(col("calibrates"), col("level")), quantiles.trusted
    )
    needs_fallback = count_if("calibrates") < MIN_CALIBRATION_TEXTS
    pooled_quantile = when(needs_fallback, texts.agg(trusted_quantile).first()[0])
    trusted_threshold = exp(
        coalesce(greatest(trusted_quantile, pooled_quantile), lit(float("inf")))
    )
    corpus_threshold = exp(percentile("level", quantiles.corpus) + 0.0005)
    threshold = greatest(
        trusted_threshold * quantiles.tolerance, when(needs_fallback, corpus_threshold)
    )
    return texts.groupBy("lang").agg(threshold.alias("limit"))


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    quantiles: ThresholdQuantiles = ThresholdQuantiles(),
) -> DataFrame:
    """Return ``doc_id, lang, digest, n_words, perplexity, limit`` and ``keep`` for each row.

    A document is trusted if all its non-null labels have ``quality`` 1. A text with no words has
    null perplexity and is rejected. Other texts are kept if their perplexity is at most their
    language's threshold, which is infinite if there are no calibration texts at all. A null
    ``lang`` is treated as a separate language, so rows with the same text and language get the
    same result. Other columns are ignored.
    """
    min_quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    trusted_ids = save(min_quality.filter("quality = 1").select("doc_id"))
    scores = save(
        compute_text_perplexities(documents, _train_on_trusted(documents, trusted_ids))
    )

    is_calibration = col("is_trusted").isNotNull() & _is_calibration(col("digest"))
    scored = save(
        documents.select("doc_id", "lang", digest().alias("digest"))
        .join(scores, "digest")
        .join(trusted_ids.withColumn("is_trusted", lit(True)), "doc_id", "left")
        .withColumn("is_calibration", is_calibration)
        .withColumn("perplexity", when(col("n_words") > 0, col("perplexity")))
    )
    thresholds = save(
        compute_perplexity_thresholds(scored, quantiles)
    ).withColumnRenamed("lang", "limit_lang")
    keep = coalesce(col("perplexity") <= col("limit"), lit(False))
    return scored.join(thresholds, col("lang").eqNullSafe(col("limit_lang"))).select(
        "doc_id", "lang", "digest", "n_words", "perplexity", "limit", keep.alias("keep")
    )


def remove_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    quantiles: ThresholdQuantiles = ThresholdQuantiles(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    evaluated = evaluate_quality(documents, labels, quantiles)
    rejected = save(evaluated.filter(~col("keep")).select("digest", "lang").distinct())
    same_text = digest(documents["text"]) == rejected["digest"]
    return documents.join(
        rejected, same_text & documents["lang"].eqNullSafe(rejected["lang"]), "anti"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``keep`` flag under a model of trusted documents."""
    corpus = Corpus(spark, data_dir)
    documents = ensure_parallelism(corpus.documents.select("doc_id", "text", "lang"))
    return evaluate_quality(documents, corpus.labels).drop("digest")
