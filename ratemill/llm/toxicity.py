"""Score documents for toxicity and calibrate a rejection threshold for each language."""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ratemill.llm.corpus import Corpus, digest, is_held_out, encode_utf8
from ratemill.llm.tasks import make_arrow_udf, free_memory, save, share
from ratemill.llm.text_cnn import TextCnn, word_codes
from ratemill.operators.spread import ensure_parallelism

# The optimal rejection threshold when a false negative costs 7 and a false positive costs 3.
DEFAULT_THRESHOLD = 0.3
# One in this many labelled texts is excluded from training and used to calibrate the thresholds.
CALIBRATION_ONE_IN = 6
# Languages with fewer calibration texts in either class fall back to the default threshold.
MIN_CALIBRATION_TEXTS = 10
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample. Toxic texts may use up to ``toxic_share`` of each."""

    texts: int = 12_000
    text_bytes: int = 32_000_000
    toxic_share: float = 0.25


def _is_calibration(text_digest: Column) -> Column:
    return pmod(xxhash64(text_digest), lit(CALIBRATION_ONE_IN)) == 0


def _join_labels(df: DataFrame, labels: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct ``keys`` of labelled rows, marked ``toxic`` if any of their labels is 1."""
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return (
        df.join(save(valid_labels), "doc_id")
        .groupBy(*keys)
        .agg(F.max("toxic").alias("toxic"))
    )


def _sample_candidates(
    candidates: DataFrame, limits: SampleLimits, fraction: float
) -> DataFrame:
    """Select candidates in ascending digest order, up to ``fraction`` of the sample limits."""
    max_bytes = int(limits.text_bytes * fraction)
    eligible_df = candidates.filter(col("size") <= max_bytes // 10)
    limited_df = eligible_df.orderBy("digest").limit(int(limits.texts * fraction))
    cumulative_df = limited_df.withColumn(
        "filled", F.sum("size").over(Window.orderBy("digest"))
    )
    return cumulative_df.filter(col("filled") <= max_bytes).select("digest", "toxic")


def _collect_training_examples(
    sample_df: DataFrame,
) -> tuple[list[np.ndarray], list[int]]:
    """Collect the encoded texts and their labels in an order independent of partitioning."""
    table = sample_df.toArrow()
    order = pc.sort_indices(table["digest"])
    codes = [word_codes(table["text"][index].as_py()) for index in order.to_pylist()]
    return codes, table["toxic"].take(order).to_pylist()


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> TextCnn:
    """Train the classifier on a bounded, deterministic sample of the distinct labelled texts.

    Labels other than 0 and 1 are ignored. Texts larger than a tenth of their class's byte budget
    are not sampled. If either class has no examples, the model predicts the smoothed toxic rate
    for every text, which is 0.1 when there are no labels.
    """
    texts = documents.select(
        "doc_id", digest().alias("digest"), encode_utf8().alias("text")
    )
    text_sizes = texts.select("doc_id", "digest", length("text").alias("size"))
    train_df = text_sizes.filter(~_is_calibration(col("digest")))
    candidates = save(_join_labels(train_df, labels, "digest", "size"))
    n_texts, n_toxic = candidates.agg(count("*"), count_if(col("toxic") == 1)).first()
    model = TextCnn(prior=(n_toxic + 0.1) / (n_texts + 1))

    toxic_df = _sample_candidates(
        candidates.filter("toxic = 1"), limits, limits.toxic_share
    )
    clean_df = _sample_candidates(
        candidates.filter("toxic = 0"), limits, 1 - limits.toxic_share
    )
    sample_df = (
        texts.drop("doc_id")
        .join(broadcast(toxic_df.union(clean_df)), "digest")
        .distinct()
    )
    codes, targets = _collect_training_examples(sample_df)
    free_memory()
    if len(set(targets)) == 2:
        model.fit(codes, targets)
    return model


def toxicity_score(
    spark: SparkSession, model: TextCnn, text: Column | str = "text"
) -> Column:
    """Return the probability that the full text is toxic. Null is scored as an empty string."""
    model_bc = share(spark, model)
    score_udf = make_arrow_udf(
        spark, lambda value: round(model_bc.value.score(word_codes(value)), 6), "double"
    )
    # Make the score non-nullable, or Spark evaluates the UDF a second time for the null check.
    return zeroifnull(score_udf(encode_utf8(text)))


def calibrate_thresholds(scored_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the ``threshold`` per ``lang`` from rows of ``doc_id, lang, digest, score``.

    Selects the multiple of 0.01 that minimizes misclassification cost over all of the language's
    calibration texts, breaking ties by distance to the default. Null is treated as a separate
    language, and languages with too few calibration texts are omitted.
    """
    calibration_df = scored_df.filter(_is_calibration(col("digest")))
    binned_df = calibration_df.withColumn(
        "step", floor(col("score").cast("decimal(7, 6)") * _THRESHOLD_STEPS)
    )
    labelled_df = _join_labels(binned_df, labels, "lang", "digest", "step")
    histogram = labelled_df.groupBy("lang", "step", "toxic").agg(count("*").alias("n"))

    default_cutoff = round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    is_toxic = col("toxic") == 1
    is_rejected = col("step") >= col("cut")
    error_cost = when(is_toxic, _THRESHOLD_STEPS - default_cutoff).otherwise(
        default_cutoff
    )
    costs = (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS))))
        .groupBy("lang", "cut")
        .agg(
            F.sum(
                when(is_toxic != is_rejected, error_cost * col("n")).otherwise(0)
            ).alias("cost"),
            expr("least(sum(n * toxic), sum(n * (1 - toxic))) AS n_rarer"),
        )
        .filter(col("n_rarer") >= MIN_CALIBRATION_TEXTS)
    )
    best_cutoff = F.min(struct("cost", F.abs(col("cut") - default_cutoff), "cut"))[
        "cut"
    ]
    return costs.groupBy("lang").agg(
        (best_cutoff / _THRESHOLD_STEPS).alias("threshold")
    )


def _with_toxicity_predictions(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits, *extra_cols: Column
) -> DataFrame:
    """Train the model, calibrate the thresholds and classify each document.

    Calibration texts are scored twice, which is cheaper than materializing all documents.
    """
    model = train_toxicity_model(documents, labels, limits)
    free_memory()
    score = toxicity_score(documents.sparkSession, model).alias("score")
    scored_df = documents.select(
        "doc_id", "lang", digest().alias("digest"), score, *extra_cols
    )
    thresholds = save(calibrate_thresholds(scored_df, labels)).withColumnRenamed(
        "lang", "its_lang"
    )
    return (
        scored_df.join(thresholds, col("lang").eqNullSafe(col("its_lang")), "left")
        .withColumn("threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD)))
        .withColumn("rejected", col("score") >= col("threshold"))
    )


def classify_toxicity(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, per-language ``threshold`` and ``rejected`` flag.

    The score depends only on the text. Columns other than ``doc_id, text, lang`` are ignored.
    """
    return _with_toxicity_predictions(documents, labels, limits).select(
        "doc_id", "score", "threshold", "rejected"
    )


def drop_toxic_documents(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Filter out the rows that :func:`classify_toxicity` rejects, preserving all input columns."""
    predictions = _with_toxicity_predictions(
        documents, labels, limits, struct("*").alias("row")
    )
    return predictions.filter(~col("rejected")).select("row.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, excluding the labels of the held-out 25% from training and calibration.

    ``predicted`` uses the default threshold, and ``rejected`` uses the per-language threshold.
    """
    corpus = Corpus(spark, data_dir)
    documents = ensure_parallelism(corpus.documents.select("doc_id", "text", "lang"))
    return classify_toxicity(documents, corpus.labels.filter(~is_held_out())).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )
