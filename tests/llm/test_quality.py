from collections import Counter, defaultdict
from hashlib import sha256
from math import exp, inf, log

import numpy as np
import pytest
from pyspark.sql.functions import col

from ratemill.llm import vocabulary
from ratemill.llm.blocks import partition_records, unpack
from ratemill.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA, Corpus, is_held_out
from ratemill.llm.kneser_ney import COUNT_DTYPE, estimate_discounts, train_trigram_model
from ratemill.llm.perplexity import compute_text_perplexities
from ratemill.llm.quality import (
    MIN_CALIBRATION_TEXTS,
    ThresholdQuantiles,
    document_quality,
    compute_perplexity_thresholds,
    evaluate_quality,
    remove_low_quality,
)
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, add_conflicting_columns
from tests.support import values


class ReferenceKneserNey:
    """In-memory Kneser-Ney trigram model using the standard recursive formula."""

    def __init__(self, texts: list[str]):
        word_counts = Counter(word for text in texts for word in text.encode().split())
        self.known = {word for word in word_counts if word_counts[word] > 1}
        self.n_unknown = len(word_counts) - len(self.known) + 1
        ngrams = Counter(trigram for text in texts for trigram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            for (*context, word), count in ngrams.items():
                self.followers[tuple(context)][word] = count
            count_freqs = Counter(ngrams.values())
            self.discounts[order] = estimate_discounts(
                count_freqs[count] for count in range(1, 5)
            )
            ngrams = Counter(ngram[1:] for ngram in ngrams)

    def trigrams(self, text: str) -> list[tuple]:
        words = [
            word if word in self.known else "unknown" for word in text.encode().split()
        ]
        padded = ["begin", "begin", *words, "end"]
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, context: tuple, word) -> float:
        backoff_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.known) + 3)
        )
        next_counts = self.followers[context]
        discounts = self.discounts[len(context) + 1]
        if not next_counts:
            return backoff_prob
        count = next_counts.get(word, 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def perplexity(self, text: str) -> float:
        log_probs = [
            log(self.probability((u, v), w) / (self.n_unknown if w == "unknown" else 1))
            for u, v, w in self.trigrams(text)
        ]
        return exp(-np.mean(log_probs))


def test_discounts_match_chen_goodman_formula():
    assert estimate_discounts([60, 20, 10, 5]) == pytest.approx([0, 0.6, 1.1, 1.8])
    assert estimate_discounts([60, 0, 0, 0]) == pytest.approx([0, 0.5, 1, 1.5])


def test_sharded_perplexities_match_reference(numbered):
    generator = TextGenerator()
    train_texts = [generator.text(length) for length in range(120)]
    texts = [
        *train_texts[::9],
        *(generator.text(200) for _ in range(150)),
        *EDGE_CASE_TEXTS,
        "ta ne " * 900,
    ]
    model = train_trigram_model(numbered(train_texts), words_per_shard=1000)
    scores = compute_text_perplexities(
        numbered(texts * 2), model, passes=2, questions_per_lane=500
    )

    reference = ReferenceKneserNey(train_texts)
    tokens = [*reference.known, "unknown", "begin", "end"]
    assert sum(
        reference.probability((b"ta", b"ne"), word) for word in tokens
    ) == pytest.approx(1)
    assert model.n_shards == 8
    rows = scores.collect()
    expected = {
        sha256((t or "").encode()).digest()[:16]: reference.perplexity(t or "")
        for t in texts
    }
    assert {bytes(row.digest): row.perplexity for row in rows} == pytest.approx(
        expected, rel=1e-5
    )
    assert len(rows) == len(expected)


def test_large_vocabulary_keeps_separate_counts_per_word(numbered):
    # Both the vocabulary and the gibberish are synthetic test data.
    words = [*(f"w{n:05}" for n in range(70_000)), "long" * 50]
    train_texts = [
        " ".join(words[start : start + 500]) for start in range(0, len(words), 500)
    ] * 2
    rare_text = " ".join(words[-21:-1])
    gibberish = " ".join(f"x{n}" for n in range(20))
    texts = [rare_text, " ".join(words[-2:-22:-1]), gibberish, words[-1], "x" * 200]
    rows = compute_text_perplexities(
        numbered(texts), train_trigram_model(numbered(train_texts))
    ).collect()
    by_digest = {bytes(row.digest): row.perplexity for row in rows}
    scores = {text: by_digest[sha256(text.encode()).digest()[:16]] for text in texts}

    assert 100 * scores[rare_text] < scores[gibberish]
    assert scores[words[-1]] < scores["x" * 200]
    reference = ReferenceKneserNey(train_texts)
    assert scores == pytest.approx(
        {text: reference.perplexity(text) for text in texts}, rel=1e-5
    )


def test_keeps_held_out_high_quality_and_drops_most_low_quality(spark, medium_dir):
    corpus = Corpus(spark, medium_dir)
    predictions = evaluate_quality(
        corpus.documents, corpus.labels.filter(~is_held_out())
    )
    eval_labels = corpus.labels.filter(is_held_out() | (col("quality") == 0))
    rows = predictions.join(eval_labels, "doc_id").collect()
    assert np.mean([row.keep for row in rows if row.quality == 1]) > 0.97
    assert np.mean([row.keep for row in rows if row.quality == 0]) < 0.4


def test_thresholds_are_computed_per_language(make):
    scores = {
        "easy": [(100, True)] * 60,
        "hard": [(400, True)] * 70 + [(10**6, False), (None, False)],
        "few": [(10, True)],
        "foreign": [(5000, False), (6000, False), (7000, False)],
        None: [(10, False)],
    }
    rows = [
        (lang, n, *entry) for lang in scores for n, entry in enumerate(scores[lang])
    ]
    duplicates = [("easy", -1, 10**6, False)] * 100
    schema = "lang string, digest int, perplexity double, is_calibration boolean"
    quantiles = ThresholdQuantiles(trusted=0.5, tolerance=3, corpus=0.5)
    thresholds = dict(
        compute_perplexity_thresholds(
            make.frame(schema, rows + duplicates), quantiles
        ).collect()
    )
    expected = {"easy": 300, "hard": 1200, "few": 1200, "foreign": 6000, None: 1200}
    assert thresholds == pytest.approx(expected, rel=2e-3)


def test_low_quality_majority_does_not_raise_calibrated_threshold(make):
    sizes = {"aa": MIN_CALIBRATION_TEXTS, None: 80, "few": MIN_CALIBRATION_TEXTS - 1}
    calibration = [
        (lang, n, 100, True) for lang, size in sizes.items() for n in range(size)
    ]
    low_quality = [(lang, -n, 10**6, False) for lang in sizes for n in range(1, 300)]
    schema = "lang string, digest int, perplexity double, is_calibration boolean"
    thresholds = dict(
        compute_perplexity_thresholds(
            make.frame(schema, calibration + low_quality)
        ).collect()
    )
    assert thresholds == pytest.approx({"aa": 200, None: 200, "few": 10**6}, rel=2e-3)


def test_removes_only_low_quality_and_empty_documents(make):
    generator = TextGenerator()
    rows = [(n, generator.text(150), "aa") for n in range(120)]
    rows += [
        rows[0],
        (None, generator.text(150), None),
        (5, generator.text(20_000), "aa"),
    ]
    low_quality = [
        (200, "$$$ ".join(generator.words(150)), "aa"),
        (201, None, "aa"),
        (None, " ", None),
    ]
    labels = [(n, 1) for n in range(100)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (200, 1),
        (200, 0),
    ]
    documents = add_conflicting_columns(
        make.frame(DOCUMENTS_SCHEMA, rows + low_quality), "digest", "keep", "limit"
    )
    filtered = remove_low_quality(documents, make.frame(LABELS_SCHEMA, labels))
    assert filtered.columns == documents.columns
    assert Counter(values(filtered, "doc_id", "text", "lang")) == Counter(rows)


def test_threshold_is_infinite_without_training_data(
    spark, make, numbered, empty_corpus
):
    predictions = evaluate_quality(
        numbered(["any words", None]), make.frame(LABELS_SCHEMA, [])
    )
    assert values(predictions, "doc_id", "limit", "keep") == [
        (0, inf, True),
        (1, inf, False),
    ]
    assert document_quality(spark, empty_corpus).isEmpty()


def test_partitioned_records_round_trip_by_shard():
    records = np.array(
        [(2**64 - 1, 2**32 - 1, -5), (7, 3, 2**40), (0, 0, 0)], COUNT_DTYPE
    )
    blocks = dict(partition_records(records, np.array([4, 1, 4])))
    assert {
        shard: unpack(block, COUNT_DTYPE).tolist() for shard, block in blocks.items()
    } == {
        1: [(7, 3, 2**40)],
        4: [(2**64 - 1, 2**32 - 1, -5), (0, 0, 0)],
    }


def test_batch_tokenization_matches_per_text_split():
    # Synthetic input: every byte value between two letters, much of it invalid UTF-8.
    texts = [b"", b" \t\n", b" a  b\r\n", *(b"a%cb" % byte for byte in range(256)), b""]
    metadata, words = vocabulary._tokenize_texts(
        [(sha256(text).digest()[:16], text) for text in texts]
    )
    distinct_words, token_ids = vocabulary._dictionary_encode(
        [words], metadata["n_words"]
    )
    id_to_token = ["unknown", "begin", "end", *distinct_words]
    expected = [
        word for text in texts for word in ("begin", "begin", *text.split(), "end")
    ]
    assert [id_to_token[token_id] for token_id in token_ids] == expected
    assert len(set(distinct_words)) == len(distinct_words)
    assert metadata["digest"].tolist() == [sha256(text).digest()[:16] for text in texts]
