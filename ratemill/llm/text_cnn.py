"""A small convolutional text classifier in NumPy, based on Kim (2014).

A word embedding is the sum of three rows of a hashed embedding table: two indexed by the word, to
limit the impact of a hash collision, and one by its prefix, which its inflections share. Filters of
several widths are convolved over the embeddings, followed by k-max pooling and a logistic layer.
"""

import string
from collections.abc import Sequence
from math import log, tanh

import numpy as np
from xxhash import xxh3_64_intdigest

ROW_BITS = 20
DIMENSIONS = 6
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# k-max pooling (Kalchbrenner et al., 2014) distinguishes an isolated word from repeated use.
MAXIMA = 3
STEM_BYTES = 5
EPOCHS, MIN_STEPS = 2, 4000
LEARNING_RATE, EMBEDDING_RATE = 0.01, 0.002

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WORDS_PER_BLOCK = 1 << 15
_SEPARATORS = bytes(
    c for c in range(128) if chr(c) not in string.ascii_letters + string.digits
)
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_ROW_SHIFTS = ROW_BITS * np.arange(3)[:, None]
_ROW_MASK = (1 << ROW_BITS) - 1


def word_codes(text: bytes) -> np.ndarray:
    """Pack each lowercased word's three embedding indices into an integer; pad for convolution."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_SEPARATORS_TO_SPACES)
        .split()
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    stems = np.array(words, f"S{STEM_BYTES}").astype("S8").view("<u8")
    stem_indices = stems * np.uint64(0x9E3779B97F4A7C15) >> 64 - ROW_BITS
    codes = hashes >> 64 - 2 * ROW_BITS << ROW_BITS | stem_indices
    return np.append(codes.view(np.int64), np.zeros(_MAX_FILTER_WIDTH, np.int64))


def _embedding_indices(codes: np.ndarray) -> np.ndarray:
    return codes >> _ROW_SHIFTS & _ROW_MASK


def _positive_class_evidence(
    texts: Sequence[np.ndarray], labels: Sequence[int]
) -> np.ndarray:
    """Score each embedding row from 0 to 1 by the evidence that it is overrepresented in class 1.

    A text counts once per distinct word, so a few texts can provide enough evidence for a stem.
    """
    counts = np.zeros((2, 1 << ROW_BITS), np.float32)
    for codes, label in zip(texts, labels):
        np.add.at(
            counts[label], _embedding_indices(np.unique(codes)).ravel(), np.float32(1)
        )
    positives = counts[1]
    n = counts.sum(axis=0)
    z = 3.0
    base_rate = max(positives.sum() / n.sum(), np.mean(labels))
    margin = z * np.sqrt(positives * (n - positives) / n.clip(min=1) + z * z / 4)
    wilson_lower_bound = (positives + z * z / 2 - margin) / (n + z * z)
    return ((wilson_lower_bound - base_rate) / (1 - base_rate)).clip(min=0)


class TextCnn:
    """A binary CNN text classifier. Until fitted, it predicts ``prior`` for every text."""

    def __init__(self, prior: float, seed: int = 0):
        self._random = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        # All filters share one matrix of the maximum width, masked to zero beyond their own width.
        self._mask = (
            np.repeat(np.arange(_MAX_FILTER_WIDTH), DIMENSIONS) < widths[:, None]
        )
        self.embeddings = 0.01 * self._normal(1 << ROW_BITS, DIMENSIONS)
        self.filters = 0.1 * self._normal(*self._mask.shape) * self._mask
        self.filter_biases = np.zeros(len(widths), np.float32)
        self.weights = np.zeros((MAXIMA, len(widths)), np.float32)
        self.bias = log(prior / (1 - prior))

    def _normal(self, *shape: int) -> np.ndarray:
        return self._random.standard_normal(shape, np.float32)

    def _windows(self, codes: np.ndarray) -> np.ndarray:
        vectors = self.embeddings.take(_embedding_indices(codes), axis=0).sum(axis=0)
        n_windows = len(codes) - _MAX_FILTER_WIDTH + 1
        return np.hstack(
            [
                vectors[offset : offset + n_windows]
                for offset in range(_MAX_FILTER_WIDTH)
            ]
        )

    def _pool(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k ReLU activations and their positions, computed blockwise."""
        filter_ids = np.arange(len(self.filters))
        candidates = []
        for start in range(0, len(codes) - _MAX_FILTER_WIDTH + 1, _WORDS_PER_BLOCK):
            block = codes[start : start + _WORDS_PER_BLOCK + _MAX_FILTER_WIDTH - 1]
            feature_maps = self.filters @ self._windows(block).T
            for _ in range(MAXIMA):
                max_indices = feature_maps.argmax(axis=1)
                candidates.append(
                    (feature_maps[filter_ids, max_indices], start + max_indices)
                )
                feature_maps[filter_ids, max_indices] = -np.inf
        maxima, positions = map(np.array, zip(*candidates))
        top_k = np.argsort(-maxima, axis=0, kind="stable")[:MAXIMA]
        return (
            np.maximum(maxima[top_k, filter_ids] + self.filter_biases, 0),
            positions[top_k, filter_ids],
        )

    def _probability(self, pooled: np.ndarray) -> float:
        return (1 + tanh((float(np.vdot(self.weights, pooled)) + self.bias) / 2)) / 2

    def score(self, codes: np.ndarray) -> float:
        return self._probability(self._pool(codes)[0])

    def learn(self, codes: np.ndarray, label: int, pace: float = 1.0) -> None:
        """Run one SGD step on the log loss. Gradients flow only through the pooled windows."""
        pooled, positions = self._pool(codes)
        error = pace * (self._probability(pooled) - label)
        conv_grad = (error * self.weights * (pooled > 0))[..., None]
        indices = _embedding_indices(
            codes[positions[..., None] + np.arange(_MAX_FILTER_WIDTH)].ravel()
        )
        windows = (
            self.embeddings[indices].sum(axis=0).reshape(MAXIMA, *self.filters.shape)
        )
        embedding_grad = (conv_grad * self.filters).reshape(-1, DIMENSIONS)
        np.subtract.at(self.embeddings, indices, EMBEDDING_RATE * embedding_grad)
        self.filters -= LEARNING_RATE * (conv_grad * windows).sum(axis=0) * self._mask
        self.filter_biases -= LEARNING_RATE * conv_grad.sum(axis=(0, 2))
        self.weights -= LEARNING_RATE * error * pooled
        self.bias -= LEARNING_RATE * error

    def fit(self, texts: Sequence[np.ndarray], labels: Sequence[int]) -> None:
        """Train all layers with stochastic gradient descent. Both classes must be present.

        Max pooling backpropagates to only a few words per text, so random initialization would miss
        most rare predictive words. One embedding dimension is therefore seeded with class evidence.
        After training, the bias is corrected from the sample's positive rate to the prior.
        """
        positive_rate = float(np.mean(labels))
        prior_correction = self.bias - log(positive_rate / (1 - positive_rate))
        self.embeddings[:, 0] += _positive_class_evidence(texts, labels)
        self.filters[:, 0] += 0.5
        self.weights += 0.3
        self.bias = -4.0

        n_steps = max(EPOCHS * len(texts), MIN_STEPS)
        for step, index in enumerate(self._random.permutation(n_steps) % len(texts)):
            self.learn(texts[index], labels[index], pace=1 - step / n_steps)
        self.bias += prior_correction
