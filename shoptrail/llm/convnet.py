"""A small convolutional text classifier in NumPy: hashed word embeddings, several filter widths, max pooling."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# A word's embedding sums the embeddings of the full word (None) and of its prefixes of these byte lengths.
_WORD_VARIANTS = (None, 4, 5, 6, 7)
# Activations are computed in chunks of this many words, regardless of text length.
_CHUNK_SIZE = 2**14


@dataclass(frozen=True)
class NetSettings:
    """Hyperparameters. `peaks` is the k in k-max pooling, which distinguishes one match from several."""

    buckets: int = 2**18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    peaks: int = 3
    steps: int = 500
    batch_size: int = 32
    learning_rate: float = 0.02
    seed: int = 0


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the lowercased words, shaped (variant, word), and the word count of each text."""
    words = Words.of(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
    return (
        np.stack(
            [
                mix64(words.hashes(size) + np.uint64(size or 0))
                for size in _WORD_VARIANTS
            ]
        ),
        words.counts,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _document_frequencies(
    slices: list[pa.Array], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct features and their document frequencies in all texts and in positive texts."""
    vocab, counts, labels = np.empty(0, np.uint64), np.empty((2, 0)), iter(labels)
    for texts in slices:
        features, lengths = _hash_features(texts)
        doc_features = [
            np.unique(doc)
            for doc in np.split(features, lengths_to_offsets(lengths)[1:-1], axis=1)
        ]
        increments = np.repeat(
            [(1, next(labels)) for _ in doc_features],
            list(map(len, doc_features)),
            axis=0,
        ).T
        vocab, inverse = np.unique(
            np.concatenate([vocab, *doc_features]), return_inverse=True
        )
        counts = [
            np.bincount(inverse, np.concatenate(weights))
            for weights in zip(counts, increments)
        ]
    return vocab, *counts


def _score_features(
    slices: list[pa.Array], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return features found in at least two texts and their positive-class scores in [0, 1], most useful last."""
    features, doc_freq, pos_freq = _document_frequencies(slices, labels)
    # Long texts contain more features, so the base rate is computed over features rather than texts.
    base_rate = np.clip(pos_freq.sum() / max(doc_freq.sum(), 1), 1e-3, 1 - 1e-3)
    features, doc_freq, pos_freq = (
        column[doc_freq > 1] for column in (features, doc_freq, pos_freq)
    )
    rate = np.clip(pos_freq / doc_freq, base_rate, 1 - 1e-6)
    log_ratio = pos_freq * np.log(rate / base_rate) + (doc_freq - pos_freq) * np.log(
        (1 - rate) / (1 - base_rate)
    )
    scores = (
        _sigmoid(log_ratio - 0.8 * np.log(len(features) + 1))
        * ((rate - base_rate) / (1 - base_rate)) ** 2
    )
    order = np.lexsort([doc_freq, scores.round(1)])
    return features[order], scores[order]


class ConvNet:
    """Binary text classifier with scores in [0, 1]. An untrained model gives every text the same low score."""

    def __init__(self, settings: NetSettings = NetSettings()):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        # Filters of all widths share one array of shape (tap, filter, dimension), with unused taps masked to zero.
        self._taps = (np.arange(max(widths))[:, None] < widths)[:, :, None]
        shape = max(widths), len(widths), settings.dimensions
        self.filters = (rng.normal(0, 0.2, shape) * self._taps).astype("f4")
        self.biases = np.zeros(len(widths), "f4")
        self.weights = rng.normal(0, 0.05, (len(widths), settings.peaks)).astype("f4")
        self.intercept = np.full(1, -4, "f4")
        # The last row stays zero. It is used for padding and for unknown features, including bucket collisions.
        self.embeddings = np.zeros((settings.buckets + 1, settings.dimensions), "f4")
        self.holders = np.zeros(settings.buckets, np.uint64)

    def _buckets(self, features: np.ndarray) -> np.ndarray:
        return (features % np.uint64(self.settings.buckets)).astype(np.int32)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices of all words, padded after each text, and each text's padded length."""
        features, word_counts = _hash_features(texts)
        buckets = self._buckets(features)
        lengths = word_counts + len(self.filters)
        input_ids = np.full(
            (len(features), lengths.sum()), self.settings.buckets, np.int32
        )
        feature_ids = np.where(
            self.holders[buckets] == features, buckets, self.settings.buckets
        )
        input_ids[:, concat_ranges(lengths_to_offsets(lengths)[:-1], word_counts)] = (
            feature_ids
        )
        return input_ids, lengths

    def _peaks(
        self, input_ids: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k activations in [start, end) and their positions."""
        filter_ids = np.arange(len(self.biases))
        values = []
        positions = []
        for i in range(start, end, _CHUNK_SIZE):
            count = min(_CHUNK_SIZE, end - i)
            vectors = self.embeddings.take(
                input_ids[:, i : i + count + len(self.filters) - 1], axis=0
            ).sum(axis=0)
            activations = sum(
                weights @ vectors[tap : tap + count].T
                for tap, weights in enumerate(self.filters)
            )
            for _ in range(self.settings.peaks):
                max_indices = activations.argmax(axis=1)
                values.append(activations[filter_ids, max_indices])
                positions.append(i + max_indices)
                activations[filter_ids, max_indices] = -np.inf
        values = np.array(values).T
        positions = np.array(positions).T
        top_k = (
            filter_ids[:, None],
            np.argsort(-values, axis=1)[:, : self.settings.peaks],
        )
        return values[top_k], positions[top_k]

    def _pool(
        self, input_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply k-max pooling and ReLU. Return activations and their positions, shaped (text, filter, rank)."""
        offsets = lengths_to_offsets(lengths).tolist()
        padding = len(self.filters) - 1
        values, positions = zip(
            *(
                self._peaks(input_ids, start, end - padding)
                for start, end in pairwise(offsets)
            )
        )
        return np.maximum(np.array(values) + self.biases[:, None], 0), np.array(
            positions
        )

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(
            (pooled * self.weights).sum(axis=(1, 2), dtype=float) + self.intercept
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text without truncation. NULL is treated as empty."""
        return self._output(self._pool(*self._encode(texts))[0])

    def _gradients(
        self, input_ids: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Backpropagate the mean log loss. Return (dense gradients, embedding indices, embedding gradients)."""
        pooled, positions = self._pool(input_ids, lengths)
        d_logits = (self._output(pooled) - labels) / len(labels)
        d_peaks = d_logits[:, None, None] * self.weights * (pooled > 0)
        windows = input_ids[:, positions[..., None] + np.arange(len(self.filters))]
        d_filters = (
            np.einsum("bfk,bfktd->tfd", d_peaks, self.embeddings[windows].sum(axis=0))
            * self._taps
        )
        d_vectors = np.einsum("bfk,tfd->dbfkt", d_peaks, self.filters)
        active_ids, inverse = np.unique(windows.ravel(), return_inverse=True)
        d_embeddings = np.transpose(
            [
                np.bincount(inverse, np.tile(grad.ravel(), len(windows)))
                for grad in d_vectors
            ]
        )
        d_weights = np.einsum("b,bfk->fk", d_logits, pooled)
        return (
            [
                d_filters,
                d_peaks.sum(axis=(0, 2)),
                d_weights,
                d_logits.sum(keepdims=True),
            ],
            active_ids,
            d_embeddings,
        )

    def _start_from_counts(
        self, slices: list[pa.Array], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Initialize one embedding dimension with count-based feature scores, and one filter per width to read it.

        Max pooling only passes gradients to the top activations, so random initialization seldom learns rare words.
        """
        features, scores = _score_features(slices, labels)
        buckets = self._buckets(features)
        self.holders[buckets] = features
        self.embeddings[buckets] = rng.normal(
            0, 0.02, (len(buckets), self.settings.dimensions)
        )
        self.embeddings[buckets, 0] = scores
        score_filters = slice(0, None, self.settings.filters_per_width)
        self.filters[:, score_filters] = 0
        self.filters[:, score_filters, 0] = self._taps[:, score_filters, 0] / np.array(
            self.settings.widths
        )
        self.weights[score_filters] = 1 / np.array(self.settings.widths)[:, None]

    def fit(self, slices: list[pa.Array], labels: np.ndarray) -> "ConvNet":
        """Train on class-balanced mini-batches. Training is skipped if either class has no examples."""
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            return self
        rng = np.random.default_rng(self.settings.seed)
        self._start_from_counts(slices, labels, rng)
        encoded = map(self._encode, slices)
        texts = [
            doc
            for ids, lengths in encoded
            for doc in np.split(ids, lengths_to_offsets(lengths)[1:-1], axis=1)
        ]
        lengths = np.array([text.shape[1] for text in texts])
        dense_params = [self.filters, self.biases, self.weights, self.intercept]
        moments = [np.zeros((2, *param.shape)) for param in dense_params]
        for step in range(1, self.settings.steps + 1):
            lr = self.settings.learning_rate * (1 - (step - 1) / self.settings.steps)
            batch = np.concatenate(
                [
                    rng.choice(indices, self.settings.batch_size // 2)
                    for indices in class_indices
                ]
            )
            input_ids = np.concatenate([texts[i] for i in batch], axis=1)
            dense_grads, active_ids, d_embeddings = self._gradients(
                input_ids, lengths[batch], labels[batch]
            )
            # Dense parameters use Adam. Embeddings use plain SGD to avoid overfitting a word to one outlier text.
            for param, grad, (exp_avg, exp_avg_sq) in zip(
                dense_params, dense_grads, moments
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                param -= (
                    lr
                    * exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
                )
            self.embeddings[active_ids] -= lr * d_embeddings
            self.embeddings[-1] = 0
        return self
