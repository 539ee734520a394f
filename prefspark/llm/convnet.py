"""A small convolutional text classifier (Kim, 2014) in NumPy.

A word's embedding is the sum of the vectors of its hashed features: the whole word and its stem-like
prefixes. Filters of several widths are convolved over the whole text, followed by global max pooling
and a logistic output layer. Only hash buckets populated during training are stored; all others are
zero, so out-of-vocabulary words are neutral.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from prefspark.llm.arrays import iter_chunk_slices, offsets_of, concat_ranges
from prefspark.llm.words import PUNCTUATION_SPLIT_TABLE, WordSpans

_NO_BUCKET = -1

# Pseudo-count, in texts, for smoothing the log odds that initialize a bucket's first embedding dimension.
_PRIOR_TEXTS = 30


@dataclass(frozen=True)
class ConvSettings:
    """Architecture and training hyperparameters. ``max_buckets`` limits the model size."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    dimensions: int = 8
    prefix_bytes: tuple[int, ...] = (4, 5, 6)
    hash_bits: int = 30
    max_buckets: int = 400_000
    n_steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.02
    word_dropout: float = 0.1
    seed: int = 0


class ConvNet:
    """A binary CNN text classifier, initialized and trained on labelled texts at construction."""

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        settings: ConvSettings = ConvSettings(),
    ):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        # All filters are stored at the maximum width. This mask zeroes the weights beyond each filter's own width.
        self.reach = (np.arange(max(settings.widths)) < widths[:, None])[..., None]
        self.filters = (
            rng.normal(0, 0.1, (*self.reach.shape[:2], settings.dimensions))
            * self.reach
        ).astype("f4")
        self.filters[..., :1] += self.reach * (0.5 / widths[:, None, None])
        self.thresholds = np.zeros(len(widths), dtype=np.float32)
        self.readout = np.full(len(widths), 0.1, dtype=np.float32)
        self.bias = np.log(
            [(labels.sum() + 1) / (len(labels) - labels.sum() + 1)], dtype=np.float32
        )

        hashed_texts = [
            text
            for chunk in iter_chunk_slices(texts)
            for text in self._split(*self._hashed(texts[chunk]))
        ]
        buckets, log_odds, leave_one_out_deltas = _compute_bucket_log_odds(
            hashed_texts, labels, settings.max_buckets
        )
        self.buckets = pd.Index(buckets)
        self.embeddings = rng.normal(
            0, 0.01, (len(buckets) + 1, settings.dimensions)
        ).astype(np.float32)
        self.embeddings[:-1, 0], self.embeddings[_NO_BUCKET] = log_odds, 0
        for text in hashed_texts:
            text[:] = self._rows(text)
        if len(labels):
            self._train(
                hashed_texts,
                labels,
                np.pad(leave_one_out_deltas, [(0, 0), (0, 1)]).astype(np.float32),
                rng,
            )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        buckets, offsets = self._hashed(texts)
        max_activations = np.maximum.reduceat(
            self._responses(self._embed(self._rows(buckets))), offsets[:-1], axis=1
        )
        return self._read(np.maximum(max_activations.T + self.thresholds, 0))

    def _hashed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return hash buckets by feature and position, and text offsets, padded so no filter spans two texts."""
        words = WordSpans.split(pc.utf8_lower(texts), PUNCTUATION_SPLIT_TABLE)
        padding = max(self.settings.widths)
        feature_hashes = [
            words.hashes(),
            *(~words.hashes(n_bytes) for n_bytes in self.settings.prefix_bytes),
        ]
        n_words = np.diff(words.offsets)
        offsets = offsets_of(n_words + 2 * padding - 1)
        buckets = np.full(
            (len(feature_hashes), offsets[-1]), _NO_BUCKET, dtype=np.int32
        )
        buckets[:, concat_ranges(offsets[:-1] + padding, n_words)] = np.stack(
            feature_hashes
        ) >> (64 - self.settings.hash_bits)
        return buckets, offsets

    @staticmethod
    def _split(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        return np.split(values, offsets[1:-1], axis=1)

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        """Map buckets to embedding indices. Unknown buckets map to -1, the last row, which stays zero."""
        return (
            self.buckets.get_indexer(buckets.ravel())
            .astype(np.int32)
            .reshape(buckets.shape)
        )

    def _embed(self, embedding_ids: np.ndarray) -> np.ndarray:
        return self.embeddings.take(embedding_ids, axis=0).sum(axis=0)

    def _responses(self, embedded: np.ndarray) -> np.ndarray:
        """Compute the convolution output of every filter at every position."""
        windows = np.lib.stride_tricks.sliding_window_view(
            embedded.ravel(), self.filters[0].size
        )
        return (
            self.filters.reshape(len(self.filters), -1)
            @ windows[:: embedded.shape[1]].copy().T
        )

    def _read(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            ((pooled.astype(np.float64) * self.readout).sum(axis=1) + self.bias) / 2
        )

    def _train(
        self,
        texts: list[np.ndarray],
        labels: np.ndarray,
        leave_one_out_deltas: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Minimize log loss, using RMSProp for the dense layers and sparse SGD for the embeddings.

        Each text's own contribution is subtracted from the log odds (leave-one-out) to avoid target leakage.
        """
        settings = self.settings
        dense_params = (self.filters, self.thresholds, self.readout, self.bias)
        mean_squares = [np.zeros_like(param) for param in dense_params]
        for step in range(settings.n_steps):
            batch_indices, lr_decay = (
                rng.integers(len(texts), size=settings.batch_size),
                1 - step / settings.n_steps,
            )
            embedding_ids = np.concatenate([texts[i] for i in batch_indices], axis=1)
            embedding_ids[
                rng.random(embedding_ids.shape, dtype=np.float32)
                < settings.word_dropout
            ] = _NO_BUCKET
            offsets = offsets_of([texts[i].shape[1] for i in batch_indices])
            embedded = self._embed(embedding_ids)
            embedded[:, 0] -= leave_one_out_deltas[
                np.repeat(labels[batch_indices], np.diff(offsets)), embedding_ids
            ].sum(axis=0)
            dense_grads, positions, embedding_grads = self._gradients(
                embedded, offsets, labels[batch_indices]
            )

            for param, grad, mean_square in zip(
                dense_params, dense_grads, mean_squares
            ):
                mean_square += (grad**2 - mean_square) * max(1 / (step + 1), 0.01)
                param -= (
                    settings.learning_rate
                    * lr_decay
                    * grad
                    / (np.sqrt(mean_square) + 1e-3)
                )
            np.subtract.at(
                self.embeddings,
                embedding_ids[:, positions],
                settings.embedding_rate * lr_decay * embedding_grads,
            )
            self.embeddings[_NO_BUCKET] = 0

    def _gradients(
        self, embedded: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Backpropagate one batch. Max pooling passes a gradient only to each filter's argmax window."""
        max_positions = np.stack(
            [
                feature_map.argmax(axis=1)
                for feature_map in self._split(self._responses(embedded), offsets)
            ]
        )
        positions = (max_positions + offsets[:-1, None])[..., None] + np.arange(
            self.filters.shape[1]
        )
        windows = embedded[positions]
        pooled = np.maximum(
            (windows * self.filters).sum(axis=(2, 3)) + self.thresholds, 0
        )
        errors = (self._read(pooled) - labels).astype(np.float32)
        conv_grads = errors[:, None] * self.readout * (pooled > 0)
        filter_grads = np.einsum("tf,tfwd->fwd", conv_grads, windows) * self.reach
        dense_grads = (
            filter_grads,
            conv_grads.sum(axis=0),
            errors @ pooled,
            errors.sum(keepdims=True),
        )
        return dense_grads, positions, conv_grads[..., None, None] * self.filters


def _compute_bucket_log_odds(
    hashed_texts: list[np.ndarray], labels: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the top buckets by document frequency (minimum 2), their log odds, and per-class leave-one-out deltas.

    Max pooling passes gradients to only a few words per text, so random initialization needs many labels
    to find the informative words. Initializing from log odds (Li et al., 2017) needs far fewer.
    """
    unique_buckets = [np.unique(text)[1:] for text in hashed_texts]

    def count_doc_freq(texts: Iterable[np.ndarray]) -> pd.Series:
        buckets, counts = np.unique(
            np.concatenate([np.zeros(0, np.int32), *texts]), return_counts=True
        )
        return pd.Series(counts, buckets)

    doc_freq = count_doc_freq(unique_buckets)
    positive_doc_freq = count_doc_freq(compress(unique_buckets, labels))
    prior = (positive_doc_freq.sum() + 1) / (doc_freq.sum() + 2)
    top_doc_freq = doc_freq[doc_freq > 1].nlargest(max_buckets)
    positive_counts = positive_doc_freq.reindex(
        top_doc_freq.index, fill_value=0
    ).to_numpy()
    counts = np.stack([top_doc_freq.to_numpy() - positive_counts, positive_counts])
    pseudo_counts = _PRIOR_TEXTS * np.array([[1 - prior], [prior]])
    log_odds_terms, leave_one_out_terms = (
        np.log1p(n / pseudo_counts) * [[-1], [1]]
        for n in (counts, np.maximum(counts - 1, 0))
    )
    return (
        top_doc_freq.index.to_numpy(),
        log_odds_terms.sum(axis=0),
        log_odds_terms - leave_one_out_terms,
    )
