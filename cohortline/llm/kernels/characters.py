"""Hashed character n-grams: per-label counts and feature extraction."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortline.llm.kernels.arrays import (
    Batches,
    RaggedArray,
    texts_to_bytes,
    slice_batches,
)
from cohortline.llm.kernels.logistic import sigmoid

BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS
WEIGHT_STEPS = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
_SLICE_BYTES = 1 << 17
# Added to every text length so that a single n-gram cannot dominate a very short text's score.
_PRIOR_CHARS = 200


def character_ngrams(texts: pa.Array, orders: Sequence[int]) -> RaggedArray:
    """Return the hash buckets of the n-grams starting at each character of each lowercased text.

    Each text is padded with one leading space and enough trailing spaces for its last n-grams.
    """
    padding = " " * max(orders)
    padded = [
        f" {text.translate(_WHITESPACE_TO_SPACE).decode(errors='replace').lower()}{padding}"
        for text in texts_to_bytes(texts)
    ]
    code_points = np.frombuffer(("".join(padded) + padding).encode("utf-32-le"), "<u4")
    sizes = np.array([len(text) for text in padded])
    num_chars = len(code_points) - len(padding)

    buckets = np.empty((num_chars, len(orders)), np.uint32)
    hashes = np.ones(num_chars, np.uint32)
    for order in range(1, max(orders) + 1):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[order - 1 : order - 1 + num_chars]
        ) * _HASH_MULTIPLIER
        if order in orders:
            buckets[:, orders.index(order)] = hashes >> (32 - BUCKET_BITS)
    # N-grams starting in the trailing padding can cross into the next text; map them to bucket 0.
    buckets[np.subtract.outer(np.cumsum(sizes), 1 + np.arange(len(padding)))] = 0
    return RaggedArray.sized(buckets.ravel(), sizes * len(orders))


def count_by_label(orders: Sequence[int], batches: Batches) -> Batches:
    """Sum bucket weights over a task's clean and toxic texts, in units of 1 / ``WEIGHT_STEPS``.

    An n-gram occurring k times in a text adds 1 + ln k (sublinear term frequency). Weights are
    quantised to integers so that the totals do not depend on summation order.
    """
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in slice_batches(batches, _SLICE_BYTES):
        distinct_buckets, frequencies = character_ngrams(batch["text"], orders).tally()
        label_offsets = np.repeat(
            batch["label"].to_numpy() * BUCKETS, distinct_buckets.sizes
        )
        weights = (WEIGHT_STEPS * (1 + np.log(frequencies))).astype(np.int64)
        np.add.at(counts.ravel(), label_offsets + distinct_buckets.values, weights)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


class NgramFeatures(NamedTuple):
    """The selected n-gram ``buckets`` and their naive Bayes log-count ``ratios``.

    A feature value is the n-gram count times its ratio, normalised by the square root of the
    text length.
    """

    orders: Sequence[int]
    buckets: np.ndarray
    ratios: np.ndarray

    def describe(self, batches: Batches) -> Batches:
        """Vectorise each batch, replacing ``text`` with ``features`` and ``values`` lists."""
        bucket_to_feature = self._numbers()
        for batch in slice_batches(batches, _SLICE_BYTES):
            features, values = self._of(batch["text"], bucket_to_feature)
            feature_batch = batch.drop_columns("text").append_column(
                "features", features.to_arrow()
            )
            float32_values = RaggedArray(values.astype(np.float32), features.bounds)
            yield feature_batch.append_column("values", float32_values.to_arrow())

    def probabilities(
        self, weights: np.ndarray, text_arrays: Iterator[pa.Array]
    ) -> Iterator[pa.Array]:
        """Yield predicted probabilities for each text array. The last weight is the intercept."""
        bucket_to_feature = self._numbers()
        for texts in text_arrays:
            dot_products = [np.zeros(0)]
            for batch in slice_batches(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            ):
                features, values = self._of(batch["text"], bucket_to_feature)
                weighted_values = values * weights[features.values]
                dot_products.append(
                    np.bincount(features.owners, weighted_values, batch.num_rows)
                )
            yield pa.array(sigmoid(np.concatenate(dot_products) + weights[-1]))

    def _numbers(self) -> np.ndarray:
        bucket_to_feature = np.full(BUCKETS, -1, np.int32)
        bucket_to_feature[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_feature

    def _of(
        self, texts: pa.Array, bucket_to_feature: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        ngrams = character_ngrams(texts, self.orders)
        feature_ids = bucket_to_feature[ngrams.values]
        features, counts = (
            RaggedArray(feature_ids, ngrams.bounds).where(feature_ids >= 0).tally()
        )
        scales = np.sqrt(1000 / (ngrams.sizes / len(self.orders) + _PRIOR_CHARS))
        return features, counts * self.ratios[features.values] * scales[features.owners]
