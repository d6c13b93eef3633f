"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and bigrams" (2012). The ratios come from counts over all
labelled texts. Only the final logistic regression runs on a sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    greatest,
    lit,
    ln,
    size,
    zeroifnull,
)

from cohortline.functions.draws import uniform_draw
from cohortline.llm.corpus import (
    select_id_and_text,
    with_small_arrow_batches,
    fill_null_text,
)
from cohortline.llm.kernels.arrays import RaggedArray
from cohortline.llm.kernels.characters import (
    WEIGHT_STEPS,
    NgramFeatures,
    count_by_label,
)
from cohortline.llm.kernels.logistic import fit_logistic
from cohortline.operators.joins import KeySet, broadcast_if_small
from cohortline.sources.scratch import snapshot

# Critical value of the likelihood-ratio statistic at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and training.

    An n-gram is selected if its absolute log-count ratio is at least ``min_ratio`` and its
    frequency differs significantly between the labels. Candidates are ranked by significance, and
    the number selected is clamped between ``min_features`` and ``max_features``. The weights are
    fitted on all labelled rows if they total at most ``max_fit_values`` non-zero feature values,
    otherwise on a random sample of about that size.
    """

    orders: tuple[int, ...] = (3, 4, 5)
    min_ratio: float = 0.7
    min_features: int = 200
    max_features: int = 50_000
    max_fit_values: int = 3_000_000
    penalty: float = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier's features and weights. The last weight is the intercept."""

    features: NgramFeatures
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on the rows of ``docs`` whose ``doc_id`` has a ``toxic`` value in ``labels``.

        A document with several labels is toxic if any of them is toxic. Null labels and null ids
        are ignored. Without any labelled text, every score is 0.1.
        """
        labelled = with_small_arrow_batches(_join_labels(docs, labels))
        features = _select_features(labelled, config)
        examples = labelled.select(
            "label", uniform_draw("toxicity", "doc_id").alias("draw"), "text"
        )
        schema = "label int, draw double, features array<int>, values array<float>"
        feature_rows = snapshot(
            examples.mapInArrow(features.describe, schema), "toxicity_features"
        )

        [(n_values,)] = feature_rows.agg(F.sum(size("features") + 1)).collect()
        sample = feature_rows.where(
            col("draw") < config.max_fit_values / (n_values or 1)
        ).orderBy("draw")
        sample_labels, _, indices, values = [
            column.combine_chunks() for column in sample.toArrow()
        ]
        weights = fit_logistic(
            RaggedArray.from_arrow(indices),
            RaggedArray.from_arrow(values).values,
            sample_labels.to_numpy(),
            len(features.buckets),
            config.penalty,
        )
        return cls(features, weights)

    def probability(self) -> Column:
        """Return the toxicity probability, computed from the ``text`` column alone."""
        features, weights = self.features, self.weights

        @arrow_udf("double")
        def toxicity(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return features.probabilities(weights, texts)

        return toxicity(fill_null_text())

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (the toxicity probability) and ``predicted`` (1 at or above ``threshold``).

        Text without features, including null or empty text, is scored by the intercept alone.
        """
        scored = with_small_arrow_batches(docs).withColumn("score", self.probability())
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("toxic").cast("boolean").cast("int")).alias("label"))
    )
    doc_labels = snapshot(doc_labels, "labels")
    candidate_docs = KeySet.of(doc_labels.select("doc_id")).narrow(
        select_id_and_text(docs)
    )
    return candidate_docs.join(broadcast_if_small(doc_labels), "doc_id")


def _select_features(labelled: DataFrame, config: TrainingConfig) -> NgramFeatures:
    counter = partial(count_by_label, config.orders)
    partial_counts = labelled.mapInArrow(counter, "bucket long, clean long, toxic long")
    sums = [zeroifnull(F.sum(label)).alias(label) for label in ("clean", "toxic")]
    counts = snapshot(partial_counts.groupBy("bucket").agg(*sums), "ngram_counts")
    [(clean_total, toxic_total)] = counts.agg(*sums).collect()
    toxic_share = (toxic_total + 1) / (clean_total + toxic_total + 2)
    shares = {"clean": 1 - toxic_share, "toxic": toxic_share}

    def weighted_count(label: str) -> Column:
        return col(label) / WEIGHT_STEPS

    def smoothed_rate(label: str) -> Column:
        return weighted_count(label) / shares[label] + 2

    def g_test_term(label: str) -> Column:
        expected = (weighted_count("clean") + weighted_count("toxic")) * shares[label]
        return (
            2
            * weighted_count(label)
            * ln(greatest(weighted_count(label), lit(1)) / expected)
        )

    top_features = (
        counts.select(
            "bucket",
            ln(smoothed_rate("toxic") / smoothed_rate("clean")).alias("ratio"),
            (g_test_term("clean") + g_test_term("toxic")).alias("evidence"),
        )
        .where(F.abs("ratio") >= config.min_ratio)
        .orderBy(desc("evidence"), "bucket")
        .limit(config.max_features)
        .toArrow()
    )
    n_significant = np.count_nonzero(
        top_features["evidence"].to_numpy() >= _CHI_SQUARE_THRESHOLD
    )
    top_features = top_features[: max(n_significant, config.min_features)]
    return NgramFeatures(
        config.orders,
        top_features["bucket"].to_numpy(),
        top_features["ratio"].to_numpy(),
    )
