"""Tests that raking matches the target marginals and sampling follows the fitted probabilities."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from cohortline.llm.mixing import Mixture, TemperedTarget, annotate_documents, rake
from cohortline.operators.joins import BROADCAST_ROWS_CONF, HOT_KEY_ROWS_CONF
from tests.helpers import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, source string, lang string, topic string, n_tokens long"
)


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(6), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "wiki", None], [70, 15, 10, 5])[0]
        lang = rng.choices(["en", "de"], [9, 1] if source == "web" else [1, 1])[0]
        topic = rng.choices(["law", "other"], [1, 1] if lang == "de" else [1, 4])[0]
        rows.append(
            (doc_id, None, source, lang, topic, rng.choice([None, 0, 50, 100, 300]))
        )
    return add_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "cell", "probability", "selected"
    )


def compute_token_shares(df, dimension: str, weight) -> dict:
    tokens = dict(df.groupBy(dimension).agg(F.sum(weight * col("n_tokens"))).collect())
    return {level: count / sum(tokens.values()) for level, count in tokens.items()}


def test_matches_all_target_marginals(docs):
    targets = {
        "source": {"web": 0.4, "books": 0.3, "wiki": 0.2, None: 0.1},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"law": 0.45, "other": 0.55},
    }
    result_df = Mixture.calibrate(docs, targets, budget=0.3).draw(docs)
    for dimension, target_shares in targets.items():
        assert compute_token_shares(
            result_df, dimension, col("probability")
        ) == pytest.approx(target_shares)
        sampled_shares = compute_token_shares(
            result_df, dimension, col("selected").cast("int")
        )
        assert sampled_shares == pytest.approx(target_shares, abs=0.03)
    token_fraction = F.sum(col("probability") * col("n_tokens")) / F.sum("n_tokens")
    assert result_df.agg(token_fraction).first()[0] == pytest.approx(0.3)


def test_fully_samples_undersized_levels_and_excludes_unlisted_levels(docs):
    mixture = Mixture.calibrate(
        docs, {"source": {"web": 1, "wiki": 1, "absent": 1}}, budget=0.5
    )
    result_df = mixture.draw(docs)
    has_tokens = zeroifnull("n_tokens") > 0
    assert result_df.where(~has_tokens & (col("probability") > 0)).isEmpty()
    probabilities = dict(
        result_df.where(has_tokens).select("source", "probability").distinct().collect()
    )
    assert probabilities == pytest.approx(
        {"wiki": 1, "web": 0.4 / 0.7, "books": 0, None: 0}, abs=0.02
    )
    assert all(
        level.expected == pytest.approx(level.wanted) for level in mixture.marginals
    )


def test_tempering_pools_small_levels_and_sampling_is_independent_of_partitioning(docs):
    mixture = Mixture.calibrate(
        docs, {"source": TemperedTarget(0, levels=2)}, budget=0.3
    )
    shares = compute_token_shares(mixture.draw(docs), "source", col("probability"))
    assert [shares["web"], shares["wiki"] + shares[None]] == pytest.approx(
        [1 / 3, 1 / 3]
    )
    assert mixture.draw(docs.repartition(5)).exceptAll(mixture.draw(docs)).isEmpty()


@pytest.mark.parametrize("broadcast_rows", [BROADCAST_ROWS_CONF[1], "10"])
def test_many_small_sources_are_tempered_individually(spark, broadcast_rows):
    sizes = {"hot": 50_000, None: 100, **{f"small-{i}": 100 for i in range(999)}}
    rows = [
        (i, None, name, "en", "law", size)
        for i, (name, size) in enumerate(sizes.items())
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    with settings(spark, {BROADCAST_ROWS_CONF[0]: broadcast_rows}):
        mixture = Mixture.calibrate(
            docs, {"lang": TemperedTarget(0.7), "source": TemperedTarget(0.5)}, 0.5
        )
        probabilities = dict(
            mixture.draw(docs).select("source", "probability").collect()
        )
    rate = 0.5 * sum(sizes.values()) / sum(size**0.5 for size in sizes.values())
    assert probabilities == pytest.approx(
        {name: rate / size**0.5 for name, size in sizes.items()}
    )


def test_probabilities_are_unchanged_when_cells_exceed_broadcast_limit(spark):
    sizes = {"web": (900, 800), None: (300, 280), "": (200, 190), "tiny": (2, 2)}
    cells = [
        (name, *cell)
        for name, pair in sizes.items()
        for cell in zip(["en", None], pair)
    ]
    rows = [
        (i, None, name, lang, "law", size)
        for i, (name, lang, size) in enumerate(cells * 5)
    ]
    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "cell", "key", "probability"
    )
    targets = {"lang": {"en": 3, None: 2}, "source": TemperedTarget(0.5)}
    in_memory = (
        Mixture.calibrate(docs, targets, 0.3).draw(docs).orderBy("doc_id").collect()
    )
    with settings(spark, {BROADCAST_ROWS_CONF[0]: "2", HOT_KEY_ROWS_CONF[0]: "1"}):
        mixture = Mixture.calibrate(docs, targets, 0.3)
        distributed = mixture.draw(docs).orderBy("doc_id").collect()
    assert [row.asDict() for row in distributed] == [
        pytest.approx(row.asDict()) for row in in_memory
    ]
    assert min(
        row.probability for row in distributed if row.source == "tiny"
    ) == pytest.approx(1)
    assert all(
        level.expected == pytest.approx(level.wanted) for level in mixture.marginals
    )


def test_raking_preserves_cell_odds_ratio():
    cell_tokens = np.array([400.0, 100, 200, 300])
    level_indices = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    probabilities = rake(
        cell_tokens, level_indices, [np.array([70.0, 30]), np.array([50.0, 50])]
    )
    assert probabilities[0] * probabilities[3] == pytest.approx(
        probabilities[1] * probabilities[2]
    )


def test_annotates_topics_and_token_counts(spark):
    texts = [
        "The LICENSE, a court; some code.",
        "code law",
        "plain words",
        *EDGE_CASE_TEXTS[:3],
    ]
    annotated_df = annotate_documents(
        add_conflicting_columns(make_documents(spark, enumerate(texts)), "topic")
    )
    actual = annotated_df.orderBy("doc_id").select("topic", "n_tokens").collect()
    assert actual == [("legal", 6), ("legal", 2), ("general", 2), *[("general", 0)] * 3]


@pytest.mark.parametrize("rows", [[], [(None,) * 6] * 2])
def test_handles_tables_without_tokens(spark, rows):
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    mixture = Mixture.calibrate(
        docs, {"source": TemperedTarget(0.5), "lang": {"en": 1}}, budget=0.5
    )
    assert mixture.draw(docs).where("probability BETWEEN 0 AND 1").count() == len(rows)
