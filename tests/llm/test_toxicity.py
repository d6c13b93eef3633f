"""The toxicity classifier on held-out texts. The insults are made up for the test."""

from __future__ import annotations

import random

import pytest

from cohortline.llm.toxicity import ToxicityModel, TrainingConfig
from tests.helpers import collect_by_key
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grubwort", "SNIVELPOT", "dünkelwurm"]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str, int]]:
    rng = random.Random(10)
    vocabulary = random_words(rng, 500, "abcdeghiklnoprstuvw")

    def generate_text(is_toxic: int) -> str:
        words = rng.choices(vocabulary, k=rng.choice([20, 100, 600]))
        words += rng.choices(INSULTS, k=is_toxic * (2 + len(words) // 50))
        return " ".join(rng.sample(words, len(words)))

    return [
        (doc_id, generate_text(doc_id % 7 == 0), int(doc_id % 7 == 0))
        for doc_id in range(900)
    ]


@pytest.mark.parametrize(
    "training", [TrainingConfig(), TrainingConfig(max_fit_values=4000)]
)
def test_classifies_held_out_texts_correctly(spark, rows, training):
    docs = add_conflicting_columns(
        make_documents(spark, [row[:2] for row in rows]), "toxic", "label", "score"
    )
    labels = [
        *((doc_id, is_toxic) for doc_id, _, is_toxic in rows[:600]),
        (0, 0),
        (1, None),
        (None, 1),
        (-5, 1),
    ]
    model = ToxicityModel.fit(docs, table(spark, labels, LABELS_SCHEMA), training)
    predictions = collect_by_key(model.score(docs), "doc_id")
    assert [predictions[doc_id].predicted for doc_id, _, _ in rows[600:]] == [
        row[2] for row in rows[600:]
    ]

    edge_cases_df = model.score(
        make_documents(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, rows[700][1]]]
        )
    )
    scores = dict(edge_cases_df.select("text", "score").collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""] < 0.3
    assert scores[rows[700][1]] == predictions[700].score


@pytest.mark.parametrize(("labels", "most"), [([], 0.1001), ([(0, 0), (1, 0)], 0.1)])
def test_scores_are_low_without_toxic_training_examples(spark, labels, most):
    docs = make_documents(spark, enumerate(["some text", "other words", None]))
    model = ToxicityModel.fit(docs, table(spark, labels, LABELS_SCHEMA))
    assert all(0 < row.score < most for row in model.score(docs).collect())
    assert model.score(make_documents(spark, [])).collect() == []
