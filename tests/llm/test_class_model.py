"""Test the class-based language model against reference counts and on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortline.llm.class_model import ClassModel, ClusteringConfig
from cohortline.llm.kernels.tokens import END_TOKEN, Units, WordCodes, WordCounts
from cohortline.operators.joins import BROADCAST_ROWS_CONF
from tests.helpers import collect_by_key, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    add_conflicting_columns,
    split_words,
)

CLUSTERING_CONFIG = ClusteringConfig(
    classes=8, single_words=16, endings=8, steps=6, held_words=20
)
PARTS_OF_SPEECH = [
    ["the", "a", "this"],
    ["cat", "dog", "owl", "fox"],
    ["runs", "sleeps", "eats"],
]


def random_sentences(rng: random.Random, count: int) -> str:
    return " ".join(
        rng.choice(words) for _ in range(count) for words in PARTS_OF_SPEECH
    )


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    rng = random.Random(1)
    rare_word_texts = [" ".join(random_words(rng, 5) * 2) for _ in range(20)]
    return [
        *(random_sentences(rng, 12) for _ in range(150)),
        *rare_word_texts,
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def model(spark, training) -> ClassModel:
    docs = add_conflicting_columns(
        make_documents(spark, enumerate(training)), "word", "count", "key"
    )
    return ClassModel.fit(docs, CLUSTERING_CONFIG)


def test_exchange_clustering_separates_parts_of_speech(model):
    class_sets = [set(model.classes_of(words)) for words in PARTS_OF_SPEECH]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))


def test_many_words_with_same_suffix_are_clustered_by_context(spark):
    nouns, verbs = ([f"{i}{tag}ing" for i in range(2500)] for tag in "nv")
    texts = [
        *(f"the {noun} sleeps" for noun in nouns),
        *(f"it {verb} well" for verb in verbs),
    ]
    model = ClassModel.fit(make_documents(spark, enumerate([*texts * 20, "seldom"])))
    assert not set(model.classes_of(nouns)) & set(model.classes_of(verbs))
    assert "seldom" not in model.scorer.units.words.to_pylist()


def test_exceeding_broadcast_limit_preserves_classes_and_scores(spark, training):
    config = ClusteringConfig(classes=8, endings=8, steps=3, held_words=20, min_count=2)
    large_vocab_text = " ".join(random_words(random.Random(4), 5000) * 2)
    docs = make_documents(
        spark, enumerate([*training, large_vocab_text, "echo echo echo"])
    )
    broadcast_model = ClassModel.fit(docs, config)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {BROADCAST_ROWS_CONF[0]: "5", **no_coalesce_conf}):
        join_model = ClassModel.fit(docs, config)
    assert (
        broadcast_model.joined_classes is None
        and join_model.joined_classes.count() > 4096
    )
    words = ["unknown", "echo", *training[0].split(), *large_vocab_text.split()[:200]]
    assert join_model.classes_of(words) == broadcast_model.classes_of(words)
    actual, expected = (
        m.score(docs).orderBy("doc_id").collect() for m in (join_model, broadcast_model)
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_held_out_text_outscores_unigram_baseline_and_shuffled_text(spark, model):
    rng = random.Random(2)
    words = random_sentences(rng, 40).split()
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    rows = collect_by_key(
        model.score(make_documents(spark, enumerate(texts))), "doc_id"
    )
    assert rows[0].perplexity < 4 < rows[1].perplexity
    assert rows[0].score > rows[0].base_score == pytest.approx(rows[1].base_score)


def test_counts_and_scores_match_reference_implementation(spark, model, training):
    counts = Counter(
        token for text in training for token in [*split_words(text), END_TOKEN]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    texts = [*training[145:], "never SEEN never " + training[155]]
    docs = add_conflicting_columns(
        make_documents(spark, enumerate(texts)), "row", "score", "rare"
    )
    rows = collect_by_key(model.score(docs), "doc_id")
    assert model.train_tokens == counts.total()
    for doc_id, text in enumerate(texts):
        tokens, row = [*split_words(text), END_TOKEN], rows[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(word in counts for word in tokens),
        )
        log_counts = math.fsum(math.log10(counts[word] + 0.5) for word in tokens)
        assert row.base_score == pytest.approx(
            log_counts - len(tokens) * math.log10(smoothed_total)
        )
        classes = np.array([0, 0, *model.classes_of(tokens)])
        log_transitions = model.scorer.log_transitions[
            classes[:-2], classes[1:-1], classes[2:]
        ]
        log_masses = model.scorer.log_class_masses[classes[2:]]
        assert row.score == pytest.approx(
            log_counts + log_transitions.sum() - log_masses.sum()
        )


def test_word_count_lookup_matches_only_stored_words():
    words = [
        END_TOKEN,
        "é",
        "a\x00",
        "a",
        "x" * 5000,
        *set(random_words(random.Random(3), 2000)),
    ]
    counts = {word: count for count, word in enumerate(words[::2], 1)}
    count_lookup = WordCounts(pa.array(counts), np.array(list(counts.values())))
    query_words = pa.array(["before the slice", *words])[1:]
    assert count_lookup.of(query_words).tolist() == [
        counts.get(word, 0) for word in words
    ]


def test_hash_collision_never_returns_count_of_another_word(monkeypatch):
    def hash_by_length(words: pa.Array) -> np.ndarray:
        return np.array([len(word) for word in words.to_pylist()], np.uint64)

    monkeypatch.setattr("cohortline.llm.kernels.tokens.whole_hashes", hash_by_length)
    count_lookup = WordCounts(pa.array(["cat", "dog"]), np.array([5, 7]))
    assert count_lookup.of(pa.array(["owl", "dog", "cat", "mouse"])).tolist() == [
        0,
        0,
        5,
        0,
    ]
    code_lookup = WordCodes(Units(pa.array(["cat", "dog"]), 1), np.array([5, 7, 9]))
    assert code_lookup.of(
        pa.array(["owl", "dog", "cat"]), pa.record_batch({})
    ).tolist() == [9, 7, 5]


def test_next_token_probabilities_sum_to_one(model):
    scorer = model.scorer
    words, counts = zip(*model.vocabulary.select("word", "count").collect())
    oov_classes = sorted(set(scorer.classes[len(scorer.units.words) :]))
    classes = [*model.classes_of(list(words)), *oov_classes]
    emission_probs = (
        np.pad(counts, (0, len(oov_classes))) + 0.5
    ) / 10 ** scorer.log_class_masses[classes]
    assert 10 ** scorer.log_transitions[
        :, :, classes
    ] @ emission_probs == pytest.approx(1)


def test_scores_every_row_with_duplicate_or_null_id(spark, model, training):
    scored_df = model.score(
        make_documents(spark, [(1, training[155])] * 2 + [(None, training[155])])
    )
    first, *others = scored_df.drop("doc_id").collect()
    assert others == [pytest.approx(first)] * 2


def test_model_trained_on_empty_corpus_scores_all_tokens_as_unknown(spark):
    empty_df = make_documents(spark, [])
    model = ClassModel.fit(empty_df, CLUSTERING_CONFIG)
    assert model.score(empty_df).collect() == []
    [row] = model.score(make_documents(spark, [(1, "some words")])).collect()
    assert (row.n_tokens, row.n_known) == (3, 0) and -10 < row.score < 0
