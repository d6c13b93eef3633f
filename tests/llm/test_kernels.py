"""Test the array kernels against pure-Python reference implementations."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortline.llm.kernels import cuckoo, exchange
from cohortline.llm.kernels.archives import coalesce_ranges
from cohortline.llm.kernels.arrays import RaggedArray, slice_batches
from cohortline.llm.kernels.characters import character_ngrams
from cohortline.llm.kernels.logistic import fit_logistic, sigmoid
from cohortline.llm.kernels.retrieval import B, K1, InvertedIndex
from cohortline.llm.kernels.tokens import END_TOKEN, tokenize
from cohortline.llm.kernels.words import (
    ngrams,
    hash_alphanumeric_tokens,
    mix64,
    hash_whitespace_tokens,
)
from tests.llm.corpora import split_words

TEXTS = st.lists(
    st.text("aAbÉé\x00\U0001f600\u00a0.  \n\x0b", max_size=60), min_size=1, max_size=6
)


def split(ragged: RaggedArray) -> list[list]:
    return [part.tolist() for part in np.split(ragged.values, ragged.bounds[1:-1])]


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_hashes_match_iff_ngrams_are_equal(texts, size):
    pairs = set()
    for text, hashes in zip(
        texts, split(ngrams(hash_whitespace_tokens(pa.array(texts)), size)), strict=True
    ):
        words = split_words(text)
        starts = range(max(len(words) - size + 1, bool(words)))
        pairs.update(
            zip((tuple(words[i : i + size]) for i in starts), hashes, strict=True)
        )
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({ngram_hash for _, ngram_hash in pairs})
    )


@given(TEXTS)
@settings(deadline=None)
def test_tokenize_splits_words_and_appends_end_token(texts):
    vocabulary, tokens = tokenize(pa.array(["skipped", *texts])[1:])
    actual = [
        [vocabulary[token_id].as_py() for token_id in token_ids]
        for token_ids in split(tokens)
    ]
    assert actual == [[*split_words(text), END_TOKEN] for text in texts]


@given(TEXTS)
@settings(deadline=None)
def test_character_ngrams_are_independent_of_adjacent_texts(texts):
    unbatched = [
        character_ngrams(pa.array([text]), (3, 5)).values.tolist() for text in texts
    ]
    assert split(character_ngrams(pa.array(texts), (3, 5))) == unbatched


def test_alphanumeric_token_hashes_ignore_case_and_punctuation():
    raw, normalized = split(
        hash_alphanumeric_tokens(
            pa.array(["«ÑANDÚ»,\u00a0“B12”—it's!!", "ñandú b12 it s"])
        )
    )
    assert raw == normalized and len(normalized) == 4


def test_slice_batches_preserves_rows_and_limits_size():
    texts = ["a" * size for size in (0, 500, 10, 10, 5000, 0, 300, 300, 300)]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 600)
    ]
    assert sum(batches, []) == texts
    assert all(sum(map(len, batch[1:])) <= 600 for batch in batches)


def test_cuckoo_filter_membership_after_add_and_remove():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 115_000)
    present, removed, absent = np.split(keys, [10_000, 15_000])
    filters = cuckoo.empty_filter(1)
    assert cuckoo.add(filters[0], keys[:15_000])
    cuckoo.remove(filters[0], removed)
    hit_rates = [
        cuckoo.contains(filters, 0, subset).mean()
        for subset in (present, removed, absent)
    ]
    assert hit_rates[0] == 1 and max(hit_rates[1:]) < 1e-3
    assert not cuckoo.add(filters[0], absent[:10_000])


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_block_max_wand_matches_exhaustive_scoring(block_size):
    rng = random.Random(block_size)

    def generate_terms(max_terms: int) -> list[int]:
        return [
            int(rng.paretovariate(0.5)) % 300 for _ in range(rng.randint(0, max_terms))
        ]

    items = [generate_terms(25) for _ in range(150)]
    queries = [set(generate_terms(60)) for _ in range(120)]
    min_matches = [rng.randint(1, 8) for _ in items]
    term_hashes = mix64(np.array(sum(items, []), np.uint64))
    index = InvertedIndex(
        RaggedArray.sized(term_hashes, list(map(len, items))),
        np.array(min_matches),
        block_size,
    )
    query_terms = [
        (query_id, term) for query_id, query in enumerate(queries) for term in query
    ]
    positions, known_terms = index.known(
        mix64(np.array([term for _, term in query_terms], np.uint64))
    )
    hits = index.search(
        np.array([query_id for query_id, _ in query_terms])[positions], known_terms
    )

    doc_freq = Counter(term for item in items for term in set(item))
    expected = {}
    for item_id, item in enumerate(items):
        length_norm = K1 * (1 - B + B * len(item) * len(items) / len(term_hashes))
        weights = {
            term: math.log(
                1 + (len(items) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (term_freq * (K1 + 1) / (term_freq + length_norm))
            for term, term_freq in Counter(item).items()
        }
        threshold = sum(sorted(weights.values())[: min_matches[item_id]])
        for query_id, query in enumerate(queries):
            score = sum(weights.get(term, 0) for term in query)
            if item and score >= threshold * (1 - 1e-9):
                expected[query_id, item_id] = score
    assert 100 < len(hits) == len(expected)
    assert {
        (query_id, item_id): score for query_id, item_id, score in hits
    } == pytest.approx(expected)


def test_exchange_move_maximizes_log_likelihood():
    rng = np.random.default_rng(3)
    n_units = 12
    n_classes = 4
    tokens = rng.choice(n_units, 600, p=rng.dirichlet(np.ones(n_units)))
    bigram_counts = np.zeros((n_units, n_units), np.int64)
    np.add.at(bigram_counts, (tokens, np.roll(tokens, -1)), 1)
    classes = np.append(0, rng.integers(1, n_classes, n_units - 1))

    def count_class_bigrams(assignment: np.ndarray) -> np.ndarray:
        membership = np.eye(n_classes)[assignment]
        return membership.T @ bigram_counts @ membership

    blocks = exchange.BlockLayout(np.arange(n_units), n_units)
    batches = list(
        exchange.count_neighbours(blocks, [np.stack([tokens, np.roll(tokens, -1)])])
    )
    [sparse_counts] = exchange.class_bigrams(blocks, classes, n_classes, batches)
    assert np.array_equal(
        np.bincount(*sparse_counts.columns, n_classes**2),
        count_class_bigrams(classes).ravel(),
    )
    best_classes = classes.copy()
    for moves in exchange.best_moves(
        blocks, classes, count_class_bigrams(classes), batches
    ):
        best_classes[moves["unit"].to_numpy()] = moves["best"].to_numpy()
    for unit in range(1, n_units):
        if bigram_counts[unit].any():
            candidates = (
                np.where(np.arange(n_units) == unit, class_id, classes)
                for class_id in range(n_classes)
            )
            log_likelihoods = [
                exchange.log_likelihood(count_class_bigrams(assignment))
                for assignment in candidates
            ]
            assert log_likelihoods[best_classes[unit]] == pytest.approx(
                max(log_likelihoods[1:])
            )


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(5)
    true_weights = np.array([2.0, -1.0, 0.0, -0.5])
    values = rng.normal(size=(20_000, 3))
    labels = rng.random(len(values)) < sigmoid(
        values @ true_weights[:3] + true_weights[3]
    )
    features = RaggedArray.sized(
        np.tile(np.arange(3), len(values)), np.full(len(values), 3)
    )
    assert fit_logistic(features, values.ravel(), labels, 3, 1.0) == pytest.approx(
        true_weights, abs=0.1
    )


def test_coalesces_nearby_ranges_up_to_max_read_size():
    spans = [(0, 10), (10, 10), (25, 10), (41, 10), (51, 90), (141, 1), (142, 500)]
    entries = [{"offset": offset, "length": length} for offset, length in spans]
    reads = [
        [entry["offset"] for entry in group]
        for group in coalesce_ranges(entries, 5, 100)
    ]
    assert reads == [[0, 10, 25], [41, 51], [141], [142]]


def test_kernels_do_not_import_other_library_modules(pytestconfig):
    for path in (pytestconfig.rootpath / "cohortline/llm/kernels").glob("*.py"):
        assert not re.search(
            r"(from|import) cohortline(?!\.llm\.kernels)", path.read_text()
        )
