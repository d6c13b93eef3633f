"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise
from unittest import mock

import pytest

from cohortline.llm import near_duplicates
from cohortline.llm.grouping import connected_components
from cohortline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.helpers import collect_by_key, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    table,
    add_conflicting_columns,
    split_words,
)


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(texts: dict[int, str | None]) -> dict[int, tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= 75 * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    }


def make_near_duplicate_texts() -> list[str | None]:
    """Generate near-threshold clusters, a transitive chain, shared boilerplate and boundary cases."""
    rng, texts = random.Random(7), []
    for size in (60, 60, 200):
        base, replacements = random_words(rng, size), random_words(rng, 2)
        for _ in range(50):
            positions = rng.sample(range(0, size, 6), rng.randint(1, size // 25))
            texts.append(
                [
                    rng.choice(replacements) if i in positions else base[i]
                    for i in range(size)
                ]
            )
    chain_words, boilerplate, boundary_words = (
        random_words(rng, size) for size in (700, 60, 44)
    )
    texts += [chain_words[start : start + 100] for start in range(0, 600, 13)]
    texts += [boilerplate + random_words(rng, rng.randint(7, 40)) for _ in range(120)]
    texts += [boundary_words, boundary_words[:34], boundary_words[11:]]
    corpus = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(("first_pivots", "broadcast_rows"), [(2, "1000000"), (0, "5")])
def test_groups_match_brute_force(spark, first_pivots, broadcast_rows):
    texts = dict(enumerate(make_near_duplicate_texts(), start=-20))
    docs = add_conflicting_columns(
        make_documents(spark, texts.items()), "size", "pivot", "component", "kept"
    )
    with (
        mock.patch.object(near_duplicates, "_FIRST_PIVOTS", first_pivots),
        mock.patch.object(near_duplicates, "_BLOCK_SHINGLES", 1000),
        settings(spark, {"spark.cohortline.broadcastRows": broadcast_rows}),
    ):
        assert collect_by_key(
            near_duplicate_groups(docs), "doc_id"
        ) == brute_force_groups(texts)


def test_large_groups_are_not_expanded_into_pairs(spark):
    rng = random.Random(8)
    base = random_words(rng, 150)
    boilerplate = random_words(rng, 80)
    duplicates = [[*base, *random_words(rng, 3)] for _ in range(600)]
    non_duplicates = [[*boilerplate, *random_words(rng, 20)] for _ in range(600)]
    docs = make_documents(spark, enumerate(map(" ".join, duplicates + non_duplicates)))

    def spy_on(func_name: str):
        return mock.patch.object(
            near_duplicates, func_name, wraps=getattr(near_duplicates, func_name)
        )

    with spy_on("_confirm") as pairs_spy, spy_on("_links_in_blocks") as blocks_spy:
        assert near_duplicate_groups(docs).where("kept").count() == 1 + 600
    assert pairs_spy.call_args.args[0].count() <= 2 * 1200
    assert blocks_spy.call_args.args[0].count() == 0


def test_deduplication_keeps_one_row_per_group(spark):
    text = "a b c d e f g"
    other_text = "h i j k l m n"
    rows = [
        (3, text),
        (1, text),
        (1, text),
        (2, other_text),
        (None, text),
        (5, ""),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(make_documents(spark, rows), "kept", "count")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "kept", "count"]
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        2,
        5,
        6,
        None,
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(9).sample(range(300), 300)
    edges_df = table(
        spark, [*pairwise(nodes), (500, 400), (7, 7)], "one long, other long"
    )
    expected = dict.fromkeys(range(1, 300), 0) | {500: 400}
    assert dict(connected_components(edges_df).collect()) == expected
