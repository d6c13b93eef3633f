"""Test detection of benchmark leaks injected into synthetic documents."""

from __future__ import annotations

import random

import pytest

from cohortline.llm.decontamination import (
    split_question_answer,
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    table,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("shard_bytes", [1 << 20, 12_000])
def test_finds_items_of_any_length_at_any_offset(spark, shard_bytes):
    rng = random.Random(3)
    vocabulary = random_words(rng, 400)

    def generate_text(n_words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n_words))

    items = [generate_text(rng.choice([6, 15, 40, 300])) for _ in range(40)]
    injected = {doc_id: rng.randrange(40) for doc_id in range(300)}
    texts = [
        f"{generate_text(i)} {items[item_id]} {generate_text(i % 7)}"
        for i, item_id in injected.items()
    ]
    docs = make_documents(
        spark,
        enumerate(
            [*texts, *(generate_text(500) for _ in range(100)), *EDGE_CASE_TEXTS]
        ),
    )
    benchmark = table(
        spark,
        [(item_id, text, None) for item_id, text in enumerate(items)],
        ITEMS_SCHEMA,
    )
    leaks = find_leaks(docs, benchmark, shard_bytes=shard_bytes)
    actual = leaks.select("document.doc_id", "item_id", "question_overlap").collect()
    assert sorted(actual) == [(*pair, 1.0) for pair in injected.items()]


def test_question_and_answer_overlap_determines_leak_type(spark):
    words = random_words(random.Random(4), 60, "abcdéñ")
    question, answer = " ".join(words), "forty two"
    cases = {
        f"{question}? {answer}": ("question_and_answer", 1.0, 1.0),
        "!! ".join(words).upper(): ("question", 1.0, 0.0),
        " ".join([*words[:20], "changed", *words[21:]]): ("question", 55 / 58, 0.0),
        " ".join(words[:31]): ("question", 0.5, 0.0),
        " ".join(words[20:33]): ("excerpt", 11 / 58, 0.0),
        " ".join(words[20:32]): (None, None, None),
        " ".join(reversed(words)): (None, None, None),
        answer: (None, None, None),
    }
    docs = make_documents(spark, enumerate(cases))
    items = split_question_answer(
        table(spark, [(1, f"{question}? {answer}")], "item_id long, text string")
    )
    rows = flag_contamination(docs, find_leaks(docs, items)).orderBy("doc_id").collect()
    actual = [(row.leak, row.question_overlap, row.answer_overlap) for row in rows]
    assert actual == list(cases.values())
    assert all(row.contaminated == (row.n_items == 1) == bool(row.leak) for row in rows)


def test_short_question_is_flagged_only_with_its_answer(spark):
    items = table(
        spark, [(1, "What is it?", "a blue whale"), (2, "is it", None)], ITEMS_SCHEMA
    )
    docs = make_documents(
        spark, enumerate(["so what is it then", "what is it: a blue whale"])
    )
    actual = (
        find_leaks(docs, items).select("document.doc_id", "item_id", "leak").collect()
    )
    assert actual == [(1, 1, "question_and_answer")]


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(spark):
    item = "which of these seven rivers is the longest one"
    rows = [(1, item), (1, item), (1, "clean"), (None, item), (None, "tidy"), (2, None)]
    docs = add_conflicting_columns(
        make_documents(spark, rows), "document", "found", "leak"
    )
    items = table(
        spark, [(None, item, None), (2, None, None), (3, "", "")] * 2, ITEMS_SCHEMA
    )
    leaks = find_leaks(docs, items)
    clean_docs = drop_contaminated(docs, leaks)
    assert clean_docs.columns == docs.columns
    assert {row.text for row in clean_docs.collect()} == {"clean", "tidy", None}
    flagged = flag_contamination(docs, leaks).collect()
    assert sorted(row.n_items for row in flagged) == [0, 0, 0, 1, 1, 1]


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert find_leaks(
        make_documents(spark, []), table(spark, [(1, "a b c", "d")], ITEMS_SCHEMA)
    ).isEmpty()
    assert find_leaks(
        make_documents(spark, [(1, "a b c")]), table(spark, [], ITEMS_SCHEMA)
    ).isEmpty()
