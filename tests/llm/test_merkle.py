"""Test Merkle fingerprints against a reference implementation and verify edit locations."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql.functions import col

from cohortline.llm.merkle import (
    fingerprint_documents,
    first_difference,
    dice_similarity,
    locate_edits,
    merkle_tree,
)
from tests.helpers import collect_by_key, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    make_documents,
    table,
    add_conflicting_columns,
)

LINES = [f"Line {number}. It goes on {number}." for number in range(100)]
TEXT = "\n".join(LINES)


def root_of(text: str | None) -> str:
    def hash_node(*parts: str) -> str:
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        leaves = (
            hash_node("sentence", sentence)
            for sentence in re.split("(?<=[.!?] )", line)
        )
        sections[-1].append(hash_node("paragraph", *leaves))
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node(
        "root", *(hash_node("section", *section) for section in sections if section)
    )


def build_merkle_tree_pairs(spark, text_pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(text_pairs)]
    df = table(spark, rows, "doc_id long, old string, new string")
    return df.withColumns({name: merkle_tree(col(name)) for name in ("old", "new")})


def test_root_hashes_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        TEXT,
        TEXT,
        TEXT + "\n",
        "a. b",
        "a. \nb",
        "a. ",
        "a\n\nb",
        "x\n" * 50_000,
    ]
    docs = fingerprint_documents(
        add_conflicting_columns(make_documents(spark, enumerate(texts)), "tree", "hash")
    )
    fingerprints = [
        row.fingerprint
        for row in docs.orderBy("doc_id").select("fingerprint").collect()
    ]
    assert fingerprints == list(map(root_of, texts))
    assert len(set(fingerprints)) == len({text or "" for text in texts})
    assert_no_python_or_cross_join(get_physical_plan(docs))


def test_dice_similarity_and_first_difference(spark):
    cases = {
        (TEXT, TEXT): (1.0, None),
        (None, ""): (1.0, None),
        (TEXT, TEXT.replace("on 57.", "off.")): (2 * 199 / 402, 57),
        (TEXT, "\n".join(LINES[:50])): (2 * 100 / 302, 50),
        ("a\n", "a\n\nb"): (2 * 2 / 7, 2),
        ("One. Two. Three", "Four"): (0.0, 0),
    }
    trees = col("old"), col("new")
    result_df = build_merkle_tree_pairs(spark, cases).select(
        "doc_id", dice_similarity(*trees), first_difference(*trees)
    )
    assert [
        row[1:] for _, row in sorted(collect_by_key(result_df, "doc_id").items())
    ] == [*cases.values()]


def test_locates_edits_from_differing_subtrees(spark):
    edited_lines = [
        *LINES[:10],
        "New.",
        *LINES[10:40],
        *LINES[41:70],
        "Changed.",
        *LINES[71:],
        LINES[99],
    ]
    edits_df = locate_edits(
        build_merkle_tree_pairs(
            spark, [(TEXT, "\n".join(edited_lines)), (TEXT, TEXT), (None, "a")]
        )
    )
    assert sorted(edits_df.collect()) == [
        (0, "added", 10),
        (0, "added", 70),
        (0, "added", 100),
        (0, "removed", 40),
        (0, "removed", 70),
        (2, "added", 0),
        (2, "removed", 0),
    ]


def test_empty_corpus_produces_no_fingerprints(spark):
    assert fingerprint_documents(make_documents(spark, [])).collect() == []
