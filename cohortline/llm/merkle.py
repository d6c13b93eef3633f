"""Merkle tree fingerprints for detecting identical documents and locating edits.

The tree has four levels: root, sections, paragraphs (lines) and sentences (the leaves). Sections
use content-defined chunking: a section ends after an empty paragraph or after one in eight others,
selected by hash, so inserting a paragraph changes its own section without shifting the rest. Each
node's hash is the SHA-256 of its level name and its children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from cohortline.llm.corpus import let

_SENTENCE_BOUNDARY = "(?<=[.!?] )"
_SECTION_BOUNDARY_DIGIT = "1"


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text, treating null as the empty string.

    Returns a struct of ``hash`` and ``sections``. Each section has a ``hash``, the zero-based index
    of its ``first`` paragraph, and ``paragraphs``, each with a ``hash`` and ``leaves``.
    """
    paragraphs = transform(split(coalesce(text, lit("")), "\n"), _paragraph_node)
    return let(
        let(paragraphs, _section_nodes),
        lambda sections: struct(
            _node_hash("root", sections["hash"]), sections.alias("sections")
        ),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree`` and its root hash as ``fingerprint``."""
    with_trees = docs.withColumn("tree", merkle_tree(col("text")))
    return with_trees.withColumn("fingerprint", col("tree.hash"))


def dice_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient over roots and distinct leaves. Only identical texts score 1."""

    def dice(left: Column, right: Column) -> Column:
        return 2 * size(array_intersect(left, right)) / (size(left) + size(right))

    node_sets = array(_root_and_leaves(tree), _root_and_leaves(other))
    similarity = let(node_sets, lambda nodes: dice(nodes[0], nodes[1]))
    return when(tree["hash"] == other["hash"], 1.0).otherwise(similarity)


def first_difference(tree: Column, other: Column) -> Column:
    """Return the index of the first paragraph where two trees differ, or null if they are equal."""

    def find_in_section(index: Column) -> Column:
        left = get(tree["sections"], index)
        right = get(other["sections"], index)
        offset = _first_mismatch_index(
            left["paragraphs"]["hash"], right["paragraphs"]["hash"]
        )
        return coalesce(left["first"], right["first"]) + zeroifnull(offset)

    return let(
        _first_mismatch_index(tree["sections"]["hash"], other["sections"]["hash"]),
        find_in_section,
    )


def locate_edits(versions: DataFrame) -> DataFrame:
    """Compute a paragraph-level diff between the ``old`` and ``new`` trees of each ``doc_id``.

    Returns ``doc_id``, ``change`` ("removed" or "added") and the ``paragraph`` index within its own
    version. Matching roots and sections are skipped, and moved text does not count as an edit.
    A null tree has no paragraphs. Rows with the same id are compared as one document.
    """
    sides = create_map(lit("removed"), "old.sections", lit("added"), "new.sections")
    sections = (
        versions.where(~col("old.hash").eqNullSafe(col("new.hash")))
        .select("doc_id", explode(sides).alias("change", "sections"))
        .select("doc_id", "change", inline("sections"))
    )
    paragraphs = (
        _find_unmatched_nodes(sections, "first")
        .select(
            "doc_id",
            "change",
            "first",
            posexplode("paragraphs.hash").alias("step", "hash"),
        )
        .withColumn("paragraph", col("first") + col("step"))
    )
    return _find_unmatched_nodes(paragraphs, "paragraph").select(
        "doc_id", "change", "paragraph"
    )


def _find_unmatched_nodes(nodes: DataFrame, position_col: str) -> DataFrame:
    """Match the n-th occurrence of each hash across versions and return the unmatched nodes."""
    hash_window = Window.partitionBy("doc_id", "hash")
    version_window = Window.partitionBy("doc_id", "hash", "change")
    other_count = count("*").over(hash_window) - count("*").over(version_window)
    is_unmatched = row_number().over(version_window.orderBy(position_col)) > other_count
    return nodes.withColumn("spare", is_unmatched).where("spare")


def _node_hash(level: str, children: Column) -> Column:
    return sha2(concat_ws(":", lit(level), children), 256).alias("hash")


def _paragraph_node(text: Column) -> Column:
    leaves = transform(
        split(text, _SENTENCE_BOUNDARY), lambda part: _node_hash("sentence", part)
    )
    return let(
        leaves,
        lambda hashes: struct(_node_hash("paragraph", hashes), hashes.alias("leaves")),
    )


def _section_nodes(paragraphs: Column) -> Column:
    empty_hash = _node_hash("paragraph", _node_hash("sentence", lit("")))

    def is_boundary(index: Column) -> Column:
        prev_hash = get(paragraphs, index - 1)["hash"]
        ends_section = (prev_hash == empty_hash) | (
            substring(prev_hash, 1, 1) <= _SECTION_BOUNDARY_DIGIT
        )
        return (index == 0) | (index == size(paragraphs)) | ends_section

    def build_section(start: Column, end: Column) -> Column:
        return let(
            F.slice(paragraphs, start + 1, end - start),
            lambda children: struct(
                _node_hash("section", children["hash"]),
                start.alias("first"),
                children.alias("paragraphs"),
            ),
        )

    def split_sections(boundaries: Column) -> Column:
        ends = F.slice(boundaries, 2, size(boundaries))
        return transform(ends, lambda end, index: build_section(boundaries[index], end))

    return let(
        F.filter(sequence(lit(0), size(paragraphs)), is_boundary), split_sections
    )


def _root_and_leaves(tree: Column) -> Column:
    leaves = flatten(flatten(tree["sections"]["paragraphs"])["leaves"])
    return array_union(array(tree["hash"]), leaves)


def _first_mismatch_index(left: Column, right: Column) -> Column:
    """Return the first index at which two arrays differ, or -1 if they are equal."""
    matches = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (array_position(matches, False) - 1).cast("int")
