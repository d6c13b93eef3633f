"""Tests for line deduplication against exact counts, including after index inserts and deletes."""

from __future__ import annotations

import random
from collections import Counter

from cohortline.llm.repeated_lines import (
    LineIndex,
    drop_repeated_lines,
    restore_original_text,
)
from tests.helpers import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_ascii,
    table,
    add_conflicting_columns,
)


def normalize_line(line: str) -> str:
    return lower_ascii(line.strip(" \t\n\v\f\r"))


def reference_remove_repeated_lines(
    indexed_rows: list[tuple], rows: list[tuple], min_documents: int
) -> Counter:
    doc_lines = {
        (doc_id, normalize_line(line))
        for doc_id, text in indexed_rows
        for line in (text or "").split("\n")
    }
    doc_frequencies = Counter(
        key for doc_id, key in doc_lines if key and doc_id is not None
    )
    cleaned = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_frequencies[normalize_line(line)] < min_documents
        ]
        cleaned[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return cleaned


def outcome(cleaned_df) -> Counter:
    rows = cleaned_df.collect()
    return Counter(
        (row.doc_id, row.text, row.n_lines, len(row.dropped)) for row in rows
    )


def random_rows(count: int) -> list[tuple]:
    rng = random.Random(2)

    def generate_line() -> str:
        content = rng.choice(["line", "LINE", "É", "é"]) + str(
            int(rng.paretovariate(0.4))
        )
        return rng.choice([content, f" \t{content}\r", f"{content}\u00a0", "", " "])

    return [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 9))))
        for doc_id in range(count)
    ]


def test_line_deduplication_matches_reference_and_is_reversible(spark):
    rows = [
        *random_rows(200),
        *enumerate(EDGE_CASE_TEXTS, 500),
        (600, "line1\nown\n" * 40_000),
    ]
    rows += (
        [(700, "of one id")] * 5 + [(None, "of no id\nline1")] * 5 + [(700, "line1")]
    )
    docs = add_conflicting_columns(
        make_documents(spark, rows), "document", "dropped", "n_lines", "high"
    )
    cleaned_df = drop_repeated_lines(docs, min_documents=4)
    assert outcome(cleaned_df) == reference_remove_repeated_lines(rows, rows, 4)
    restored = cleaned_df.select("doc_id", restore_original_text()).collect()
    assert Counter(map(tuple, restored)) == Counter(rows)


def test_incremental_inserts_and_deletes_match_rebuilt_index(spark, tmp_path):
    rows = random_rows(200)
    docs = make_documents(spark, rows)
    initial_index = LineIndex.build(make_documents(spark, rows[:80]), min_documents=4)
    with settings(spark, {"spark.cohortline.broadcastRows": "5"}):
        index_after_insert = initial_index.insert(make_documents(spark, rows[60:]))
        assert outcome(
            index_after_insert.clean(docs)
        ) == reference_remove_repeated_lines(rows, rows, 4)

    index_after_insert.save(str(tmp_path))
    deleted_ids_df = table(
        spark, [(doc_id,) for doc_id in [*range(80, 250), 90, None]], "doc_id long"
    )
    index_after_delete = LineIndex.load(spark, str(tmp_path)).delete(deleted_ids_df)
    assert outcome(index_after_delete.clean(docs)) == reference_remove_repeated_lines(
        rows[:80], rows, 4
    )
    assert sorted(index_after_delete.filters.first().slots) == sorted(
        initial_index.filters.first().slots
    )


def test_index_adds_shards_on_overflow(spark):
    text = "\n".join(map(str, range(20_000)))
    rows = [(1, text), (2, f"{text}\nown")]
    index = LineIndex.build(make_documents(spark, []), min_documents=2).insert(
        make_documents(spark, rows)
    )
    assert index.shards == 3
    for broadcast_shards in (2, 3):
        cleaned_df = index.clean(make_documents(spark, rows), broadcast_shards)
        assert outcome(cleaned_df) == reference_remove_repeated_lines(rows, rows, 2)


def test_filters_above_broadcast_limit_are_not_collected(spark, monkeypatch):
    rows = [
        (doc_id, f"in every document\n{text}") for doc_id, text in random_rows(100)
    ] + [(None, None)]
    index = LineIndex.build(make_documents(spark, rows), min_documents=4)
    monkeypatch.setattr("cohortline.llm.repeated_lines._KEYS_PER_PROBE", 5)
    monkeypatch.setattr(index.filters, "collect", None)
    cleaned_df = index.clean(make_documents(spark, rows), broadcast_shards=0)
    assert outcome(cleaned_df) == reference_remove_repeated_lines(rows, rows, 4)


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents(spark, [])).collect() == []
