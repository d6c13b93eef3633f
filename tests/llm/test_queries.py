"""Tests for report queries on the sample corpus against SQL, brute force and held-out labels."""

from __future__ import annotations

import hashlib
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortline.llm import queries, statements
from cohortline.llm.corpus import with_small_arrow_batches
from tests.helpers import assert_same_rows, collect_by_key, settings
from tests.llm.corpora import split_words
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_personal_data import plain_spans


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
        (queries.deduplicated_lines, statements.DEDUPLICATED_LINES_SQL),
    ],
    ids=["urls", "archive", "lines"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{sample}/{name}.parquet").to_view(name)
        assert_same_rows(query(spark, sample), conn.sql(statement).to_arrow_table())


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    rows = queries.language_model_scores(spark, sample).collect()
    texts = read_column_by_id(sample, "documents", "text")
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1)
        assert row.n_tokens == len(split_words(texts[row.doc_id])) + 1
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_near_duplicates_match_brute_force(spark, sample):
    expected = brute_force_groups(read_column_by_id(sample, "documents", "text"))
    assert (
        collect_by_key(queries.near_duplicate_components(spark, sample), "doc_id")
        == expected
    )


def test_personal_data_spans_match_reference_patterns(spark, sample):
    texts = read_column_by_id(sample, "documents", "text")
    for row in queries.personal_data_spans(spark, sample).collect():
        spans = plain_spans(texts.pop(row.doc_id))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert row.spans.startswith(serialized_spans)
    assert not texts


def test_contamination_flags_only_documents_containing_benchmark_items(spark, sample):
    items = [
        text.lower() for text in read_column_by_id(sample, "benchmark", "text").values()
    ]
    texts = read_column_by_id(sample, "documents", "text")
    expected = {
        doc_id: any(item in text.lower() for item in items)
        for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_contamination(spark, sample).select(
        "doc_id", "contaminated"
    )
    assert dict(result_df.collect()) == expected and any(expected.values())


def test_toxicity_recall_and_precision_on_held_out_labels(spark, large):
    labels = read_column_by_id(large, "labels", "toxic")
    rows = queries.toxicity_scores(spark, large).where("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.9


def test_source_mixture_targets_half_of_tokens(spark, sample):
    token_fraction = F.sum(col("probability") * col("n_tokens")) / F.sum("n_tokens")
    assert queries.source_mixture(spark, sample).agg(token_fraction).first()[
        0
    ] == pytest.approx(0.5)


def test_uses_small_arrow_batches_unless_configured_in_session(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with settings(spark, {key: "9m"}):
        assert (
            with_small_arrow_batches(spark.range(1)).sparkSession.conf.get(key) == "9m"
        )
        spark.conf.unset(key)
        assert (
            with_small_arrow_batches(spark.range(1)).sparkSession.conf.get(key) == "4m"
        )
