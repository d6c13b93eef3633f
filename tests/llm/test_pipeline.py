"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

import corpus_pipeline
from cohortline.sources.scratch import snapshot
from tests.helpers import get_physical_plan
from tests.llm.corpora import random_words, table, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_results(spark, docs, data_dir: str) -> dict[str, list]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        conflicting_df = add_conflicting_columns(
            docs, "score", "dropped", "kept", "topic", "selected"
        )
        docs = snapshot(stage(spark, conflicting_df, data_dir), name)
        assert docs.dtypes[:5] == table(spark, [], DOCUMENTS_SCHEMA).dtypes
        assert len(docs.columns) == 5 or name == "mixing"
        results[name] = docs.collect()
    return results


def test_each_stage_removes_expected_content(spark, sample):
    rng = random.Random(11)
    texts = {i: " ".join(random_words(rng, 80, "0123456789")) for i in range(40)}
    original_texts = dict(texts)
    texts |= {i: f"{texts[i]}\nShared footer" for i in range(10)}
    # Synthetic insults to trigger the toxicity filter.
    texts[40] = "you stupid idiot, you pathetic worthless moron, you disgusting loser"
    texts[41] = f"{texts[20]} and more"
    benchmark_text = pq.read_table(f"{sample}/benchmark.parquet")["text"][0].as_py()
    texts[42] = " ".join([*random_words(rng, 80, "0123456789"), benchmark_text])
    rows = [
        (doc_id, text, "en", f"source{doc_id % 3}", len(text))
        for doc_id, text in texts.items()
    ]
    rows += [rows[30], (43, None, None, None, None), (None, "", "en", None, 0)]

    results = collect_stage_results(spark, table(spark, rows, DOCUMENTS_SCHEMA), sample)
    expected_ids = [row[0] for row in rows]
    for name, removed_ids in (
        ("toxicity", [40]),
        ("near_dedup", [30, 41]),
        ("decontamination", [42]),
    ):
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert sorted((row.doc_id for row in results[name]), key=str) == sorted(
            expected_ids, key=str
        )
    cleaned = {row.doc_id: (row.text, row.n_chars) for row in results["line_dedup"]}
    assert all(
        cleaned[doc_id] == (text, len(text)) for doc_id, text in original_texts.items()
    )
    assert 10 < len(results["mixing"]) < 32


def test_mixing_stage_evaluates_annotation_udf_once_when_sampling(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    assert (
        get_physical_plan(corpus_pipeline.mix_sources(spark, docs, sample)).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_handles_empty_input(spark, sample):
    assert not any(
        collect_stage_results(
            spark, table(spark, [], DOCUMENTS_SCHEMA), sample
        ).values()
    )


def test_pipeline_keeps_about_half_of_sample_corpus(spark, sample):
    ids = [row.doc_id for row in corpus_pipeline.run(spark, sample).collect()]
    assert 300 < len(set(ids)) == len(ids) < 500
