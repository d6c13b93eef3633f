"""From raw documents to a training mixture, in five stages of ``cohortline.llm``.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which also
contains ``labels`` and ``benchmark``. It returns the five columns of ``documents`` and drops any
others; the last stage adds ``topic``, ``n_tokens`` and ``probability``. Null text is treated as an
empty string, and nulls in other columns have no effect. Duplicate rows are removed during
near-deduplication. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cohortline.llm.corpus import read_table
from cohortline.llm.decontamination import (
    split_question_answer,
    drop_contaminated,
    find_leaks,
)
from cohortline.llm.near_duplicates import drop_near_duplicates
from cohortline.llm.queries import TOXICITY_THRESHOLD, sample_mixture, fit_toxicity
from cohortline.llm.repeated_lines import drop_repeated_lines
from cohortline.session import build_session
from cohortline.sources.scratch import replace_snapshot

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    toxicity = fit_toxicity(spark, sf_dir).probability()
    return docs.select(COLUMNS).where(toxicity < TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more documents. Documents that become empty are kept."""
    cleaned = drop_repeated_lines(docs.select(COLUMNS))
    n_chars = when(size("dropped") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    benchmark_items = split_question_answer(read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs.select(COLUMNS), find_leaks(docs, benchmark_items))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, rebalancing across sources, languages and topics.

    Documents with no tokens contribute nothing to the mixture and are excluded.
    """
    return sample_mixture(docs.select(COLUMNS)).where("selected").drop("selected")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace_snapshot(docs, stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the sampled documents")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
