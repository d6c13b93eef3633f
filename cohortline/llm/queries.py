"""Report queries that run each operator with its production parameters on a folder's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from cohortline.llm.class_model import ClassModel
from cohortline.llm.corpus import in_fold, read_table, fill_null_text
from cohortline.llm.decontamination import (
    split_question_answer,
    find_leaks,
    flag_contamination,
)
from cohortline.llm.mixing import Mixture, TemperedTarget, annotate_documents
from cohortline.llm.near_duplicates import near_duplicate_groups
from cohortline.llm.personal_data import find_personal_data
from cohortline.llm.repeated_lines import drop_repeated_lines
from cohortline.llm.toxicity import ToxicityModel
from cohortline.llm.url_rules import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    create_rule_table,
)
from cohortline.llm.warc import Archive
from cohortline.sources.scratch import new_scratch_path

SITE_RULES = (
    UrlRule("net/", BLOCK, priority=1),
    UrlRule("example.net/en/", ALLOW, priority=1),
    UrlRule("example.com/de/", BLOCK, priority=1),
    UrlRule("org/fr/", ALLOW, priority=1),
)
# Hosts containing one of these words are blocked unless a site rule matches.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
# PII kinds that get their own count column.
COUNTED_KINDS = ("email", "ip", "card", "phone")
# Each pair is (number of folds, fold held out from training).
LANGUAGE_HOLDOUT = (5, 1)
TOXICITY_HOLDOUT = (4, 2)
TOXICITY_THRESHOLD = 0.3
MIXING_TARGETS = {
    "topic": TemperedTarget(0.9),
    "lang": TemperedTarget(0.7),
    "source": TemperedTarget(0.5),
}
MIXING_BUDGET = 0.5


def fit_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the toxicity model on a folder's labelled documents, excluding the held-out fold."""
    labels = read_table(spark, folder, "labels").where(~in_fold(*TOXICITY_HOLDOUT))
    return ToxicityModel.fit(read_table(spark, folder, "documents"), labels)


def sample_mixture(docs: DataFrame) -> DataFrame:
    """Add topic, token count, sampling probability and selection flag using the default targets."""
    annotated = annotate_documents(docs)
    return Mixture.calibrate(annotated, MIXING_TARGETS, MIXING_BUDGET).draw(annotated)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a class trigram model trained on four of the five folds."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    model = ClassModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict and matched ``pattern``, copied to ``rule`` for site rules."""
    word_rules = (UrlRule(f"*^{word}^*", BLOCK) for word in BLOCKED_HOST_WORDS)
    rules = create_rule_table(spark, [*SITE_RULES, *word_rules])
    verdicts = apply_url_rules(read_table(spark, folder, "pages"), rules)
    pattern = col("pattern")
    site_rule = when(pattern.isin([rule.pattern for rule in SITE_RULES]), pattern)
    return verdicts.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict", "pattern"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for ``COUNTED_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a WARC archive in the shared scratch folder and read them back."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.write(read_table(spark, folder, "pages"))
    return archive.pages().select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated probability and selection flag for a 50% token budget."""
    sampled = sample_mixture(read_table(spark, folder, "documents"))
    return sampled.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains ``benchmark`` items and report its most complete leak."""
    docs = read_table(spark, folder, "documents")
    items = split_question_answer(read_table(spark, folder, "benchmark"))
    return flag_contamination(docs, find_leaks(docs, items))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents and report per-document counts and text hashes."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_lines",
        size("dropped").cast("long").alias("n_dropped"),
        sha2(fill_null_text(), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = read_table(spark, folder, "documents")
    scored = fit_toxicity(spark, folder).score(docs, TOXICITY_THRESHOLD)
    held_out = in_fold(*TOXICITY_HOLDOUT).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")
