"""Detect and remove training documents that contain benchmark items.

Items are loaded into a BM25 inverted index. Each document passage queries the index using
block-max WAND, and each item that scores above its threshold is verified by question and answer
overlap. Case and punctuation are ignored. The search runs map-side, so document text is never
shuffled. Benchmarks larger than ``shard_bytes`` are sharded, with one corpus scan per shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from cohortline.llm.corpus import with_small_arrow_batches, row_key, fill_null_text
from cohortline.llm.grouping import join_lookup, temp_column_name
from cohortline.llm.kernels.leaks import ItemIndex, MatchingConfig
from cohortline.operators.joins import broadcast_if_small
from cohortline.sources.scratch import snapshot

_LEAKS_SCHEMA = (
    "document struct<doc_id: long, text_hash: long>, item_id long, leak string, bm25 double, "
    "question_overlap double, answer_overlap double"
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per leaked item for each row of ``docs``, identified by its ``document`` key.

    ``items`` has an integer ``item_id`` and nullable ``question`` and ``answer`` columns.
    ``leak`` is "question_and_answer", "question", or "excerpt" if only a verbatim span of the
    item was found. The output also includes the ``bm25`` score, ``question_overlap`` and
    ``answer_overlap``; an overlap is null if that part has no words. Items are deduplicated, and
    those with fewer than ``config.min_words`` words, including empty ones, never match.
    """
    if config.overlap_words > config.stride_words:
        raise ValueError("passages cannot overlap by more than their stride")
    items = items.select(
        col("item_id").cast("long"),
        make_valid_utf8(fill_null_text("question")).alias("question"),
        make_valid_utf8(concat_ws(" ", "question", "answer")).alias("text"),
    ).distinct()
    [(total_bytes,)] = items.agg(F.sum(octet_length("text") + 16)).collect()
    num_shards = (total_bytes or 0) // shard_bytes + 1
    texts = docs.select(
        row_key().alias("document"), make_valid_utf8(fill_null_text()).alias("text")
    )

    def search_shard(shard_id: int) -> DataFrame:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        ).toArrow()
        index = ItemIndex(
            shard_items.sort_by([(name, "ascending") for name in items.columns]), config
        )
        return snapshot(
            with_small_arrow_batches(texts).mapInArrow(index.find, _LEAKS_SCHEMA),
            "leaks",
        )

    return reduce(DataFrame.union, map(search_shard, range(num_shards)))


def flag_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-overlap leak for each row.

    The leak columns are null for uncontaminated documents.
    """
    leak_cols = "question_overlap", "answer_overlap", "bm25", "leak", "item_id"
    summary = struct(
        count("*").alias("n_items"), F.max(struct(*leak_cols)).alias("fullest")
    )
    joined = join_lookup(
        docs, row_key(), leaks.distinct().groupBy("document").agg(summary), "found"
    )
    return joined.select(
        "doc_id",
        col("found").isNotNull().alias("contaminated"),
        zeroifnull("found.n_items").alias("n_items"),
        *(col("found.fullest")[name].alias(name) for name in reversed(leak_cols)),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that appear in ``leaks``, leaving the rest unchanged."""
    key_col = temp_column_name()
    contaminated_keys = broadcast_if_small(leaks.select(col("document").alias(key_col)))
    return docs.join(contaminated_keys, row_key() == col(key_col), "left_anti")


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a question and an answer at the last question mark."""
    question = regexp_extract("text", r"(?s)\A.*\?", 0)
    return items.select(
        "item_id",
        when(question == "", col("text")).otherwise(question).alias("question"),
        when(question != "", substring_index("text", "?", -1)).alias("answer"),
    )
