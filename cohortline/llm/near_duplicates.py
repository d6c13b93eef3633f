"""Near-duplicate detection using MinHash LSH with tensored banding.

Each document gets two collections of half keys. Every pairing of one half key from each collection
forms its key in one hash table. By default, 120 minhashes yield 400 tables, where standard banding
needs 2,400. The false negative rate is 1 in 29,000 at Jaccard similarity 0.75 and 1 in 850,000 at
0.8. Every match is verified against the full sets of 64-bit shingle hashes.

Buckets are never expanded into all pairs. Identical sets are deduplicated, and each bucket member
is compared with the bucket's pivot, the member whose half keys are most frequent. This resolves
clusters of duplicates in linear time. Documents that still share a bucket with another connected
component go through an exact prefix filter, which prunes those that only share boilerplate. The
remaining candidates are compared in blocks of bounded size, which emit only the edges that merge
two components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    nullifzero,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from cohortline.llm.corpus import select_id_and_text, with_small_arrow_batches
from cohortline.llm.grouping import (
    connected_components,
    aggregate_by_key,
    temp_column_name,
)
from cohortline.llm.kernels import minhash
from cohortline.operators.joins import KeySet, broadcast_if_small
from cohortline.sources.scratch import snapshot

# Pivots compared per document in the first pass. The exact prefix filter handles the rest.
_FIRST_PIVOTS = 2
_COPY_SALTS = 8
# A task's cost is the number of sets in its two blocks times their shingles, so both are bounded.
_BLOCK_SETS, _BLOCK_SHINGLES = 256, 1 << 17


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH settings. ``percent`` is the minimum shingle Jaccard similarity for a match."""

    shingle_words: int = 5
    percent: int = 75
    collection_size: int = 20
    half_key_hashes: int = 3


def near_duplicate_groups(
    docs: DataFrame, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than the
    shingle size becomes a single shingle. Each connected component is identified by its smallest
    id, and that document is kept. Rows with no words or a null id match nothing and are kept. Rows
    with the same id count as one document, which matches whenever any of its texts does.
    """
    texts = with_small_arrow_batches(select_id_and_text(docs))
    n_half_keys = 2 * config.collection_size
    sketch_fn = partial(
        minhash.sketches, config.shingle_words, n_half_keys, config.half_key_hashes
    )
    schema = "doc_id long, size long, digest struct<high: long, low: long>, half_keys array<long>"
    sketches = snapshot(texts.mapInArrow(sketch_fn, schema), "sketches")

    valid_sketches = sketches.where("size > 0 AND doc_id IS NOT NULL")
    distinct = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), first("half_keys").alias("half_keys")
    )
    pivot_pairs = snapshot(
        _build_pivot_pairs(_assign_buckets(distinct, config.collection_size)), "stars"
    )
    edges = _find_similar_pairs(texts, pivot_pairs, config).union(
        _copies(valid_sketches)
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Keep one full row per near-duplicate group, also deduplicating rows with the same id."""
    groups = near_duplicate_groups(docs, config).where("doc_id IS NOT NULL")
    duplicate_ids = (
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    duplicate_ids = snapshot(duplicate_ids, "duplicate_ids")
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicate_ids.where("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs.select(docs["*"])
    rank = temp_column_name()
    window = Window.partitionBy("doc_id").orderBy(xxhash64(to_json(struct("*"))))
    ranked = (
        KeySet.of(repeated_ids).keep(docs).withColumn(rank, row_number().over(window))
    )
    return unique_docs.select(docs["*"]).unionByName(
        ranked.where(col(rank) == 1).drop(rank)
    )


def _copies(sketches: DataFrame) -> DataFrame:
    """Pair documents that have identical shingle sets with the smallest id among them.

    Duplicate rows compress so well that adaptive query execution, which splits partitions by byte
    size, underestimates the skew. The join is therefore also salted.
    """
    canonical = aggregate_by_key(
        sketches, "digest", F.min("doc_id").alias("pivot")
    ).where("rows > 1")
    replicated = canonical.withColumn("salt", explode(lit(list(range(_COPY_SALTS)))))
    salted = sketches.withColumn("salt", pmod(F.hash("doc_id"), lit(_COPY_SALTS)))
    return salted.join(replicated, ["digest", "salt"]).select("doc_id", "pivot")


def _assign_buckets(sketches: DataFrame, collection_size: int) -> DataFrame:
    """Assign documents to LSH buckets, using only half keys shared with another document."""
    half_keys = sketches.select(
        "doc_id", posexplode("half_keys").alias("number", "key")
    )
    half_keys = half_keys.select(
        "doc_id",
        (col("number") < collection_size).alias("is_left"),
        xxhash64("number", "key").alias("key"),
    )
    is_left, key = col("is_left"), col("key")
    shared_keys = (
        half_keys.join(aggregate_by_key(half_keys, "key").where("rows > 1"), "key")
        .groupBy("doc_id")
        .agg(
            F.sum("rows").alias("centrality"),
            collect_list(when(is_left, key)).alias("left"),
            collect_list(when(~is_left, key)).alias("right"),
        )
    )
    return (
        snapshot(shared_keys.where("size(left) > 0 AND size(right) > 0"), "half_keys")
        .withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
        .select("doc_id", "centrality", xxhash64("left", "right").alias("bucket"))
    )


def _build_pivot_pairs(buckets: DataFrame) -> DataFrame:
    """Return document-pivot pairs with their shared ``tables`` count and ``largest`` bucket size."""
    rank = col("centrality").cast("decimal(15, 0)") * expr("1e20BD") - col("doc_id")
    pivots = aggregate_by_key(buckets, "bucket", max_by("doc_id", rank).alias("pivot"))
    return (
        buckets.join(pivots.where("rows > 1"), "bucket")
        .where("doc_id != pivot")
        .groupBy("doc_id", "pivot")
        .agg(count("*").alias("tables"), F.max("rows").alias("largest"))
    )


def _find_similar_pairs(
    texts: DataFrame, pivot_pairs: DataFrame, config: LshConfig
) -> DataFrame:
    """Return id pairs that connect all similar documents sharing a bucket."""
    candidates = (
        KeySet.of(snapshot(_distinct_endpoints(pivot_pairs), "candidates"))
        .keep(texts)
        .distinct()
    )
    shingled = candidates.mapInArrow(
        partial(minhash.shingle_sets, config.shingle_words),
        "doc_id long, shingles array<long>",
    )
    shingle_sets = snapshot(
        shingled.withColumn("set_id", monotonically_increasing_id()), "shingles"
    )

    window = Window.partitionBy("doc_id").orderBy(desc("tables"), "pivot")
    pivot_pairs = pivot_pairs.withColumn(
        "tried", row_number().over(window) <= _FIRST_PIVOTS
    )
    top_pairs = pivot_pairs.where("tried").select("doc_id", "pivot")
    components = connected_components(_confirm(top_pairs, shingle_sets, config.percent))

    def with_component(df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        joined = df.join(components.toDF(node_col, output_col), node_col, "left")
        return joined.withColumn(output_col, coalesce(output_col, node_col))

    pending = pivot_pairs.where("NOT tried OR largest > 2")
    cross_component = with_component(
        with_component(pending, "doc_id", "own"), "pivot", "other"
    ).where("own != other")
    unresolved = pivot_pairs.join(
        aggregate_by_key(cross_component, "pivot"), "pivot", "left_semi"
    )
    unresolved_ids = snapshot(
        with_component(_distinct_endpoints(unresolved), "doc_id", "component"),
        "unsettled",
    )
    groups = _prefix_filter_groups(
        shingle_sets.join(broadcast_if_small(unresolved_ids), "doc_id"), config.percent
    )
    return components.union(
        _links_in_blocks(snapshot(groups, "groups"), shingle_sets, config.percent)
    )


def _distinct_endpoints(pivot_pairs: DataFrame) -> DataFrame:
    return pivot_pairs.select(
        explode(array("doc_id", "pivot")).alias("doc_id")
    ).distinct()


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold_pct: int
) -> Column:
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def _confirm(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    def size(shingles: Column | str) -> Column:
        return F.size(shingles).cast("long")

    shingles = shingle_sets.select("doc_id", "shingles")
    overlap = size(array_intersect("of_one", "of_other"))
    return (
        pairs.toDF("one", "other")
        .join(shingles.toDF("one", "of_one"), "one")
        .join(shingles.toDF("other", "of_other"), "other")
        .where(
            _meets_jaccard_threshold(
                overlap, size("of_one"), size("of_other"), threshold_pct
            )
        )
        .select("one", "other")
    )


def _prefix_filter_groups(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Build candidate groups by prefix filtering (Xiao et al., 2008).

    Any two similar sets from different components share a group. With shingles ordered from rare
    to frequent, the overlap of two sets is bounded by the number of shingles from their first
    shared one onward, its ``reach``. A shingle is pruned from a set if that bound misses the
    threshold even against the smallest candidate. The sets that retain a shingle are assigned to
    the ``group`` of the largest component among them.
    """
    size, max_overlap = col("size"), col("reach")
    occurrences = shingle_sets.select(
        "set_id",
        "component",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("rows"), "shingle")
    prefixes = (
        occurrences.join(
            aggregate_by_key(occurrences, "shingle").where("rows > 1"), "shingle"
        )
        .withColumn("reach", row_number().over(frequency_window).cast("long"))
        .where(100 * max_overlap >= threshold_pct * size)
    )
    prefixes = snapshot(prefixes.drop("rows"), "prefixes")

    index_prefixes = prefixes.where(
        _meets_jaccard_threshold(max_overlap, size, size, threshold_pct)
    )
    min_sizes = aggregate_by_key(
        index_prefixes, "shingle", F.min("size").alias("smallest")
    ).drop("rows")
    candidates = prefixes.join(min_sizes, "shingle")
    candidates = snapshot(
        candidates.where(
            _meets_jaccard_threshold(max_overlap, size, col("smallest"), threshold_pct)
        ),
        "prefixes",
    )
    counts = candidates.groupBy("shingle", "component").count()
    largest = F.min(struct(-col("count"), "component"))["component"].alias("group")
    cross_component = candidates.join(
        aggregate_by_key(counts, "shingle", largest).where("rows > 1"), "shingle"
    )
    return cross_component.select("group", "set_id", "component", "size").distinct()


def _links_in_blocks(
    groups: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Find edges between components by comparing pairs of blocks within each group.

    Sets from outside the group's own component fill the first (outer) blocks, and each of those is
    compared with every block. Two blocks from the group's own component are never paired.
    """
    is_outer = col("component") != col("group")
    n_outer = col("outer")
    n_inner = col("inner")
    block = col("block")

    def count_blocks(condition: Column) -> Column:
        n_shingles = F.sum(when(condition, col("size")))
        return ceil(
            greatest(count_if(condition) / _BLOCK_SETS, n_shingles / _BLOCK_SHINGLES)
        )

    block_counts = count_blocks(is_outer).alias("outer"), count_blocks(~is_outer).alias(
        "inner"
    )
    set_hash = xxhash64("set_id")
    paired_blocks = sequence(
        lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    assignments = (
        groups.join(aggregate_by_key(groups, "group", *block_counts), "group")
        .withColumn("block", when(is_outer, pmod(set_hash, n_outer)))
        .withColumn(
            "block", coalesce(block, n_outer + pmod(set_hash, nullifzero(n_inner)))
        )
        .withColumn("partner", explode(paired_blocks))
        .withColumn("pair", sort_array(array(block, "partner")))
        .select("set_id", "component", "group", "pair")
    )
    block_pairs = assignments.join(
        shingle_sets.select("set_id", "shingles"), "set_id"
    ).groupBy("group", "pair")
    return block_pairs.applyInArrow(
        lambda table: minhash.link_components(threshold_pct, table), "a long, b long"
    )
