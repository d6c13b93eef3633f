"""Score text with a class-based n-gram model (Brown et al., 1992).

A token's probability is P(class | preceding classes) * P(token | class). Classes are learned by
distributed exchange clustering on the bigrams of the whole corpus. Words that meet a minimum count
are clustered individually. Rarer words have too little context, so they are grouped by suffix, as
are out-of-vocabulary words. Each individual word or suffix group is one clustering unit.

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text.
All token counts are exact: frequent tokens are looked up in task memory and the rest by a join.
Likewise, word classes are kept in memory up to the broadcast row limit, and the remaining
(overflow) words are looked up by a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from cohortline.llm.corpus import (
    select_id_and_text,
    with_small_arrow_batches,
    fill_null_text,
)
from cohortline.llm.grouping import join_lookup, aggregate_by_key
from cohortline.llm.kernels import exchange, tokens
from cohortline.llm.kernels.exchange import BlockLayout
from cohortline.llm.kernels.tokens import END_TOKEN, Scorer, Units
from cohortline.operators.joins import BROADCAST_ROWS_CONF
from cohortline.sources.scratch import snapshot, replace_snapshot

_COUNTS_SCHEMA = "key long, count long"
_PACKED_SCHEMA = "block long, packed binary"
_PAIRS_SCHEMA = "first long, second long"
_MAX_TRANSITIONS = 1 << 24


@dataclass(frozen=True)
class ClusteringConfig:
    """Hyperparameters for a class-based model.

    All words that occur at least ``min_count`` times are clustered individually, unless
    ``single_words`` caps their number. The rest form ``endings`` suffix groups. Each of the
    ``steps`` iterations reassigns a random half of these units. ``held_words`` only controls which
    counts are kept in memory and which require a join.
    """

    classes: int = 64
    order: int = 3
    single_words: int | None = None
    endings: int = 1024
    steps: int = 10
    held_words: int = 200_000
    min_count: int = 20

    def __post_init__(self) -> None:
        if (
            self.classes < 2
            or self.order < 1
            or self.classes**self.order > _MAX_TRANSITIONS
        ):
            raise ValueError(
                f"classes ** order must lie between 2 and {_MAX_TRANSITIONS}"
            )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` contains every training token as ``word`` with its ``count``.

    ``joined_classes`` contains any individually clustered words not stored in ``scorer``.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    scorer: Scorer
    joined_classes: DataFrame | None = None

    @classmethod
    def fit(
        cls, docs: DataFrame, config: ClusteringConfig = ClusteringConfig()
    ) -> ClassModel:
        """Fit the model on the text of every row. The result is independent of partitioning."""
        texts = with_small_arrow_batches(docs).select(fill_null_text())
        count_fn = partial(tokens.count_words, config.endings)
        partial_counts = texts.mapInArrow(
            count_fn, "word string, ending long, count long"
        )
        word_counts = partial_counts.groupBy("word", "ending").agg(
            F.sum("count").alias("count")
        )
        vocabulary = snapshot(word_counts, "vocabulary")

        words, counts = _collect_frequent_words(
            vocabulary, _find_count_threshold(vocabulary, config.held_words)
        )
        units, layout, overflow_words = _choose_units(vocabulary, config)
        classes, joined_classes = _cluster_units(
            texts, units, layout, overflow_words, config
        )
        count_fn = partial(
            tokens.count_ngrams, units, classes, config.order, config.classes
        )
        ngram_counts = _sum_counts(
            _join_word_codes(texts, units, joined_classes).mapInArrow(
                count_fn, _COUNTS_SCHEMA
            )
        )
        transitions = _to_dense_array(ngram_counts, (config.classes,) * config.order)

        tokens_per_class = transitions.reshape(-1, config.classes).sum(axis=0)
        words_per_unit, distinct_tokens = _count_words_per_unit(
            vocabulary, units, overflow_words
        )
        accepts_oov = (
            np.bincount(classes[len(units.words) :], minlength=config.classes) > 0
        )
        class_vocab_sizes = (
            np.bincount(classes, words_per_unit, config.classes) + accepts_oov
        )
        if joined_classes is not None:
            class_vocab_sizes += _to_dense_array(
                joined_classes.groupBy("class").count(), (config.classes,)
            )
        scorer = Scorer(
            units,
            classes,
            np.log10(
                np.maximum(
                    _smooth_transitions(transitions, class_vocab_sizes > 0),
                    np.finfo(float).tiny,
                )
            ),
            np.log10(tokens_per_class + 0.5 * np.maximum(class_vocab_sizes, 1)),
            words,
            counts,
        )
        return cls(
            vocabulary,
            int(tokens_per_class.sum()),
            distinct_tokens,
            scorer,
            joined_classes,
        )

    def classes_of(self, words: list[str]) -> list[int]:
        """Return the class of each lowercase word, including out-of-vocabulary words."""
        default_classes = self.scorer.classes[
            self.scorer.units.of(pa.array(words, pa.string()))
        ].tolist()
        if self.joined_classes is None:
            return default_classes
        overflow_classes = dict(
            self.joined_classes.where(col("word").isin(words)).collect()
        )
        return list(map(overflow_classes.get, words, default_classes))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row, returning ``doc_id``, ``n_tokens``, ``n_known`` and three metrics.

        ``n_known`` counts tokens seen in training. ``score`` is the text's log10 probability and
        ``perplexity`` is the inverse probability per token. ``base_score`` is the log10 probability
        under a unigram model without classes. Both models apply add-0.5 smoothing to token counts.
        Null or empty text is scored as just the end token.
        """
        schema = (
            "doc_id long, n_tokens long, n_known long, word_score double, class_score double, "
            "rare array<struct<word: string, times: long>>"
        )
        texts = with_small_arrow_batches(select_id_and_text(docs))
        texts = _join_word_codes(texts, self.scorer.units, self.joined_classes)
        partial_scores = texts.mapInArrow(self.scorer.score, schema)
        partial_scores = snapshot(
            partial_scores.withColumn("row", monotonically_increasing_id()),
            "text_scores",
        )
        rare_word_scores = (
            partial_scores.select("row", inline("rare"))
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                F.sum("times").alias("rare_known"),
                F.sum(col("times") * log10(col("count") + 0.5)).alias("rare_score"),
            )
        )
        n_known = col("n_known") + zeroifnull("rare_known")
        oov_score = (col("n_tokens") - n_known) * math.log10(0.5)
        word_score = col("word_score") + zeroifnull("rare_score") + oov_score
        score = word_score + col("class_score")
        log_normalizer = math.log10(
            self.train_tokens + 0.5 * (self.distinct_tokens + 1)
        )
        return partial_scores.join(rare_word_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            (word_score - col("n_tokens") * log_normalizer).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
        )


def _find_count_threshold(vocabulary: DataFrame, max_words: int) -> int:
    """Return the lowest count threshold that selects at most ``max_words`` words.

    Uses a histogram of word counts, because ``orderBy().limit()`` would send ``max_words`` rows
    from every partition to a single task.
    """
    histogram = vocabulary.groupBy("count").agg(count("*").alias("words")).toArrow()
    counts, num_words = (
        column.to_numpy() for column in histogram.sort_by([("count", "descending")])
    )
    return int(counts[np.cumsum(num_words) > max_words].max(initial=0)) + 1


def _collect_frequent_words(
    vocabulary: DataFrame, min_count: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect the words that occur at least ``min_count`` times, along with their counts.

    The end token always comes first, even if it never occurs.
    """
    is_word = col("word") != END_TOKEN
    frequent_words = vocabulary.where(
        ~is_word | (col("count") >= min_count)
    ).withColumn("is_word", is_word)
    sort_keys = [
        ("is_word", "ascending"),
        ("count", "descending"),
        ("word", "ascending"),
    ]
    top_words = frequent_words.toArrow().sort_by(sort_keys)
    if not top_words.num_rows:
        return pa.array([END_TOKEN]), np.zeros(1)
    return (
        top_words["word"].combine_chunks().cast(pa.string()),
        top_words["count"].to_numpy(),
    )


def _choose_units(
    vocabulary: DataFrame, config: ClusteringConfig
) -> tuple[Units, BlockLayout, DataFrame | None]:
    """Return the in-memory units, the block layout of all units, and any overflow words.

    Each overflow ``word`` is returned with its ``unit`` ID. Individually clustered words are
    numbered by descending count, followed by the suffix groups.
    """
    min_count = config.min_count
    if config.single_words is not None:
        min_count = max(
            min_count, _find_count_threshold(vocabulary, config.single_words)
        )
    broadcast_limit = int(vocabulary.sparkSession.conf.get(*BROADCAST_ROWS_CONF))
    min_in_memory_count = max(
        min_count, _find_count_threshold(vocabulary, broadcast_limit)
    )
    words, _ = _collect_frequent_words(vocabulary, min_in_memory_count)

    overflow_words, num_words = None, len(words)
    remaining = vocabulary.where(
        col("count").between(min_count, min_in_memory_count - 1)
        & (col("word") != END_TOKEN)
    )
    if min_count < min_in_memory_count and not remaining.isEmpty():
        id_cols = {"part": spark_partition_id(), "row": monotonically_increasing_id()}
        ranked = snapshot(
            remaining.orderBy(desc("count"), "word").withColumns(id_cols),
            "ranked_words",
        )
        partition_stats = ranked.groupBy("part").agg(F.min("row"), count("*"))
        offsets = {}
        for partition_id, first_row_id, num_rows in sorted(partition_stats.collect()):
            offsets[partition_id], num_words = (
                num_words - first_row_id,
                num_words + num_rows,
            )
        offset = lit(
            [offsets.get(partition_id, 0) for partition_id in range(max(offsets) + 1)]
        )[col("part")]
        overflow_words = ranked.select(
            "word", (col("row") + offset).alias("unit"), "ending"
        )
    in_memory_ids = np.append(
        np.arange(len(words)), num_words + np.arange(config.endings)
    )
    return (
        Units(words, config.endings),
        BlockLayout(in_memory_ids, num_words + config.endings),
        overflow_words,
    )


def _count_words_per_unit(
    vocabulary: DataFrame, units: Units, overflow_words: DataFrame | None
) -> tuple[np.ndarray, int]:
    words_per_suffix = _to_dense_array(
        vocabulary.groupBy("ending").count(), (units.endings,)
    )
    get_suffix_groups = Units(pa.array([], pa.string()), units.endings).of
    group_sizes = words_per_suffix - np.bincount(
        get_suffix_groups(units.words), minlength=units.endings
    )
    if overflow_words is not None:
        group_sizes -= _to_dense_array(
            overflow_words.groupBy("ending").count(), (units.endings,)
        )
    return np.append(np.ones(len(units.words)), np.maximum(group_sizes, 0)), int(
        words_per_suffix.sum()
    )


def _join_word_codes(
    texts: DataFrame, units: Units, word_codes: DataFrame | None
) -> DataFrame:
    """Add a ``joined`` column with each text's matching (word, code) pairs from ``word_codes``."""
    if word_codes is None:
        return texts
    # Hash collisions are harmless: colliding texts just receive extra, unused entries.
    join_key = xxhash64("text")
    keyed_texts = texts.select(join_key.alias("key"), "text")
    words = keyed_texts.mapInArrow(
        partial(tokens.other_words, units), "key long, word string"
    )
    codes_agg = collect_set(struct("word", "code"))
    codes_by_text = aggregate_by_key(
        words.join(word_codes.toDF("word", "code"), "word"), "key", codes_agg
    )
    return join_lookup(texts, join_key, codes_by_text.drop("rows"), "joined")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(F.sum("count").alias("count"))


def _to_dense_array(counts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Collect (flat index, count) rows into a dense array.

    Indices must be unique and fit within ``shape``, which bounds the number of rows collected.
    """
    indices, values = (column.to_numpy() for column in counts.toArrow())
    dense = np.zeros(shape, np.int64)
    dense.flat[indices] = values
    return dense


def _cluster_units(
    texts: DataFrame,
    units: Units,
    layout: BlockLayout,
    overflow_words: DataFrame | None,
    config: ClusteringConfig,
) -> tuple[np.ndarray, DataFrame | None]:
    """Run exchange clustering and return the classes of the in-memory units and overflow words.

    Simultaneous moves can conflict, so the assignment with the highest likelihood seen is kept.
    """
    classes = np.append(0, 1 + (layout.held[1:] - 1) % (config.classes - 1))
    overflow_classes = overflow_pairs = None
    if overflow_words is not None:
        initial_class = 1 + (col("unit") - 1) % (config.classes - 1)
        overflow_classes = overflow_words.select("unit", initial_class.alias("class"))
        texts = snapshot(
            _join_word_codes(texts, units, overflow_words.select("word", "unit")),
            "coded_texts",
        )
    partial_counts = texts.mapInArrow(
        partial(tokens.count_held_pairs, units, layout), _PACKED_SCHEMA
    )
    counts_by_block = partial_counts.repartition("block").sortWithinPartitions("block")
    packed_pairs = snapshot(
        counts_by_block.mapInArrow(exchange.merge_blocks, _PACKED_SCHEMA), "contexts"
    )
    if overflow_words is not None:
        raw_pairs = texts.mapInArrow(
            partial(tokens.other_pairs, units, layout), _PAIRS_SCHEMA
        )
        both_directions = expr(
            "stack(2, first, second, 0, second, first, 1) AS (unit, neighbour, side)"
        )
        pair_counts = (
            raw_pairs.select(both_directions)
            .groupBy("unit", "neighbour", "side")
            .count()
        )
        overflow_pairs = replace_snapshot(texts, pair_counts, "other_pairs")

    contexts = packed_pairs.select("*")
    best_state = (-math.inf, classes, overflow_classes)
    last_move_step = -1
    for step in range(config.steps + 1):
        if overflow_classes is not None:
            overflow_contexts = _build_block_contexts(
                overflow_pairs, layout, classes, overflow_classes, config.classes
            )
            contexts = replace_snapshot(
                contexts,
                packed_pairs.join(overflow_contexts, "block", "full"),
                "contexts",
            )
        count_fn = partial(exchange.class_bigrams, layout, classes, config.classes)
        bigrams = _to_dense_array(
            _sum_counts(contexts.mapInArrow(count_fn, _COUNTS_SCHEMA)),
            (config.classes,) * 2,
        )
        if (log_likelihood := exchange.log_likelihood(bigrams)) > best_state[0]:
            best_state = log_likelihood, classes, overflow_classes
        if step == config.steps:
            break

        sweep, half = divmod(step, 2)
        active_blocks = contexts.where(f"pmod(xxhash64(block, {sweep}), 2) = {half}")
        move_fn = partial(exchange.best_moves, layout, classes, bigrams)
        moves = active_blocks.mapInArrow(move_fn, "unit long, best long").where(
            "unit > 0"
        )
        classes, overflow_classes, any_moved = _apply_moves(
            moves, units, layout, classes, overflow_classes
        )
        last_move_step = step if any_moved else last_move_step
        if half and last_move_step < step - 1:
            break

    _, classes, overflow_classes = best_state
    if overflow_classes is None:
        return classes, None
    return classes, snapshot(
        overflow_words.join(overflow_classes, "unit").select("word", "class"), "classes"
    )


def _build_block_contexts(
    pairs: DataFrame,
    layout: BlockLayout,
    classes: np.ndarray,
    overflow_classes: DataFrame,
    num_classes: int,
) -> DataFrame:
    """Sum ``pairs`` by unit, side and class, then group them and ``overflow_classes`` by block."""
    in_memory_classes = pairs.sparkSession.createDataFrame(
        pa.table({"unit": layout.held, "class": classes})
    )
    pairs_with_class = pairs.join(
        in_memory_classes.union(overflow_classes).toDF("neighbour", "class"),
        "neighbour",
    )
    cell = expr(
        f"if(unit = neighbour, {2 * num_classes}, side * {num_classes} + class)"
    ).alias("cell")
    cell_counts = pairs_with_class.groupBy("unit", cell).agg(
        F.sum("count").alias("count")
    )

    def collect_by_block(df: DataFrame, output_col: str) -> DataFrame:
        grouped = df.groupBy((col("unit") % layout.size).alias("block"))
        return grouped.agg(collect_list(struct(*df.columns)).alias(output_col))

    return collect_by_block(cell_counts, "joined").join(
        collect_by_block(overflow_classes, "members"), "block", "left"
    )


def _apply_moves(
    moves: DataFrame,
    units: Units,
    layout: BlockLayout,
    classes: np.ndarray,
    overflow_classes: DataFrame | None,
) -> tuple[np.ndarray, DataFrame | None, bool]:
    """Return the updated in-memory and overflow class assignments, and whether any unit moved."""
    any_moved = False
    if overflow_classes is not None:
        moves = snapshot(moves, "moves")
        any_moved = not moves.isEmpty()
        new_class = coalesce("best", "class").alias("class")
        overflow_classes = snapshot(
            overflow_classes.join(moves, "unit", "left").select("unit", new_class),
            "members",
        )
    is_in_memory = ~col("unit").between(
        len(units.words), layout.units - units.endings - 1
    )
    moved_units, best_classes = (
        column.to_numpy() for column in moves.where(is_in_memory).toArrow()
    )
    classes = classes.copy()
    classes[np.searchsorted(layout.held, moved_units)] = best_classes
    return classes, overflow_classes, any_moved or len(moved_units) > 0


def _smooth_transitions(counts: np.ndarray, active_mask: np.ndarray) -> np.ndarray:
    """Estimate P(class | history), using the next lower-order model as a Dirichlet prior."""
    prior = (
        _smooth_transitions(counts.sum(axis=0), active_mask)
        if counts.ndim > 1
        else active_mask / active_mask.sum()
    )
    prior_strength = 4 * active_mask.sum()
    return (counts + prior_strength * prior) / (
        counts.sum(axis=-1, keepdims=True) + prior_strength
    )
