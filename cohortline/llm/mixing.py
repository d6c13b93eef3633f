"""Sample a corpus to match target token shares by source, language and topic.

Spark sums the tokens in each cell, a combination of one level per dimension. Iterative
proportional fitting (raking) then finds a sampling probability per cell that meets the targets of
all dimensions at once, and each document is sampled with its cell's probability. The fit runs on
the driver if the cells are within the broadcast limit; otherwise the same steps run on DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    struct,
    when,
    zeroifnull,
)

from cohortline.functions.draws import uniform_draw
from cohortline.llm.corpus import with_small_arrow_batches, fill_null_text
from cohortline.llm.grouping import temp_column_name
from cohortline.llm.kernels.topics import count_tokens_and_assign_topics
from cohortline.operators.joins import BROADCAST_ROWS_CONF, find_hot_keys, salted_join
from cohortline.sources.scratch import snapshot, replace_snapshot

# Keywords used to assign each topic.
TOPIC_KEYWORDS = {
    "legal": (
        "copyright",
        "court",
        "law",
        "liability",
        "license",
        "licensed",
        "rights",
    ),
    "software": (
        "api",
        "code",
        "compiler",
        "database",
        "key",
        "password",
        "software",
        "token",
    ),
    "science": (
        "experiment",
        "hypothesis",
        "molecule",
        "research",
        "species",
        "theorem",
    ),
    "health": ("diagnosis", "disease", "doctor", "patient", "symptoms", "treatment"),
    "business": ("company", "customer", "investment", "market", "price", "revenue"),
}
GENERAL_TOPIC = "general"
_MOST_PASSES = 1000
_TOLERANCE = 1e-9
_LARGEST_WEIGHT = 1e12


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to a power of the current ones: 1 is unchanged, 0 is uniform.

    By default every value, including null, is its own level. Set ``levels`` to keep only that many
    top values by token count as separate levels and pool the rest into one.
    """

    exponent: float
    levels: int | None = None


# Explicit targets map values to shares. The None key covers nulls and all unlisted values.
Target = Mapping[str | None, float] | TemperedTarget


class Marginal(NamedTuple):
    """A level's available tokens, target tokens and expected tokens in the sample."""

    dimension: str
    level: str | None
    available: float
    wanted: float
    expected: float


@dataclass(frozen=True)
class Mixture:
    """Per-cell sampling ``probabilities`` and an ``outcome`` table of per-level marginals.

    ``levels`` maps each dimension to its named values, or to None if every value is a level.
    """

    levels: dict[str, list[str] | None]
    probabilities: DataFrame
    outcome: DataFrame

    @property
    def marginals(self) -> list[Marginal]:
        """The rows of ``outcome``, collected to the driver."""
        rows = self.outcome.orderBy("dimension", "level").collect()
        return [Marginal(*row) for row in rows]

    @classmethod
    def calibrate(
        cls, docs: DataFrame, targets: Mapping[str, Target], budget: float
    ) -> Mixture:
        """Fit probabilities that sample a ``budget`` fraction of the tokens in ``docs``.

        ``docs`` needs ``n_tokens`` (null counts as 0) and one column per target. Documents are
        never upsampled: a level with too few tokens is taken in full, and the shortfall is spread
        proportionally over the others. If targets conflict, the last is matched most closely;
        ``marginals`` reports the deviation from each.
        """
        if not 0 <= budget <= 1 or not targets:
            raise ValueError(
                "mixing needs a budget between 0 and 1 and at least one target"
            )
        token_sum = F.sum(zeroifnull("n_tokens")).cast("double").alias("n_tokens")
        dimension_cols = (col(name).cast("string").alias(name) for name in targets)
        totals = snapshot(docs.groupBy(*dimension_cols).agg(token_sum), "token_totals")
        levels = {
            name: _named_levels(totals, name, target)
            for name, target in targets.items()
        }
        grouped = totals.groupBy(_cell_key(levels).alias("cell")).agg(token_sum)
        cells = snapshot(grouped, "cells")

        shares = {
            name: _shares(cells, name, targets[name], levels[name]) for name in targets
        }
        eligible_tokens = F.sum(when(col("share") > 0, col("available")))
        max_tokens = least(zeroifnull(eligible_tokens), budget * F.sum("available"))
        token_budget = min(df.agg(max_tokens).first()[0] for df in shares.values())
        goals = {
            name: _allocate_tokens(df, token_budget) for name, df in shares.items()
        }
        raked = (_rake_in_memory if _is_broadcastable(cells) else _rake_as_table)(
            cells, goals
        )

        marginals = (
            _summarize_marginals(raked, name, df) for name, df in goals.items()
        )
        return cls(
            levels,
            raked.select("cell", "probability"),
            reduce(DataFrame.union, marginals),
        )

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add each document's sampling ``probability`` and a ``selected`` flag.

        Sampling hashes the id and text, so it is deterministic across reruns and duplicate rows.
        Rows with no tokens, or in a cell not seen during calibration, get probability 0.
        """
        join_key = temp_column_name()
        prob_col = temp_column_name()
        keyed = docs.withColumn(join_key, _cell_key(self.levels))
        cells = self.probabilities.toDF(join_key, prob_col)
        if _is_broadcastable(cells):
            joined = keyed.join(broadcast(cells), join_key, "left")
        else:
            joined = salted_join(keyed, cells, join_key, "left")
        prob = coalesce(when(col("n_tokens") > 0, col(prob_col)), lit(0.0))
        return joined.withColumns(
            {
                "probability": prob,
                "selected": uniform_draw(seed, "doc_id", "text") < prob,
            }
        ).drop(join_key, prob_col)


def annotate_documents(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add each document's alphanumeric token count as ``n_tokens``, and its ``topic``.

    The topic is the one with the most keyword hits (the first on ties), or "general" if none match.
    """

    @arrow_udf("n_tokens long, topic string")
    def annotate(texts: pa.Array) -> pa.Array:
        return count_tokens_and_assign_topics(keywords, GENERAL_TOPIC, texts)

    text = make_valid_utf8(fill_null_text())
    annotated = with_small_arrow_batches(docs).withColumn("topic", annotate(text))
    return annotated.withColumns(
        {name: col("topic")[name] for name in ("topic", "n_tokens")}
    )


def rake(
    cell_tokens: np.ndarray,
    cell_levels: Sequence[np.ndarray],
    target_tokens: Sequence[np.ndarray],
) -> np.ndarray:
    """Fit each cell's sampling probability as a product of per-dimension factors, capped at 1.

    For each dimension, ``cell_levels`` holds the level index of each cell and ``target_tokens``
    holds the target token count of each level.
    """
    weights = np.ones(len(cell_tokens))
    for _ in range(_MOST_PASSES):
        error = 0.0
        for level_ids, target in zip(cell_levels, target_tokens):
            expected = np.bincount(
                level_ids, cell_tokens * np.minimum(weights, 1), len(target)
            )
            factors = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            weights = np.minimum(weights * factors[level_ids], _LARGEST_WEIGHT)
            error = max(error, np.abs(factors - 1).max())
        if error < _TOLERANCE:
            break
    return np.minimum(weights, 1)


def _rake_in_memory(cells: DataFrame, goals: Mapping[str, DataFrame]) -> DataFrame:
    rows = cells.toArrow().sort_by(
        [(pc.field("cell", name), "ascending") for name in goals]
    )
    cell_levels, target_tokens = [], []
    for dimension, target_df in goals.items():
        target = target_df.select("level", "wanted").toArrow()
        level_ids = pc.index_in(
            pc.struct_field(rows["cell"], dimension), target["level"].combine_chunks()
        )
        cell_levels.append(level_ids.to_numpy())
        target_tokens.append(target["wanted"].to_numpy())
    probabilities = pa.array(
        rake(rows["n_tokens"].to_numpy(), cell_levels, target_tokens)
    )
    return cells.sparkSession.createDataFrame(
        rows.append_column("probability", probabilities)
    )


def _rake_as_table(cells: DataFrame, goals: Mapping[str, DataFrame]) -> DataFrame:
    """Run a distributed :func:`rake`, aggregating by level and joining the factors at each step."""

    def with_join_key(df: DataFrame, dimension: str) -> DataFrame:
        # Wrap the level in a struct to make the join null-safe.
        return df.withColumn("key", struct(_cell_level(dimension)))

    def join_on_level(df: DataFrame, dimension: str, lookup: DataFrame) -> DataFrame:
        if dimension in hot_keys:
            return salted_join(
                with_join_key(df, dimension), lookup, "key", "left", hot_keys[dimension]
            )
        return with_join_key(df, dimension).join(broadcast(lookup), "key", "left")

    hot_keys = {
        name: find_hot_keys(with_join_key(cells, name), "key")
        for name in goals
        if not _is_broadcastable(goals[name])
    }
    state = cells.withColumns({"weight": lit(1.0), "error": lit(0.0)})
    for i, (dimension, target_df) in enumerate(goals.items()):
        targets = target_df.select(
            struct("level").alias("key"), col("wanted").alias(f"wanted_{i}")
        )
        state = replace_snapshot(
            state, join_on_level(state, dimension, targets).drop("key"), "weights"
        )

    probability = least("weight", lit(1.0))
    expected = F.sum(col("n_tokens") * probability)
    weight = least(col("weight") * col("factor"), lit(_LARGEST_WEIGHT))
    for _ in range(_MOST_PASSES):
        for i, dimension in enumerate(goals):
            factor = when(expected > 0, F.max(f"wanted_{i}") / expected).otherwise(1.0)
            factors = (
                with_join_key(state, dimension)
                .groupBy("key")
                .agg(factor.alias("factor"))
            )
            error = greatest(F.abs(col("factor") - 1), col("error") if i else lit(0.0))
            updated = join_on_level(state, dimension, factors).withColumns(
                {"weight": weight, "error": error}
            )
            state = replace_snapshot(state, updated.drop("key", "factor"), "weights")
        if state.where(col("error") >= _TOLERANCE).isEmpty():
            break
    return state.select("cell", "n_tokens", probability.alias("probability"))


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= int(df.sparkSession.conf.get(*BROADCAST_ROWS_CONF))


def _named_levels(
    totals: DataFrame, dimension: str, target: Target
) -> list[str] | None:
    if not isinstance(target, TemperedTarget):
        return [level for level in target if level is not None]
    if target.levels is None:
        return None
    sizes = (
        totals.dropna(subset=dimension)
        .groupBy(dimension)
        .agg(F.sum("n_tokens").alias("size"))
    )
    return [
        row[0] for row in sizes.orderBy(desc("size"), dimension).take(target.levels)
    ]


def _cell_key(levels: Mapping[str, Sequence[str] | None]) -> Column:
    fields = []
    for dimension, names in levels.items():
        level = col(dimension).cast("string")
        if names is not None:
            level = when(
                array_contains(lit(list(names)).cast("array<string>"), level), level
            )
        fields.append(level.alias(dimension))
    return struct(*fields)


def _cell_level(dimension: str) -> Column:
    return col("cell")[dimension].alias("level")


def _shares(
    cells: DataFrame, dimension: str, target: Target, named_levels: list[str] | None
) -> DataFrame:
    """Return the ``available`` tokens and target ``share`` of each observed or named ``level``."""
    level_keys = [None, *(named_levels or [])]
    names = lit(level_keys).cast("array<string>")
    available = col("available")
    zero_counts = cells.sparkSession.range(0, 1, 1, 1).select(explode(names), lit(0.0))
    rows = cells.select(_cell_level(dimension), "n_tokens").union(zero_counts)
    levels = rows.groupBy("level").agg(F.sum("n_tokens").alias("available"))
    if isinstance(target, TemperedTarget):
        share = when(available > 0, available**target.exponent).otherwise(0.0)
    else:
        shares = [float(target.get(level, 0)) for level in level_keys]
        if not all(share >= 0 for share in shares):
            raise ValueError("target shares cannot be negative")
        index = zeroifnull(array_position(names, col("level")) - 1)
        share = lit(shares)[index.cast("int")]
    return snapshot(levels.withColumn("share", share), "levels")


def _allocate_tokens(levels: DataFrame, token_budget: float) -> DataFrame:
    """Add ``wanted``: ``token_budget`` allocated by share, capped at each level's available tokens.

    Uses water-filling: the rate of tokens per share increases until no more levels are exhausted.
    """
    available = col("available")
    share = col("share")
    rate, prev_count = 0.0, -1
    while True:
        exhausted = available <= share * rate
        sums = F.sum(when(exhausted, available)), F.sum(when(~exhausted, share))
        count, allocated, remaining_share = (
            levels.where(share > 0).agg(count_if(exhausted), *sums).first()
        )
        if count == prev_count or not remaining_share:
            return levels.withColumn("wanted", least(available, share * rate))
        rate = max(rate, (token_budget - (allocated or 0)) / remaining_share)
        prev_count = count


def _summarize_marginals(
    raked: DataFrame, dimension: str, goals: DataFrame
) -> DataFrame:
    expected = (col("n_tokens") * col("probability")).alias("expected")
    rows = goals.unionByName(
        raked.select(_cell_level(dimension), expected), allowMissingColumns=True
    )
    sums = (
        F.sum(zeroifnull(name)).alias(name)
        for name in ("available", "wanted", "expected")
    )
    return rows.groupBy(lit(dimension).alias("dimension"), "level").agg(*sums)
