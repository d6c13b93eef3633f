"""Join helpers that handle skewed keys and lookup tables too large to broadcast."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from cohortline.functions.values import flag
from cohortline.operators.partitions import repartition_by_key, estimate_num_partitions
from cohortline.sources.scratch import snapshot

# Session config (key, default) pairs: the maximum row count of a broadcast table, and the
# maximum number of rows per join key sent to a single task.
BROADCAST_ROWS_CONF = ("spark.cohortline.broadcastRows", "1000000")
HOT_KEY_ROWS_CONF = ("spark.cohortline.hotKeyRows", "200000")

# Longer lists of literals cost more planning time than they save.
_MAX_INLINE_ROWS = 10_000
# Key counts are unavailable for streaming DataFrames, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 16
_SALT, _TASKS = "_salt", "_tasks"


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(*BROADCAST_ROWS_CONF))


def _collect_if_small(df: DataFrame) -> pa.Table | None:
    limit = min(_get_broadcast_limit(df), _MAX_INLINE_ROWS)
    rows = df.limit(limit + 1).toArrow()
    return rows if rows.num_rows <= limit else None


def inline_if_small(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame once and inline it in the plan; return a larger one unchanged."""
    rows = _collect_if_small(df)
    return df if rows is None else df.sparkSession.createDataFrame(rows, df.schema)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` only if its row count is within the broadcast limit."""
    inlined_df = inline_if_small(df)
    can_broadcast = inlined_df is not df or df.count() <= _get_broadcast_limit(df)
    return broadcast(inlined_df) if can_broadcast else df


def find_hot_keys(df: DataFrame, key: str) -> pa.Table:
    """Return the values of ``key`` with too many rows for one task, and the task count for each.

    The result is broadcast, so only the most frequent keys are kept if it exceeds the row limit.
    With the default settings, that requires a table of more than 200 billion rows.
    """
    max_rows_per_task = int(df.sparkSession.conf.get(*HOT_KEY_ROWS_CONF))
    tasks_per_key = df.groupBy(key).agg(
        ceil(count("*") / max_rows_per_task).alias(_TASKS)
    )
    max_keys = max(_get_broadcast_limit(df), _MAX_INLINE_ROWS)
    return (
        tasks_per_key.where(col(_TASKS) > 1)
        .orderBy(desc(_TASKS))
        .limit(max_keys)
        .toArrow()
    )


def salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    hot_keys: pa.Table | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``facts``.

    Rows with a hot key are assigned to salt buckets by row hash, and the matching lookup rows are
    replicated to each bucket. ``hot_keys`` may come from :func:`find_hot_keys` on a table that is
    cheaper to count than ``facts``; it never affects the result.
    """
    if hot_keys is None and not facts.isStreaming:
        hot_keys = find_hot_keys(facts, key)
    if hot_keys is not None and not hot_keys.num_rows:
        return facts.join(lookup_df, key, how)

    def add_bucket_count(df: DataFrame) -> DataFrame:
        if hot_keys is None:
            return df.withColumn(_TASKS, lit(_STREAM_SALT_BUCKETS))
        hot_keys_df = broadcast(
            facts.sparkSession.createDataFrame(hot_keys).toDF("_hot", _TASKS)
        )
        joined_df = df.join(hot_keys_df, col(key).eqNullSafe(col("_hot")), "left")
        return joined_df.withColumn(_TASKS, coalesce(_TASKS, lit(1))).drop("_hot")

    salted_df = add_bucket_count(facts).withColumn(_SALT, pmod(xxhash64("*"), _TASKS))
    replicated_df = add_bucket_count(lookup_df).withColumn(
        _SALT, explode(sequence(lit(0), col(_TASKS) - 1))
    )
    return (
        salted_df.drop(_TASKS)
        .join(replicated_df.drop(_TASKS), [key, _SALT], how)
        .drop(_SALT)
    )


@dataclass(frozen=True)
class KeySet:
    """An arbitrarily large set of IDs used to filter large tables before any shuffle.

    Sets within the broadcast limit are broadcast. Larger sets are hashed into ``bitmap``, a
    single-hash Bloom filter whose number of 64-bit ``words`` equals the broadcast row limit. It
    drops most non-matching rows in the scan stage, and a shuffle join removes the false positives.
    """

    ids: DataFrame
    bitmap: DataFrame | None
    words: int
    size: int

    @classmethod
    def of(cls, ids: DataFrame) -> KeySet:
        """Count ``ids`` and build a key set. ``ids`` should have one column and be cheap to re-read."""
        limit = _get_broadcast_limit(ids)
        key_set = cls(ids, None, max(limit, 1), ids.count())
        if key_set.size <= limit:
            return key_set
        word_index, bit_mask = key_set._place()
        bitmap = ids.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        return cls(ids, snapshot(bitmap, "key_bitmap"), key_set.words, key_set.size)

    @property
    def key(self) -> str:
        """The name of the ID column, both in ``ids`` and in the tables being filtered."""
        return self.ids.columns[0]

    @property
    def fits(self) -> bool:
        """Whether the IDs are within the broadcast limit."""
        return self.bitmap is None

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` by ID without a shuffle. The result may contain false positives."""
        return self._screen(df, "left_semi")

    def confirm(
        self, prefiltered_df: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Remove false positives left by :meth:`narrow`. The rows may be aggregated in between.

        If a shuffle join is needed, it uses at least ``num_partitions`` partitions.
        """
        ids = (
            repartition_by_key(self.ids, self.key, num_partitions)
            if num_partitions
            else self.ids
        )
        return (
            prefiltered_df
            if self.fits
            else self._match(prefiltered_df, ids, "left_semi")
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ID is in the set, with no false positives."""
        return self.confirm(self.narrow(df))

    def drop(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose ID is not in the set, shuffling only possible matches."""
        unmatched_df = self._screen(df, "left_anti")
        if self.fits:
            return unmatched_df
        return unmatched_df.union(self._match(self.narrow(df), self.ids, "left_anti"))

    def _screen(self, df: DataFrame, how: str) -> DataFrame:
        if self.fits:
            return self._match(df, broadcast(self.ids), how)
        word_index, bit_mask = self._place()
        is_bit_set = (word_index == col("_word")) & (
            bit_mask.bitwiseAND(col("_bits")) != 0
        )
        return df.join(broadcast(self.bitmap), is_bit_set, how)

    def _match(self, df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        return df.join(ids.toDF("_listed_id"), col(self.key) == col("_listed_id"), how)

    def _place(self) -> tuple[Column, Column]:
        key_hash = xxhash64(col(self.key).cast(self.ids.schema[0].dataType))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
        )
        return pmod(shiftright(key_hash, 6), self.words), bit_mask


@dataclass(frozen=True)
class Lookup:
    """A deduplicated vocabulary table whose first column is an integer join key.

    Its size is checked once. A small table is collected into ``rows``, and its keys become an
    ``IN`` predicate that can be pushed down to Parquet scans. Joins are broadcast if the table
    ``fits`` the broadcast limit, and otherwise fall back to salted shuffle joins.
    """

    source: DataFrame
    rows: pa.Table | None
    fits: bool

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Build a lookup from ``df`` and check its size. Null keys never match and are dropped."""
        non_null_df = df.dropna(subset=df.columns[:1])
        rows = _collect_if_small(non_null_df)
        return cls(
            non_null_df,
            rows,
            rows is not None
            or non_null_df.count() <= _get_broadcast_limit(non_null_df),
        )

    @property
    def key(self) -> str:
        """The name of the key column."""
        return self.source.columns[0]

    @cached_property
    def frame(self) -> DataFrame:
        """The deduplicated lookup rows as a DataFrame."""
        if self.rows is None:
            return self.source.distinct()
        distinct_rows = self.rows.group_by(
            self.rows.column_names, use_threads=False
        ).aggregate([])
        return self.source.sparkSession.createDataFrame(
            distinct_rows, self.source.schema
        )

    def having(self, column: str, *values: Any) -> Lookup:
        """Filter to rows where ``column`` is in ``values``, which may make the lookup broadcastable."""
        filtered_df = self.source.where(col(column).isin(list(values)))
        if self.rows is None:
            return Lookup.of(filtered_df)
        mask = pc.is_in(self.rows[column], pa.array(values, self.rows[column].type))
        return Lookup(filtered_df, self.rows.filter(mask), self.fits)

    def carrying(self, *columns: str) -> Lookup:
        """Project the lookup to its key and the given columns."""
        selected_columns = [self.key, *columns]
        rows = None if self.rows is None else self.rows.select(selected_columns)
        return Lookup(self.source.select(selected_columns), rows, self.fits)

    def keep(self, facts: DataFrame, join_key: str) -> DataFrame:
        """Filter ``facts`` to rows whose ``join_key`` is in the lookup."""
        if self.rows is not None:
            return facts.where(self._lists(join_key))
        return self._join(facts, self.carrying().frame, join_key, "left_semi").select(
            facts.columns
        )

    def mark(self, facts: DataFrame, join_key: str, flag_name: str) -> DataFrame:
        """Add a 0/1 column ``flag_name`` indicating whether ``join_key`` is in the lookup."""
        if self.rows is not None:
            return facts.withColumn(flag_name, flag(self._lists(join_key)))
        joined_df = self._join(
            facts, self.carrying().frame.withColumn(flag_name, lit(1)), join_key, "left"
        )
        return joined_df.select(
            *facts.columns, coalesce(flag_name, lit(0)).alias(flag_name)
        )

    def tag(self, facts: DataFrame, join_key: str) -> DataFrame:
        """Inner join ``facts`` to the lookup, returning one row per matching pair."""
        prefiltered_df = facts if self.rows is None else self.keep(facts, join_key)
        return self._join(prefiltered_df, self.frame, join_key, "inner")

    def tasks_to_tag(self, facts: DataFrame, join_key: str) -> int | None:
        """Estimate the partition count for :meth:`tag` from key counts, without the full join."""
        match_counts = self.tag(facts.groupBy(join_key).count(), join_key)
        [(num_rows,)] = match_counts.agg(zeroifnull(F.sum("count"))).collect()
        return estimate_num_partitions(facts.sparkSession, num_rows)

    def tag_by(
        self,
        facts: DataFrame,
        join_key: str,
        partition_key: str,
        num_partitions: int | None,
    ) -> DataFrame:
        """Like :meth:`tag`, but partition the result by ``partition_key``.

        A broadcast join runs after repartitioning, so rows fan out only after the shuffle.
        """
        if self.fits:
            return self.tag(
                repartition_by_key(
                    self.keep(facts, join_key), partition_key, num_partitions
                ),
                join_key,
            )
        return repartition_by_key(
            self.tag(facts, join_key), partition_key, num_partitions
        )

    def describe(self, facts: DataFrame, join_key: str) -> DataFrame:
        """Left join ``facts`` to the lookup. Unlike :meth:`tag`, unmatched rows are kept with nulls."""
        return self._join(facts, self.frame, join_key, "left")

    def _join(
        self, facts: DataFrame, lookup_df: DataFrame, join_key: str, how: str
    ) -> DataFrame:
        lookup_df = lookup_df.withColumnRenamed(self.key, join_key)
        if self.fits:
            return facts.join(broadcast(lookup_df), join_key, how)
        return salted_join(facts, lookup_df, join_key, how)

    def _lists(self, column: str) -> Column:
        """Build the ``IN`` predicate as SQL text, because ``isin`` makes one JVM call per value."""
        keys_sql = ", ".join(
            map(str, sorted(pc.unique(self.rows[self.key]).to_pylist()))
        )
        return expr(f"`{column}` IN ({keys_sql})") if keys_sql else lit(False)
