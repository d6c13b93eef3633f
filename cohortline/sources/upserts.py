"""Merge-on-read upserts for stored tables.

A delivery contains a few rows spread across many patients, so it would touch nearly every file or
partition of a large table. An upsert therefore writes only its own rows as change files, which
are merged on read. Once they reach the size of the base data, the table is compacted. This keeps
the amortized write cost proportional to the delivery size, and the read cost to the table size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from cohortline.operators.joins import KeySet
from cohortline.sources.store import CHANGE_NUMBER, Lineage, TableMetadata, TableStore

# Compact after this many upserts, regardless of their size, to limit the number of files.
MAX_PENDING_CHANGES = 1000

# Merges a base table and its numbered changes into the current rows.
MergeStrategy = Callable[[DataFrame, DataFrame], DataFrame]


def replace_by_key(*keys: str) -> MergeStrategy:
    """Return a merge strategy that replaces all rows for a key with those of its latest change."""

    def merge(base_df: DataFrame, changes: DataFrame) -> DataFrame:
        with_latest = changes.withColumn(
            "_latest", F.max(CHANGE_NUMBER).over(Window.partitionBy(*keys))
        )
        latest_changes = with_latest.where(col(CHANGE_NUMBER) == col("_latest")).drop(
            CHANGE_NUMBER, "_latest"
        )
        return _exclude_changed_keys(base_df, changes, keys).unionByName(latest_changes)

    return merge


def _exclude_changed_keys(
    base_df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the base rows whose key does not appear in ``changes``.

    A struct key is null-safe, but a scalar column is much cheaper to broadcast and look up.
    """
    use_scalar_key = len(keys) == 1 and not changes.where(isnull(keys[0])).count()
    join_key = col(keys[0]) if use_scalar_key else struct(*keys)
    changed_keys = KeySet.of(changes.select(join_key.alias("_key")).distinct())
    return changed_keys.drop(base_df.withColumn("_key", join_key)).drop("_key")


def merge_with_reducer(reducer: Callable[[DataFrame], DataFrame]) -> MergeStrategy:
    """Return a merge strategy that reduces base and change rows, in any order, to one per key."""
    return lambda base_df, changes: reducer(
        base_df.unionByName(changes.drop(CHANGE_NUMBER))
    )


@dataclass(frozen=True)
class KeyedTable:
    """A stored table's name and the merge strategy for its upserts.

    If ``sorted_by`` is set, files are sorted by those columns so selective reads can skip most data.
    """

    name: str
    merge: MergeStrategy
    sorted_by: tuple[str, ...] = ()

    def upsert(
        self, store: TableStore, df: DataFrame, lineage: Lineage = Lineage()
    ) -> None:
        """Atomically upsert rows into the table, creating it if needed.

        The table's new ``lineage`` is recorded in the same commit as the rows.
        """
        self._compact_if_due(
            store, store.append(self.name, self._in_order(df), lineage)
        )

    def upserted(
        self, store: TableStore, df: DataFrame, lineage: Lineage = Lineage()
    ) -> DataFrame:
        """:meth:`upsert` rows and return them as written, valid until the next upsert."""
        metadata = store.append(self.name, self._in_order(df), lineage)
        base_df, changes = store.read_with_changes(self.name)
        self._compact_if_due(store, metadata)
        if changes is None:
            return base_df
        return changes.where(col(CHANGE_NUMBER) == metadata.changes).drop(CHANGE_NUMBER)

    def read(self, store: TableStore) -> DataFrame:
        """Read the current rows, merging in any pending changes."""
        base_df, changes = store.read_with_changes(self.name)
        return base_df if changes is None else self.merge(base_df, changes)

    def rewrite(self, store: TableStore, df: DataFrame) -> DataFrame:
        """Replace the table with rows derived from it."""
        return store.rewrite(self.name, self._in_order(df))

    def compact(self, store: TableStore) -> None:
        """Merge all pending upserts into the base data in a single write."""
        metadata = store.whole_record(self.name)
        if metadata and metadata.changes:
            self.rewrite(store, self.read(store))

    def publish(self, store: TableStore) -> None:
        """Publish the current rows as plain Parquet in the primary folder for external readers."""
        self.compact(store)
        metadata = store.whole_record(self.name)
        if metadata and metadata.in_spare:
            store.rewrite(self.name, store.read(self.name))

    def _compact_if_due(self, store: TableStore, metadata: TableMetadata) -> None:
        if (
            metadata.changes_size >= metadata.size
            or metadata.changes >= MAX_PENDING_CHANGES
        ):
            self.compact(store)

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self.sorted_by) if self.sorted_by else df
