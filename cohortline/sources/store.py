"""Result table storage that supports overwrites and resuming after a failure at any point.

Each table is a Parquet folder. A small JSON metadata file under ``_ledger`` tracks its completeness
and lineage, and is committed only after the data is written. Each table assumes a single writer.

A table derived from itself is written once, to the inactive one of its primary and spare folders,
and the metadata then switches to that folder. Whenever the primary folder (named after the table)
does not hold exactly the current rows, a marker file makes external Parquet readers fail instead
of returning stale data.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortline.sources.files import HadoopPath
from cohortline.sources.scratch import new_scratch_path

CHANGE_NUMBER = "change_number"
_STALE_MARKER = "outdated-until-published.parquet"


class StoreError(RuntimeError):
    """Raised when a stored table is missing, incomplete or invalid for the requested operation."""


@dataclass(frozen=True)
class Lineage:
    """The inputs a table was built from.

    ``stamp`` fingerprints all inputs and parameters, while ``basis`` excludes delivered records.
    ``records`` counts the delivered records the table covers: those loaded before ``until``.
    ``batch`` is the number of the last merged delivery.
    """

    stamp: str | None = None
    basis: str | None = None
    until: str | None = None
    records: int | None = None
    batch: int | None = None


@dataclass(frozen=True)
class TableMetadata:
    """The ledger entry for one table.

    ``size`` is set only while the table is complete. ``changes`` counts the pending upserts stored
    alongside the base data, and ``in_spare`` indicates whether the data is in the spare folder.
    """

    schema: dict[str, Any]
    origin: Lineage = Lineage()
    size: int | None = None
    in_spare: bool = False
    changes: int = 0
    changes_size: int = 0

    @property
    def fields(self) -> StructType:
        """The table's schema."""
        return StructType.fromJson(self.schema)


class TableStore:
    """A store for the tables under ``root``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "tables")
        self._is_scratch = not root

    def path(self, name: str) -> str:
        """Return the path of a table's folder."""
        return f"{self.root}/{name}"

    def note(self, name: str) -> Any:
        """Return the value stored in the ledger under ``name``, or None."""
        entry = self._at(f"_ledger/{name}.json")
        return json.loads(entry.read_text()) if entry.exists() else None

    def set_note(self, name: str, value: Any) -> None:
        """Write a JSON value to the ledger."""
        self._at(f"_ledger/{name}.json").write_text(json.dumps(value))

    def read(self, name: str) -> DataFrame:
        """Read a table, which must be complete and have no pending changes."""
        base_df, changes = self.read_with_changes(name)
        if changes is not None:
            raise StoreError(
                f"{self.path(name)} has upserts: compact it, or read it by its keys"
            )
        return base_df

    def read_with_changes(self, name: str) -> tuple[DataFrame, DataFrame | None]:
        """Read a complete table's base data and any pending changes with their ``change_number``."""
        metadata = self.whole_record(name)
        if metadata is None:
            raise StoreError(
                f"{self.path(name)} is absent or incomplete; rerun the job behind it"
            )
        base_df = self._scan(name, metadata)
        changes = None
        if metadata.changes:
            folder = self.path(f"{_get_table_folder(name, metadata.in_spare)}/_changes")
            reader = self.spark.read.schema(
                metadata.fields.add(CHANGE_NUMBER, "integer")
            )
            committed_paths = (
                f"{folder}/{CHANGE_NUMBER}={number}"
                for number in range(1, metadata.changes + 1)
            )
            changes = reader.option("basePath", folder).parquet(*committed_paths)
        return base_df, changes

    def whole_record(self, name: str) -> TableMetadata | None:
        """Return a table's metadata, or None if the table is missing or incomplete."""
        metadata = self._record(name)
        if metadata is None or metadata.size is None:
            return None
        size, changes_size = self._sizes(name, metadata)
        return (
            metadata
            if size == metadata.size and changes_size >= metadata.changes_size
            else None
        )

    def tables_with(self, column: str) -> list[str]:
        """Return the names of all tables that have ``column``, including incomplete ones."""
        entries = (
            name for name in self._at("_ledger").names() if name.endswith(".json")
        )
        names = sorted(entry.removesuffix(".json") for entry in entries)
        tables = zip(names, map(self._record, names))
        return [
            name
            for name, metadata in tables
            if metadata and column in metadata.fields.names
        ]

    def has_spare(self, name: str) -> bool:
        """Return whether the spare folder exists, in which case either folder may hold stale rows."""
        return self._at(_get_table_folder(name, in_spare=True)).exists()

    def begin(self, name: str, schema: StructType) -> TableMetadata:
        """Mark a write as in progress, rejecting a non-empty folder the ledger does not track."""
        if self._record(name) is None and self._at(name).size():
            raise StoreError(
                f"{self.path(name)} holds files that this library did not write"
            )
        return self._keep(name, TableMetadata(schema.jsonValue()))

    def write(
        self, name: str, df: DataFrame, lineage: Lineage = Lineage()
    ) -> DataFrame:
        """Create or overwrite a table with ``df`` and return the stored table."""
        metadata = replace(self.begin(name, df.schema), origin=lineage)
        self._save(name, df)
        return self._scan(name, self._finish(name, metadata))

    def certify(self, name: str, lineage: Lineage) -> None:
        """Record a table's lineage after it has been written and validated."""
        self._keep(name, replace(self._record(name), origin=lineage))

    def rewrite(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically replace a table and its pending changes with rows derived from them."""
        old_metadata = self._record(name)
        new_metadata = TableMetadata(
            df.schema.jsonValue(),
            old_metadata.origin,
            in_spare=not old_metadata.in_spare,
        )
        self._save(_get_table_folder(name, new_metadata.in_spare), df)
        if new_metadata.in_spare:
            self._mark_outdated(name)
        return self._scan(name, self._finish(name, new_metadata))

    def overwrite_old_rows(self, name: str) -> None:
        """Purge the replaced rows from the table's inactive folder after a :meth:`rewrite`.

        A store with an explicit root overwrites them with the current rows for external readers.
        A scratch folder is read only through this store, so it needs no second copy.
        """
        if not self._is_scratch:
            self.rewrite(name, self.read(name))
            return
        in_spare = self._record(name).in_spare
        self._save(_get_table_folder(name, not in_spare), self.read(name).limit(0))
        if in_spare:
            self._mark_outdated(name)

    def append(
        self, name: str, df: DataFrame, lineage: Lineage = Lineage()
    ) -> TableMetadata:
        """Append ``df`` as the table's next change, or create the table if it does not exist."""
        metadata = self.whole_record(name)
        if metadata is None:
            if (
                stale_metadata := self._record(name)
            ) and stale_metadata.size is not None:
                raise StoreError(
                    f"{self.path(name)} has lost or gained files since it was written"
                )
            self.write(name, df, lineage)
            return self._record(name)
        if df.schema.simpleString() != metadata.fields.simpleString():
            raise StoreError(
                f"the new rows do not have the columns of {self.path(name)}"
            )

        number = metadata.changes + 1
        change_path = f"{_get_table_folder(name, metadata.in_spare)}/_changes/{CHANGE_NUMBER}={number}"
        self._save(change_path, df)
        self._mark_outdated(name)
        size = metadata.changes_size + self._at(change_path).size()
        return self._keep(
            name, replace(metadata, origin=lineage, changes=number, changes_size=size)
        )

    def _mark_outdated(self, name: str) -> None:
        self._at(f"{name}/{_STALE_MARKER}").create(
            "These rows are not current. Publish the table.\n"
        )

    def _finish(self, name: str, metadata: TableMetadata) -> TableMetadata:
        size, _ = self._sizes(name, metadata)
        return self._keep(name, replace(metadata, size=size))

    def _sizes(self, name: str, metadata: TableMetadata) -> tuple[int, int]:
        """Return the sizes in bytes of a table's base files and its change files."""
        folder = _get_table_folder(name, metadata.in_spare)
        changes_size, marker_size = (
            self._at(f"{folder}/{part}").size() for part in ("_changes", _STALE_MARKER)
        )
        return self._at(folder).size() - changes_size - marker_size, changes_size

    def _record(self, name: str) -> TableMetadata | None:
        entry = self.note(name)
        if not isinstance(entry, dict) or "schema" not in entry:
            return None
        entry["origin"] = Lineage(**entry.get("origin", {}))
        return TableMetadata(
            *(entry.get(field.name, field.default) for field in fields(TableMetadata))
        )

    def _keep(self, name: str, metadata: TableMetadata) -> TableMetadata:
        self.set_note(name, asdict(metadata))
        return metadata

    def _at(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, self.path(name))

    def _scan(self, name: str, metadata: TableMetadata) -> DataFrame:
        reader = self.spark.read.schema(metadata.fields).option(
            "pathGlobFilter", "part-*"
        )
        return reader.parquet(self.path(_get_table_folder(name, metadata.in_spare)))

    def _save(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name))


def _get_table_folder(name: str, in_spare: bool) -> str:
    return f"_spare/{name}" if in_spare else name
