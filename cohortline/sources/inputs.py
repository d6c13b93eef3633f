"""Load a study's twelve input tables from files, a catalog or DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from copy import copy
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from cohortline.columns import LIFE_SUPPORT_FLAGS
from cohortline.operators.rows import union_by_name
from cohortline.session import run_concurrently
from cohortline.sources.schemas import (
    DAY_FLAGS,
    DELIVERED_TABLES,
    PREPARED_DAYS,
    SCHEMAS,
    InputError,
    conform_to_schema,
)

CATALOG_FORMAT = "table"
FORMATS = ("parquet", "orc", CATALOG_FORMAT)
DELIVERED_TABLE_NAMES = tuple(table.name for table in DELIVERED_TABLES)
_NOT_FOUND_ERRORS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "TABLE_OR_VIEW_NOT_FOUND",
)

PersonFilter = Callable[[DataFrame], DataFrame]


def get_table_path(location: str, name: str, storage: str) -> str:
    """Return an input table's path, or its qualified name in the catalog."""
    if storage == CATALOG_FORMAT:
        return f"{location}.{name}"
    return f"{location.rstrip('/')}/{name}.{storage}"


def load_table(
    spark: SparkSession, location: str, name: str, storage: str = "parquet"
) -> DataFrame:
    """Load an input table, validate it and cast it to its declared schema."""
    return Inputs(spark, location, storage)[name]


def union_day_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union person-day flag tables, keyed by source name, into the ``domain_days`` input.

    The date column may be named ``date`` or ``fact_date``. Standard flags missing from every table
    are added as nulls, except for life-support flags, whose absence must remain detectable.
    """

    def normalize_table(source: str, table: DataFrame) -> DataFrame:
        table = table.toDF(*map(str.lower, table.columns))
        if PREPARED_DAYS.date not in table.columns:
            table = table.withColumnRenamed("date", PREPARED_DAYS.date)
        if missing_columns := {"person_id", PREPARED_DAYS.date}.difference(
            table.columns
        ):
            raise InputError(f"the day table {source} lacks {sorted(missing_columns)}")
        has_source_column = "source_table" in table.columns
        return (
            table
            if has_source_column
            else table.withColumn("source_table", lit(source))
        )

    days = union_by_name(
        normalize_table(source, table) for source, table in tables.items()
    )
    missing_flags = (
        name for name in DAY_FLAGS if name not in (*days.columns, *LIFE_SUPPORT_FLAGS)
    )
    return days.withColumns(dict.fromkeys(missing_flags, lit(None).cast("int")))


class Inputs:
    """Input tables keyed by name, lazily loaded and validated on first access.

    ``location`` is a folder containing ``<name>.parquet`` or ``<name>.orc``, or a database if
    ``storage`` is "table". ``locations`` overrides the location per table; multiple locations
    are unioned. DataFrames in ``frames`` override the tables of the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        storage: str = "parquet",
        frames: Mapping[str, DataFrame] | None = None,
        locations: Mapping[str, str | Sequence[str]] | None = None,
    ):
        if storage not in FORMATS:
            raise ValueError(f"storage must be one of {FORMATS}")
        if unknown_tables := sorted((locations or {}).keys() - SCHEMAS.keys()):
            raise InputError(f"{unknown_tables} are not among the input tables")
        self.spark = spark
        self.until: date | None = None
        self._location = location
        self._locations = dict(locations or {})
        self._storage = storage
        self._given = {
            name: conform_to_schema(df, name) for name, df in (frames or {}).items()
        }
        self._loaded: dict[str, DataFrame] = {}
        self._sizes: dict[DataFrame, int] = {}
        self._person_filters: dict[str, PersonFilter] = {}

    def __getitem__(self, name: str) -> DataFrame:
        df = self.unfiltered(name)
        if self.until and name in DELIVERED_TABLE_NAMES:
            df = df.where(col("load_date") < self.until)
        for person_filter in (
            self._person_filters.values() if "person_id" in df.columns else ()
        ):
            df = person_filter(df)
        return df

    def unfiltered(self, name: str) -> DataFrame:
        """Return a table without applying person or load date filters."""
        if name in self._given:
            return self._given[name]
        if name not in self._loaded:
            self._loaded[name] = conform_to_schema(self.stored(name), name)
        return self._loaded[name]

    def size(self, name: str) -> int:
        """Return the row count of an unfiltered table."""
        table = self.unfiltered(name)
        if table not in self._sizes:
            self._sizes[table] = table.count()
        return self._sizes[table]

    def places(self, name: str) -> list[str]:
        """Return the paths or catalog names that a table is read from."""
        if override := self._locations.get(name):
            return [override] if isinstance(override, str) else list(override)
        if self._location is None:
            raise InputError(f"table {name} is missing")
        return [get_table_path(self._location, name, self._storage)]

    def stored(self, name: str) -> DataFrame:
        """Read a table without schema validation. It need not be one of the declared inputs."""
        parts = {location: self._read(name, location) for location in self.places(name)}
        if name == PREPARED_DAYS.name and name in self._locations:
            return union_day_tables(parts)
        return union_by_name(parts.values())

    def replacing(self, **frames: DataFrame) -> Inputs:
        """Return a copy with the given tables overridden."""
        conformed = {name: conform_to_schema(df, name) for name, df in frames.items()}
        return self._with(_given=self._given | conformed)

    def reopened(self) -> Inputs:
        """Return a copy with empty caches, so tables are reloaded from their current files."""
        return self._with(_loaded={}, _sizes={})

    def loaded_before(self, until: date | None) -> Inputs:
        """Return a copy that excludes records delivered on or after ``until``."""
        return self._with(until=min(filter(None, (self.until, until)), default=None))

    def filtered(self, reason: str, person_filter: PersonFilter) -> Inputs:
        """Return a copy that filters every table with a ``person_id``, one filter per reason."""
        return self._with(
            _person_filters=self._person_filters | {reason: person_filter}
        )

    def records_by_load_date(self) -> dict[date, int]:
        """Count records per load date across the unfiltered delivered tables."""
        load_dates = union_by_name(
            self.unfiltered(name).select("load_date") for name in DELIVERED_TABLE_NAMES
        )
        return dict(load_dates.dropna().groupBy("load_date").count().collect())

    def check(self, names: Iterable[str] = tuple(SCHEMAS)) -> None:
        """Load and validate the named tables, reporting all failures in one :class:`InputError`."""

        def get_validation_error(name: str) -> str | None:
            try:
                self.unfiltered(name)
            except InputError as error:
                return str(error)
            return None

        errors = [
            msg
            for msg in run_concurrently(self.spark, get_validation_error, names)
            if msg
        ]
        if errors:
            raise InputError("; ".join(errors))

    def fingerprints(self, names: Collection[str] = tuple(SCHEMAS)) -> dict[str, str]:
        """Return a fingerprint of each unfiltered table for change detection.

        File-based tables are hashed by file path, size and modification time, so no data is
        read. All other tables are hashed by row content.
        """
        digests = union_by_name(
            self._identifying_rows(name).select(
                lit(name).alias("name"), xxhash64(to_json(struct("*"))).alias("digest")
            )
            for name in names
        )
        checksum = F.sum(col("digest").cast("decimal(38, 0)")).cast("string")
        return dict.fromkeys(names, "empty") | dict(
            digests.groupBy("name").agg(checksum).collect()
        )

    def _with(self, **attributes: object) -> Inputs:
        updated = copy(self)
        vars(updated).update(attributes)
        return updated

    def _read(self, name: str, location: str) -> DataFrame:
        try:
            if self._storage == CATALOG_FORMAT:
                return self.spark.table(location)
            return self.spark.read.load(location, format=self._storage)
        except AnalysisException as error:
            if error.getCondition() in _NOT_FOUND_ERRORS:
                raise InputError(f"table {name} is missing at {location}") from error
            raise

    def _identifying_rows(self, name: str) -> DataFrame:
        if name in self._given or self._storage == CATALOG_FORMAT:
            return self.unfiltered(name)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(self.places(name)).drop("content")
