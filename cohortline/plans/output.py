"""Study metadata in the output directory: parameters, added sheet rows and withdrawn sites."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortline.operators.features import MAX_CATALOG_ROWS
from cohortline.operators.joins import KeySet
from cohortline.operators.persons import get_person_ids_at_sites
from cohortline.operators.rows import create_literal_df, union_by_name
from cohortline.plans.study import Study
from cohortline.sources.schemas import SCHEMAS, conform_to_schema
from cohortline.sources.scratch import snapshot
from cohortline.sources.store import StoreError, TableStore

_SHEETS = "concept_sheets"
_ADDED_ROWS = "added_sheet_rows"


def _serialize_parameters(study: Study) -> dict[str, Any]:
    return json.loads(json.dumps(asdict(study.config), default=str))


def record_parameters(store: TableStore, table: str, study: Study) -> None:
    """Record the parameters used to build a table."""
    store.set_note(f"{table}_parameters", _serialize_parameters(study))


def require_same_parameters(store: TableStore, table: str, study: Study) -> None:
    """Raise ``StoreError`` if the table being updated was built with different parameters."""
    stored_params = store.note(f"{table}_parameters") or {}
    if changed := [
        name
        for name, value in _serialize_parameters(study).items()
        if stored_params.get(name, value) != value
    ]:
        raise StoreError(
            f"{store.path(table)} was built with other values of {changed}"
        )


class Withdrawals(NamedTuple):
    """The sites withdrawn from a stored study, and whether all their rows have been purged."""

    sites: Sequence[int] = ()
    purged: bool = True

    @classmethod
    def of(cls, store: TableStore) -> Withdrawals:
        """Load the withdrawals from the store's metadata."""
        return cls(**store.note("withdrawals") or {})

    def keep(self, store: TableStore) -> None:
        """Save the withdrawals to the store's metadata."""
        store.set_note("withdrawals", self._asdict())

    def persons(self, person: DataFrame) -> KeySet:
        """Return the IDs of all persons at withdrawn sites, including those outside the cohort."""
        return KeySet.of(
            snapshot(get_person_ids_at_sites(person, self.sites), "withdrawn")
        )


def record_sheet_rows(store: TableStore, rows: DataFrame) -> None:
    """Save custom concept sheet rows that supplement the study's input to the store's metadata."""
    custom_df = union_by_name(
        [_load_added_sheet_rows(store), rows.withColumn("sheet", lit("custom"))]
    )
    added_rows = (
        conform_to_schema(custom_df, _SHEETS).distinct().take(MAX_CATALOG_ROWS + 1)
    )
    if len(added_rows) > MAX_CATALOG_ROWS:
        raise ValueError(
            f"the concept sheets would have more than {MAX_CATALOG_ROWS} rows"
        )
    store.set_note(_ADDED_ROWS, added_rows)


def _load_added_sheet_rows(store: TableStore) -> DataFrame:
    return create_literal_df(
        store.spark, store.note(_ADDED_ROWS) or (), SCHEMAS[_SHEETS].toDDL()
    )


def apply_amendments(store: TableStore, study: Study) -> Study:
    """Add the stored sheet rows to the study and exclude withdrawn persons from all its inputs."""
    if store.note(_ADDED_ROWS):
        sheets = union_by_name([study.inputs[_SHEETS], _load_added_sheet_rows(store)])
        study = study.replacing(concept_sheets=sheets.distinct())
    withdrawals = Withdrawals.of(store)
    if withdrawals.sites:
        withdrawn_ids = withdrawals.persons(study.inputs.unfiltered("person"))
        study = study.over(study.inputs.filtered("withdrawn", withdrawn_ids.drop))
    return study
