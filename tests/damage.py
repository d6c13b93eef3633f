"""Generate a deliberately corrupted copy of the sample tables for testing.

The copy contains nulls wherever they are allowed, NaN and infinite values, extreme dates,
duplicate rows and malformed concept sheet rows. Keys are skewed so that one person, site and
address each account for a third of their table.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from cohortline.sources.schemas import SCHEMAS
from tests.helpers import run_sql

# Columns that identify a row. They are left intact, and duplicate rows are corrupted identically.
IDENTITY_COLUMNS = {
    "person": ("person_id",),
    "person_location": ("location_id", "city"),
    "site_manifest": ("data_partner_id",),
    "measurement": ("measurement_id", "load_date"),
    "condition_occurrence": ("condition_occurrence_id", "load_date"),
    "microvisits": ("visit_occurrence_id", "load_date"),
    "domain_days": ("person_id", "source_table", "fact_date"),
    "covid_deaths": ("person_id",),
    "covid_episodes": ("person_id",),
}
UNIQUE_TABLES = ("site_manifest", "covid_episodes")
HOT_VALUES = {
    "person_id": "(SELECT mode(person_id) FROM measurement)",
    "data_partner_id": "(SELECT min(data_partner_id) FROM site_manifest)",
    "location_id": "(SELECT min(location_id) FROM person_location)",
}
EDGE_CASE_VALUES = {
    "double": ("NULL", "'NaN'", "'Infinity'", "'-Infinity'", "0"),
    "date": ("NULL", "'1066-10-14'", "'2999-12-31'"),
    "string": ("NULL", "''", "' é\t'"),
    "int": ("NULL", "2", "-1"),
    "bigint": ("NULL",),
}


def _codeset_id_sql(name: str) -> str:
    return f"(SELECT min(codeset_id) FROM concept_set_members WHERE concept_set_name = '{name}')"


# Rows appended to the vocabulary tables. None of them introduces a new output column.
EDGE_CASE_ROWS = {
    "concept_sheets": (
        f"NULL, 'CREATININE', 'measurement', 'pre', {_codeset_id_sql('Ferritin')}, 'custom'",
        "'Ferritin', NULL, 'measurement', 'post', NULL, 'custom'",
        "'CovidAntibody', NULL, 'measurement', NULL, NULL, 'custom'",
        "'BodyWeight', 'WEIGHT', 'measurement', 'pre, post', NULL, 'required'",
        "'BaseExcess', 'CRP', 'measurement', 'PRE', 404, 'required'",
        "'CovidPcrAg', 'Antibody', 'Measurement', 'pre', NULL, 'custom'",
    ),
    "canonical_units": (
        f"{_codeset_id_sql('BodyMassIndex')}, NULL, 'none', 'NaN', 'NaN'",
        "NULL, (SELECT min(omop_unit_concept_id) FROM canonical_units), 'M', 0, 1",
        "NULL, (SELECT max(omop_unit_concept_id) FROM canonical_units), NULL, 0, 1",
    ),
    "concept_set_members": (
        f"{_codeset_id_sql('ResultPos')}, 'ResultPos', true, NULL",
        "1, 'CovidDiagnosis', NULL, 0",
        "2, 'Creatinine', true, 0",
    ),
}


def _corrupted_column_sql(table: str, column: str, data_type: str) -> str:
    if table not in IDENTITY_COLUMNS or column in IDENTITY_COLUMNS[table]:
        return column
    bucket_sql = f"md5_number_lower(concat_ws(':', '{column}', {', '.join(IDENTITY_COLUMNS[table])})) % 60"
    edge_values = () if column == "person_id" else EDGE_CASE_VALUES[data_type]
    cases = [
        f"WHEN {bucket_sql} = {bucket} THEN {value}"
        for bucket, value in enumerate(edge_values)
    ]
    if column in HOT_VALUES:
        cases.append(f"WHEN {bucket_sql} >= 40 THEN {HOT_VALUES[column]}")
    return f"CASE {' '.join(cases)} ELSE {column} END AS {column}"


def write_corrupted_copy(source_dir: str | Path, target_dir: Path) -> str:
    """Write the corrupted tables and return the output directory."""
    for table, schema in SCHEMAS.items():
        columns = (
            _corrupted_column_sql(table, field.name, field.dataType.simpleString())
            for field in schema
        )
        rows_sql = f"FROM {table}"
        if table not in UNIQUE_TABLES:
            rows_sql += f" UNION ALL FROM {table} copy WHERE hash(copy) % 10 = 0"
        for values in EDGE_CASE_ROWS.get(table, ()):
            casts = (
                f"#{n}::{field.dataType.simpleString()}"
                for n, field in enumerate(schema, 1)
            )
            rows_sql += f" UNION ALL SELECT {', '.join(casts)} FROM (SELECT {values})"
        corrupted = run_sql(
            source_dir, f"SELECT {', '.join(columns)} FROM ({rows_sql})"
        )
        pq.write_table(corrupted, target_dir / f"{table}.parquet")
    return str(target_dir)
