"""Input table schemas and schema validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cohortline.columns import EPISODE_DATES, LIFE_SUPPORT_FLAGS, quoted

ID = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
BOOLEAN = BooleanType()

DAY_FLAGS = (
    "diabetes",
    "hypertension",
    "obesity",
    "kidney_disease",
    "lung_disease",
    "heart_failure",
    "long_covid",
    "smoker",
    "ecmo",
    "imv",
    "antiviral",
    "steroid",
    "had_vaccine_administered",
)


def _build_schema(**types: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


SCHEMAS = {
    "person": _build_schema(
        person_id=ID,
        year_of_birth=INT,
        month_of_birth=INT,
        day_of_birth=INT,
        ethnicity_concept_name=TEXT,
        race_concept_name=TEXT,
        gender_concept_name=TEXT,
        location_id=ID,
        data_partner_id=ID,
    ),
    "person_location": _build_schema(
        location_id=ID, city=TEXT, state=TEXT, zip=TEXT, county=TEXT
    ),
    "site_manifest": _build_schema(
        data_partner_id=ID,
        run_date=DATE,
        cdm_name=TEXT,
        cdm_version=TEXT,
        shift_date_yn=TEXT,
        max_num_shift_days=TEXT,
    ),
    "measurement": _build_schema(
        measurement_id=ID,
        person_id=ID,
        measurement_date=DATE,
        measurement_concept_id=ID,
        value_as_concept_id=ID,
        value_as_number=DOUBLE,
        unit_concept_name=TEXT,
        harmonized_value_as_number=DOUBLE,
        harmonized_unit_concept_id=ID,
        value_source_value=TEXT,
        load_date=DATE,
    ),
    "condition_occurrence": _build_schema(
        condition_occurrence_id=ID,
        person_id=ID,
        condition_start_date=DATE,
        condition_concept_id=ID,
        load_date=DATE,
    ),
    "microvisits": _build_schema(
        visit_occurrence_id=ID,
        person_id=ID,
        data_partner_id=ID,
        visit_start_date=DATE,
        macrovisit_start_date=DATE,
        macrovisit_end_date=DATE,
        load_date=DATE,
    ),
    "domain_days": _build_schema(
        person_id=ID, fact_date=DATE, source_table=TEXT, **dict.fromkeys(DAY_FLAGS, INT)
    ),
    "covid_deaths": _build_schema(
        person_id=ID,
        death_date=DATE,
        data_extraction_date=DATE,
        covid_patient_death=INT,
    ),
    "covid_episodes": _build_schema(person_id=ID, **dict.fromkeys(EPISODE_DATES, DATE)),
    "concept_set_members": _build_schema(
        codeset_id=ID,
        concept_set_name=TEXT,
        is_most_recent_version=BOOLEAN,
        concept_id=ID,
    ),
    "canonical_units": _build_schema(
        codeset_id=ID,
        omop_unit_concept_id=ID,
        omop_unit_concept_name=TEXT,
        min_acceptable_value=DOUBLE,
        max_acceptable_value=DOUBLE,
    ),
    "concept_sheets": _build_schema(
        concept_set_name=TEXT,
        indicator_prefix=TEXT,
        domain=TEXT,
        pre_during_post=TEXT,
        codeset_id=ID,
        sheet=TEXT,
    ),
}

# The source types that may be cast to each declared type.
_COMPATIBLE_TYPES = {
    ID: (IntegralType,),
    INT: (IntegralType, BooleanType),
    DOUBLE: (NumericType,),
    TEXT: (StringType,),
    DATE: (DateType, TimestampType, TimestampNTZType),
    BOOLEAN: (BooleanType, StringType),
}


@dataclass(frozen=True)
class EventTable:
    """An event table's name and its date, row ID and concept column names."""

    name: str
    date: str
    row_id: str | None = None
    concept: str | None = None


MEASUREMENTS = EventTable(
    "measurement", "measurement_date", "measurement_id", "measurement_concept_id"
)
CONDITIONS = EventTable(
    "condition_occurrence",
    "condition_start_date",
    "condition_occurrence_id",
    "condition_concept_id",
)
VISITS = EventTable("microvisits", "visit_start_date", "visit_occurrence_id")
PREPARED_DAYS = EventTable("domain_days", "fact_date")

CODED_TABLES = (MEASUREMENTS, CONDITIONS)
DELIVERED_TABLES = (MEASUREMENTS, CONDITIONS, VISITS)

# The inputs whose extra columns are passed through to the study's final tables.
EXTENSIBLE_TABLES = (PREPARED_DAYS.name, "covid_deaths", "covid_episodes")


class InputError(ValueError):
    """Raised when an input table is missing, lacks a column or has an incompatible column type."""


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast a table's declared columns, raising :class:`InputError` on a mismatch.

    Extensible tables keep their extra columns with lowercased names; booleans and short integers
    become ``int`` flags. Life-support flags are optional, since a study can configure its own.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    target_types = {
        field.name: field.dataType
        for field in SCHEMAS[table_name]
        if field.name in actual_types or field.name not in LIFE_SUPPORT_FLAGS
    }
    errors = []
    for name, dtype in target_types.items():
        if name not in actual_types:
            errors.append(f"{table_name}.{name} is missing")
        elif not isinstance(actual_types[name], (*_COMPATIBLE_TYPES[dtype], NullType)):
            actual_type = actual_types[name].simpleString()
            errors.append(
                f"{table_name}.{name} is {actual_type}, expected {dtype.simpleString()}"
            )
    for name, dtype in actual_types.items() if table_name in EXTENSIBLE_TABLES else ():
        if isinstance(dtype, MapType):
            errors.append(
                f"{table_name}.{name} is a map, of which a day has no greatest value"
            )
        is_flag = isinstance(dtype, (BooleanType, ByteType, ShortType, NullType))
        target_types.setdefault(name, INT if is_flag else dtype)
    if errors:
        raise InputError("; ".join(errors))

    if {field.name: field.dataType for field in df.schema} == target_types:
        return (
            df
            if df.columns == list(target_types)
            else df.select(*map(quoted, target_types))
        )
    columns = [
        col(quoted(name)).cast(dtype).alias(name)
        for name, dtype in target_types.items()
    ]
    return df.select(columns)


def get_extra_columns(df: DataFrame, table_name: str) -> list[str]:
    """Return the columns that are not in the input table's declared schema."""
    return [name for name in df.columns if name not in SCHEMAS[table_name].names]
