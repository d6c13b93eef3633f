"""Extract infection evidence from coded records and derive index dates from it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least

from cohortline.columns import (
    FIRST_DIAGNOSIS,
    FIRST_EVIDENCE,
    FIRST_POSITIVE,
    PERSON_DAY,
)
from cohortline.operators.joins import Lookup
from cohortline.operators.rows import union_by_name
from cohortline.sources.schemas import CONDITIONS, MEASUREMENTS, EventTable


def coded_events(
    records: DataFrame, table: EventTable, *extra_columns: str
) -> DataFrame:
    """Project records to (person_id, date, concept_id) plus ``extra_columns``."""
    date_col = col(table.date).alias("date")
    concept_col = col(table.concept).alias("concept_id")
    return records.select("person_id", date_col, concept_col, *extra_columns)


def dated(events: DataFrame) -> DataFrame:
    """Drop events with a null date. Dates are not checked for plausibility."""
    return events.where(isnotnull("date"))


def tests_with_result(
    measurement: DataFrame, test_concepts: Lookup, result_concepts: Lookup
) -> DataFrame:
    """Return (person_id, date) for each measurement matching both a test and a result concept."""
    events = coded_events(measurement, MEASUREMENTS, "value_as_concept_id")
    matched_df = result_concepts.keep(
        test_concepts.keep(events, "concept_id"), "value_as_concept_id"
    )
    return matched_df.select(*PERSON_DAY)


def diagnoses(conditions: DataFrame, codes: Lookup) -> DataFrame:
    """Return (person_id, date) for each condition matching one of ``codes``."""
    return codes.keep(coded_events(conditions, CONDITIONS), "concept_id").select(
        *PERSON_DAY
    )


def flag_conditions(
    conditions: DataFrame,
    concepts: Lookup,
    prefixes_by_flag: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return dated conditions in ``concepts``, setting each flag where one of its prefixes matches."""
    matched_df = concepts.keep(
        dated(coded_events(conditions, CONDITIONS)), "concept_id"
    )
    for i, prefixes in enumerate(prefixes_by_flag.values()):
        flag_concepts = concepts.having("indicator_prefix", *prefixes)
        matched_df = flag_concepts.mark(matched_df, "concept_id", f"flag_{i}")
    return matched_df.drop("concept_id").toDF(*PERSON_DAY, *prefixes_by_flag)


def evidence(positive_days: DataFrame, diagnosis_days: DataFrame) -> DataFrame:
    """Union positive tests and diagnoses, renaming each ``date`` to its matching cohort column."""
    sources = {FIRST_POSITIVE: positive_days, FIRST_DIAGNOSIS: diagnosis_days}
    return union_by_name(
        df.withColumnRenamed("date", column) for column, df in sources.items()
    )


def earliest_evidence(*tables: DataFrame) -> DataFrame:
    """Return each person's site and earliest evidence dates, both by type and overall.

    Persons without evidence are dropped. Inputs may be evidence tables, person-to-site mappings
    or previous outputs of this function. A union and aggregation needs one shuffle, whereas
    joining the inputs would need several.
    """
    first_positive = F.min(FIRST_POSITIVE)
    first_diagnosis = F.min(FIRST_DIAGNOSIS)
    return (
        union_by_name(tables)
        .groupBy("person_id")
        .agg(
            first_positive.alias(FIRST_POSITIVE),
            first_diagnosis.alias(FIRST_DIAGNOSIS),
            least(first_positive, first_diagnosis).alias(FIRST_EVIDENCE),
            F.min("data_partner_id").alias("data_partner_id"),
        )
        .where(isnotnull(FIRST_EVIDENCE))
    )


def index_dates(
    dated_evidence: DataFrame, person: DataFrame, sites: Lookup
) -> DataFrame:
    """Return index dates for cohort members: persons with evidence, a person row and a listed site."""
    earliest_df = earliest_evidence(
        dated_evidence, person.select("person_id", "data_partner_id")
    )
    return sites.keep(earliest_df, "data_partner_id")
