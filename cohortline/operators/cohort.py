"""The cohort table: one row per member with demographics, address, site and visit history."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortline.columns import COHORT_DATES
from cohortline.config import StudyConfig
from cohortline.operators import persons
from cohortline.operators.joins import Lookup

COHORT_COLUMNS = (
    "person_id",
    *COHORT_DATES,
    "number_of_visits_before_covid",
    "observation_period_before_covid",
    "number_of_visits_post_covid",
    "observation_period_post_covid",
    "sex",
    "city",
    "state",
    "postal_code",
    "county",
    "age_at_covid",
    "date_of_birth",
    "race",
    "race_ethnicity",
    "data_partner_id",
    "data_extraction_date",
    "cdm_name",
    "cdm_version",
    "shift_date_yn",
    "max_num_shift_days",
)


def with_index_date(members_df: DataFrame, config: StudyConfig) -> DataFrame:
    """Return (person_id, index_date, data_partner_id) for members with a non-null index date."""
    index_date = col(config.index_column)
    return members_df.where(index_date.isNotNull()).select(
        "person_id", index_date.alias("index_date"), "data_partner_id"
    )


def enrich_cohort(
    members_df: DataFrame,
    *,
    history: DataFrame,
    person: DataFrame,
    location: DataFrame,
    crowded: pa.Table,
    sites: Lookup,
    shift_days: float,
    config: StudyConfig,
) -> DataFrame:
    """Build the cohort columns for ``members_df``, keeping any extra input columns at the end.

    ``crowded`` holds the skewed location IDs (hot keys), and ``shift_days`` is the maximum date
    shift across the whole cohort.
    """
    extra_cols = (name for name in members_df.columns if name not in COHORT_COLUMNS)
    demographics_df = persons.dedupe_persons(
        person, *persons.BIRTH_PARTS, *persons.SOURCE_LABELS, "location_id"
    )
    joined_df = members_df.join(demographics_df, "person_id").join(
        history, "person_id", "left"
    )
    enriched_df = sites.tag(
        persons.join_addresses(joined_df, location, crowded), "data_partner_id"
    )
    return (
        persons.add_birth_date_and_age(enriched_df, shift_days, config)
        .withColumnRenamed("run_date", "data_extraction_date")
        .withColumns(persons.build_demographic_columns(config))
        .select(*COHORT_COLUMNS, *extra_cols)
    )
