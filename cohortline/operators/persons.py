"""Person-level operators: sampling, deduplication, demographics, ages and addresses."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from cohortline.config import StudyConfig
from cohortline.functions import demographics
from cohortline.functions.draws import uniform_draw
from cohortline.operators.joins import KeySet, Lookup, salted_join
from cohortline.operators.rows import get_first_row_per_key

BIRTH_PARTS = ("year_of_birth", "month_of_birth", "day_of_birth")
SOURCE_LABELS = ("gender_concept_name", "race_concept_name", "ethnicity_concept_name")


def sample_persons(df: DataFrame, share: float, seed: int) -> DataFrame:
    """Filter rows to a deterministic random sample of persons.

    For a given seed, sampling depends only on ``person_id``. Applying it to every table preserves
    complete histories without a join, and a smaller sample is a subset of a larger one.
    """
    return df if share >= 1 else df.where(uniform_draw(seed, "person_id") < share)


def build_person_key_set(persons: DataFrame) -> KeySet:
    """Build a person ID set for pre-shuffle filtering. ``persons`` should be cheap to rescan."""
    return KeySet.of(persons.select("person_id"))


def person_sites(person: DataFrame) -> DataFrame:
    """Return one row per person with their site (the lowest ``data_partner_id``)."""
    return person.groupBy("person_id").agg(
        F.min("data_partner_id").alias("data_partner_id")
    )


def get_person_ids_at_sites(person: DataFrame, site_ids: Sequence[int]) -> DataFrame:
    """Return the distinct IDs of persons at any of the given sites."""
    return (
        person.where(col("data_partner_id").isin(list(site_ids)))
        .select("person_id")
        .distinct()
    )


def dedupe_persons(person: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by person, keeping ``columns`` from the row that sorts first by them."""
    return get_first_row_per_key(person, "person_id", columns)


def build_demographic_columns(config: StudyConfig) -> dict[str, Column]:
    """Build ``sex``, ``race`` and ``race_ethnicity`` expressions from the source labels."""
    sex, race_label, ethnicity = map(col, SOURCE_LABELS)
    race = demographics.recode_race(race_label, config.race_groups)
    race_ethnicity = demographics.recode_race_ethnicity(race, ethnicity)
    return {"sex": sex, "race": race, "race_ethnicity": race_ethnicity}


def get_max_date_shift(members: DataFrame, sites: Lookup) -> float:
    """Return the maximum date shift in days across the members' sites, or 0 if none is reported."""
    [(max_shift,)] = (
        sites.tag(members, "data_partner_id").agg(F.max(_parse_shift_days())).collect()
    )
    return max_shift or 0.0


def find_shift_sensitive_births(
    person: DataFrame, sites: Lookup, config: StudyConfig
) -> DataFrame:
    """Return persons whose birth date is plausible under some, but not all, site date shifts."""
    [shift_range] = (
        sites.frame.agg(F.min(_parse_shift_days()), F.max(_parse_shift_days()))
        .fillna(0)
        .collect()
    )
    birth_date = demographics.impute_birth_date(*map(col, BIRTH_PARTS))
    days_ahead = datediff(birth_date, lit(config.as_of))
    return person.where(
        (days_ahead > min(0, *shift_range)) & (days_ahead <= max(0, *shift_range))
    )


def _parse_shift_days() -> Column:
    return demographics.parse_whole_number(
        demographics.clean_shift_days(col("max_num_shift_days"))
    )


def add_birth_date_and_age(
    members: DataFrame, shift_days: float, config: StudyConfig
) -> DataFrame:
    """Add the cleaned date shift, birth date and age. ``members`` needs person and site columns.

    Each step references the previous step's column so that the birth date is imputed only once.
    """
    imputed_birth_date = demographics.impute_birth_date(*map(col, BIRTH_PARTS))
    cleaned_shift = demographics.clean_shift_days(col("max_num_shift_days"))
    birth_date = col("date_of_birth")
    return (
        members.withColumn("date_of_birth", imputed_birth_date)
        .withColumn(
            "date_of_birth",
            demographics.bound_birth_date(birth_date, shift_days, config),
        )
        .withColumn(
            "age_at_covid",
            demographics.age_at_index(birth_date, col(config.index_column)),
        )
        .withColumn("max_num_shift_days", cleaned_shift)
    )


def dedupe_locations(location: DataFrame) -> DataFrame:
    """Deduplicate by ``location_id``, keeping the address that sorts first."""
    deduped = get_first_row_per_key(
        location, "location_id", ("city", "state", "zip", "county")
    )
    return deduped.withColumnRenamed("zip", "postal_code")


def join_addresses(
    persons: DataFrame, location: DataFrame, skewed_keys: pa.Table
) -> DataFrame:
    """Left join addresses on ``location_id``, salting the skewed keys."""
    return salted_join(
        persons, dedupe_locations(location), "location_id", "left", skewed_keys
    )
