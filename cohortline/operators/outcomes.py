"""Narrow per-patient tables for analyses: severity, baseline covariates and follow-up.

They are built directly from the prepared tables, so analyses avoid computing the daily fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, least, when

from cohortline.columns import DEATH_FLAG, PERSON_DAY, RISK_FLAGS, quoted
from cohortline.config import StudyConfig
from cohortline.functions.dates import is_before_study_period
from cohortline.functions.demographics import age_group, is_male
from cohortline.functions.severity import classify_severity
from cohortline.functions.values import any_of, flag
from cohortline.operators.joins import Lookup
from cohortline.operators.rows import collect_date_sets
from cohortline.operators.timeline import plausible_deaths


def death_days(deaths: DataFrame, config: StudyConfig) -> DataFrame:
    """Return (person_id, date) for records with the death flag set and a plausible date."""
    return (
        plausible_deaths(deaths, config).where(col(DEATH_FLAG) == 1).select(*PERSON_DAY)
    )


def get_first_event_date(events: DataFrame, output_column: str) -> DataFrame:
    """Return each person's earliest event date as ``output_column``."""
    return events.groupBy("person_id").agg(F.min("date").alias(output_column))


def get_flag_onset_dates(daily_df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Return the earliest date each flag is 1 per person, in a column named after the flag."""
    predicates = {name: col(name) == 1 for name in flags}
    onset_dates = (
        F.min(when(is_set, col("date"))).alias(name)
        for name, is_set in predicates.items()
    )
    return (
        daily_df.where(any_of(predicates.values()))
        .groupBy("person_id")
        .agg(*onset_dates)
    )


def add_severity_type(
    patients: DataFrame,
    index_column: str,
    daily_df: DataFrame,
    deaths: DataFrame,
    config: StudyConfig,
) -> DataFrame:
    """Add ``severity_type`` to rows that have ``person_id``, ``index_column`` and the episode dates.

    ``daily_df`` holds the prepared daily rows and ``deaths`` is the output of :func:`death_days`.
    """
    life_support_days = daily_df.where(
        any_of(col(quoted(name)) == 1 for name in config.life_support_flags)
    )
    event_dates = collect_date_sets(_death_days=deaths, _support_days=life_support_days)
    severity = classify_severity(
        index_column, "_death_days", "_support_days", config.death_window_days
    )
    joined_df = patients.join(event_dates, "person_id", "left")
    return joined_df.select(
        *map(quoted, patients.columns), severity.alias("severity_type")
    )


def baseline_covariates(
    cohort: DataFrame,
    daily_df: DataFrame,
    config: StudyConfig,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build covariates as of the index date: age, sex, risk factors and vaccination status.

    ``cohort`` must include ``age_at_covid``, ``sex`` and any ``extra_columns`` to pass through.
    """
    source_columns = {name: name for name in RISK_FLAGS} | {
        "vaccinated": "had_vaccine_administered"
    }
    index_date = col(config.index_column)
    age = when(col("age_at_covid") >= 0, col("age_at_covid"))
    return (
        cohort.where(index_date.isNotNull())
        .join(
            get_flag_onset_dates(daily_df, list(source_columns.values())),
            "person_id",
            "left",
        )
        .select(
            "person_id",
            index_date.alias("index_date"),
            "data_partner_id",
            age.alias("age"),
            age_group(age).alias("age_group"),
            is_male(col("sex")).alias("male"),
            *(
                flag(col(source) <= index_date).alias(name)
                for name, source in source_columns.items()
            ),
            *extra_columns,
        )
    )


def add_follow_up(
    cohort: DataFrame, sites: Lookup, deaths: DataFrame, config: StudyConfig
) -> DataFrame:
    """Add ``end_date``, ``follow_up_days`` and ``died`` for members eligible for follow-up.

    Follow-up ends at death or is censored at the site's extract date. Members are excluded if
    their index date is outside the observation period or after their death. ``deaths`` is the
    output of :func:`death_days`.
    """
    index_date = col("index_date")
    death_date = col("death_date")
    extract_date = col("run_date")
    is_observed = ~is_before_study_period("index_date", config) & (
        index_date <= extract_date
    )
    end_date = least(death_date, extract_date)
    return (
        sites.tag(cohort, "data_partner_id")
        .join(get_first_event_date(deaths, "death_date"), "person_id", "left")
        .where(is_observed & (end_date >= index_date))
        .select(
            *cohort.columns,
            end_date.alias("end_date"),
            datediff(end_date, index_date).alias("follow_up_days"),
            flag(death_date <= extract_date).alias("died"),
        )
    )
