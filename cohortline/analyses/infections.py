"""Analyses of test results, reinfections and sensitivity to the study definitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    datediff,
    isnull,
    least,
    lit,
    when,
    year,
)

from cohortline.columns import FIRST_POSITIVE, INDEX_DEFINITIONS
from cohortline.functions.dates import first_date_after, in_death_window
from cohortline.operators import infections
from cohortline.operators.rows import explode_records, collect_date_sets
from cohortline.operators.timeline import collapse_person_day
from cohortline.plans.study import Source, Study

DAYS_PER_YEAR = 365.25


def first_reinfections(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reinfected member's first positive test after the waiting period."""
    study = Study.of(spark, source)
    wait_days = study.config.reinfection_wait_days
    return infections.first_reinfections(study.indexed, study.positive_days, wait_days)


def infection_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Split each member's positive tests into infection episodes using the reinfection rule."""
    study = Study.of(spark, source)
    wait_days = study.config.reinfection_wait_days
    return infections.split_into_episodes(study.indexed, study.positive_days, wait_days)


def reinfection_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute first reinfections per 1,000 person-years, by index year and vaccination status.

    Time at risk runs from the end of the waiting period to reinfection or the end of follow-up.
    """
    study = Study.of(spark, source)
    wait_days = study.config.reinfection_wait_days
    at_risk = study.with_follow_up(study.covariates()).where(
        col("follow_up_days") > wait_days
    )
    reinfections = count_if(col("days_since_index") <= col("follow_up_days"))
    days_at_risk = F.sum(least("days_since_index", "follow_up_days") - wait_days)
    return (
        at_risk.join(
            first_reinfections(spark, study).drop("index_date"), "person_id", "left"
        )
        .groupBy(year("index_date").alias("index_year"), "vaccinated")
        .agg(
            count("*").alias("members"),
            reinfections.alias("reinfections"),
            days_at_risk.alias("days_at_risk"),
            (1000 * DAYS_PER_YEAR * reinfections / days_at_risk).alias(
                "rate_per_1000_years"
            ),
        )
    )


def time_to_negative_test(spark: SparkSession, source: Source) -> DataFrame:
    """Compute days from each member's first positive test to the next day with only negatives."""
    study = Study.of(spark, source)
    day = col("date")
    start = col("first_positive_date")
    is_positive = col("pcr_ag_pos") == 1
    is_cleared = (day > start) & (col("pcr_ag_neg") == 1) & ~is_positive
    clearance_date = F.min(when(is_cleared, day)).over(Window.partitionBy("person_id"))
    is_before_clearance = isnull("negative_date") | (day < col("negative_date"))
    return (
        study.members.select(
            "person_id", col(FIRST_POSITIVE).alias("first_positive_date")
        )
        .where(start.isNotNull())
        .join(study.qualitative_days, "person_id", "left")
        .withColumn("negative_date", clearance_date)
        .groupBy("person_id", "first_positive_date", "negative_date")
        .agg(
            datediff("negative_date", start).alias("days_to_negative"),
            count_if(is_positive & is_before_clearance).alias("positive_days"),
        )
    )


def weekly_positivity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each site's weekly positivity rate over person-days with a PCR or antigen test."""
    study = Study.of(spark, source)
    days = collapse_person_day(
        study.vocabulary.outcomes_of_tests(study.table("measurement"))
    )
    return infections.compute_weekly_positivity(
        days.join(study.person_sites, "person_id", "left")
    )


def admissions_after_positive(
    spark: SparkSession,
    source: Source,
    window_days: int = infections.ADMISSION_WINDOW_DAYS,
) -> DataFrame:
    """Link admissions to a preceding positive test within ``window_days``, for all patients."""
    study = Study.of(spark, source)
    admissions = infections.get_admission_days(study.table("microvisits"))
    return infections.link_admissions_to_tests(
        admissions, study.positive_days, window_days
    )


def index_and_window_sensitivity(
    spark: SparkSession, source: Source, windows: Sequence[int] = (30, 45, 60, 90, 180)
) -> DataFrame:
    """Count members, reinfections and in-window deaths per index definition and window length.

    Every window depends only on the last positive test and the first death after the index date,
    so all scenarios are computed in a single pass over the members.
    """
    study = Study.of(spark, source)
    event_dates = collect_date_sets(
        positives=study.positive_days, deaths=study.death_days
    )
    offsets = {}
    for definition, index in INDEX_DEFINITIONS.items():
        offsets[f"{definition}_test"] = datediff(array_max("positives"), index)
        offsets[f"{definition}_death"] = datediff(
            first_date_after("deaths", index, 0), index
        )
    scenarios = (
        {
            "definition": lit(definition),
            "window_days": lit(days),
            "members": count(index),
            "reinfected": count_if(col(f"{definition}_test") > days),
            "window_deaths": count_if(
                in_death_window(col(f"{definition}_death"), days)
            ),
        }
        for definition, index in INDEX_DEFINITIONS.items()
        for days in windows
    )
    members = study.index_dates.join(event_dates, "person_id", "left")
    return members.withColumns(offsets).select(explode_records(scenarios))
