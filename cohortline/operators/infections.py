"""Positive-test transformations shared by batch reports and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    datediff,
    element_at,
    explode,
    isnotnull,
    posexplode,
    size,
    sort_array,
    when,
)

from cohortline.columns import PERSON_DAY
from cohortline.functions.dates import week_start
from cohortline.operators.events import coded_events, dated
from cohortline.operators.joins import Lookup
from cohortline.operators.rows import collect_date_sets
from cohortline.operators.visits import STAY_START
from cohortline.sources.schemas import MEASUREMENTS

ADMISSION_WINDOW_DAYS = 14


def first_reinfections(
    cohort: DataFrame, positive_days: DataFrame, wait_days: int
) -> DataFrame:
    """Return each member's earliest positive test more than ``wait_days`` after the index date."""
    return (
        positive_days.distinct()
        .join(cohort, "person_id")
        .where(datediff("date", "index_date") > wait_days)
        .groupBy("person_id", "index_date")
        .agg(F.min("date").alias("reinfection_date"))
        .withColumn("days_since_index", datediff("reinfection_date", "index_date"))
    )


def split_into_episodes(
    cohort: DataFrame, positive_days: DataFrame, wait_days: int
) -> DataFrame:
    """Return one row per cohort member and infection episode.

    The first episode starts on the index date. Each later one starts at the first positive test
    more than ``wait_days`` after the previous start. Since each start depends on the one before,
    they are computed in a single fold over the person's sorted test dates.
    """

    def append_if_new_episode(start_dates: Column, test_date: Column) -> Column:
        is_new_episode = datediff(test_date, element_at(start_dates, -1)) > wait_days
        return when(is_new_episode, array_append(start_dates, test_date)).otherwise(
            start_dates
        )

    def is_in_episode(test_date: Column) -> Column:
        return datediff(test_date, "start_date").between(0, wait_days)

    joined_df = cohort.join(collect_date_sets(days=positive_days), "person_id", "left")
    test_dates = coalesce(sort_array("days"), array().cast("array<date>"))
    start_dates = aggregate(
        test_dates, array("index_date").cast("array<date>"), append_if_new_episode
    )
    episodes = joined_df.select(
        "person_id",
        test_dates.alias("days"),
        posexplode(start_dates).alias("earlier", "start_date"),
    )
    return episodes.withColumn("days", F.filter("days", is_in_episode)).select(
        "person_id",
        (col("earlier") + 1).alias("episode_number"),
        "start_date",
        size("days").cast("bigint").alias("positive_days"),
        array_max("days").alias("last_positive_date"),
    )


def get_admission_days(visits: DataFrame) -> DataFrame:
    """Return (person_id, date) for the start of each visit's stay, including ongoing stays."""
    return dated(visits.select("person_id", col(STAY_START).alias("date")))


def link_admissions_to_tests(
    admissions: DataFrame, positive_days: DataFrame, window_days: int
) -> DataFrame:
    """Match each admission to the earliest positive test 0 to ``window_days`` days before it."""

    def is_in_lookback_window(test_date: Column) -> Column:
        return datediff("admission_date", test_date).between(0, window_days)

    return (
        collect_date_sets(admissions=admissions, tests=positive_days)
        .select("person_id", explode("admissions").alias("admission_date"), "tests")
        .withColumn("test_date", array_min(F.filter("tests", is_in_lookback_window)))
        .where(isnotnull("test_date"))
        .withColumn("days_after_test", datediff("admission_date", "test_date"))
        .drop("tests")
    )


def outcomes_of_tests(
    measurement: DataFrame, test_concepts: Lookup, positive_concepts: Lookup
) -> DataFrame:
    """Return (person_id, date, positive) for every dated test, regardless of its result."""
    events = dated(coded_events(measurement, MEASUREMENTS, "value_as_concept_id"))
    flagged_df = positive_concepts.mark(
        test_concepts.keep(events, "concept_id"), "value_as_concept_id", "positive"
    )
    return flagged_df.select(*PERSON_DAY, "positive")


def compute_weekly_positivity(test_days: DataFrame) -> DataFrame:
    """Compute the positivity rate per site and week from distinct person-days with a test."""
    by_site_week = test_days.groupBy(
        "data_partner_id", week_start("date").alias("week_start")
    )
    return by_site_week.agg(
        count("*").alias("test_days"),
        F.sum("positive").alias("positive_days"),
        avg("positive").alias("positivity"),
    )
