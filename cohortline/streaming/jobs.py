"""Streaming jobs. Each accepts streaming DataFrames, so any source with a matching schema works.

The vocabulary, persons and sites come from the study and are fixed when a query starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, unix_date
from pyspark.sql.streaming import StreamingQuery

from cohortline.columns import FIRST_POSITIVE, PERSON_DAY
from cohortline.functions.dates import week_start
from cohortline.operators import events, infections
from cohortline.operators.cohort import with_index_date
from cohortline.operators.measurements import daily_max_measurement
from cohortline.operators.rows import union_by_name
from cohortline.operators.timeline import collapse_person_day
from cohortline.plans.study import Study
from cohortline.sources.scratch import snapshot
from cohortline.sources.upserts import KeyedTable, merge_with_reducer, replace_by_key
from cohortline.streaming.runtime import StreamSink, lookup_batch_rows

INDEX_DATES = KeyedTable(
    "live_index_dates", merge_with_reducer(events.earliest_evidence)
)
QUALITATIVE_DAYS = KeyedTable(
    "live_qualitative_days", merge_with_reducer(collapse_person_day)
)
LAB_MAXIMA = KeyedTable("live_lab_maxima", merge_with_reducer(daily_max_measurement))
FIRST_REINFECTIONS = KeyedTable("live_first_reinfections", replace_by_key("person_id"))
WEEKLY_POSITIVITY = KeyedTable(
    "live_positivity", replace_by_key("data_partner_id", "week_start")
)
ADMISSIONS = KeyedTable(
    "live_admissions", replace_by_key("person_id", "admission_date")
)


def _define_journal_table(table: KeyedTable, *sort_columns: str) -> KeyedTable:
    return KeyedTable(
        f"{table.name}_journal",
        merge_with_reducer(lambda df: df.distinct()),
        sort_columns,
    )


_EVIDENCE_JOURNAL = _define_journal_table(FIRST_REINFECTIONS, "person_id")
_TEST_DAY_JOURNAL = _define_journal_table(WEEKLY_POSITIVITY, "week", "person_id")
_ADMISSION_JOURNAL = _define_journal_table(ADMISSIONS, "person_id")
LIVE_TABLES = (
    *(
        INDEX_DATES,
        QUALITATIVE_DAYS,
        LAB_MAXIMA,
        FIRST_REINFECTIONS,
        WEEKLY_POSITIVITY,
        ADMISSIONS,
    ),
    *(_EVIDENCE_JOURNAL, _TEST_DAY_JOURNAL, _ADMISSION_JOURNAL),
)


def _build_person_site_lookup(study: Study) -> DataFrame:
    """Materialize the person-to-site lookup once, sorted by person ID, for reuse across batches."""
    return snapshot(study.person_sites.orderBy("person_id"), "person-sites")


def track_index_dates(
    study: Study, target: StreamSink, measurement: DataFrame, conditions: DataFrame
) -> StreamingQuery:
    """Maintain cohort members and their index dates. Late-arriving data can move a date earlier."""
    person_sites = _build_person_site_lookup(study)

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        return events.index_dates(
            batch_df,
            lookup_batch_rows(person_sites, batch_df, "person_id"),
            study.sites,
        )

    evidence = study.vocabulary.evidence(measurement, conditions)
    return target.start(study, INDEX_DATES, evidence, compute_updates)


def track_qualitative_days(
    study: Study, target: StreamSink, measurement: DataFrame
) -> StreamingQuery:
    """Maintain daily test flags for cohort members. Once set to 1, a flag is never reset."""

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        return study.of_members(batch_df, collapse_person_day)

    result_flags = study.vocabulary.result_flags(measurement)
    return target.start(study, QUALITATIVE_DAYS, result_flags, compute_updates)


def track_lab_maxima(
    study: Study, target: StreamSink, measurement: DataFrame
) -> StreamingQuery:
    """Maintain daily maximum lab values for cohort members, each with its corresponding unit."""

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        return study.of_members(batch_df, daily_max_measurement)

    return target.start(
        study, LAB_MAXIMA, study.vocabulary.lab_values(measurement), compute_updates
    )


def track_first_reinfections(
    study: Study, target: StreamSink, measurement: DataFrame, conditions: DataFrame
) -> StreamingQuery:
    """Maintain the first reinfection of each cohort member.

    When an index date moves earlier, a previously processed test can become the reinfection, so
    each person in a batch is recomputed from their full evidence history.
    """
    person_sites = _build_person_site_lookup(study)

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        history = target.recall(_EVIDENCE_JOURNAL, batch_df.distinct())
        members = events.index_dates(
            history, lookup_batch_rows(person_sites, batch_df, "person_id"), study.sites
        )
        return infections.first_reinfections(
            with_index_date(members, study.config),
            history.select("person_id", col(FIRST_POSITIVE).alias("date")),
            study.config.reinfection_wait_days,
        )

    evidence = study.vocabulary.evidence(measurement, conditions)
    return target.start(study, FIRST_REINFECTIONS, evidence, compute_updates)


def track_weekly_positivity(
    study: Study, target: StreamSink, measurement: DataFrame
) -> StreamingQuery:
    """Maintain weekly test positivity for each site.

    Each site-week in a batch is recomputed from its distinct test days, so duplicate results
    are counted only once.
    """
    person_sites = _build_person_site_lookup(study)
    site_week = struct("data_partner_id", "week").alias("cell")

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        test_days = collapse_person_day(batch_df).withColumn(
            "week", unix_date(week_start("date"))
        )
        test_days = test_days.join(
            lookup_batch_rows(person_sites, batch_df, "person_id"), "person_id", "left"
        )
        history = target.recall(_TEST_DAY_JOURNAL, test_days).select("*", site_week)
        affected_days = history.join(
            test_days.select(site_week).distinct(), "cell", "left_semi"
        )
        return infections.compute_weekly_positivity(
            collapse_person_day(affected_days.drop("cell", "week"))
        )

    outcomes = study.vocabulary.outcomes_of_tests(measurement)
    return target.start(study, WEEKLY_POSITIVITY, outcomes, compute_updates)


def track_admissions_after_positive(
    study: Study,
    target: StreamSink,
    measurement: DataFrame,
    visits: DataFrame,
    window_days: int = infections.ADMISSION_WINDOW_DAYS,
) -> StreamingQuery:
    """Link admissions to a recent positive test, regardless of which record arrives first."""
    is_admission = col("admitted")

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        history = target.recall(_ADMISSION_JOURNAL, batch_df.distinct())
        admissions, tests = (
            history.where(cond).select(*PERSON_DAY)
            for cond in (is_admission, ~is_admission)
        )
        return infections.link_admissions_to_tests(admissions, tests, window_days)

    positive_tests = study.vocabulary.positive_tests(measurement)
    streams_by_flag = {
        True: infections.get_admission_days(visits),
        False: positive_tests,
    }
    event_days = union_by_name(
        df.withColumn("admitted", lit(flag)) for flag, df in streams_by_flag.items()
    )
    return target.start(study, ADMISSIONS, events.dated(event_days), compute_updates)
