"""Tests for day facts and the patient summary, using one synthetic patient per case."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from cohortline import Study
from cohortline.columns import DEATH_IN_WINDOW, IN_ANY_STAY
from cohortline.plans import tables
from tests import records as r
from tests.helpers import collect_by_key
from tests.records import INDEX_DATE, Records, day

DEATH_DAYS = {10: 0, 11: 1, 12: 59, 13: 60, 14: None}


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory) -> Study:
    records = Records()
    for person_id in (1, 2, 3, 4, 5, 6, *DEATH_DAYS):
        records.member(person_id)
    for day_offset in (10, 60, 61, 200):
        records.result(1, day_offset)
    records.result(2, 90, test=r.ANTIBODY)

    for stay in ((1, 5), (4, 8), (2, 3), (20, None), (31, 30)):
        records.visit(3, None, stay)
    for day_offset in (4, 8, 9, 20, 30):
        records.fact(3, day_offset, diabetes=1)

    records.fact(4, 0, obesity=1, had_vaccine_administered=1)
    records.fact(4, 0, had_vaccine_administered=1)
    records.fact(4, -30, had_vaccine_administered=1)
    records.lab(4, 0, r.BMI, 22.0)

    records.episodes(5, strong=(None, None, 1), weak=(2, 6, None))
    records.fact(5, 6, imv=1)
    records.lab(5, 2, r.CREATININE, 2.5)
    records.lab(5, 7, r.CREATININE, 4.0)
    records.visit(5, 1)

    records.episodes(7, strong=(0, 3, None))
    records.fact(7, 1, imv=1)
    records.fact(8, 1, imv=1)
    for person_id, day_offset in DEATH_DAYS.items():
        records.death(person_id, day_offset)
    return Study.of(spark, records.write(tmp_path_factory.mktemp("timeline")))


@pytest.fixture(scope="module")
def facts(study) -> dict:
    return collect_by_key(study.day_facts, "person_id", "date")


@pytest.fixture(scope="module")
def summary(study) -> dict:
    return collect_by_key(study.patient_summary, "person_id")


def get_flagged_days(facts: dict, flag: str) -> list[tuple[int, int]]:
    """Return sorted (person_id, days since index date) pairs for rows where the flag is set."""
    return sorted(
        (row.person_id, (row.date - INDEX_DATE).days)
        for row in facts.values()
        if row[flag]
    )


def test_first_reinfection_is_first_positive_pcr_after_waiting_period(facts):
    assert get_flagged_days(facts, "is_first_reinfection") == [(1, 61)]


def test_death_window_bounds_are_exclusive(facts):
    assert get_flagged_days(facts, DEATH_IN_WINDOW) == [(11, 1), (12, 59)]


def test_overlapping_stays_flag_days_without_adding_rows(facts):
    assert get_flagged_days(facts, IN_ANY_STAY) == [(3, 4), (3, 8)]
    assert {date for person_id, date in facts if person_id == 3} == set(
        map(day, (None, 4, 8, 9, 20, 30))
    )


def test_first_stay_bounds_are_inclusive(facts):
    assert get_flagged_days(facts, "during_first_weak_covid_hospitalization") == [
        (5, 2),
        (5, 6),
    ]
    assert get_flagged_days(facts, "during_first_strong_covid_ed_visit") == [(5, 1)]


def test_shared_column_takes_max_across_sources_and_index_date_is_pre_covid(facts):
    row = facts[4, INDEX_DATE]
    assert (row.obesity, row.bmi_rounded, row.pre_covid, row.post_covid) == (
        1,
        22,
        1,
        0,
    )


def test_members_without_facts_and_non_members_with_episodes_get_one_placeholder_row(
    facts,
):
    assert [key for key in sorted(facts, key=str) if key[0] in (6, 7, 8)] == [
        (6, None),
        (7, None),
    ]
    assert (facts[7, None].imv, facts[7, None].pre_covid, facts[7, None].crp) == (
        0,
        0,
        None,
    )


def test_index_definition_reinfection_wait_and_extra_flags_propagate_to_day_facts(
    study,
):
    config = replace(
        study.config, index_definition="lab_only", reinfection_wait_days=50
    )
    extended_df = study.table("domain_days").withColumn("Asthma", col("person_id") == 4)
    variant = Study(study.inputs.replacing(domain_days=extended_df), config)
    facts = collect_by_key(variant.day_facts, "person_id", "date")
    assert get_flagged_days(facts, "pre_covid") == [(1, 10)]
    assert get_flagged_days(facts, "is_first_reinfection") == [(1, 61)]
    assert get_flagged_days(facts, DEATH_IN_WINDOW) == []
    assert get_flagged_days(facts, "asthma") == [(4, -30), (4, 0)]
    assert (
        collect_by_key(variant.patient_summary, "person_id")[11].severity_type
        == "No_COVID_index"
    )


def test_death_window_is_independent_of_reinfection_wait(study):
    variant = Study(study.inputs, replace(study.config, death_window_days=61))
    facts = collect_by_key(variant.day_facts, "person_id", "date")
    assert get_flagged_days(facts, DEATH_IN_WINDOW) == [(11, 1), (12, 59), (13, 60)]
    assert get_flagged_days(facts, "is_first_reinfection") == [(1, 61)]


def test_summary_contains_exactly_the_cohort_members(summary):
    assert summary.keys() == {1, 2, 3, 4, 5, 6, *DEATH_DAYS}


def test_any_death_sets_indicator_but_only_death_in_window_sets_severity(summary):
    assert all(
        summary[person_id].covid_patient_death_indicator for person_id in DEATH_DAYS
    )
    fatal_ids = [
        person_id
        for person_id in DEATH_DAYS
        if summary[person_id].severity_type.startswith("Death")
    ]
    assert fatal_ids == [11, 12]


def test_strong_signal_ed_visit_takes_precedence_over_ventilation_in_weak_signal_stay(
    summary,
):
    assert summary[5].imv_during_weak_covid_hospitalization_indicator == 1
    assert summary[5].severity_type == "Mild_ED_around_strong_signal_COVID_index"


def test_phases_overlap_and_lab_features_keep_numeric_values(summary):
    assert summary[5].creatinine_during_weak_covid_hospitalization_indicator == 2.5
    assert summary[5].creatinine_post_covid_indicator == 4
    assert summary[5].creatinine_before_or_day_of_covid_indicator is None


def test_vaccine_doses_are_deduplicated_by_day(summary):
    assert summary[4].number_of_covid_vaccine_doses_before_or_day_of_covid == 2


def test_flags_and_durations_default_to_zero_but_counts_stay_null(summary):
    row = summary[6]
    assert (row.diabetes_post_covid_indicator, row.observation_period_post_covid) == (
        0,
        0,
    )
    assert row.strong_covid_hospitalization_length_of_stay == 0
    assert (
        row.number_of_visits_post_covid
        is row.number_of_covid_vaccine_doses_post_covid
        is None
    )


def test_every_patient_has_study_wide_unit_lists(summary):
    assert all(row.creatinine_unit == ["mg/dL", None] for row in summary.values())
    assert summary[1].crp_unit == [None]


def test_literal_summary_excludes_covid_test_flags(spark, study, summary):
    literal_summary = collect_by_key(
        tables.patient_summary_literal(spark, study), "person_id"
    )
    assert summary[1].pcr_ag_pos_post_covid_indicator == 1
    test_prefixes = ("pcr_ag_", "antibody_")
    for person_id, row in summary.items():
        expected = {
            name: value
            for name, value in row.asDict().items()
            if not name.startswith(test_prefixes)
        }
        assert literal_summary[person_id].asDict() == expected
