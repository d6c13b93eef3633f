"""Tests for the cohort rules, using one synthetic patient per case."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from cohortline import Study
from cohortline.columns import COHORT_DATES
from tests.helpers import collect_by_key
from tests.records import ANTIBODY, NEGATIVE, RETIRED_PCR, RUN_DATE, Records, day

VISIT_HISTORY_COLUMNS = (
    "number_of_visits_before_covid",
    "observation_period_before_covid",
    "number_of_visits_post_covid",
    "observation_period_post_covid",
)


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory) -> Study:
    records = Records()
    for person_id in range(1, 9):
        records.person(person_id)
    records.result(1, 0)
    records.result(1, 9)
    records.diagnosis(2, 3)
    records.result(3, 5)
    records.diagnosis(3, 2)
    records.result(4, 0, NEGATIVE)
    records.result(5, 0, test=RETIRED_PCR)
    records.result(6, 0, test=ANTIBODY)
    records.result(7, None)
    records.diagnosis(9, 0)
    records.member(10, site=99)
    records.member(11, site=None)

    records.member(20, location_id=1)
    records.member(20, location_id=1)
    records.member(21, location_id=404)
    records.add("person_location", 1, None, "AA", "00001", "First")
    records.add("person_location", 1, "Zeta", "BB", "00002", "Second")
    records.add("person_location", 1, "Alpha", "CC", None, "Third")

    boundary_dates = [
        date(2017, 12, 31),
        date(2018, 1, 1),
        *(RUN_DATE + timedelta(n) for n in (729, 730)),
    ]
    for person_id, visit_days in {
        30: [-10, 0, 0, 5],
        31: [-10, -4],
        32: boundary_dates,
    }.items():
        records.member(person_id)
        for visit_day in visit_days:
            records.visit(person_id, visit_day)
    records.member(33)
    records.visit(33, -1, stay=(-1, 2))
    records.visit(33, 2, stay=(-1, 2))
    records.visit(33, -1)

    records.site(2, shift="30")
    records.site(3, shift="3000")
    records.member(40, site=2)
    records.member(41, born=(2025, 1, 31))
    records.member(42, born=(2025, 2, 1))
    return Study.of(spark, records.write(tmp_path_factory.mktemp("cohort")))


@pytest.fixture(scope="module")
def cohort(study) -> dict:
    return collect_by_key(study.confirmed_cohort, "person_id")


@pytest.mark.parametrize(
    ("person", "dates"), [(1, (0, None, 0)), (2, (None, 3, 3)), (3, (5, 2, 2))]
)
def test_index_date_is_earlier_of_first_test_and_first_diagnosis(cohort, person, dates):
    assert [cohort[person][name] for name in COHORT_DATES] == list(map(day, dates))


def test_excludes_patients_without_valid_evidence_person_record_or_known_site(cohort):
    assert not cohort.keys() & set(range(4, 12))


def test_address_fields_all_come_from_first_row_in_sort_order(cohort):
    address_columns = ("city", "state", "postal_code", "county")
    assert [cohort[20][name] for name in address_columns] == [
        "Alpha",
        "CC",
        None,
        "Third",
    ]
    assert [cohort[21][name] for name in address_columns] == [None] * 4


def test_index_day_visit_is_in_both_periods_but_excluded_from_counts(cohort):
    assert [cohort[30][name] for name in VISIT_HISTORY_COLUMNS] == [1, 10, 1, 5]


def test_period_without_visits_is_null(cohort):
    assert [cohort[31][name] for name in VISIT_HISTORY_COLUMNS] == [2, 6, None, None]


def test_visits_outside_plausible_date_range_are_ignored(cohort):
    assert [cohort[32][name] for name in VISIT_HISTORY_COLUMNS] == [1, 0, 1, 0]


def test_stay_counts_once_on_admission_date_separately_from_outpatient_visit(cohort):
    assert [cohort[33][name] for name in VISIT_HISTORY_COLUMNS] == [2, 0, None, None]


def test_max_birth_date_allows_for_date_shift_of_sites_with_members(cohort):
    assert cohort[41].date_of_birth == date(2025, 1, 31)
    assert cohort[42].date_of_birth is None
