"""Tests for the concept catalog, test result flags, lab values and their config options."""

from __future__ import annotations

from dataclasses import replace

import pytest

from cohortline import Study
from cohortline.plans import tables
from cohortline.plans.vocabulary import UnharmonizedWarning
from cohortline.quality.labs import unharmonized_sets
from tests import records as r
from tests.helpers import collect_by_key
from tests.records import Records, day


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory) -> Study:
    records = Records()
    records.member(1)
    records.result(1, 1, r.POSITIVE)
    records.result(1, 1, r.NEGATIVE)
    records.result(1, 2, r.POSITIVE, r.ANTIBODY)
    records.result(1, 3, r.UNCLEAR)
    for day_offset, concept_id, value in [
        (1, r.WEIGHT, 80.0),
        (1, r.WEIGHT, 500.0),
        (2, r.WEIGHT, 500.0),
        (3, r.WEIGHT, 300.0),
        (4, r.BMI, 29.5),
        (5, r.WEIGHT, 80.0),
        (5, r.HEIGHT, 2.0),
        (6, r.WEIGHT, 80.0),
        (6, r.HEIGHT, 9.0),
        (7, r.BASE_EXCESS, -3.0),
        (7, r.BASE_EXCESS, -99.0),
        (8, r.RESP_RATE, 16.0),
        (9, r.OLD_WEIGHT, 70.0),
        (10, r.WEIGHT, float("nan")),
    ]:
        records.lab(1, day_offset, concept_id, value)
    records.lab(1, 11, r.CREATININE, 1.0, raw=88.4, unit="umol/L")
    for unit in ("mg/dL", "mg/L", None):
        records.lab(1, 12, r.CRP, None, raw=9.0, unit=unit)
    return Study.of(spark, records.write(tmp_path_factory.mktemp("measurements")))


@pytest.fixture(scope="module")
def labs(study) -> dict:
    return collect_by_key(study.quantitative_days, "date")


def flags_by_day(df) -> list[tuple]:
    return [tuple(row)[2:] for _, row in sorted(collect_by_key(df, "date").items())]


def test_catalog_merges_sheets_and_resolves_bounds_from_any_version(spark, study):
    with pytest.warns(UnharmonizedWarning, match="Crp"):
        catalog = collect_by_key(
            tables.concept_catalog(spark, study), "concept_set_name"
        )
    assert tuple(catalog["Weight"])[4:] == (8, 1, 20.0, 300.0, 0)
    assert tuple(catalog["Crp"])[4:] == (12, 0, None, None, 0)
    assert tuple(catalog["Diabetes"])[4:] == (None, 1, None, None, 0)
    assert catalog["CovidPcrAg"].is_qual == 1


def test_unharmonized_sets_are_reported_for_both_sheets(spark, study):
    with pytest.warns(UnharmonizedWarning):
        report_df = unharmonized_sets(spark, study)
    assert sorted(map(tuple, report_df.collect())) == [
        ("custom", "Crp", "CRP", 3, 1, 2),
        ("required", "RespRate", "RESP_RATE", 1, 1, 0),
    ]


def test_qualitative_flags_are_set_per_test_type(study):
    assert flags_by_day(study.qualitative_days) == [
        (1, 1, 0, 0),
        (0, 0, 1, 0),
        (0, 0, 0, 0),
    ]


def test_shared_flags_count_antibody_result_as_pcr(spark, study):
    shared_flags_df = tables.qualitative_days_literal(spark, study)
    assert flags_by_day(shared_flags_df) == [(1, 1, 1, 1), (1, 0, 1, 0), (0, 0, 0, 0)]


def test_values_outside_inclusive_bounds_become_zero(labs):
    assert [labs[day(day_offset)].weight for day_offset in (1, 2, 3)] == [80, 0, 300]
    assert labs[day(7)].base_excess == 0
    assert labs[day(8)].resp_rate == 0


def test_rejected_values_become_null_when_configured(study):
    strict_study = Study(study.inputs, replace(study.config, rejected_value=None))
    labs = collect_by_key(strict_study.quantitative_days, "date")
    assert (labs[day(2)].weight, labs[day(7)].base_excess) == (None, -3)


def test_retired_concepts_and_nan_values_are_excluded(labs):
    assert not labs.keys() & {day(9), day(10)}


def test_tied_values_resolve_to_lexicographically_smallest_unit(labs):
    assert (labs[day(12)].crp, labs[day(12)].crp_unit) == (9, "mg/L")


def test_bmi_is_reported_or_calculated_and_null_when_height_is_rejected(labs):
    actual = [
        (labs[day(day_offset)].bmi_rounded, labs[day(day_offset)].obesity)
        for day_offset in (4, 5, 6)
    ]
    assert actual == [(30, 1), (20, 0), (None, None)]


def test_single_member_option_skips_harmonization_for_multi_concept_sets(
    spark, study, labs
):
    raw_labs = collect_by_key(tables.quantitative_days_literal(spark, study), "date")
    assert (labs[day(11)].creatinine, labs[day(11)].creatinine_unit) == (1, "mg/dL")
    assert (raw_labs[day(11)].creatinine, raw_labs[day(11)].creatinine_unit) == (
        88.4,
        "umol/L",
    )
    assert raw_labs[day(7)].base_excess == 0


def test_pinned_version_overrides_current_concepts(spark, study):
    weights_df = tables.pinned_lab_maxima(spark, study).where(
        "indicator_prefix = 'WEIGHT'"
    )
    assert [(row.date, row.value) for row in weights_df.collect()] == [(day(9), 70)]
    pinned_study = Study(study.inputs, replace(study.config, pin_codesets=True))
    assert (
        collect_by_key(pinned_study.concept_catalog, "concept_set_name")[
            "Weight"
        ].codeset_id
        == 9
    )
