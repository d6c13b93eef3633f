"""Test the analyses against hand-calculated results for five synthetic cohort members."""

from __future__ import annotations

from datetime import date

import pytest

from cohortline import Study
from cohortline.reports import discover_reports
from tests import records as r
from tests.helpers import assert_rows
from tests.records import Records, day

QUARTER = date(2021, 1, 1)


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory) -> Study:
    """Build a study where members 1 and 5 are mild, 4 moderate, 2 severe, and 3 (site 2) dies."""
    records = Records()
    records.site(2)
    for i, (state, county) in enumerate(
        [(" ny ", "Kings"), ("NY", ""), ("NJ", "Kings")], 1
    ):
        records.add("person_location", i, state=state, county=county)
        records.person(i, site=1 + i // 3, gender_concept_name="MALE", location_id=i)

    records.diagnosis(1, 0)
    for offset in (2, 5, 60, 61):
        records.result(1, offset)
    for offset, test_concept in ((5, r.PCR), (7, r.ANTIBODY), (9, r.PCR)):
        records.result(1, offset, r.NEGATIVE, test_concept)
    records.fact(1, 0, diabetes=1, had_vaccine_administered=1)
    records.fact(1, 10, diabetes=1)
    records.lab(1, -3, r.BMI, 29.5)
    records.lab(1, 3, r.BMI, 22.0)
    for offset, value in {-1: 1.0, 0: 1.0, 7: 1.5, 15: 2.25, 16: 3.0, 17: 99.0}.items():
        records.lab(1, offset, r.CREATININE, value)

    records.diagnosis(2, 14)
    records.episodes(2, strong=(14, 20, None), weak=(18, 22, None))
    for stay in ((14, 20), (18, 22), (50, None)):
        records.visit(2, stay[0], stay)
    records.fact(2, 14, antiviral=1, steroid=1)
    records.fact(2, 20, imv=1)
    records.fact(2, 21, ecmo=1)
    records.fact(2, 24, diabetes=1)

    records.result(3, 0)
    records.fact(3, -10, had_vaccine_administered=1)
    records.episodes(3, strong=(0, 0, None))
    records.visit(3, 31, (31, 31))
    records.death(3, 45)

    records.member(4, born=(1950, 1, 1))
    records.episodes(4, weak=(0, None, None))
    records.member(5, index=1)
    records.result(5, 1)
    return Study.of(spark, records.write(tmp_path_factory.mktemp("analyses")))


# Report name -> (SQL row filter, *expected rows).
EXPECTED = {
    "baseline_characteristics": (
        "variable = 'sex'",
        ("All", "sex", "MALE", 3, 0.6),
        ("All", "sex", "missing", 2, 0.4),
        ("Mild", "sex", "MALE", 1, 0.5),
        ("Mild", "sex", "missing", 1, 0.5),
        ("Moderate", "sex", "missing", 1, 1.0),
        ("Severe", "sex", "MALE", 1, 1.0),
        ("Death", "sex", "MALE", 1, 1.0),
    ),
    "weekly_incidence": (
        "true",
        (1, day(0), 3, 3, 3.0),
        (1, day(7), 0, 3, 1.5),
        (1, day(14), 1, 4, 4 / 3),
        (2, day(0), 1, 1, 1.0),
    ),
    "regional_severity_rollup": (
        "true",
        ("county", "NY", "KINGS", 1, 1, 0, 0, 0),
        ("county", "NY", "UNKNOWN", 1, 0, 0, 1, 0),
        ("county", "NJ", "KINGS", 1, 0, 0, 0, 1),
        ("county", "UNKNOWN", "UNKNOWN", 2, 1, 1, 0, 0),
        ("state", "NY", None, 2, 1, 0, 1, 0),
        ("state", "NJ", None, 1, 0, 0, 0, 1),
        ("state", "UNKNOWN", None, 2, 1, 1, 0, 0),
        ("all", None, None, 5, 2, 1, 1, 1),
    ),
    "site_standardized_mortality": (
        "true",
        (1, 4, 0, 2 / 3, 0.0),
        (2, 1, 1, 1 / 3, 3.0),
    ),
    "vaccination_severity_odds": ("true", (2021, 1, 1, 2, 1, 0.5, 0.0)),
    "new_onset_conditions": (
        "condition = 'diabetes'",
        ("diabetes", "Severe", 1, 1, 1.0, 10),
        *(
            ("diabetes", severity, 1, 0, 0.0, None)
            for severity in ("Mild", "Moderate", "Death")
        ),
    ),
    "daily_hospital_census": (
        "true",
        (1, day(14), 1, 1, 0, 1),
        *((1, day(offset), 1, 0, 0, 1) for offset in range(15, 22)),
        (1, day(22), 1, 0, 1, 1),
        (2, day(31), 1, 1, 1, 0),
    ),
    "covid_readmissions": (
        "true",
        (2, "strong", day(20), day(50), 30, 1),
        (2, "weak", day(22), day(50), 28, 1),
        (3, "strong", day(0), day(31), 31, 0),
    ),
    "length_of_stay_distribution": (
        "true",
        ("strong", QUARTER, 2, 0, 3.0, 0, 6, 6),
        ("weak", QUARTER, 2, 1, 4.0, 4, 4, 4),
    ),
    "inpatient_treatment_paths": (
        "true",
        ("antiviral+steroid>imv", 1, 0),
        ("none", 1, 1),
    ),
    "first_last_occurrences": (
        "person_id = 1",
        (1, "diabetes", day(0), day(10), 2, day(0), day(10)),
        (1, "obesity", day(-3), day(-3), 1, day(-3), None),
        (1, "had_vaccine_administered", day(0), day(0), 1, day(0), None),
        (1, "pcr_ag_pos", day(2), day(61), 4, None, day(2)),
        (1, "pcr_ag_neg", day(5), day(9), 2, None, day(5)),
        (1, "antibody_neg", day(7), day(7), 1, None, day(7)),
    ),
    "bmi_closest_to_index": (
        "person_id <= 2",
        (1, day(0), day(-3), -3, 30.0, 1),
        (2, day(14), None, None, None, None),
    ),
    "lab_trajectories": (
        "indicator_prefix = 'CREATININE'",
        ("CREATININE", "mg/dL", "Mild", -1, 1, 1, 1.0, 1.0, 1.0),
        ("CREATININE", "mg/dL", "Mild", 0, 1, 1, 1.0, 1.0, 1.0),
        ("CREATININE", "mg/dL", "Mild", 1, 1, 1, 1.5, 1.5, 1.5),
        ("CREATININE", "mg/dL", "Mild", 2, 2, 1, 2.25, 2.25, 3.0),
    ),
    "creatinine_rise_days": ("true", (1, day(7), 1.5, 1.0, day(0), 7)),
    "reinfection_rates": (
        "true",
        (2021, 1, 1, 1, 1, 365_250.0),
        (2021, 0, 3, 0, 2358, 0.0),
    ),
    "time_to_negative_test": (
        "true",
        (1, day(2), day(9), 7, 2),
        (3, day(0), None, None, 1),
        (5, day(1), None, None, 1),
    ),
    "index_and_window_sensitivity": (
        "window_days IN (45, 60)",
        ("earliest", 45, 5, 1, 0),
        ("earliest", 60, 5, 1, 1),
        ("lab_only", 45, 3, 1, 0),
        ("lab_only", 60, 3, 0, 1),
        ("diagnosis_only", 45, 4, 1, 0),
        ("diagnosis_only", 60, 4, 1, 0),
    ),
    "phase_feature_values": (
        "person_id = 2 OR feature IN ('creatinine', 'bmi_rounded', 'pcr_ag_pos')",
        (1, "pre", "creatinine", 1.0, 2),
        (1, "post", "creatinine", 3.0, 3),
        (1, "pre", "bmi_rounded", 30.0, 1),
        (1, "post", "bmi_rounded", 22.0, 1),
        (1, "post", "pcr_ag_pos", 1.0, 4),
        (2, "during_strong", "imv", 1.0, 1),
        (2, "during_weak", "imv", 1.0, 1),
        (2, "post", "diabetes", 1.0, 1),
        (3, "pre", "pcr_ag_pos", 1.0, 1),
        (5, "pre", "pcr_ag_pos", 1.0, 1),
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_analysis_matches_hand_calculated_result(spark, study, name):
    row_filter, *expected_rows = EXPECTED[name]
    assert_rows(discover_reports()[name](spark, study).where(row_filter), expected_rows)
