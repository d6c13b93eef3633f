"""Check data quality reports against hand-computed results on a few faulty synthetic records."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from cohortline import Study
from cohortline.quality import integrity
from cohortline.reports import discover_reports
from tests import records as r
from tests.helpers import assert_rows, assert_same_rows
from tests.records import Records, day

# All records are loaded on day 275. Visits on or after day 1581 are implausibly late.
LAST_PLAUSIBLE_DAY = 1580


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory) -> Study:
    """Build a study in which only person 1 qualifies for the cohort.

    Person 2 has an unknown site, 3 has undated evidence, 4 has no evidence and 7 has no person row.
    """
    records = Records()
    records.site(2, run_date=None)
    for person_id, site_id, location_id in (
        (1, 1, 5),
        (1, 1, 5),
        (2, 9, None),
        (3, 1, None),
        (4, None, None),
    ):
        records.person(person_id, site_id, location_id=location_id)

    for person_id, event_day in ((1, 3), (2, 0), (7, 0), (3, None)):
        records.result(person_id, event_day)
    records.result(3, 0, r.UNCLEAR, value_source_value=" Not\t\nDÉTECTED ")
    records.result(1, 280, None, value_source_value="not détected")
    records.result(4, 0, test=r.RETIRED_PCR)
    records.result(1, 245, test=None)
    for lab_args in (
        (0.2, 0.2, "mg/dL"),
        (15.0, 15.0, "mg/dL"),
        (0.1, 9.0, "MG/DL"),
        (None, 5.0),
    ):
        records.lab(1, 244, r.CREATININE, *lab_args)
    records.lab(1, 244, r.CREATININE, 16.0)
    records.lab(3, 0, r.RESP_RATE, 20.0)

    for event_day in (0, 60, 61):
        records.diagnosis(1, event_day)
    records.diagnosis(3, 0, concept=777)
    for event_day in (None, date(2017, 12, 31), LAST_PLAUSIBLE_DAY):
        records.visit(1, event_day)
    records.visit(1, date(2018, 1, 1), stay=(0, None))
    records.visit(1, LAST_PLAUSIBLE_DAY + 1, stay=(5, 4))
    records.visit(3, 0, site=2)
    records.death(1, 244)
    records.death(1, date(1900, 1, 1))
    return Study.of(spark, records.write(tmp_path_factory.mktemp("quality")))


# Maps each report name to a SQL filter followed by the rows expected after filtering.
EXPECTED = {
    "input_validation": (
        "table_name IN ('person', 'covid_episodes') AND endswith(column_name, '_id')",
        ("person", "person_id", 5, 1, 0),
        ("person", "location_id", 5, 1, 3),
        ("person", "data_partner_id", 5, 1, 1),
        ("covid_episodes", "person_id", 0, 0, 0),
    ),
    "orphan_references": (
        "orphan_rows > 0 OR table_name = 'domain_days'",
        ("measurement", "person_id", 14, 0, 1, 1),
        ("person", "location_id", 5, 3, 2, 1),
        ("person", "data_partner_id", 5, 1, 1, 1),
        ("domain_days", "person_id", 0, 0, 0, 0),
    ),
    "measurement_quarantine": (
        "true",
        ("accepted", 1, 8, 2),
        ("accepted", 9, 1, 1),
        ("accepted", None, 1, 1),
        ("unknown_person", None, 1, 1),
        *((verdict, 1, 1, 1) for verdict in ("undated", "no_concept", "no_result")),
    ),
    "events_after_death": (
        "true",
        (1, "measurement", day(244), 2, day(245), day(280)),
        (
            1,
            "microvisits",
            day(244),
            2,
            day(LAST_PLAUSIBLE_DAY),
            day(LAST_PLAUSIBLE_DAY + 1),
        ),
    ),
    "lab_range_violations": (
        "true",
        ("Creatinine", 1, 5, 1, 0, 1, 1, 2, 0.6),
        ("RespRate", 1, 1, 0, 1, 0, 0, 0, 1.0),
    ),
    "raw_unit_profile": (
        "true",
        ("CREATININE", "mg/dL", 2, 1, 0.2, 0.2, 15.0),
        ("CREATININE", "MG/DL", 1, 1, 9.0, 9.0, 9.0),
        ("CREATININE", None, 1, 1, 5.0, 5.0, 5.0),
    ),
    "unmapped_test_results": ("true", ("CovidPcrAg", "not détected", 2, 2, 1)),
    "site_visit_plausibility": (
        "true",
        (1, 5, 1, 0, 1, 1, 2, 1, 1),
        (2, 1, 0, 1, 0, 0, 0, 0, 0),
    ),
    "site_delivery_lag": (
        "table_name = 'measurement'",
        ("measurement", 1, 10, 1, 8, 31, 275),
        ("measurement", 9, 1, 0, 1, 275, 275),
        ("measurement", None, 2, 0, 2, 275, 275),
    ),
    "cohort_attrition": (
        "true",
        (1, "any_record", 5, 0),
        (2, "evidence", 4, 1),
        (3, "dated_evidence", 3, 1),
        (4, "known_person", 2, 1),
        (5, "known_site", 1, 1),
    ),
    "lab_diagnosis_concordance": ("true", (1, date(2021, 1, 1), 1, 0, 0, 0, 0, 1, 3.0)),
    "concept_version_drift": (
        "true",
        ("CovidPcrAg", 2, 0, 1, 0, 1),
        ("Weight", 9, 1, 1, 0, 0),
    ),
    "cohorts_for_all_sets": ("true", ("CovidDiagnosis", 1, day(0), 3, day(61))),
    "approx_uncatalogued_concepts": (
        "true",
        ("measurement", r.RETIRED_PCR, 1),
        ("condition_occurrence", r.COVID, 3),
        ("condition_occurrence", 777, 1),
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, study, name):
    filter_expr, *expected_rows = EXPECTED[name]
    assert_rows(
        discover_reports()[name](spark, study).where(filter_expr), expected_rows
    )


def test_quarantine_writes_every_row_unchanged_to_clean_or_quarantined_table(
    spark, study, tmp_path
):
    integrity.measurement_quarantine(spark, study, str(tmp_path))
    clean = pq.read_table(tmp_path / integrity.CLEAN_MEASUREMENT)
    quarantined = pq.read_table(tmp_path / integrity.QUARANTINED_MEASUREMENT).sort_by(
        "measurement_id"
    )
    assert quarantined["verdict"].to_pylist() == [
        "unknown_person",
        "undated",
        "no_result",
        "no_concept",
    ]
    measurement_df = study.table("measurement")
    invalid_filter = "measurement_id IN (3, 4, 6, 8)"
    assert_same_rows(
        quarantined.drop_columns("verdict"), measurement_df.where(invalid_filter)
    )
    assert_same_rows(clean, measurement_df.where(f"NOT {invalid_filter}"))
