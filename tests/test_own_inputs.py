"""Tests for studies with custom concept sheets and input tables. All patients are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, substring_index

from cohortline import Inputs, Study, StudyConfig
from cohortline.operators.rows import create_literal_df
from cohortline.plans import tables
from cohortline.plans.build import study_build
from cohortline.sources.schemas import InputError
from tests.helpers import assert_rows, collect_by_key
from tests.records import Records, day

# Prefixes with special characters or name collisions, mapped to (domain, value, expected column).
EDGE_CASE_PREFIXES = {
    "CD4+": ("measurement", 10.0, "cd4+"),
    "CD4-": ("measurement", 99.0, "cd4-"),
    "Iron.`Store` {}": ("measurement", 7.0, "iron.`store` {}"),
    "SMOKER": ("measurement, observation", 20.0, "smoker_measure"),
    "OBESITY": ("condition, measurement", 3.0, "obesity_measure"),
    "DATE": ("measurement", 4.0, "date_measure"),
    "crp": ("measurement", 5.0, "crp_measure"),
    "WEIGHT_UNIT": ("measurement", 6.0, "weight_unit_measure"),
}


@pytest.fixture(scope="module")
def odd_sheets(spark, tmp_path_factory) -> Study:
    records = Records()
    records.member(1)
    for concept_id, (prefix, (domain, value, _)) in enumerate(
        EDGE_CASE_PREFIXES.items(), start=500
    ):
        records.concept_set(concept_id, f"Set{concept_id}", [concept_id])
        records.add(
            "concept_sheets", f"Set{concept_id}", prefix, domain, "pre", None, "custom"
        )
        records.lab(1, 0, concept_id, None, value, "u")
    records.add(
        "concept_sheets", "Kidney", "Kidney Disease", "condition", "pre", None, "custom"
    )
    records.fact(1, -1, smoker=1, kidney_disease=1)
    return Study.of(spark, records.write(tmp_path_factory.mktemp("sheets")))


def test_prefixes_map_to_distinct_columns_and_preserve_flags(odd_sheets):
    dtypes = dict(odd_sheets.day_facts.dtypes)
    rows_by_date = collect_by_key(odd_sheets.day_facts, "date")
    for _, value, column in EDGE_CASE_PREFIXES.values():
        assert (
            rows_by_date[day(0)][column],
            rows_by_date[day(0)][f"{column}_unit"],
        ) == (value, "u")
    assert (dtypes["smoker"], dtypes["obesity"], dtypes["weight_unit"]) == (
        "int",
        "int",
        "string",
    )
    assert (
        rows_by_date[day(-1)].smoker,
        rows_by_date[day(0)].smoker,
        rows_by_date[day(0)].crp,
    ) == (1, 0, None)


def test_patient_summary_includes_every_prefix(odd_sheets):
    [row] = odd_sheets.patient_summary.collect()
    for _, value, column in EDGE_CASE_PREFIXES.values():
        assert row[f"{column}_before_or_day_of_covid_indicator"] == value
        assert row[f"{column}_unit"] == ["u", None]


def test_prefix_selects_feature_by_exact_name(spark, odd_sheets):
    features_df = tables.phase_feature_values(spark, odd_sheets).select(
        "feature", "max_value"
    )
    assert dict(features_df.collect()) == {
        "cd4+": 10,
        "cd4-": 99,
        "iron.`store` {}": 7,
        "smoker": 1,
    }


def test_extra_columns_and_renamed_flags_load_from_custom_locations(spark, tmp_path):
    records = Records()
    records.member(1)
    records.member(2)
    records.episodes(1, strong=(0, 5, None))
    records.death(1, 100)
    base_inputs = Inputs(spark, records.write(tmp_path / "input"))
    extra_columns = {"Ward.Days": lit(4), "data_partner_id": lit(77)}
    devices = [(1, day(3), True)]
    notes = [(1, day(3), "a"), (1, day(3), "b")]
    custom_tables = {
        "episodes": base_inputs["covid_episodes"].withColumns(extra_columns),
        "deaths": base_inputs["covid_deaths"].withColumn("lag", lit(9).cast("bigint")),
        "devices": create_literal_df(
            spark, devices, "person_id int, DATE date, Vent boolean"
        ),
        "notes": create_literal_df(
            spark, notes, "person_id long, fact_date date, note string"
        ),
    }
    for name, df in custom_tables.items():
        df.write.parquet(f"{tmp_path}/{name}")
    locations = {
        "covid_episodes": f"{tmp_path}/episodes",
        "covid_deaths": f"{tmp_path}/deaths",
        "domain_days": [f"{tmp_path}/devices", f"{tmp_path}/notes"],
    }
    inputs = Inputs(spark, f"{tmp_path}/input", locations=locations)
    with pytest.raises(InputError, match=r"life-support flags \['ecmo', 'imv'\]"):
        study_build(spark, Study(inputs), f"{tmp_path}/study")
    assert not (tmp_path / "study").exists()

    study = Study(inputs, StudyConfig(life_support_flags=["VENT"]))
    assert_rows(
        study.day_facts.select(
            "person_id", "date", "vent", "note", "lag", "`ward.days`"
        ),
        [
            (1, day(3), 1, "b", None, 4),
            (1, day(100), 0, None, 9, 4),
            (2, None, 0, None, None, 0),
        ],
    )
    passthrough_columns = "`ward.days`", "data_partner_id", "episode_data_partner_id"
    summary_df = study.patient_summary.select(
        *passthrough_columns, substring_index("severity_type", "_", 1)
    )
    assert_rows(summary_df, [(4, 1, 77, "Severe"), (0, 1, 0, "Mild")])


def test_condition_days_can_be_used_as_domain_days_input(spark, tmp_path):
    records = Records()
    records.concept_set(50, "Diabetes", [300, 301])
    records.concept_set(51, "Gout", [301])
    records.concept_set(52, "Gout", [302], latest=False)
    records.add("concept_sheets", "Gout", "Gout", "condition", None, None, "custom")
    records.member(1)
    for diagnosis in (
        (1, 1, 300),
        (1, 2, 301),
        (1, 3, 302),
        (1, None, 300),
        (2, 1, 300),
    ):
        records.diagnosis(*diagnosis)
    input_path = records.write(tmp_path / "input")
    expected = [(1, day(1), 1, 0, 0), (1, day(2), 1, 1, 0)]
    columns = "person_id", "date", "diabetes", "gout", "fatigue"
    assert_rows(
        tables.condition_days(spark, input_path, str(tmp_path)).select(*columns),
        expected,
    )

    domain_days_paths = [
        f"{input_path}/domain_days.parquet",
        f"{tmp_path}/condition_days",
    ]
    study = Study(
        Inputs(spark, input_path, locations={"domain_days": domain_days_paths})
    )
    assert_rows(study.day_facts.select(*columns), expected)
