"""Test that every report with a reference SQL definition matches its output exactly."""

from __future__ import annotations

import re

import pytest

from cohortline import Study
from cohortline.definitions import list_definitions
from cohortline.operators.joins import BROADCAST_ROWS_CONF, HOT_KEY_ROWS_CONF
from cohortline.reports import discover_reports
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    settings,
)

REPORTS = discover_reports()
REPORTS_WITH_REFERENCE_SQL = sorted(REPORTS.keys() & set(list_definitions()))

# Simulate a large cluster: disable broadcast joins and partition coalescing, and salt hot keys.
LARGE_SCALE_SETTINGS = {
    BROADCAST_ROWS_CONF[0]: "0",
    HOT_KEY_ROWS_CONF[0]: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("name", REPORTS_WITH_REFERENCE_SQL)
def test_report_matches_reference_sql_on_dirty_data(
    spark, damaged, damaged_study, name
):
    result_df = REPORTS[name](spark, damaged_study)
    expected = run_reference_sql(damaged, name)
    assert expected.num_rows
    assert_same_rows(result_df, expected)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", get_physical_plan(result_df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "confirmed_cohort",
        "day_facts",
        "cohort_attrition",
        "index_and_window_sensitivity",
        "input_validation",
        "orphan_references",
        "raw_unit_profile",
        "regional_severity_rollup",
        "unharmonized_sets",
    ],
)
def test_report_keeps_columns_and_fixed_rows_for_empty_study(
    spark, empty, empty_study, name
):
    assert_same_rows(REPORTS[name](spark, empty_study), run_reference_sql(empty, name))


@pytest.fixture(scope="module")
def unbroadcast_study(spark, damaged) -> Study:
    return Study.of(spark, damaged)


@pytest.mark.parametrize(
    "name",
    ["confirmed_cohort", "day_facts", "measurement_quarantine", "raw_unit_profile"],
)
def test_report_matches_reference_sql_without_broadcast(
    spark, damaged, unbroadcast_study, name
):
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert_same_rows(
            REPORTS[name](spark, unbroadcast_study), run_reference_sql(damaged, name)
        )
