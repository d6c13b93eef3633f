"""Tests that partition counts for large sorts and aggregations scale with row count."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cohortline.analyses.courses import first_last_occurrences
from cohortline.feasibility.concept_sets import cohorts_for_all_sets
from cohortline.operators.joins import BROADCAST_ROWS_CONF
from cohortline.operators.partitions import TASK_ROWS_CONF
from cohortline.plans import tables
from cohortline.plans.refresh import measurement_latest_delivery
from cohortline.quality.membership import concept_version_drift
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    settings,
)
from tests.records import COVID, Records

ROWS_PER_TASK = 3000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    overrides = {
        TASK_ROWS_CONF[0]: str(ROWS_PER_TASK),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


def assert_correct_with_bounded_tasks(
    result_df: DataFrame, input_dir: str, query_name: str
) -> None:
    """Assert that the result matches the reference SQL and no partition exceeds ROWS_PER_TASK."""
    rows = result_df.withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(
        rows.drop_columns("task"), run_reference_sql(input_dir, query_name)
    )
    assert (
        rows["task"].to_pandas().value_counts().max() <= ROWS_PER_TASK < rows.num_rows
    )


@pytest.mark.parametrize(
    "broadcast_rows", ["1000000", "100"], ids=["broadcast", "shuffled"]
)
def test_cohorts_for_all_sets_limits_partition_size(spark, sample, broadcast_rows):
    with settings(spark, {BROADCAST_ROWS_CONF[0]: broadcast_rows}):
        cohorts_df = cohorts_for_all_sets(spark, sample)
    assert_correct_with_bounded_tasks(cohorts_df, sample, "cohorts_for_all_sets")


def test_first_last_occurrences_limits_partition_size(spark, sample):
    occurrences_df = first_last_occurrences(spark, sample)
    assert_correct_with_bounded_tasks(occurrences_df, sample, "first_last_occurrences")


def test_version_drift_partition_count_scales_with_record_version_pairs(
    spark, tmp_path
):
    records = Records()
    person_ids = range(1000)
    versions = range(100, 190)
    for person_id in person_ids:
        records.member(person_id)
    for version in versions:
        records.concept_set(version, "CovidDiagnosis", [COVID + 1], latest=False)
    drift_df = concept_version_drift(spark, records.write(tmp_path))
    [num_partitions] = re.findall(
        r"hashpartitioning\(person_id#\w+, (\d+)\)", get_physical_plan(drift_df)
    )
    assert int(num_partitions) * ROWS_PER_TASK >= len(person_ids) * len(versions)
    assert_same_rows(drift_df, run_reference_sql(tmp_path, "concept_version_drift"))


def test_measurement_latest_delivery_limits_partition_size(spark, sample):
    latest_df = measurement_latest_delivery(spark, sample, cutoffs=[date(2023, 6, 1)])
    assert_correct_with_bounded_tasks(latest_df, sample, "measurement_latest_delivery")


def test_merged_person_days_limits_partition_size(spark, sample):
    days_df = tables.merged_person_days(spark, sample)
    assert_correct_with_bounded_tasks(days_df, sample, "merged_person_days")


def test_merged_person_days_aggregations_use_explicit_partition_counts(spark, sample):
    with settings(spark, {TASK_ROWS_CONF[0]: "10"}):
        plan = get_physical_plan(tables.merged_person_days(spark, sample))
    shuffle_origins = re.findall(
        r"hashpartitioning\(person_id#\w+, date#\w+, \d+\), (\w+)", plan
    )
    assert shuffle_origins == ["REPARTITION_BY_NUM"] * 5
