"""Tests for physical plan structure, which determines how the jobs perform on large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from cohortline import Study
from cohortline.feasibility.concept_sets import approx_set_overlaps
from cohortline.operators.joins import BROADCAST_ROWS_CONF
from cohortline.operators.rows import create_literal_df
from cohortline.operators.summary import unit_inventory
from cohortline.operators.timeline import merge_domain_facts
from cohortline.quality.integrity import events_after_death
from cohortline.sources.scratch import snapshot
from cohortline.sources.store import CHANGE_NUMBER
from cohortline.sources.upserts import replace_by_key
from cohortline.streaming.runtime import lookup_batch_rows
from tests.helpers import (
    assert_rows,
    assert_same_rows,
    get_physical_plan,
    settings,
    count_shuffled_rows,
)


@pytest.fixture(autouse=True)
def patients_outgrow_a_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def steps(plan: str, operator: str) -> list[str]:
    """Return the descriptions of all plan nodes that match the `operator` pattern."""
    return re.findall(rf"^\(\d+\) {operator}.*?\n\n", plan, re.DOTALL | re.MULTILINE)


def test_index_dates_use_one_shuffle_and_push_down_concept_filters(sample_study):
    plan = get_physical_plan(sample_study.index_dates.select("*"))
    assert len(steps(plan, "Exchange")) == 1
    assert "In(measurement_concept_id" in plan and "In(condition_concept_id" in plan
    assert "value_source_value" not in plan


def test_birth_date_is_computed_once_without_string_concatenation(sample_study):
    plan = get_physical_plan(sample_study.confirmed_cohort.select("*"))
    assert plan.count("make_date") == 1 and "concat_ws" not in plan


def test_day_facts_avoid_full_outer_and_range_joins(sample_study):
    joins = steps(get_physical_plan(sample_study.day_facts.select("*")), r"\w*Join")
    assert joins and all("Join condition: None" in join for join in joins)
    assert not any("FullOuter" in join for join in joins)


def test_day_facts_use_single_window_over_packed_columns(sample_study):
    [window] = steps(get_physical_plan(sample_study.day_facts.select("*")), "Window")
    assert "diabetes" not in window and "creatinine" not in window


@pytest.mark.parametrize("table", ["confirmed_cohort", "day_facts"])
def test_patient_level_tables_are_not_broadcast_above_row_limit(spark, sample, table):
    with settings(spark, {BROADCAST_ROWS_CONF[0]: "1000"}):
        broadcasts = steps(
            get_physical_plan(getattr(Study.of(spark, sample), table)),
            "BroadcastExchange",
        )
    assert broadcasts and not any("person_id" in node for node in broadcasts)


def test_summary_scans_day_facts_once_for_patients_and_once_for_units(sample_study):
    scans = steps(get_physical_plan(sample_study.patient_summary.select("*")), "Scan")
    day_facts_scans = [scan for scan in scans if "day-facts" in scan]
    assert sorted("person_id" in scan for scan in day_facts_scans) == [False, True]


def test_skewed_person_is_aggregated_by_day_before_person_shuffle(
    spark, sample_study: Study
):
    [(person_id,)] = sample_study.members.agg(F.min("person_id")).collect()
    copy_index = explode(
        sequence(lit(1), when(col("person_id") == person_id, 50).otherwise(1))
    )
    table_names = ("measurement", "microvisits", "domain_days", "covid_deaths")
    source_tables = {name: sample_study.table(name) for name in table_names}
    study = sample_study.replacing(
        **{
            name: df.withColumn("copy", copy_index).drop("copy")
            for name, df in source_tables.items()
        }
    )
    person_day_dfs = [
        df.where(col("person_id") == person_id) for df in study.day_tables(True)
    ]
    day_count = merge_domain_facts(person_day_dfs).count()
    assert (
        study.table("measurement").where(col("person_id") == person_id).count()
        > 50 * day_count
    )
    assert all(df.count() <= day_count for df in person_day_dfs)


def test_day_facts_scan_visits_once(sample_study):
    scans = steps(get_physical_plan(sample_study.day_facts.select("*")), "Scan")
    assert sum("microvisits" in scan for scan in scans) == 1


def test_units_are_deduplicated_before_single_partition_aggregation(sample_study):
    labs_df = snapshot(sample_study.quantitative_days, "labs")
    plan = get_physical_plan(unit_inventory(labs_df, sample_study.vocabulary.features))
    distinct_exchange, final_exchange = steps(plan, "Exchange")
    assert (
        "hashpartitioning(column" in distinct_exchange
        and "SinglePartition" in final_exchange
    )


def test_events_after_death_shuffles_only_deceased_patient_records(spark, sample_study):
    visit_count = sample_study.table("microvisits").count()
    assert (
        count_shuffled_rows(events_after_death(spark, sample_study)) < visit_count / 2
    )


def test_concept_set_pairs_are_generated_after_last_shuffle(spark, sample_study):
    blockwise_df = approx_set_overlaps(spark, sample_study, block_sets=7)
    post_shuffle_plan = get_physical_plan(blockwise_df).partition("Exchange")[0]
    assert post_shuffle_plan.count("Generate") == 2
    assert_same_rows(blockwise_df, approx_set_overlaps(spark, sample_study))


def test_small_batch_lookup_pushes_down_key_filter(spark):
    journal_df = snapshot(spark.range(1000), "journal").distinct()
    assert "In(id, [3,4,5])" in get_physical_plan(
        lookup_batch_rows(journal_df, spark.range(3, 6), "id")
    )


@pytest.mark.parametrize("key", [1, None])
def test_upsert_uses_struct_key_only_when_changed_key_is_null(spark, key):
    existing = {1: "old", 2: "old", None: "old"}
    stored_df = snapshot(
        create_literal_df(spark, existing.items(), "id long, value string"), "stored"
    )
    changes_df = create_literal_df(
        spark, [(key, "new", 1)], f"id long, value string, {CHANGE_NUMBER} int"
    )
    merged_df = replace_by_key("id")(stored_df, changes_df)
    assert ("struct(id" in get_physical_plan(merged_df)) == (key is None)
    assert_rows(merged_df, list((existing | {key: "new"}).items()))
