"""Tests for incrementally merging deliveries into stored tables."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from cohortline import Study, StudyConfig, TableStore
from cohortline.operators.joins import BROADCAST_ROWS_CONF
from cohortline.plans import refresh, tables
from cohortline.plans.build import StudyBuild, study_build
from cohortline.plans.refresh import CURRENT_COHORT, CURRENT_DAY_FACTS
from cohortline.plans.stages import PERSON_STAGES, STAGES
from cohortline.sources.deliveries import (
    DELIVERY_CUTOFFS,
    Delivery,
    split_into_deliveries,
)
from cohortline.sources.store import StoreError
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    list_data_files,
    run_reference_sql,
    failing,
    get_physical_plan,
    settings,
    count_shuffled_rows,
)
from tests.records import CRP, Records

FIRST, SECOND, THIRD = split_into_deliveries(DELIVERY_CUTOFFS)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (refresh.cohort_incremental_refresh, "cohort_incremental_refresh"),
        (refresh.day_facts_incremental_refresh, "day_facts"),
        (refresh.measurement_latest_delivery, "measurement_latest_delivery"),
        (refresh.release_differences, "release_differences"),
    ],
)
def test_incremental_jobs_match_reference_sql(spark, damaged, job, name):
    assert_same_rows(job(spark, damaged), run_reference_sql(damaged, name))


def test_measurement_refresh_is_order_independent_and_idempotent(
    spark, damaged, damaged_study
):
    store = TableStore(spark)
    for delivery in (THIRD, FIRST, SECOND, FIRST):
        refresh.refresh_measurements(store, damaged_study, delivery)
    expected = run_reference_sql(damaged, "measurement_latest_delivery")
    assert_same_rows(refresh.CURRENT_MEASUREMENT.read(store), expected)


@pytest.fixture(scope="module")
def two_deliveries(tmp_path_factory) -> str:
    """Write input data for two deliveries and return its path.

    The second delivery adds person 2 at a new site and gives person 3 an earlier index date.
    Person 1 has no new records, but the new site's date shift makes their birth date plausible.
    """
    records = Records()
    records.site(2, shift="90")
    records.member(1, born=(2025, 2, 1))
    records.person(2, site=2)
    records.visit(2, -30)
    records.member(3)
    for person_id in range(10, 1000):
        records.member(person_id)
    records.load_date = date(2022, 6, 1)
    records.diagnosis(2, 0)
    records.result(3, -400)
    records.lab(3, 1, CRP, None, 5.0, "new unit")
    return records.write(tmp_path_factory.mktemp("deliveries"))


def test_cohort_refresh_recovers_from_failure_and_is_idempotent(
    spark, two_deliveries, tmp_path
):
    study = Study.of(spark, two_deliveries)
    store = TableStore(spark, str(tmp_path))
    refresh.refresh_cohort(store, study, FIRST)
    assert (
        collect_by_key(CURRENT_COHORT.read(store), "person_id")[1].date_of_birth is None
    )
    with pytest.raises(StoreError, match="needs delivery 2"):
        refresh.refresh_cohort(store, study, THIRD)
    with pytest.raises(
        StoreError, match="would lack the loads from 2022-01-01 to 2023-01-01"
    ):
        refresh.refresh_cohort(store, study, Delivery(2, THIRD.since))
    with pytest.raises(StoreError, match="already has"):
        refresh.refresh_cohort(store, study, Delivery(2, until=date(2021, 1, 1)))
    with pytest.raises(StoreError, match="as_of"):
        refresh.refresh_cohort(
            store, Study(study.inputs, StudyConfig(as_of=date.max)), SECOND
        )

    with failing(TableStore, "_keep"):
        refresh.refresh_cohort(store, study, SECOND)
    refresh.refresh_cohort(store, study, SECOND)
    expected = run_reference_sql(two_deliveries, "cohort_incremental_refresh")
    assert_same_rows(CURRENT_COHORT.read(store), expected)
    assert collect_by_key(CURRENT_COHORT.read(store), "person_id")[
        1
    ].date_of_birth == date(2025, 2, 1)

    files_before = list_data_files(store.root)
    for delivery in (SECOND, FIRST):
        refresh.refresh_cohort(store, study, delivery)
    assert list_data_files(store.root) == files_before


def test_delivery_merges_into_cohort_from_full_build(spark, two_deliveries):
    study = Study.of(spark, two_deliveries)
    store = TableStore(spark)
    tables.confirmed_cohort(spark, refresh.get_study_as_of(study, FIRST), store.root)
    refresh.refresh_cohort(store, study, SECOND)
    cohort_df = CURRENT_COHORT.read(store)
    batches = collect_by_key(
        cohort_df.select("person_id", "first_batch", "index_batch"), "person_id"
    )
    assert [batches[person_id] for person_id in (1, 2, 3)] == [
        (1, 0, 0),
        (2, 2, 2),
        (3, 0, 2),
    ]
    expected = run_reference_sql(two_deliveries, "confirmed_cohort")
    assert_same_rows(cohort_df.drop("first_batch", "index_batch"), expected)


def test_day_facts_refresh_writes_only_persons_in_delivery(
    spark, two_deliveries, tmp_path
):
    study = Study.of(spark, two_deliveries)
    store = TableStore(spark, str(tmp_path))
    refresh.refresh_day_facts(store, study, FIRST)
    files_before = list_data_files(store.root)
    refresh.refresh_day_facts(store, study, SECOND)
    assert_same_rows(
        CURRENT_DAY_FACTS.read(store), run_reference_sql(two_deliveries, "day_facts")
    )
    assert files_before < list_data_files(store.root)
    _, changes_df = store.read_with_changes("day_facts")
    assert {row.person_id for row in changes_df.collect()} == {2, 3}


def test_refreshed_study_matches_full_build_and_is_reusable(spark, two_deliveries):
    study = Study.of(spark, two_deliveries)
    store = TableStore(spark)
    study_build(spark, refresh.get_study_as_of(study, FIRST), store.root)
    assert StudyBuild(study, store.root).stored_study().stored_at.keys() == {
        "concept_catalog"
    }
    with pytest.raises(StoreError, match="would lack"):
        refresh.refresh_study(store, study, THIRD)

    with failing(refresh, "unit_inventory"):
        refresh.refresh_study(store, study, SECOND)
    refresh.refresh_study(store, study, SECOND)
    files_before = list_data_files(store.root)
    refresh.refresh_study(store, study, SECOND)
    assert list_data_files(store.root) == files_before

    stored_study = StudyBuild(study, store.root).stored_study()
    assert len(stored_study.stored_at) == len(STAGES)
    for stage in PERSON_STAGES:
        assert_same_rows(getattr(stored_study, stage.name), getattr(study, stage.name))


def test_study_refresh_writes_day_facts_without_intermediate_snapshot(
    spark, two_deliveries
):
    study = Study.of(spark, two_deliveries)
    store = TableStore(spark)
    study_build(spark, refresh.get_study_as_of(study, FIRST), store.root)
    with mock.patch.object(refresh, "snapshot", wraps=refresh.snapshot) as snapshot_spy:
        refresh.refresh_study(store, study, SECOND)
    assert not any(
        "date" in call.args[0].columns for call in snapshot_spy.call_args_list
    )
    for stage in (refresh.DAY_FACTS, refresh.SUMMARY):
        assert_same_rows(stage.table.read(store), getattr(study, stage.name))


def test_refresh_leaves_tables_stale_when_inputs_change_outside_delivery(
    spark, tmp_path
):
    records, store = Records(), TableStore(spark)
    records.member(1)
    study = Study.of(spark, records.write(tmp_path))
    refresh.refresh_cohort(store, study, FIRST)
    assert "confirmed_cohort" in StudyBuild(study, store.root).stored_study().stored_at
    records.result(1, -5)
    records.write(tmp_path, "backdated")
    refresh.refresh_cohort(store, study, SECOND)
    assert not StudyBuild(study, store.root).stored_study().stored_at


@pytest.mark.parametrize("job", [refresh.refresh_cohort, refresh.refresh_day_facts])
@pytest.mark.parametrize("broadcast_rows", [1_000_000, 35], ids=["ids", "bitmap"])
def test_refresh_shuffles_few_rows_for_unchanged_persons(
    spark, tmp_path, job, broadcast_rows
):
    records = Records()
    unchanged_ids = range(100, 1100)
    history_days = range(20)
    for person_id in (*range(40), *unchanged_ids):
        records.member(person_id, location_id=person_id)
        records.add("person_location", person_id)
        for day_offset in history_days if person_id in unchanged_ids else ():
            records.visit(person_id, day_offset)
            records.fact(person_id, day_offset, smoker=1)
            records.lab(person_id, day_offset, CRP, None, 5.0)
    records.load_date = date(2022, 6, 1)
    for person_id in range(40):
        records.visit(person_id, 1)
    study = Study.of(spark, records.write(tmp_path))
    store = TableStore(spark)
    shuffle_counts = []

    def count_shuffle_and_write(writer: DataFrameWriter, path: str) -> None:
        shuffle_counts[-1] += count_shuffled_rows(writer._df)
        writer.save(path, format="parquet")

    conf = {
        BROADCAST_ROWS_CONF[0]: str(broadcast_rows),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf), mock.patch.object(
        DataFrameWriter, "parquet", count_shuffle_and_write
    ):
        for delivery in (FIRST, SECOND):
            shuffle_counts.append(0)
            job(store, study, delivery)
    build_shuffle_rows, merge_shuffle_rows = shuffle_counts
    assert 0 < merge_shuffle_rows < 0.05 * build_shuffle_rows


def test_cohort_append_uses_only_changed_member_ids(spark, two_deliveries):
    study = Study.of(spark, two_deliveries)
    store = TableStore(spark)
    refresh.refresh_cohort(store, study, FIRST)
    with mock.patch.object(store, "append", wraps=store.append) as append_spy:
        refresh.refresh_cohort(store, study, SECOND)
    plan = get_physical_plan(append_spy.call_args.args[1])
    assert "/changed-members-" in plan and "/touched-" not in plan
