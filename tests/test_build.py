"""Tests for building, resuming, extending and sampling a study, and for site withdrawal."""

from __future__ import annotations

import math
import shutil
from dataclasses import fields, replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, mode

from cohortline import Study, StudyConfig, TableStore
from cohortline.analyses.risks import member_follow_up
from cohortline.definitions import load_definition
from cohortline.operators.rows import create_literal_df, union_by_name
from cohortline.plans import build
from cohortline.plans.refresh import refresh_cohort
from cohortline.plans.stages import PERSON_STAGES, STAGES
from cohortline.plans.withdrawal import site_withdrawal, withdraw_sites
from cohortline.session import HUGE_METHOD_LIMIT_KEY
from cohortline.sources.deliveries import Delivery
from cohortline.sources.schemas import SCHEMAS, InputError
from cohortline.sources.store import StoreError
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    run_reference_sql,
    failing,
    run_sql,
    settings,
)
from tests.records import Records


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def first_build(spark, source, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("study")
    return output_dir, build.study_build(spark, source, str(output_dir))


@pytest.fixture
def store(spark, first_build, tmp_path) -> TableStore:
    """Return a copy of the built study that a test can safely modify."""
    return TableStore(spark, str(shutil.copytree(first_build[0], tmp_path / "study")))


def get_rebuilt_stages(report) -> set[str]:
    return {row.stage for row in report.collect() if row.action == "built"}


def test_build_writes_all_stages_matching_reference_sql(source, first_build):
    output_dir, report = first_build
    assert_same_rows(report, run_reference_sql(source, "study_build"))
    for stage in STAGES:
        assert_same_rows(
            pq.read_table(output_dir / stage.name),
            run_reference_sql(source, stage.name),
        )


def test_invalid_inputs_are_rejected_before_any_write(spark, tmp_path):
    with pytest.raises(InputError, match="table covid_episodes is missing"):
        build.study_build(spark, tmp_path / "nothing", str(tmp_path / "study"))
    assert not (tmp_path / "study").exists()


def test_resume_skips_completed_stages_and_rebuilds_partial_stage(spark, source, store):
    completed_files = list_data_files(store.path("confirmed_cohort"))
    partial_df = spark.createDataFrame(store.read("day_facts").limit(5).toArrow())
    with failing(TableStore, "_finish"):
        store.write("day_facts", partial_df)
    assert get_rebuilt_stages(build.resume_study(spark, source, store.root)) == {
        "day_facts"
    }
    assert list_data_files(store.path("confirmed_cohort")) == completed_files
    assert_same_rows(store.read("day_facts"), run_reference_sql(source, "day_facts"))


def test_changed_parameter_rebuilds_its_stage_and_downstream_stages(
    spark, source, store
):
    study = Study.of(spark, source)
    changed_study = Study(study.inputs, replace(study.config, reinfection_wait_days=90))
    report = build.resume_study(spark, changed_study, store.root)
    assert get_rebuilt_stages(report) == {"day_facts", "patient_summary"}


def test_reports_read_only_up_to_date_stages(spark, source, store):
    study = Study.of(spark, source)
    changed_study = Study(study.inputs, replace(study.config, reinfection_wait_days=90))
    stored_study = build.StudyBuild(changed_study, store.root).stored_study()
    assert stored_study.stored_at.keys() == {stage.name for stage in STAGES[:4]}
    follow_up_df = member_follow_up(spark, stored_study)
    assert not any("measurement" in path for path in follow_up_df.inputFiles())
    assert_same_rows(follow_up_df, run_reference_sql(source, "member_follow_up"))


def test_every_config_parameter_belongs_to_a_stage():
    stage_parameters = {name for stage in STAGES for name in stage.parameters}
    assert stage_parameters == {field.name for field in fields(StudyConfig)}


def test_empty_study_is_written_and_new_input_file_triggers_rebuild(spark, tmp_path):
    records = Records()
    output_dir = str(tmp_path / "study")
    study = Study.of(spark, records.write(tmp_path / "input"))
    report = build.study_build(spark, study, output_dir)
    assert [row.row_count for row in report.collect()] == [13, 0, 0, 0, 0, 0]
    assert (
        "severity_type" in pq.read_table(f"{output_dir}/patient_summary").column_names
    )

    records.episodes(1)
    records.write(tmp_path / "input", "second")
    assert get_rebuilt_stages(build.resume_study(spark, study, output_dir)) == {
        "day_facts",
        "patient_summary",
    }
    assert pq.read_table(f"{output_dir}/day_facts").num_rows == 1


def test_added_measure_matches_full_rebuild_and_keeps_unaffected_stages(
    spark, source, store
):
    unaffected_files = list_data_files(
        store.path("confirmed_cohort")
    ) | list_data_files(store.path("qualitative_days"))
    measure_df = create_literal_df(
        spark,
        [("Ferritin", "FERRITIN", "measurement", "post", "custom")],
        "concept_set_name string, indicator_prefix string, domain string, "
        "pre_during_post string, sheet string",
    )
    added_df = build.add_sheet_rows(spark, source, store.root, measure_df)
    assert added_df.columns == [
        "person_id",
        "ferritin_post_covid_indicator",
        "ferritin_unit",
    ]
    assert not added_df.where("ferritin_post_covid_indicator > 0").isEmpty()
    assert unaffected_files <= list_data_files(store.root)

    study = Study.of(spark, source)
    rebuilt_study = study.replacing(
        concept_sheets=union_by_name([study.table("concept_sheets"), measure_df])
    )
    assert_same_rows(store.read("patient_summary"), rebuilt_study.patient_summary)


def test_sequentially_added_measures_persist_after_resume(spark, source, store):
    schema = SCHEMAS["concept_sheets"][:4].toDDL()
    for prefix in ("FIRST", "SECOND"):
        measure_df = create_literal_df(
            spark, [("Ferritin", prefix, "measurement", "post")], schema
        )
        build.add_sheet_rows(spark, source, store.root, measure_df)
    assert not get_rebuilt_stages(build.resume_study(spark, source, store.root))
    assert {"first_unit", "second_unit"} <= set(store.read("patient_summary").columns)


def test_trial_sample_keeps_full_histories_for_expected_fraction(spark, sample):
    sampled_rows = build.study_trial_sample(spark, sample).collect()
    cohort = run_sql(
        sample,
        f"""
        SELECT person_id, index_date, severity_type, count(*)
        FROM ({load_definition("severity_classes")}) JOIN ({load_definition("day_facts")}) USING (person_id)
        GROUP BY ALL
        """,
    )
    assert len(sampled_rows) == pytest.approx(
        0.1 * len(cohort), abs=1.2 * math.sqrt(len(cohort)) + 1
    )
    assert set(map(tuple, sampled_rows)) <= {
        tuple(row.values()) for row in cohort.to_pylist()
    }


def test_site_withdrawal_is_idempotent_and_persists_after_rebuild(
    spark, source, first_build, store
):
    original_store = TableStore(spark, str(first_build[0]))
    study = Study.of(spark, source)
    person_df = study.table("person")
    [(site_id,)] = (
        original_store.read("confirmed_cohort")
        .agg(mode("data_partner_id", True))
        .collect()
    )
    withdrawn_df = person_df.where(col("data_partner_id") == site_id)

    def assert_only_site_removed(name: str) -> None:
        assert_same_rows(
            store.read(name),
            original_store.read(name).join(withdrawn_df, "person_id", "anti"),
        )

    assert_same_rows(
        withdraw_sites(store, person_df, [site_id]),
        run_reference_sql(source, "site_withdrawal"),
    )
    for stage in PERSON_STAGES:
        assert_only_site_removed(stage.name)

    files = list_data_files(store.root)
    assert not any(
        row.rows_removed
        for row in withdraw_sites(store, person_df, [site_id]).collect()
    )
    assert list_data_files(store.root) == files

    build.study_build(spark, source, store.root)
    assert_only_site_removed("day_facts")


def test_interrupted_withdrawal_blocks_stage_reuse_and_refresh(spark, source, store):
    study = Study.of(spark, source)
    site_id = store.read("confirmed_cohort").first().data_partner_id
    with failing(TableStore, "_finish"):
        withdraw_sites(store, study.table("person"), [site_id])
    assert not build.StudyBuild(study, store.root).stored_study().stored_at
    with pytest.raises(StoreError, match="stopped midway"):
        refresh_cohort(store, study, Delivery(1))

    withdraw_sites(store, study.table("person"), [site_id])
    assert len(build.StudyBuild(study, store.root).stored_study().stored_at) == len(
        STAGES
    )


def test_withdrawal_dry_run_selects_largest_site(spark, damaged):
    assert_same_rows(
        site_withdrawal(spark, damaged), run_reference_sql(damaged, "site_withdrawal")
    )


def test_withdrawal_from_empty_store_raises(spark, sample_study, tmp_path):
    with pytest.raises(StoreError, match="no stage"):
        withdraw_sites(
            TableStore(spark, str(tmp_path)), sample_study.table("person"), [1]
        )


@pytest.mark.parametrize(("own", "used"), [(None, "8000"), ("20000", "20000")])
def test_build_sets_huge_method_limit_unless_already_configured(
    spark, empty, monkeypatch, own, used
):
    observed_limits = set()

    def record_limit_and_fail(*_):
        observed_limits.add(spark.conf.get(HUGE_METHOD_LIMIT_KEY))
        raise OSError("simulated stop")

    monkeypatch.setattr(TableStore, "write", record_limit_and_fail)
    with settings(spark, {HUGE_METHOD_LIMIT_KEY: used}):
        if own is None:
            spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
        with pytest.raises(OSError, match="simulated stop"):
            build.study_build(spark, empty)
        assert (
            observed_limits == {used}
            and spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) == own
        )
