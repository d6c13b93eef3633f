"""Tests that no job on an output directory returns or writes patients from a withdrawn site."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortline import Study, TableStore
from cohortline.cli import REFRESH_JOBS, STREAMING_JOBS, main
from cohortline.operators.rows import create_literal_df
from cohortline.plans.output import apply_amendments
from cohortline.plans.withdrawal import withdraw_sites
from cohortline.reports import discover_reports
from cohortline.sources.schemas import SCHEMAS
from tests import records as r
from tests.helpers import assert_rows, list_data_files
from tests.records import Records

STAYING, LEAVING = 1, 2


def add_records(records: Records, start_day: int) -> None:
    for person_id in (STAYING, LEAVING):
        records.diagnosis(person_id, start_day)
        records.result(person_id, start_day)
        records.result(person_id, start_day + 70)
        records.lab(person_id, start_day, r.CREATININE, 1.0)
        records.visit(
            person_id, start_day + 1, (start_day + 1, start_day + 5), site=person_id
        )


def read_stored_person_ids(output_dir: str) -> set[int]:
    """Return the person IDs from all data files in the directory, including stale files."""
    files = (
        path
        for path in list_data_files(output_dir)
        if "person_id" in pq.read_schema(path).names
    )
    return {
        person_id
        for path in files
        for person_id in pq.read_table(path)["person_id"].to_pylist()
    }


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> list[str]:
    """Return the input and output directories of a study with stages, a report and streaming tables.

    The second site is withdrawn and then delivers more data.
    """
    records = Records()
    root = tmp_path_factory.mktemp("withdrawal")
    records.site(LEAVING)
    add_records(records, 0)
    for person_id in (STAYING, LEAVING):
        records.person(person_id, site=person_id)
        records.episodes(person_id, strong=(1, 5, None))
        records.fact(person_id, 2, imv=1)
        records.death(person_id, 30)
    folders = [records.write(root / "input"), str(root / "output")]
    main(["build", *folders])
    main(["report", *folders, "positive_lab_days"])
    main(["stream", *folders, "admissions"])
    assert read_stored_person_ids(folders[1]) == {STAYING, LEAVING}
    main(["withdraw", *folders, str(LEAVING)])
    records.load_date = date(2022, 2, 1)
    add_records(records, 200)
    records.write(Path(folders[0]), "later")
    return folders


@pytest.fixture(scope="module")
def study(spark, folders) -> Study:
    return apply_amendments(TableStore(spark, folders[1]), Study.of(spark, folders[0]))


@pytest.mark.parametrize(
    "name", [name for name in SCHEMAS if "person_id" in SCHEMAS[name].names]
)
def test_inputs_exclude_withdrawn_patients(study, name):
    assert {row.person_id for row in study.inputs[name].collect()} == {STAYING}


@pytest.mark.parametrize(
    "name",
    [
        "merged_person_days",
        "race_ethnicity_groups",
        "positive_lab_days",
        "merged_hospital_stays",
        "events_after_death",
        "qualitative_days_literal",
    ],
)
def test_reports_exclude_withdrawn_patients(spark, study, name):
    assert {
        row.person_id for row in discover_reports()[name](spark, study).collect()
    } == {STAYING}


@pytest.mark.parametrize(
    "command",
    [
        ("report", "diagnosis_days"),
        *(("refresh", name, str(1 + (name != "study"))) for name in REFRESH_JOBS),
        *(("stream", name) for name in STREAMING_JOBS),
    ],
    ids=" ".join,
)
def test_job_outputs_exclude_withdrawn_patients(folders, command):
    files_before = list_data_files(folders[1])
    main([command[0], *folders, *command[1:]])
    assert list_data_files(folders[1]) - files_before
    assert read_stored_person_ids(folders[1]) == {STAYING}


def test_withdrawal_from_scratch_store_writes_remaining_rows_once(spark):
    rows = [(STAYING, STAYING), (LEAVING, LEAVING)]
    person_df = create_literal_df(spark, rows, "person_id long, data_partner_id long")
    store = TableStore(spark)
    store.write("sites", person_df)
    assert_rows(withdraw_sites(store, person_df, [LEAVING]), [("sites", 2, 1, 1)])
    files = list_data_files(store.root)
    assert read_stored_person_ids(store.root) == {STAYING}
    assert sum(pq.read_metadata(path).num_rows for path in files) == 1

    assert_rows(withdraw_sites(store, person_df, [LEAVING]), [("sites", 1, 0, 1)])
    assert list_data_files(store.root) == files
