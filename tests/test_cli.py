"""End-to-end CLI tests, from arguments to output tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortline.cli import main
from tests.records import Records

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folders(tmp_path) -> list[str]:
    """Return an input directory with two members at two sites, and an output directory."""
    records = Records()
    records.site(2)
    records.member(1)
    records.member(2, site=2)
    records.result(2, 45)
    return [records.write(tmp_path / "input"), str(tmp_path / "output")]


def persons_in(folders: list[str], table_name: str) -> list[int]:
    return sorted(pq.read_table(f"{folders[1]}/{table_name}")["person_id"].to_pylist())


def test_list_prints_report_names_and_descriptions(capsys):
    main(["list"])
    assert "survival_curves: Kaplan-Meier survival" in capsys.readouterr().out


def test_release_is_pseudonymized_and_keys_are_stored_separately(folders, tmp_path):
    secret_file = tmp_path / "secret"
    secret_file.write_text("made up for the test")
    main(
        [
            "release",
            *folders,
            f"{tmp_path}/shared",
            folders[1],
            "--secret-file",
            str(secret_file),
        ]
    )
    assert persons_in(folders, "release_keys") == [1, 2]
    for name in ("day_facts", "patient_summary"):
        released = pq.read_table(tmp_path / "shared" / name)
        assert released.num_rows == 2 and "person_id" not in released.column_names


def test_reports_read_parameters_from_config_file(folders, tmp_path):
    config = tmp_path / "study.toml"
    config.write_text("reinfection_wait_days = 30")
    main(
        [
            "report",
            *folders,
            "first_reinfections",
            "qualitative_days",
            "--config",
            str(config),
        ]
    )
    assert persons_in(folders, "first_reinfections") == [2]
    assert persons_in(folders, "qualitative_days") == [2]


def test_refresh_and_stream_write_their_tables(folders):
    main(["refresh", *folders, "measurements", "1", "--until", "2022-01-01"])
    main(["stream", *folders, "index_dates"])
    assert persons_in(folders, "current_measurement") == [2]
    assert persons_in(folders, "live_index_dates") == [1, 2]

    new_records = Records()
    new_records.member(3)
    new_records.write(Path(folders[0]), "later")
    main(["stream", *folders, "index_dates"])
    main(["publish", *folders])
    assert persons_in(folders, "live_index_dates") == [1, 2, 3]


def test_input_table_path_can_be_overridden(folders, tmp_path):
    override_records = Records()
    override_records.person(2, site=2)
    person_path = f"{override_records.write(tmp_path / 'elsewhere')}/person.parquet"
    main(["report", *folders, "cohort_index_dates", "--at", "person", person_path])
    assert persons_in(folders, "cohort_index_dates") == [2]


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["build", str(tmp_path / "nothing"), str(tmp_path / "output")])
    assert "table person is missing" in capsys.readouterr().err
