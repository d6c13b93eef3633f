"""The de-identified release. The secrets and patients are made up for the test."""

from __future__ import annotations

import hmac
from collections import Counter
from datetime import datetime, timedelta

import pytest

from cohortline import TableStore
from cohortline.operators.rows import create_literal_df
from cohortline.plans.release import (
    deidentified_release,
    deidentify,
    release_study,
    add_pseudonym_and_shift,
)
from cohortline.sources.store import StoreError
from tests.helpers import collect_by_key, run_reference_sql
from tests.records import INDEX_DATE

SECRET = "made-up secret"


@pytest.mark.parametrize("secret", [SECRET, "long " * 20])
def test_pseudonym_is_hmac_of_person_id_and_date_shifts_are_uniform(spark, secret):
    keys = add_pseudonym_and_shift(
        spark.range(-5, 10_000).toDF("person_id"), secret
    ).collect()
    for person_id, pseudonym, _ in keys[:20]:
        assert (
            hmac.digest(secret.encode(), b"%d" % person_id, "sha256")
            .hex()
            .startswith(pseudonym)
        )
    shift_counts = Counter(row.shift_days for row in keys)
    assert (
        shift_counts.keys() == set(range(-180, 181)) - {0}
        and max(shift_counts.values()) < 60
    )


def test_deidentify_shifts_dates_generalizes_identifiers_and_preserves_other_values(
    spark,
):
    schema = (
        "person_id long, date date, seen timestamp_ntz, date_of_birth date, city string, "
        "postal_code string, age_at_covid long, shift_date_yn string, max_num_shift_days string, "
        "crp double"
    )
    seen_at = datetime(2021, 3, 1, 12)
    rows = [
        (1, INDEX_DATE, seen_at, INDEX_DATE, "A", "01234", 91, "N", "30", 1.5),
        (1, *[None] * 9),
    ]
    df = create_literal_df(spark, rows, schema)
    _, pseudonym, shift_days = add_pseudonym_and_shift(
        df.select("person_id"), SECRET
    ).first()
    shift = timedelta(shift_days)
    assert deidentify(df, SECRET).collect() == [
        (
            pseudonym,
            INDEX_DATE + shift,
            seen_at + shift,
            "012",
            90,
            "Y",
            "30 + 180",
            1.5,
        ),
        (pseudonym, None, None, None, None, "Y", None, None),
    ]


def test_release_preserves_day_offsets_from_index_date(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    released = collect_by_key(
        deidentified_release(spark, input_dir, SECRET), "person_id"
    )
    facts = run_reference_sql(input_dir, "day_facts").to_pandas().groupby("person_id")
    members = run_reference_sql(input_dir, "severity_classes").to_pylist()
    assert len(released) == len(members)
    for member in members:
        row, dates = (
            released[member["person_id"]],
            facts.get_group(member["person_id"]).date,
        )
        offsets = sorted(
            (date - member["index_date"]).days for date in dates.dropna()
        ) or [None]
        assert row.fact_days == len(dates)
        assert (row.first_offset, row.last_offset) == (offsets[0], offsets[-1])
        assert row.released_index_date == member["index_date"] + timedelta(
            row.shift_days
        )
        assert row.severity_type == member["severity_type"]


def test_rejects_key_store_inside_release_directory(spark, empty_study, tmp_path):
    stores = TableStore(spark, str(tmp_path)), TableStore(
        spark, f"file://{tmp_path}/keys"
    )
    with pytest.raises(StoreError, match="inside the release"):
        release_study(empty_study, SECRET, *stores)
