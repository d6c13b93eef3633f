"""Tests for input loading and validation, scratch tables and the table store."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cohortline import Inputs, TableStore
from cohortline.operators.concepts import stack_concept_sheets
from cohortline.operators.rows import create_literal_df
from cohortline.operators.timeline import prepared_days
from cohortline.sources.inputs import load_table, union_day_tables
from cohortline.sources.schemas import SCHEMAS, InputError, conform_to_schema
from cohortline.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    get_checkpoint_folder,
    snapshot,
    replace_snapshot,
)
from cohortline.sources.store import StoreError
from cohortline.sources.upserts import KeyedTable, replace_by_key
from tests.helpers import assert_same_rows, list_data_files, failing
from tests.records import INDEX_DATE

TABLE = KeyedTable("table", replace_by_key("id"))


def test_conform_to_schema_casts_compatible_types_and_normalizes_column_names(spark):
    raw_df = create_literal_df(
        spark,
        [("further", True, 5, datetime(2021, 3, 1, 23, 59), None)],
        "note string, COVID_patient_death boolean, person_id int, death_date timestamp_ntz, "
        "data_extraction_date date",
    )
    deaths_df = conform_to_schema(raw_df, "covid_deaths")
    assert deaths_df.drop("note").schema == SCHEMAS["covid_deaths"]
    assert deaths_df.collect() == [(5, INDEX_DATE, None, 1, "further")]


def test_input_validation_reports_all_errors(spark, empty, tmp_path):
    person_df = load_table(spark, empty, "person").drop("location_id")
    person_df.withColumn("year_of_birth", lit("1980")).write.parquet(
        f"{tmp_path}/person.parquet"
    )
    with pytest.raises(InputError) as exc_info:
        Inputs(spark, str(tmp_path)).check(["person", "measurement"])
    assert "person.year_of_birth is string, expected int" in str(exc_info.value)
    assert "person.location_id is missing" in str(exc_info.value)
    assert "table measurement is missing" in str(exc_info.value)


def test_reads_inputs_from_orc_and_catalog(spark, empty, tmp_path):
    sheets_df = load_table(spark, empty, "concept_sheets")
    sheets_df.write.orc(f"{tmp_path}/concept_sheets.orc")
    sheets_df.write.saveAsTable("default.concept_sheets")
    assert_same_rows(Inputs(spark, str(tmp_path), "orc")["concept_sheets"], sheets_df)
    assert_same_rows(Inputs(spark, "default", "table")["concept_sheets"], sheets_df)


def test_unions_separate_concept_sheets_and_day_tables(sample_study):
    sheets_df = sample_study.table("concept_sheets")
    days_df = sample_study.table("domain_days")
    split_dfs = (
        sheets_df.where(col("sheet") == name).drop("sheet")
        for name in ("required", "custom")
    )
    assert_same_rows(stack_concept_sheets(*split_dfs), sheets_df)

    flags = {
        "vaccines": ["had_vaccine_administered"],
        "drugs": ["antiviral", "steroid"],
    }
    tables = {}
    for source, flag_columns in flags.items():
        source_df = prepared_days(days_df.where(col("source_table") == source))
        tables[source] = source_df.select("person_id", "date", *flag_columns)
    union_df = conform_to_schema(union_day_tables(tables), "domain_days")
    assert_same_rows(
        union_df, days_df.where(col("source_table").isin(*flags)).drop("ecmo", "imv")
    )


def test_snapshots_are_written_to_checkpoint_directory(spark):
    files = snapshot(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in files)


def test_replace_snapshot_deletes_old_snapshot_but_not_source_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    dfs = [spark.read.parquet(f"{tmp_path}/own")]
    files = []
    for _ in range(2):
        files.append(Path(urlparse(dfs[-1].inputFiles()[0]).path))
        dfs.append(replace_snapshot(dfs[-1], dfs[-1].where("id > 0"), "numbers"))
    assert [file.exists() for file in files] == [True, False] and dfs[-1].count() == 2


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path))


def upsert(store: TableStore, ids: range, value: str) -> None:
    updates_df = store.spark.range(ids.start, ids.stop).withColumn("value", lit(value))
    TABLE.upsert(store, updates_df)


def stored(store: TableStore) -> list[str]:
    return [value for _, value in sorted(TABLE.read(store).collect())]


def test_write_overwrites_table_with_plain_parquet(spark, store):
    store.write("table", spark.range(5))
    store.write("table", spark.range(2).toDF("renamed"))
    assert pq.read_table(store.path("table")).to_pydict() == {"renamed": [0, 1]}


def test_write_does_not_overwrite_unmanaged_directory(spark, store):
    spark.range(1).write.parquet(store.path("table"))
    with pytest.raises(StoreError, match="did not write"):
        store.write("table", spark.range(5))
    assert pq.read_table(store.path("table")).num_rows == 1


def test_small_upserts_preserve_existing_files_and_last_write_wins(store):
    upsert(store, range(2000), "old")
    files_before = list_data_files(store.root)
    upsert(store, range(1998, 2001), "newer")
    upsert(store, range(1999, 2000), "newest")
    upsert(store, range(0), "none")
    expected = ["old"] * 1998 + ["newer", "newest", "newer"]
    assert stored(store) == expected
    assert files_before < list_data_files(store.root)
    with pytest.raises(StoreError, match="has upserts"):
        store.read("table")

    for step in (lambda _: None, TABLE.compact):
        step(store)
        with pytest.raises(pa.ArrowInvalid, match="outdated"):
            pq.read_table(store.path("table"))
    TABLE.publish(store)
    assert (
        pq.read_table(store.path("table")).sort_by("id")["value"].to_pylist()
        == expected
    )


def test_large_upsert_triggers_compaction(store):
    upsert(store, range(10), "old")
    upsert(store, range(5, 5000), "new")
    assert stored(store) == ["old"] * 5 + ["new"] * 4995
    assert store.read_with_changes("table")[1] is None


def test_each_compaction_writes_the_table_once(store):
    upsert(store, range(2000), "old")
    for value in ("new", "newer"):
        upsert(store, range(1), value)
        with mock.patch.object(store, "_save", wraps=store._save) as mock_save:
            TABLE.compact(store)
        assert mock_save.call_count == 1 and stored(store)[:2] == [value, "old"]


def test_uncommitted_upsert_is_not_visible(store):
    upsert(store, range(2000), "old")
    upsert(store, range(1), "new")
    with failing(TableStore, "_keep"):
        upsert(store, range(2), "lost")
    assert stored(store)[:3] == ["new", "old", "old"]
    upsert(store, range(2, 3), "next")
    assert stored(store)[:3] == ["new", "old", "next"]


def test_upsert_rejects_mismatched_columns(spark, store):
    upsert(store, range(4), "old")
    with pytest.raises(StoreError, match="columns"):
        TABLE.upsert(store, spark.range(1))


def test_staging_failure_leaves_table_unchanged(store):
    upsert(store, range(4), "old")
    with failing(TableStore, "_save"):
        store.rewrite("table", store.read("table").where("id > 1"))
    assert stored(store) == ["old"] * 4


def test_failure_before_swap_loses_no_data_even_with_corrupt_staged_files(store):
    upsert(store, range(40), "old")
    with failing(TableStore, "_finish"):
        upsert(store, range(10, 5000), "new")
    for path in list_data_files(store.root) - list_data_files(store.path("table")):
        Path(path).write_bytes(b"")
    assert stored(store) == ["old"] * 10 + ["new"] * 4990
    TABLE.publish(store)
    assert pq.read_table(store.path("table")).num_rows == 5000


def test_read_and_upsert_fail_on_truncated_file(store):
    upsert(store, range(40), "old")
    Path(min(list_data_files(store.path("table")))).write_bytes(b"")
    with pytest.raises(StoreError):
        store.read("table")
    with pytest.raises(StoreError, match="lost or gained"):
        upsert(store, range(1), "new")
