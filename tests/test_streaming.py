"""Tests that streams match batch results despite out-of-order data, duplicates and restarts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortline import Study, TableStore
from cohortline.streaming import jobs
from cohortline.streaming.runtime import StreamSink, read_stream
from tests.helpers import assert_same_rows, run_reference_sql, failing
from tests.records import Records, day

LAB_TABLES = ("measurement",)
EVIDENCE_TABLES = ("measurement", "condition_occurrence")


@pytest.mark.parametrize(
    ("track", "tables", "result", "name"),
    [
        (
            jobs.track_index_dates,
            EVIDENCE_TABLES,
            jobs.INDEX_DATES,
            "cohort_index_dates",
        ),
        (
            jobs.track_qualitative_days,
            LAB_TABLES,
            jobs.QUALITATIVE_DAYS,
            "qualitative_days",
        ),
        (jobs.track_lab_maxima, LAB_TABLES, jobs.LAB_MAXIMA, "daily_lab_maxima"),
        (
            jobs.track_first_reinfections,
            EVIDENCE_TABLES,
            jobs.FIRST_REINFECTIONS,
            "first_reinfections",
        ),
        (
            jobs.track_weekly_positivity,
            LAB_TABLES,
            jobs.WEEKLY_POSITIVITY,
            "weekly_positivity",
        ),
        (
            jobs.track_admissions_after_positive,
            ("measurement", "microvisits"),
            jobs.ADMISSIONS,
            "admissions_after_positive",
        ),
    ],
)
def test_stream_matches_batch_result(
    spark, damaged, damaged_study, tmp_path, track, tables, result, name
):
    sink = StreamSink(TableStore(spark, str(tmp_path / "live")))

    def write_batch(
        batch_name: str, start_fraction: float, end_fraction: float
    ) -> None:
        for table in tables:
            rows = pq.read_table(Path(damaged, f"{table}.parquet"))
            (tmp_path / table).mkdir(exist_ok=True)
            batch = rows[
                int(start_fraction * len(rows)) : int(end_fraction * len(rows))
            ]
            pq.write_table(batch, tmp_path / table / f"{batch_name}.parquet")

    def run_query() -> None:
        streams = (read_stream(spark, str(tmp_path / table), table) for table in tables)
        track(damaged_study, sink, *streams).awaitTermination()

    # Deliver the batches out of order, with an overlap that produces duplicate rows.
    write_batch("late", 0.45, 1.0)
    run_query()
    write_batch("early", 0.0, 0.55)
    with failing(TableStore, "_keep", StreamingQueryException):
        run_query()
    run_query()
    assert_same_rows(result.read(sink.store), run_reference_sql(damaged, name))


def test_late_arriving_diagnosis_reclassifies_existing_test_as_first_reinfection(
    spark, tmp_path
):
    records = Records()
    records.person(1)
    for day_offset in (0, 50):
        records.result(1, day_offset)
    input_dir = records.write(tmp_path / "input")
    sink = StreamSink(
        TableStore(spark, str(tmp_path / "live")), every="100 milliseconds"
    )
    streams = (
        read_stream(spark, f"{input_dir}/{table}.parquet", table)
        for table in EVIDENCE_TABLES
    )
    query = jobs.track_first_reinfections(Study.of(spark, input_dir), sink, *streams)
    try:
        query.processAllAvailable()
        assert jobs.FIRST_REINFECTIONS.read(sink.store).isEmpty()
        records.diagnosis(1, -20)
        records.write(tmp_path / "input", "late")
        query.processAllAvailable()
    finally:
        query.stop()
    assert jobs.FIRST_REINFECTIONS.read(sink.store).collect() == [
        (1, day(-20), day(50), 70)
    ]
