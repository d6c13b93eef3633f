"""Test drift detection by injecting synthetic faults into the sample tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    date_add,
    desc,
    explode,
    floor,
    lit,
    when,
)

from cohortline import Study
from cohortline.functions.dates import week_start
from cohortline.quality.drift import site_drift_detection, trial_site_screening
from tests import records as r
from tests.helpers import collect_by_key

OUTAGE = date(2021, 3, 1)
FLOOD = date(2021, 10, 4)
WRONG_FACTOR = date(2022, 1, 10)
NOT_CONVERTED = date(2022, 7, 4)
ALL_SITES_DRIFT_WEEK = date(2022, 10, 3)


@pytest.fixture(scope="module")
def weeks(spark, data_dir) -> tuple[int, dict]:
    """Return the second-largest site's ID and the drift report keyed by site and week.

    Four faults are injected at that site, and one across all sites.
    """
    study = Study.of(spark, data_dir / "sf0.1")
    site_counts_df = study.person_sites.groupBy("data_partner_id").count()
    _, (site_id, _) = site_counts_df.orderBy(desc("count")).take(2)

    def in_site_week(week: date):
        at_site = col("data_partner_id").eqNullSafe(site_id)
        return at_site & week_start("measurement_date").eqNullSafe(week)

    value = col("harmonized_value_as_number")
    converted = when(in_site_week(WRONG_FACTOR), value * 10).when(
        ~in_site_week(NOT_CONVERTED), value
    )
    in_all_sites_drift_week = week_start("measurement_date") == ALL_SITES_DRIFT_WEEK
    converted = when(in_all_sites_drift_week, value * 1000).otherwise(converted)
    num_copies = when(in_site_week(OUTAGE), 0).when(in_site_week(FLOOD), 6).otherwise(1)
    faulty_df = (
        study.table("measurement")
        .join(study.person_sites, "person_id", "left")
        .withColumn("harmonized_value_as_number", converted)
        .withColumn("copy", explode(array_repeat(lit(0), num_copies)))
    )
    report = site_drift_detection(spark, study.replacing(measurement=faulty_df))
    return site_id, collect_by_key(report, "data_partner_id", "week_start")


@pytest.mark.parametrize(
    ("week", "broken", "finding"),
    [
        (OUTAGE, "feed_broken", "volume:measurement"),
        (FLOOD, "feed_broken", "volume:measurement"),
        (WRONG_FACTOR, "conversion_broken", "lab_level:"),
        (NOT_CONVERTED, "conversion_broken", "unconverted:"),
    ],
)
def test_injected_fault_is_detected_in_its_week(weeks, week, broken, finding):
    site_id, report = weeks
    assert report[site_id, week][broken] == 1
    assert finding in report[site_id, week].findings


def test_false_positive_rate_is_low_despite_epidemic_waves(weeks):
    _, report = weeks
    flagged = [
        row
        for row in report.values()
        if row.findings and row[1] != ALL_SITES_DRIFT_WEEK
    ]
    assert len(flagged) < 0.005 * len(report)


def test_no_site_passes_conversion_check_when_all_sites_drift(weeks):
    flags = [
        row.conversion_broken
        for row in weeks[1].values()
        if row[1] == ALL_SITES_DRIFT_WEEK
    ]
    assert 0 not in flags and flags.count(1) > 0.8 * len(flags)


def test_small_new_site_is_compared_with_other_sites(spark, tmp_path):
    records = r.Records()
    records.site(2, run_date=r.day(35))
    records.site(3, run_date=r.day(7))
    for person_id in range(30):
        records.person(person_id)
        for week in range(10):
            records.lab(person_id, 7 * week, r.WEIGHT, 60.0 + person_id)
    for person_id, num_weeks in ((100, 4), (101, 3), (102, 3)):
        records.person(person_id, site=2)
        for week, factor in enumerate([1, 1000, 1, 1000][:num_weeks]):
            records.lab(person_id, 7 * week, r.WEIGHT, 75.0 * factor)
        for offset in (0, 7, 21, 28) * 10:
            records.visit(person_id, offset)
    records.person(200, site=3)
    records.visit(200, 0)

    report = site_drift_detection(spark, records.write(tmp_path)).where(
        "data_partner_id > 1"
    )
    flags_df = report.orderBy(report.columns[:2]).select(
        "feed_broken", "conversion_broken"
    )
    assert flags_df.collect() == [
        (0, 0),
        (0, 1),
        (1, 0),
        (0, None),
        (0, None),
        (None, None),
    ]


def test_trial_site_screening_flags_faulty_loads(spark, tmp_path):
    week = col("id") % 20
    site_id = floor(col("id") / 20) % 4
    factor = when((site_id == 1) & week.isin(5, 6), 0.1).otherwise(1)
    records_df = (
        spark.range(8000)
        .where((site_id != 2) | (week != 9))
        .select(
            col("id").alias("record_id"),
            col("id").alias("person_id"),
            site_id.alias("data_partner_id"),
            lit("measurement").alias("source_table"),
            lit(r.WEIGHT).alias("concept_id"),
            ((60 + col("id") % 31) * factor).alias("harmonized_value_as_number"),
            date_add(lit(r.INDEX_DATE), (7 * week).cast("int")).alias("load_date"),
        )
    )
    duplicates_df = records_df.where(
        (col("data_partner_id") == 3) & (col("load_date") == r.INDEX_DATE)
    )
    records_df.union(duplicates_df).write.parquet(
        f"{tmp_path}/trial_site_records.parquet"
    )
    report = collect_by_key(
        trial_site_screening(spark, tmp_path), "data_partner_id", "week_start"
    )
    flagged = {key for key, row in report.items() if row.findings}
    assert flagged == {
        (1, r.day(35)),
        (1, r.day(42)),
        (2, r.day(63)),
        (3, r.INDEX_DATE),
    }
    assert (
        len(report) == 80 and "repeats:measurement" in report[3, r.INDEX_DATE].findings
    )


def test_empty_study_returns_empty_report(spark, empty_study):
    assert site_drift_detection(spark, empty_study).isEmpty()
