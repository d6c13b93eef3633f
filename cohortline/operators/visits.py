"""Operators for visits and hospital stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, isnull, when

from cohortline.config import StudyConfig
from cohortline.functions.dates import is_plausible_date
from cohortline.operators.joins import Lookup

VISIT_DATE = "visit_start_date"
STAY_START = "macrovisit_start_date"
STAY_END = "macrovisit_end_date"


def filter_plausible_visits(
    visits: DataFrame, sites: Lookup, config: StudyConfig
) -> DataFrame:
    """Keep visits whose date is plausible given the reporting site's extraction date."""
    with_site = sites.tag(visits, "data_partner_id")
    return with_site.where(is_plausible_date(VISIT_DATE, "run_date", config)).select(
        visits.columns
    )


def dedupe_visits(visits: DataFrame) -> DataFrame:
    """Deduplicate to one row per hospital stay (dated by its first visit) or outpatient day."""
    outpatient_day = when(isnull(STAY_START), col(VISIT_DATE))
    grouped = visits.groupBy(
        "person_id", STAY_START, outpatient_day.alias("outpatient_day")
    )
    first_visits = grouped.agg(F.min(VISIT_DATE).alias(VISIT_DATE))
    return first_visits.select("person_id", VISIT_DATE, STAY_START)


def compute_visit_offsets(visits: DataFrame, index_dates: DataFrame) -> DataFrame:
    """Add days since ``index_date`` to deduplicated visits, for persons in ``index_dates`` only."""
    offset = datediff(VISIT_DATE, "index_date").alias("offset_days")
    return visits.join(index_dates, "person_id").select(*visits.columns, offset)


def summarize_visit_history(visit_offsets: DataFrame) -> DataFrame:
    """Compute each person's visit count and observation period before and after the index date.

    An observation period is the number of days from first to last visit. A visit on the index date
    is excluded from both counts but included in both periods. A metric with no visits is null.
    """
    offset = col("offset_days")

    def count_visits(condition: Column) -> Column:
        return F.sum(when(condition, 1))

    def compute_period(condition: Column) -> Column:
        return F.max(when(condition, offset)) - F.min(when(condition, offset))

    return visit_offsets.groupBy("person_id").agg(
        count_visits(offset < 0).alias("number_of_visits_before_covid"),
        compute_period(offset <= 0).alias("observation_period_before_covid"),
        count_visits(offset > 0).alias("number_of_visits_post_covid"),
        compute_period(offset >= 0).alias("observation_period_post_covid"),
    )


def get_valid_stays(visits: DataFrame) -> DataFrame:
    """Return the stay of each visit whose stay dates are both non-null, with start <= end."""
    valid_visits = visits.where(col(STAY_START) <= col(STAY_END))
    return valid_visits.select("person_id", STAY_START, STAY_END)


def merge_overlapping_stays(visits: DataFrame) -> DataFrame:
    """Merge each person's stays that overlap by at least one day.

    In start date order, a stay begins a new interval if it starts after all earlier stays end.
    """
    grouped = get_valid_stays(visits).groupBy("person_id", STAY_START)
    longest_stays = grouped.agg(
        F.max(STAY_END).alias(STAY_END), count_distinct(STAY_END).alias("stays")
    )

    person_window = Window.partitionBy("person_id").orderBy(STAY_START)
    prev_max_end = F.max(STAY_END).over(
        person_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_start = when(
        prev_max_end.isNull() | (prev_max_end < col(STAY_START)), col(STAY_START)
    )
    labelled = longest_stays.withColumn("opening", interval_start).withColumn(
        "stay_start", F.max("opening").over(person_window)
    )
    return labelled.groupBy("person_id", "stay_start").agg(
        F.max(STAY_END).alias("stay_end"),
        datediff(F.max(STAY_END), "stay_start").alias("length_days"),
        F.sum("stays").alias("stays"),
    )
