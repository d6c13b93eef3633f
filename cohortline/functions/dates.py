"""Column expressions for date validation and arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    datediff,
    explode,
    lit,
    make_interval,
    sequence,
    trunc,
)

from cohortline.columns import EvidenceGrade
from cohortline.config import StudyConfig


def is_before_study_period(date_col: str, config: StudyConfig) -> Column:
    """Check whether a date is before the study period."""
    return col(date_col) < lit(config.earliest_event)


def is_after_extraction_cutoff(
    date_col: str, extraction_date_col: str, config: StudyConfig
) -> Column:
    """Check whether a date is further past the extraction date than date shifting can explain."""
    return datediff(date_col, extraction_date_col) >= config.extraction_slack_days


def is_plausible_date(
    date_col: str, extraction_date_col: str, config: StudyConfig
) -> Column:
    """Check whether a date is in the plausible range. Never true if either date is null."""
    return ~is_before_study_period(date_col, config) & ~is_after_extraction_cutoff(
        date_col, extraction_date_col, config
    )


def in_death_window(days_since_index: Column, window_days: int) -> Column:
    """Check whether a death falls in the window after the index date (both bounds exclusive)."""
    return (days_since_index > 0) & (days_since_index < window_days)


def in_first_stay(date_col: str, grade: EvidenceGrade) -> Column:
    """Check whether a date falls in the first COVID-19 stay for ``grade`` (bounds inclusive)."""
    return col(date_col).between(col(grade.stay_start), col(grade.stay_end))


def length_of_stay(grade: EvidenceGrade) -> Column:
    """Count the nights in the first COVID-19 stay for ``grade``. Null if either date is null."""
    return datediff(grade.stay_end, grade.stay_start)


def first_date_after(dates_col: str, start: Column | str, wait_days: int) -> Column:
    """Return the earliest date in an array that is more than ``wait_days`` after ``start``."""
    return array_min(
        F.filter(dates_col, lambda date: datediff(date, start) > wait_days)
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def explode_date_range(
    start: Column | str, end: Column | str, step_days: int = 1
) -> Column:
    """Generate one row every ``step_days`` days from ``start`` to ``end``, inclusive."""
    return explode(sequence(start, end, make_interval(days=lit(step_days))))
