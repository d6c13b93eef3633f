"""Severity classification for a patient's first infection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    exists,
    isnotnull,
    isnull,
    substring_index,
)

from cohortline.columns import EVIDENCE_GRADES, EvidenceGrade
from cohortline.functions.dates import in_death_window
from cohortline.functions.values import first_matching_label

MILD = "Mild"
MODERATE = "Moderate"
SEVERE = "Severe"
DEATH = "Death"


def classify_severity(
    index_date_col: str,
    death_dates_col: str,
    support_dates_col: str,
    death_window_days: int,
) -> Column:
    """Derive a severity label from episode dates and arrays of death and life support dates.

    Any strong signal takes precedence over any weak one. For example, an emergency visit strongly
    linked to COVID-19 takes precedence over ventilation during a weakly linked stay.
    """

    def is_within_death_window(date: Column) -> Column:
        return in_death_window(datediff(date, index_date_col), death_window_days)

    def has_life_support_in_stay(grade: EvidenceGrade) -> Column:
        start = col(grade.stay_start)
        end = col(grade.stay_end)
        return exists(support_dates_col, lambda date: date.between(start, end))

    # Severity rules in priority order; the first match applies.
    rules = {
        "No_COVID_index": isnull(index_date_col),
        "Death_within_n_days_after_COVID_index": exists(
            death_dates_col, is_within_death_window
        ),
    }
    for grade in EVIDENCE_GRADES:
        suffix = f"around_{grade.name}_signal_COVID_index"
        rules[f"Severe_ECMO_IMV_in_Hosp_{suffix}"] = has_life_support_in_stay(grade)
        rules[f"Moderate_Hosp_{suffix}"] = isnotnull(grade.stay_start)
        rules[f"Mild_ED_{suffix}"] = isnotnull(grade.ed_date)
    return first_matching_label(rules, "Mild_No_ED_or_Hosp_around_COVID_index")


def severity_level(severity_type: Column | str) -> Column:
    """Extract the first word of a severity label: Mild, Moderate, Severe or Death."""
    return substring_index(severity_type, "_", 1)
