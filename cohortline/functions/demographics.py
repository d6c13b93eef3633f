"""Column expressions for birth dates, ages and reporting groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    datediff,
    floor,
    lit,
    lower,
    make_date,
    months_between,
    regexp_extract,
    replace,
    trim,
    when,
)

from cohortline.config import StudyConfig
from cohortline.functions.values import first_matching_label, flag

UNKNOWN_RACE = "Unknown"
HISPANIC = "Hispanic or Latino"

# Impute a missing birth month as mid-year and a missing day as the first of the month.
DEFAULT_BIRTH_MONTH = 7
DEFAULT_BIRTH_DAY = 1
# Years must have at least four digits and fit Spark's date type.
_BIRTH_YEAR_RANGE = (1000, 5_000_000)


def clean_shift_days(text: Column) -> Column:
    """Lowercase a site's free-text date shift, replacing "" and "na" with "0"."""
    return when(text == "", "0").otherwise(replace(lower(text), lit("na"), lit("0")))


def parse_whole_number(text: Column) -> Column:
    """Parse trimmed text as an integer, or null if invalid. Uses a double to avoid overflow."""
    return regexp_extract(trim(text), r"\A[+-]?[0-9]+\z", 0).try_cast("double")


def impute_birth_date(year: Column, month: Column, day: Column) -> Column:
    """Build a birth date, imputing the month and day where they are null or 0.

    Returns null if the year is missing or the date is invalid.
    """
    month = when(month != 0, month).otherwise(DEFAULT_BIRTH_MONTH)
    day = when(day != 0, day).otherwise(DEFAULT_BIRTH_DAY)
    is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days_in_month = when(month == 2, 28 + flag(is_leap)).otherwise(
        31 - flag(month.isin(4, 6, 9, 11))
    )
    is_valid_year = F.abs(year.cast("long")).between(*_BIRTH_YEAR_RANGE)
    is_valid_date = is_valid_year & month.between(1, 12) & day.between(1, days_in_month)
    return when(is_valid_date, make_date(year, month, day))


def bound_birth_date(
    birth_date: Column, shift_days: float, config: StudyConfig
) -> Column:
    """Null out implausible birth dates, allowing for sites that shift dates into the future."""
    within_upper_bound = datediff(birth_date, lit(config.as_of)) <= shift_days
    return when(
        (birth_date >= lit(config.earliest_birth)) & within_upper_bound, birth_date
    )


def age_at_index(birth_date: Column, index_date: Column) -> Column:
    """Return age in completed years. In non-leap years, 29 February birthdays fall on the 28th."""
    return floor(months_between(index_date, birth_date) / 12)


def age_group(age: Column) -> Column:
    """Bucket an age into its reporting band."""
    bands = {"0-17": age < 18, "18-49": age < 50, "50-64": age < 65, "65+": age >= 65}
    return first_matching_label(bands, "unknown")


def recode_race(label: Column, groups: Mapping[str, Sequence[str]]) -> Column:
    """Map a source race label to its reporting group by exact match."""
    rules = {group: label.isin(*labels) for group, labels in groups.items()}
    return first_matching_label(rules, UNKNOWN_RACE)


def recode_race_ethnicity(race: Column, ethnicity: Column) -> Column:
    """Derive the combined reporting group. Hispanic ethnicity takes precedence over race."""
    return (
        when((ethnicity == HISPANIC) | (race == HISPANIC), f"{HISPANIC} Any Race")
        .when(race == UNKNOWN_RACE, UNKNOWN_RACE)
        .otherwise(concat(race, lit(" Non-Hispanic")))
    )


def is_male(sex: Column) -> Column:
    """Return 1 if the source label is exactly "MALE", otherwise 0."""
    return flag(sex == "MALE")
