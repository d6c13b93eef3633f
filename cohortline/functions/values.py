"""Column expressions for flags, numeric values and labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnan,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    try_divide,
    when,
)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(or_, conditions, lit(False))


def first_matching_label(rules: Mapping[str, Column], default: str) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in rules.items()), lit(default)
    )


def label_counts(rules: Mapping[str, Column], default: str) -> list[Column]:
    """Build one count aggregate per label, aliased to it. Rows count toward their first match."""
    matched_label = first_matching_label(rules, default)
    return [
        count_if(matched_label == label).alias(label) for label in (*rules, default)
    ]


def number(col_name: str) -> Column:
    """Replace NaN with null in a double column."""
    return when(~isnan(col_name), col(col_name))


def is_finite(col_name: str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(col_name) < float("inf")


def derive_bmi(reported_bmi: Column, weight_kg: Column, height_m: Column) -> Column:
    """Use the reported BMI if positive, otherwise weight / height^2. Null if undefined."""
    return when(reported_bmi > 0, reported_bmi).otherwise(
        try_divide(weight_kg, height_m * height_m)
    )


def normalize_text(col_name: str) -> Column:
    """Lowercase, trim and collapse whitespace. Returns null if the result is empty."""
    collapsed = regexp_replace(col_name, r"[ \t\r\n]+", " ")
    return nullif(lower(trim(collapsed)), lit(""))
