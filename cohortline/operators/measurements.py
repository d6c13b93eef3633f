"""Aggregate test results and lab values to one row per person and day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from cohortline.columns import PERSON_DAY, unit_column
from cohortline.functions.values import derive_bmi, flag, number
from cohortline.operators.events import coded_events, dated
from cohortline.operators.features import (
    NEGATIVE_RESULT,
    POSITIVE_RESULT,
    result_columns,
)
from cohortline.operators.joins import Lookup
from cohortline.sources.schemas import MEASUREMENTS

PREFIX = "indicator_prefix"
RAW_VALUE = "value_as_number"
HARMONIZED_VALUE = "harmonized_value_as_number"

# Maps each output column name to its source indicator prefix.
ColumnMapping = Mapping[str, str]


def flag_qualitative_results(
    measurement: DataFrame,
    concepts: Lookup,
    tests: ColumnMapping,
    shared_flags: bool = False,
) -> DataFrame:
    """Return dated qualitative measurements with a ``_pos`` and a ``_neg`` flag per test.

    By default a result sets only its own test's flags. With ``shared_flags``, it sets the flags
    of every test.
    """
    events = dated(coded_events(measurement, MEASUREMENTS, "value_as_concept_id"))
    events = concepts.keep(events, "concept_id")
    result_prefixes = {"pos": POSITIVE_RESULT, "neg": NEGATIVE_RESULT}
    for result, prefix in result_prefixes.items():
        events = concepts.having(PREFIX, prefix).mark(
            events, "value_as_concept_id", result
        )
    for i, prefix in enumerate(tests.values()):
        test_concepts = concepts if shared_flags else concepts.having(PREFIX, prefix)
        events = test_concepts.mark(events, "concept_id", f"test_{i}")
    flags = (
        least(f"test_{i}", result).alias(name)
        for i, test in enumerate(tests)
        for result, name in zip(result_prefixes, result_columns(test))
    )
    return events.select(*PERSON_DAY, *flags)


def filter_numeric_results(measurement: DataFrame) -> DataFrame:
    """Keep measurements with a raw or harmonized numeric value, treating NaN as null."""
    events = coded_events(
        measurement,
        MEASUREMENTS,
        RAW_VALUE,
        "unit_concept_name",
        HARMONIZED_VALUE,
        "harmonized_unit_concept_id",
    )
    numeric_columns = {name: number(name) for name in (RAW_VALUE, HARMONIZED_VALUE)}
    return events.withColumns(numeric_columns).where(
        coalesce(*numeric_columns).isNotNull()
    )


def choose_value_and_unit(
    enriched_df: DataFrame, rejected_value: float | None
) -> DataFrame:
    """Select the ``value`` and ``unit`` for each result already joined to its concept set.

    Harmonized sets use the converted value if it is within the set's bounds, and
    ``rejected_value`` otherwise. All other sets use the raw value and unit unchanged.
    """
    is_harmonized = col("harmonized_flag") == 1
    converted_value = col(HARMONIZED_VALUE)
    is_in_bounds = converted_value.between(col("lower_bound"), col("upper_bound"))
    validated_value = when(is_in_bounds, converted_value).otherwise(lit(rejected_value))
    value = when(is_harmonized, validated_value).otherwise(col(RAW_VALUE))
    unit = when(is_harmonized, col("harmonized_unit")).otherwise(
        col("unit_concept_name")
    )
    return enriched_df.select(
        *PERSON_DAY, PREFIX, value.alias("value"), unit.alias("unit")
    )


def lab_values(
    measurement: DataFrame,
    concepts: Lookup,
    units: Lookup,
    rejected_value: float | None,
) -> DataFrame:
    """Return one row per dated numeric result and matching quantitative concept set."""
    concept_sets = concepts.carrying(
        PREFIX, "harmonized_flag", "lower_bound", "upper_bound"
    )
    matched_df = concept_sets.tag(
        dated(filter_numeric_results(measurement)), "concept_id"
    ).where(isnotnull(PREFIX))
    enriched_df = units.describe(matched_df, "harmonized_unit_concept_id")
    return choose_value_and_unit(enriched_df, rejected_value)


def _max_value_sort_key() -> Column:
    """Build a struct that sorts by value descending, then unit ascending, with nulls last."""
    return struct(
        isnull("value").alias("no_value"),
        (-col("value")).alias("negated"),
        isnull("unit").alias("no_unit"),
        "unit",
    )


def daily_max_measurement(values: DataFrame) -> DataFrame:
    """Return the maximum value and its corresponding unit per person, day and prefix."""
    top_result = F.min(_max_value_sort_key())
    return values.groupBy(*PERSON_DAY, PREFIX).agg(
        (-top_result["negated"]).alias("value"), top_result["unit"].alias("unit")
    )


def pivot_measurements(values: DataFrame, measures: ColumnMapping) -> DataFrame:
    """Pivot to one row per person and day, with each measure's maximum value and its unit.

    The maximum is computed in the same aggregation, so ``values`` need not be pre-aggregated.
    """
    agg_exprs = []
    for name, prefix in measures.items():
        top_result = F.min(when(col(PREFIX) == prefix, col("rank")))
        agg_exprs += [
            (-top_result["negated"]).alias(name),
            top_result["unit"].alias(unit_column(name)),
        ]
    return (
        values.withColumn("rank", _max_value_sort_key())
        .groupBy(*PERSON_DAY)
        .agg(*agg_exprs)
    )


def add_bmi_and_obesity(
    wide_df: DataFrame, bounds: tuple[float | None, float | None], threshold: float
) -> DataFrame:
    """Set ``bmi`` to the reported or calculated BMI; add ``bmi_source``, ``bmi_rounded`` and ``obesity``.

    The last two are null unless the BMI is within ``bounds``. Obesity uses the rounded BMI, so
    29.5 counts as obese at a threshold of 30.
    """
    reported_bmi = col("bmi")
    bmi = derive_bmi(reported_bmi, col("weight"), col("height"))
    rounded_bmi = when(bmi.between(*map(lit, bounds)), F.round(bmi))
    source = when(reported_bmi > 0, "reported").otherwise("calculated")
    bmi_df = wide_df.withColumns(
        {"bmi": bmi, "bmi_source": source, "bmi_rounded": rounded_bmi}
    )
    is_obese = flag(col("bmi_rounded") >= threshold)
    return bmi_df.withColumn("obesity", when(isnotnull("bmi_rounded"), is_obese))
