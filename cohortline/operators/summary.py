"""Patient-level summary of the pre-index, in-hospital and post-index phases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    isnull,
    nullifzero,
    posexplode,
    sort_array,
    struct,
    when,
)

from cohortline.columns import DEATH_FLAG, DEATH_IN_WINDOW, STRONG, quoted, unit_column
from cohortline.functions.dates import length_of_stay
from cohortline.operators.cohort import COHORT_COLUMNS
from cohortline.operators.features import PHASES, FeatureCatalog, Phase
from cohortline.operators.rows import melt
from cohortline.operators.timeline import fill_null_indicators

# Overrides for the default "<feature>_<phase>_indicator" column name; {} is the phase suffix.
_SUMMARY_NAMES = {
    "bmi_rounded": "bmi_max_observed_or_calculated_{}",
    "had_vaccine_administered": "number_of_covid_vaccine_doses_{}",
    "is_first_reinfection": "had_at_least_one_reinfection_{}_indicator",
}
_SUMMED_FEATURES = {"had_vaccine_administered"}


def get_summary_column_name(feature: str, phase: Phase) -> str:
    """Return the summary column name for a daily feature in the given phase."""
    if feature in _SUMMARY_NAMES:
        return _SUMMARY_NAMES[feature].format(phase.suffix)
    return f"{feature}_{phase.suffix}_indicator"


def build_phase_aggregates(
    facts: DataFrame, features: FeatureCatalog
) -> dict[str, Column]:
    """Build conditional aggregates that compute the features of all phases in a single pass."""
    aggregates = {}
    for phase in PHASES:
        in_phase = col(phase.day_flag) == 1
        for feature in features.of_phase(phase, facts, with_renamed=True):
            agg_func = F.sum if feature in _SUMMED_FEATURES else F.max
            value = when(in_phase, col(quoted(feature)))
            aggregates[get_summary_column_name(feature, phase)] = agg_func(value)
    return aggregates


def unit_inventory(facts: DataFrame, features: FeatureCatalog) -> DataFrame:
    """Return a single row with the distinct values of each unit column (ascending, nulls last).

    A distributed deduplication runs first, so the final aggregation receives only distinct values.
    """
    unit_cols = [
        name for name in facts.columns if name in map(unit_column, features.measures)
    ]
    units = posexplode(array(*map(quoted, unit_cols))).alias("column", "unit")
    distinct_units = facts.select(units).distinct()

    def collect_units(position: int) -> Column:
        entry = when(col("column") == position, struct(isnull("unit"), "unit"))
        return sort_array(collect_list(entry))["unit"]

    return distinct_units.agg(
        *(collect_units(i).alias(name) for i, name in enumerate(unit_cols))
    )


def add_unit_lists(summary: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add the unit lists from :func:`unit_inventory` to every summary row."""
    with_units = summary.withColumn("_units", inventory.select(struct("*")).scalar())
    unit_lists = {name: col("_units")[name] for name in inventory.columns}
    return with_units.withColumns(unit_lists).drop("_units")


def patient_summary(
    facts: DataFrame, patients: DataFrame, deaths: DataFrame, features: FeatureCatalog
) -> DataFrame:
    """Build the patient summary by adding phase features, death outcomes and unit lists.

    ``patients`` must have the cohort columns, the episode columns and ``severity_type``.

    The overall death indicator includes records with missing or implausible dates. The unit lists
    are study-wide and identical on every row. Computing them requires a second, column-pruned scan
    of ``facts``, which should therefore be a materialized table.
    """
    phase_aggs = build_phase_aggregates(facts, features)
    person_features = facts.groupBy("person_id").agg(
        *(aggregate.alias(name) for name, aggregate in phase_aggs.items()),
        F.max(DEATH_IN_WINDOW).alias(DEATH_IN_WINDOW),
    )
    death_flags = deaths.groupBy("person_id").agg(
        F.max(DEATH_FLAG).alias(f"{DEATH_FLAG}_indicator")
    )
    joined = patients.join(death_flags, "person_id", "left").join(
        person_features, "person_id", "left"
    )
    units = unit_inventory(facts, features)
    summary = add_unit_lists(joined, units).select(
        *COHORT_COLUMNS,
        *map(
            quoted,
            [*phase_aggs, *patients.drop(*COHORT_COLUMNS, "severity_type").columns],
        ),
        length_of_stay(STRONG).alias("strong_covid_hospitalization_length_of_stay"),
        f"{DEATH_FLAG}_indicator",
        DEATH_IN_WINDOW,
        *map(quoted, units.columns),
        "severity_type",
    )
    return fill_null_indicators(summary)


def phase_feature_values(facts: DataFrame, features: FeatureCatalog) -> DataFrame:
    """Return the maximum and day count of non-zero values per person, phase and feature."""
    features_by_phase = {phase: features.of_phase(phase, facts) for phase in PHASES}
    all_features = sorted(set().union(*features_by_phase.values()))
    values = {name: nullifzero(quoted(name)).cast("double") for name in all_features}
    day_flags = [phase.day_flag for phase in PHASES]
    nonzero = melt(facts, ["person_id", *day_flags], values, "feature", "value")
    phase_values = {
        phase.name: when(
            (col(phase.day_flag) == 1) & col("feature").isin(names), col("value")
        )
        for phase, names in features_by_phase.items()
    }
    phase_rows = melt(nonzero, ["person_id", "feature"], phase_values, "phase", "value")
    return phase_rows.groupBy("person_id", "phase", "feature").agg(
        F.max("value").alias("max_value"), count("*").alias("days")
    )
