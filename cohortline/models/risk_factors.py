"""Adjusted risk factors for severe disease, using multiple imputation for missing values."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    create_map,
    isnotnull,
    lit,
    log2,
    lower,
    max_by,
    nullif,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from cohortline.columns import RISK_FLAGS
from cohortline.functions.demographics import UNKNOWN_RACE
from cohortline.functions.severity import DEATH, SEVERE
from cohortline.functions.values import flag, is_finite
from cohortline.models.fitting import fit_logistic
from cohortline.models.imputation import (
    COMPLETION_COLUMN,
    CategoricalVariable,
    NumericVariable,
    impute_chained,
    pool_estimates,
)
from cohortline.operators.joins import broadcast_if_small
from cohortline.operators.measurements import PREFIX
from cohortline.operators.rows import create_literal_df
from cohortline.plans.study import Source, Study
from cohortline.sources.scratch import snapshot

BASELINE_LABS = ("CREATININE", "CRP")
COMPLETE_TERMS = ("male", "vaccinated", *RISK_FLAGS)

# Race groups with their own indicator term. Other groups share one; White is the reference group.
RACE_TERMS = {"race_black": "Black or African American", "race_asian": "Asian"}
COMPARISON_RACE = "White"

# Conversion factors to mg/L, keyed by mass concentration unit (lowercase, without spaces).
MG_PER_LITRE = {
    "ng/ml": 0.001,
    "ug/l": 0.001,
    "ug/dl": 0.01,
    "ug/ml": 1.0,
    "mg/l": 1.0,
    "mg/dl": 10.0,
    "mg/ml": 1000.0,
    "g/l": 1000.0,
    "g/dl": 10_000.0,
}

_EFFECTS_SCHEMA = (
    "term string, odds_ratio double, lower_95 double, upper_95 double, log_odds double, "
    "standard_error double, missing_share double, missing_information double"
)


def _lab_term(prefix: str) -> str:
    return (
        re.sub(r"\W", lambda match: f"_{ord(match[0]):x}_", prefix.lower())
        + "_per_doubling"
    )


def _filter_on_or_before_index(study: Study, days: DataFrame) -> DataFrame:
    return days.join(study.indexed, "person_id").where(col("date") <= col("index_date"))


def _baseline_labs(study: Study, labs: Sequence[str]) -> DataFrame:
    """Return log2 of each patient's latest positive value per lab on or before the index date.

    Units are normalised for case and whitespace, and mass concentrations are converted to mg/L.
    Log values are then mean-centred per lab and unit, which cancels unknown conversion factors.
    """
    unit = regexp_replace(lower(coalesce("unit", lit(""))), r"\s", "")
    factor = create_map(*(lit(item) for pair in MG_PER_LITRE.items() for item in pair))[
        unit
    ]
    log2_value = log2(when(is_finite("value"), col("value"))) + zeroifnull(log2(factor))
    target_unit = when(factor.isNotNull(), "mg/l").otherwise(unit)
    labs_df = _filter_on_or_before_index(study, study.lab_maxima(*labs)).select(
        "person_id",
        "date",
        PREFIX,
        target_unit.alias("scale"),
        log2_value.alias("level"),
    )
    labs_df = snapshot(labs_df, "baseline-labs")
    means_df = labs_df.groupBy(PREFIX, "scale").agg(
        F.round(avg("level"), 9).alias("centre")
    )

    def build_lab_aggs(lab: str) -> list[Column]:
        matches_lab = col(PREFIX) == lab
        valid_date = when(matches_lab & isnotnull("level"), col("date"))
        latest_level = max_by(col("level") - col("centre"), valid_date)
        is_unusable = bool_or(matches_lab) & latest_level.isNull()
        return [
            latest_level.alias(_lab_term(lab)),
            is_unusable.alias(f"{_lab_term(lab)}_unusable"),
        ]

    return (
        labs_df.join(broadcast_if_small(means_df), [PREFIX, "scale"])
        .groupBy("person_id")
        .agg(
            count("*").alias("lab_days"),
            *(agg for lab in labs for agg in build_lab_aggs(lab)),
        )
    )


def build_risk_factor_table(
    study: Study, labs: Sequence[str] = BASELINE_LABS
) -> DataFrame:
    """Return one row per patient with ``severe`` and index-date risk factors (null if unknown)."""
    bmi_history_df = _filter_on_or_before_index(study, study.bmi_days)
    latest_bmi_df = bmi_history_df.groupBy("person_id").agg(
        max_by("bmi", "date").alias("bmi")
    )
    race = nullif("race", lit(UNKNOWN_RACE))
    race_indicators = {term: race == group for term, group in RACE_TERMS.items()}
    race_indicators["race_other"] = ~race.isin(COMPARISON_RACE, *RACE_TERMS.values())
    return (
        study.with_severity(study.covariates("race"))
        .join(latest_bmi_df, "person_id", "left")
        .join(_baseline_labs(study, labs), "person_id", "left")
        .select(
            "person_id",
            flag(col("severity_level").isin(SEVERE, DEATH)).alias("severe"),
            *COMPLETE_TERMS,
            (col("age") / 10).alias("age_per_10_years"),
            (col("bmi") / 5).alias("bmi_per_5_points"),
            *map(_lab_term, labs),
            *(f"{_lab_term(lab)}_unusable" for lab in labs),
            *(
                indicator.cast("double").alias(term)
                for term, indicator in race_indicators.items()
            ),
        )
    )


def pooled_odds_ratios(
    table: DataFrame,
    outcome_col: str,
    complete_cols: Sequence[str],
    incomplete_vars: Sequence[NumericVariable | CategoricalVariable],
    completions: int,
    sweeps: int,
    seed: int,
) -> DataFrame:
    """Fit a logistic regression of ``outcome_col`` on all variables and pool across imputations.

    The imputation model includes the outcome to avoid biasing effects towards the null. Returns
    one row per term unless the table is empty. A term's estimates are null if it is entirely
    missing or constant, or if the outcome has only one class.
    """
    if completions < 2:
        raise ValueError("pooling needs at least two completions")
    all_terms = [
        *complete_cols,
        *(name for var in incomplete_vars for name in var.columns),
    ]

    def profile_column(name: str) -> Column:
        varies = F.min(name) < F.max(name)
        return struct(count(name).alias("known"), varies.alias("varies")).alias(name)

    [column_stats] = table.agg(
        *map(profile_column, [outcome_col, *all_terms])
    ).collect()
    observed_vars = [
        var for var in incomplete_vars if column_stats[var.columns[0]].known
    ]
    imputed_df = impute_chained(
        table, [outcome_col, *complete_cols], observed_vars, completions, sweeps, seed
    )
    model_terms = [name for name in all_terms if column_stats[name].varies]
    fit = fit_logistic(
        imputed_df, outcome_col, model_terms, ridge=0.1, model=COMPLETION_COLUMN
    )
    pooled = (
        dict(zip(["intercept", *model_terms], zip(*pool_estimates(fit)))) if fit else {}
    )

    def build_effect_row(term: str) -> tuple:
        missing_share = 1 - column_stats[term].known / column_stats[outcome_col].known
        if term not in pooled:
            return term, *[None] * 5, missing_share, None
        log_odds, std_error, margin, missing_information = pooled[term]
        odds_ratios = np.exp([log_odds, log_odds - margin, log_odds + margin])
        return (
            term,
            *odds_ratios,
            log_odds,
            std_error,
            missing_share,
            missing_information,
        )

    effect_rows = map(
        build_effect_row, all_terms if column_stats[outcome_col].known else ()
    )
    return create_literal_df(table.sparkSession, effect_rows, _EFFECTS_SCHEMA)


def multiple_imputation_effects(
    spark: SparkSession,
    source: Source,
    labs: Sequence[str] = BASELINE_LABS,
    completions: int = 5,
    sweeps: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return adjusted odds ratios for life support or early death, one row per risk factor.

    Missing age, BMI, race and baseline labs are handled by multiple imputation. The 95% intervals
    include the imputation uncertainty, and ``missing_information`` is its share of the total.
    ``unusable_members`` counts patients tested by their index date with no positive in-range value.
    """
    table = snapshot(
        build_risk_factor_table(Study.of(spark, source), labs), "risk-factors"
    )
    numeric_cols = ("age_per_10_years", "bmi_per_5_points", *map(_lab_term, labs))
    incomplete_vars = [
        *map(NumericVariable, numeric_cols),
        CategoricalVariable((*RACE_TERMS, "race_other")),
    ]
    effects_df = pooled_odds_ratios(
        table, "severe", COMPLETE_TERMS, incomplete_vars, completions, sweeps, seed
    )
    unusable_expr = lit(0).cast("bigint")
    for term in map(_lab_term, labs):
        unusable_count = table.where(f"{term}_unusable").count()
        unusable_expr = when(col("term") == term, unusable_count).otherwise(
            unusable_expr
        )
    return effects_df.withColumn("unusable_members", unusable_expr)
