"""Mortality, severity and new-onset conditions by patient group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    product,
    try_divide,
    year,
)

from cohortline.functions.severity import DEATH, MILD
from cohortline.operators.ordering import (
    RUNNING_TOTAL,
    GROUP_TOTAL,
    add_local_running_totals,
    quantile,
)
from cohortline.operators.outcomes import get_flag_onset_dates
from cohortline.operators.rows import explode_records
from cohortline.plans.study import Source, Study

CHRONIC_CONDITIONS = (
    "diabetes",
    "hypertension",
    "obesity",
    "kidney_disease",
    "lung_disease",
    "heart_failure",
    "long_covid",
)


def member_follow_up(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's time from the index date to death or the end of their site's data."""
    study = Study.of(spark, source)
    return study.with_follow_up(study.indexed).drop("data_partner_id")


def kaplan_meier(follow_up: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the number at risk, deaths and survival estimate per group and day with a death.

    Patients are pre-aggregated by day, so the window functions run over days, not patients.
    """
    daily_counts = follow_up.groupBy(*keys, col("follow_up_days").alias("day")).agg(
        count("*").alias("leaving"), F.sum("died").alias("deaths")
    )
    at_risk = col(GROUP_TOTAL) - col(RUNNING_TOTAL) + col("leaving")
    cumulative_window = Window.partitionBy(*keys).orderBy("day")
    conditional_survival = 1 - col("deaths") / col("at_risk")
    return (
        add_local_running_totals(daily_counts, keys, ["day"], "leaving")
        .where(col("deaths") > 0)
        .select(*keys, "day", at_risk.alias("at_risk"), "deaths")
        .withColumn("survival", product(conditional_survival).over(cumulative_window))
    )


def survival_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Kaplan-Meier survival after the index date for each age group."""
    study = Study.of(spark, source)
    return kaplan_meier(study.with_follow_up(study.covariates()), ["age_group"])


def site_standardized_mortality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each site's age- and sex-standardized mortality ratio within the death window."""
    study = Study.of(spark, source)
    stratum_counts = (
        study.with_severity(study.covariates())
        .groupBy("data_partner_id", "age_group", "male")
        .agg(
            count("*").alias("members"),
            count_if(col("severity_level") == DEATH).alias("deaths"),
        )
    )
    stratum_window = Window.partitionBy("age_group", "male")
    reference_rate = F.sum("deaths").over(stratum_window) / F.sum("members").over(
        stratum_window
    )
    return (
        stratum_counts.withColumn("expected", col("members") * reference_rate)
        .groupBy("data_partner_id")
        .agg(
            F.sum("members").alias("members"),
            F.sum("deaths").alias("observed_deaths"),
            F.sum("expected").alias("expected_deaths"),
        )
        .withColumn("mortality_ratio", try_divide("observed_deaths", "expected_deaths"))
    )


def vaccination_severity_odds(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the odds ratio of non-mild disease given prior vaccination, per index year.

    The adjusted ratio is the Mantel-Haenszel estimate, stratified by site and age group.
    """
    study = Study.of(spark, source)
    is_vaccinated = col("vaccinated") == 1
    is_case = col("severity_level") != MILD
    cells = {
        "vaccinated_cases": is_vaccinated & is_case,
        "vaccinated_others": is_vaccinated & ~is_case,
        "unvaccinated_cases": ~is_vaccinated & is_case,
        "unvaccinated_others": ~is_vaccinated & ~is_case,
    }
    strata = (
        study.with_severity(study.covariates())
        .groupBy(year("index_date").alias("index_year"), "data_partner_id", "age_group")
        .agg(*(count_if(predicate).alias(name) for name, predicate in cells.items()))
    )
    a, b, c, d = (col(name).cast("double") for name in cells)
    total = a + b + c + d
    return strata.groupBy("index_year").agg(
        *(F.sum(name).alias(name) for name in cells),
        try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias("crude_odds_ratio"),
        try_divide(F.sum(a * d / total), F.sum(b * c / total)).alias(
            "adjusted_odds_ratio"
        ),
    )


def new_onset_conditions(
    spark: SparkSession, source: Source, conditions: Sequence[str] = CHRONIC_CONDITIONS
) -> DataFrame:
    """Count members with each condition first recorded after the index date, by severity."""
    study = Study.of(spark, source)
    onset_dates = get_flag_onset_dates(study.prepared_days, conditions)
    days_to_onset = (
        {"condition": lit(name), "days": datediff(name, "index_date")}
        for name in conditions
    )
    keys = ["condition", "severity_level"]
    counts_by_onset_day = (
        study.with_severity(study.indexed)
        .join(onset_dates, "person_id", "left")
        .select("severity_level", explode_records(days_to_onset))
        .where(isnull("days") | (col("days") > 0))
        .groupBy(*keys, "days")
        .agg(count("*").alias("at_risk"), count("days").alias("new_cases"))
    )
    return (
        add_local_running_totals(counts_by_onset_day, keys, ["days"], "new_cases")
        .groupBy(keys)
        .agg(
            F.sum("at_risk").alias("at_risk"),
            F.sum("new_cases").alias("new_cases"),
            (F.sum("new_cases") / F.sum("at_risk")).alias("share"),
            quantile("days", 0.5).alias("median_days"),
        )
    )
