"""Baseline characteristics, incidence and geographic distribution of the cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    grouping,
    isnull,
    lead,
    lit,
    nullif,
    trim,
    upper,
    when,
    zeroifnull,
)

from cohortline.columns import RISK_FLAGS
from cohortline.functions.dates import explode_date_range, is_plausible_date, week_start
from cohortline.functions.severity import DEATH, MILD, MODERATE, SEVERE
from cohortline.functions.values import first_matching_label
from cohortline.operators.persons import join_addresses
from cohortline.operators.rows import melt, union_by_name
from cohortline.plans.study import Source, Study

CHARACTERISTICS = ("sex", "race_ethnicity", "age_group", "vaccinated", *RISK_FLAGS)


def baseline_covariates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's age, sex, risk factors and vaccination status as of the index date."""
    return Study.of(spark, source).covariates()


def baseline_characteristics(spark: SparkSession, source: Source) -> DataFrame:
    """Build "Table 1": member counts by baseline characteristic, overall and by severity."""
    study = Study.of(spark, source)
    wide = study.covariates("sex", "race_ethnicity")
    categories = {
        name: coalesce(col(name).cast("string"), lit("missing"))
        for name in CHARACTERISTICS
    }
    long = melt(
        study.with_severity(wide),
        ["severity_level"],
        categories,
        "variable",
        "category",
    )
    group_total = F.sum("members").over(
        Window.partitionBy("severity_level", "variable")
    )
    return (
        long.groupBy(long.columns)
        .count()
        .withColumn("severity_level", explode(array("severity_level", lit("All"))))
        .groupBy(long.columns)
        .agg(F.sum("count").alias("members"))
        .withColumn("share", col("members") / group_total)
    )


def weekly_incidence(spark: SparkSession, source: Source) -> DataFrame:
    """Count new members per site and week, with a running total and 4-week moving average.

    Weeks without new members are zero-filled, and implausible index dates are excluded.
    """
    study = Study.of(spark, source)
    weekly = (
        study.sites.tag(study.indexed, "data_partner_id")
        .where(is_plausible_date("index_date", "run_date", study.config))
        .groupBy("data_partner_id", week_start("index_date").alias("week"))
        .count()
    )
    next_week = lead("week").over(Window.partitionBy("data_partner_id").orderBy("week"))
    filled = weekly.withColumn(
        "gap_end", coalesce(date_sub(next_week, 7), "week")
    ).withColumn("week_start", explode_date_range("week", "gap_end", step_days=7))
    new_members = when(col("week_start") == col("week"), col("count")).otherwise(0)
    window = Window.partitionBy("data_partner_id").orderBy("week_start")
    return filled.select(
        "data_partner_id",
        "week_start",
        new_members.alias("new_members"),
        F.sum(new_members).over(window).alias("cumulative_members"),
        avg(new_members).over(window.rowsBetween(-3, 0)).alias("average_4_weeks"),
    )


def _normalize_region(name: str) -> Column:
    return coalesce(nullif(upper(trim(name)), lit("")), lit("UNKNOWN")).alias(name)


def regional_severity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count members by severity for each county, each state and the whole cohort."""
    study = Study.of(spark, source)
    person = study.member_keys.narrow(study.table("person"))
    location_ids = person.groupBy("person_id").agg(
        F.min("location_id").alias("location_id")
    )
    member_severity = study.with_severity(study.indexed).join(location_ids, "person_id")
    levels = {"mild": MILD, "moderate": MODERATE, "severe": SEVERE, "deaths": DEATH}
    county_counts = (
        join_addresses(
            member_severity, study.table("person_location"), study.crowded_locations
        )
        .groupBy(_normalize_region("state"), _normalize_region("county"))
        .agg(
            count("*").alias("members"),
            *(
                count_if(col("severity_level") == levels[name]).alias(name)
                for name in levels
            ),
        )
    )
    # A rollup over empty input has no grand total row, so always add a zero-count placeholder.
    placeholder = spark.range(1).select(col("id").alias("members"))
    totals = union_by_name([county_counts, placeholder]).rollup("state", "county")
    level = first_matching_label(
        {"all": grouping("state") == 1, "state": isnull("county")}, "county"
    )
    sums = (zeroifnull(F.sum(name)).alias(name) for name in ("members", *levels))
    return (
        totals.agg(level.alias("level"), *sums)
        .where((col("members") > 0) | (col("level") == "all"))
        .select("level", *county_counts.columns)
    )
