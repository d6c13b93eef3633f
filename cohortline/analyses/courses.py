"""Trajectories of flags and lab values relative to the index date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    floor,
    struct,
    unix_date,
    when,
)

from cohortline.columns import DEATH_FLAG, IN_ANY_STAY, PERSON_DAY, quoted
from cohortline.functions.values import is_finite
from cohortline.operators.measurements import PREFIX
from cohortline.operators.ordering import quantile, add_running_totals
from cohortline.operators.rows import combine_summaries, melt
from cohortline.operators.timeline import get_day_closest_to_index
from cohortline.plans.study import Source, Study
from cohortline.sources.scratch import snapshot

CREATININE = "CREATININE"


def first_last_occurrences(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first date, last date and day count for each member and flag.

    Also includes the last occurrence before the index date and the first one after it.
    """
    study = Study.of(spark, source)
    tests = study.vocabulary.features.tests
    flag_cols = (
        *study.prepared_days.drop(*PERSON_DAY).columns,
        *(f"{test}_{result}" for test in tests for result in ("pos", "neg")),
        DEATH_FLAG,
        IN_ANY_STAY,
    )
    day = col("date")
    flag_dates = {name: when(col(quoted(name)) == 1, day) for name in flag_cols}
    return (
        melt(
            study.day_facts,
            ["person_id", "pre_covid", "post_covid"],
            flag_dates,
            "flag",
            "date",
        )
        .groupBy("person_id", "flag")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            count("*").alias("days"),
            F.max(when(col("pre_covid") == 1, day)).alias("last_date_pre"),
            F.min(when(col("post_covid") == 1, day)).alias("first_date_post"),
        )
    )


def bmi_closest_to_index(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's valid BMI closest to the index date, or nulls if there is none."""
    study = Study.of(spark, source)
    closest_bmi = get_day_closest_to_index(
        study.bmi_days, study.indexed, "bmi_rounded", "obesity"
    )
    return closest_bmi.withColumnRenamed("date", "bmi_date")


def lab_trajectories(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact quartiles of each measure by unit, severity and week since the index date.

    Zeros are excluded because they are the sentinel value for rejected results.
    """
    study = Study.of(spark, source)
    keys = [PREFIX, "unit", "severity_level", "week"]
    values = snapshot(
        study.lab_maxima()
        .where(is_finite("value") & (col("value") != 0))
        .join(study.with_severity(study.indexed), "person_id")
        .withColumn("week", floor(datediff("date", "index_date") / 7).cast("int"))
        .select(*keys, "person_id", "value"),
        "lab-weeks",
    )
    group_sizes = values.groupBy(keys).agg(
        count("*").alias("person_days"), count_distinct("person_id").alias("persons")
    )
    counts = add_running_totals(
        values.groupBy(*keys, "value").count(), keys, ["value"], "count"
    )
    quartiles = counts.groupBy(keys).agg(
        quantile("value", 0.25).alias("q1_value"),
        quantile("value", 0.5).alias("median_value"),
        quantile("value", 0.75).alias("q3_value"),
    )
    return combine_summaries(keys, group_sizes, quartiles)


def creatinine_rise_days(
    spark: SparkSession, source: Source, factor: float = 1.5, within_days: int = 7
) -> DataFrame:
    """Find the days on which a member's creatinine is at least ``factor`` times its baseline.

    The baseline is the minimum over the preceding ``within_days`` days. With the defaults, this
    is the standard criterion for acute kidney injury.
    """
    study = Study.of(spark, source)
    window = Window.partitionBy("person_id").orderBy(unix_date("date"))
    baseline_sort_key = struct("value", (-unix_date("date")).alias("age"), "date")
    return (
        study.lab_maxima(CREATININE)
        .where(is_finite("value") & (col("value") > 0))
        .withColumn(
            "low", F.min(baseline_sort_key).over(window.rangeBetween(-within_days, -1))
        )
        .where(col("value") >= factor * col("low.value"))
        .join(study.indexed, "person_id")
        .select(
            *PERSON_DAY,
            "value",
            col("low.value").alias("baseline_value"),
            col("low.date").alias("baseline_date"),
            datediff("date", "index_date").alias("offset_days"),
        )
    )
