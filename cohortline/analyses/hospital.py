"""Hospitalization analyses: daily census, length of stay, treatments and readmissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    size,
    sort_array,
    transform,
    trunc,
    try_divide,
    when,
)

from cohortline.columns import EVIDENCE_GRADES, PERSON_DAY, STRONG, WEAK, EvidenceGrade
from cohortline.functions.dates import explode_date_range, in_first_stay, length_of_stay
from cohortline.functions.severity import DEATH
from cohortline.functions.values import any_of, flag
from cohortline.operators.infections import get_admission_days
from cohortline.operators.ordering import add_local_running_totals, quantile
from cohortline.operators.outcomes import get_flag_onset_dates
from cohortline.operators.rows import explode_records
from cohortline.operators.visits import merge_overlapping_stays
from cohortline.plans.study import Source, Study

DRUGS = ("antiviral", "steroid")


def merged_hospital_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Merge transfers and other overlapping stays into continuous stays for all patients."""
    return merge_overlapping_stays(Study.of(spark, source).table("microvisits"))


def _census_deltas(min_date: Column, max_date: Column) -> list[dict[str, Column]]:
    """Build the dated increments and decrements that a stay applies to its site's counters."""

    def make_delta(counter: str, day: Column, amount: int) -> dict[str, Column]:
        return {"counter": lit(counter), "day": day, "amount": lit(amount)}

    def overlap_deltas(
        counter: str, grades: Sequence[EvidenceGrade], amount: int
    ) -> list[dict[str, Column]]:
        start = greatest(
            "stay_start", min_date, *(grade.stay_start for grade in grades)
        )
        end = least("stay_end", max_date, *(grade.stay_end for grade in grades))
        has_overlap = (start <= end) & ~any_of(
            length_of_stay(grade).isNull() for grade in grades
        )
        return [
            make_delta(counter, when(has_overlap, start), amount),
            make_delta(counter, when(has_overlap, date_add(end, 1)), -amount),
        ]

    return [
        make_delta("admissions", col("stay_start"), 1),
        make_delta("discharges", col("stay_end"), 1),
        *overlap_deltas("patients", [], 1),
        *overlap_deltas("covid_patients", [STRONG], 1),
        *overlap_deltas("covid_patients", [WEAK], 1),
        *overlap_deltas("covid_patients", [STRONG, WEAK], -1),
    ]


def daily_hospital_census(spark: SparkSession, source: Source) -> DataFrame:
    """Count inpatients, admissions, discharges and COVID-19 patients per site and day.

    To avoid exploding stays into days, each stay emits +1 on its start date and -1 on the day
    after it ends. A running sum per site then gives the census, regardless of length of stay.
    """
    study = Study.of(spark, source)
    min_date = lit(study.config.earliest_event)
    max_date = col("run_date")
    daily_deltas = (
        merge_overlapping_stays(study.table("microvisits"))
        .join(study.sites.tag(study.person_sites, "data_partner_id"), "person_id")
        .join(study.table("covid_episodes"), "person_id", "left")
        .select(
            "data_partner_id",
            "run_date",
            explode_records(_census_deltas(min_date, max_date)),
        )
        .where(col("day").between(min_date, max_date))
        .groupBy("data_partner_id", "run_date", "day")
        .agg(
            *(
                F.sum(col("amount") * flag(col("counter") == name)).alias(name)
                for name in ("patients", "admissions", "discharges", "covid_patients")
            )
        )
    )
    window = Window.partitionBy("data_partner_id").orderBy("day")
    running_totals = {
        name: F.sum(name).over(window) for name in ("patients", "covid_patients")
    }
    interval_end = coalesce(date_sub(lead("day").over(window), 1), max_date)
    is_delta_day = flag(col("census_date") == col("day"))
    return (
        daily_deltas.withColumns({**running_totals, "steady_until": interval_end})
        .where(col("patients") > 0)
        .withColumn("census_date", explode_date_range("day", "steady_until"))
        .select(
            "data_partner_id",
            "census_date",
            "patients",
            (col("admissions") * is_delta_day).alias("admissions"),
            (col("discharges") * is_delta_day).alias("discharges"),
            "covid_patients",
        )
    )


def _get_first_stays(study: Study) -> DataFrame:
    """Return the first COVID-19 stay per member and evidence grade, if it has a start date."""
    stays = (
        {
            "grade": lit(grade.name),
            "admission_date": col(grade.stay_start),
            "discharge_date": col(grade.stay_end),
            "days": when(length_of_stay(grade) >= 0, length_of_stay(grade)),
        }
        for grade in EVIDENCE_GRADES
    )
    episodes = study.table("covid_episodes").join(
        study.index_dates, "person_id", "left_semi"
    )
    return episodes.select("person_id", explode_records(stays)).where(
        isnotnull("admission_date")
    )


def covid_readmissions(spark: SparkSession, source: Source) -> DataFrame:
    """Find the next admission after each member's first COVID-19 stay of each evidence grade."""
    study = Study.of(spark, source)
    admissions = get_admission_days(study.table("microvisits")).distinct()
    readmission_date = when(col("date") > col("discharge_date"), col("date"))
    return (
        _get_first_stays(study)
        .where(isnotnull("days"))
        .join(admissions, "person_id", "left")
        .groupBy("person_id", "grade", "discharge_date")
        .agg(F.min(readmission_date).alias("next_admission_date"))
        .withColumn(
            "days_to_readmission", datediff("next_admission_date", "discharge_date")
        )
        .withColumn("readmitted_30_days", flag(col("days_to_readmission") <= 30))
    )


def length_of_stay_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the length of first COVID-19 stays by evidence grade and quarter.

    Stays with a null or negative length are counted separately.
    """
    keys = ["grade", "start_quarter"]
    stay_count = col("stays")
    counts_by_length = (
        _get_first_stays(Study.of(spark, source))
        .withColumn("start_quarter", trunc("admission_date", "quarter"))
        .groupBy(*keys, "days")
        .agg(count("*").alias("stays"), count("days").alias("usable"))
    )
    return (
        add_local_running_totals(counts_by_length, keys, ["days"], "usable")
        .groupBy(keys)
        .agg(
            F.sum(stay_count).alias("stays"),
            F.sum(stay_count - col("usable")).alias("unusable_stays"),
            try_divide(F.sum(stay_count * col("days")), F.sum("usable")).alias(
                "mean_days"
            ),
            quantile("days", 0.5).alias("median_days"),
            quantile("days", 0.9).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def _treatment_sequence(treatments: Sequence[str]) -> Column:
    """The order of the start dates in the treatments' columns, as in "antiviral+steroid>imv"."""

    def format_step(day: Column) -> Column:
        return concat_ws(
            "+", *(when(col(name) == day, name) for name in sorted(treatments))
        )

    start_dates = sort_array(array_distinct(array_compact(array(*treatments))))
    sequence = array_join(transform(start_dates, format_step), ">")
    return when(size(start_dates) > 0, sequence).otherwise("none")


def inpatient_treatment_paths(
    spark: SparkSession, source: Source, treatments: Sequence[str] = ()
) -> DataFrame:
    """Count members and deaths by treatment sequence in the first strong-evidence COVID-19 stay.

    ``treatments`` defaults to antivirals, steroids and the study's life support flags.
    """
    study = Study.of(spark, source)
    treatments = treatments or (
        *DRUGS,
        *map(str.lower, study.config.life_support_flags),
    )
    stays = study.table("covid_episodes").where(length_of_stay(STRONG) >= 0)
    treated = study.prepared_days.where(any_of(col(name) == 1 for name in treatments))
    treatment_days = treated.select(*PERSON_DAY, *treatments).distinct()
    inpatient_days = treatment_days.join(stays, "person_id").where(
        in_first_stay("date", STRONG)
    )
    return (
        study.with_severity(study.indexed.join(stays, "person_id", "left_semi"))
        .join(get_flag_onset_dates(inpatient_days, treatments), "person_id", "left")
        .groupBy(_treatment_sequence(treatments).alias("path"))
        .agg(
            count("*").alias("members"),
            count_if(col("severity_level") == DEATH).alias("deaths"),
        )
    )
