"""Matched control selection for the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from cohortline.functions.draws import uniform_draw
from cohortline.operators.events import dated
from cohortline.operators.ordering import add_row_numbers
from cohortline.operators.persons import dedupe_persons
from cohortline.operators.rows import union_by_name
from cohortline.plans.study import Source, Study

_STRATUM_COLUMNS = ["data_partner_id", "sex", "year_of_birth"]


def match_controls(spark: SparkSession, source: Source, seed: int = 0) -> DataFrame:
    """Match cohort members 1:1 to test-negative controls on site, sex and birth year.

    Cases and controls are each ranked in a seeded random order within their stratum and paired
    by row number, which avoids enumerating all candidate pairs.
    """
    study = Study.of(spark, source)
    measurement = study.table("measurement")
    negative_set = study.config.negative_set
    negative_tests = dated(
        study.vocabulary.tests_with_result(measurement, negative_set)
    )
    case_flags = union_by_name(
        df.select("person_id", lit(is_case).alias("is_case"))
        for is_case, df in {True: study.index_dates, False: negative_tests}.items()
    )
    demographics = study.table("person").withColumnRenamed("gender_concept_name", "sex")
    candidates = (
        case_flags.groupBy("person_id")
        .agg(bool_or("is_case").alias("is_case"))
        .join(dedupe_persons(demographics, *_STRATUM_COLUMNS).dropna(), "person_id")
        .withColumn("lot", uniform_draw(f"controls/{seed}", "person_id"))
    )
    is_case = col("is_case")
    is_control = ~col("is_case")
    return (
        add_row_numbers(
            candidates, [*_STRATUM_COLUMNS, "is_case"], ["lot", "person_id"]
        )
        .groupBy(*_STRATUM_COLUMNS, col("position").alias("pair_number"))
        .agg(
            F.max(when(is_case, col("person_id"))).alias("case_person_id"),
            F.max(when(is_control, col("person_id"))).alias("control_person_id"),
            F.max(when(is_case, col("group_size"))).alias("stratum_cases"),
            F.max(when(is_control, col("group_size"))).alias("stratum_controls"),
        )
        .dropna()
    )
