"""Inverse probability weighting and raking to balance patient groups."""

from __future__ import annotations

from datetime import date

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, isnotnull, lit, when

from cohortline.functions.demographics import is_male
from cohortline.models import fitting
from cohortline.models.prognosis import PATIENT_TERMS
from cohortline.operators.persons import (
    SOURCE_LABELS,
    dedupe_persons,
    build_demographic_columns,
)
from cohortline.plans.study import Source, Study
from cohortline.sources.scratch import snapshot

VACCINES_AVAILABLE = date(2021, 1, 1)
RAKING_TRAITS = ["data_partner_id", "race", "male"]


def vaccination_propensity_weights(
    spark: SparkSession, source: Source, since: date = VACCINES_AVAILABLE
) -> DataFrame:
    """Compute each member's propensity for prior vaccination and inverse probability weight.

    Includes members with a known age and an index date on or after ``since``. The result is empty
    unless both vaccinated and unvaccinated members are present.
    """
    covariates_df = Study.of(spark, source).covariates()
    propensity = col("propensity")
    weight = 1 / when(col("vaccinated") == 1, propensity).otherwise(1 - propensity)
    scored_df = with_propensity(covariates_df, since)
    return scored_df.select(
        "person_id", "vaccinated", propensity, weight.alias("weight")
    )


def with_propensity(covariates_df: DataFrame, since: date) -> DataFrame:
    """Filter to vaccine-eligible members and add a ridge logistic ``propensity`` score."""
    eligible_df = covariates_df.where(isnotnull("age") & (col("index_date") >= since))
    candidates_df = snapshot(eligible_df, "candidates")
    fit = fitting.fit_logistic(candidates_df, "vaccinated", PATIENT_TERMS, ridge=1.0)
    scored_df = candidates_df.withColumn(
        "propensity", fitting.probability(fit, PATIENT_TERMS)
    )
    return scored_df.where(lit(fit is not None))


def _rake(cells: pd.DataFrame, sweeps: int) -> pd.DataFrame:
    """Compute the member weight for each cell by iterative proportional fitting of cell counts."""
    nonempty = cells[cells["members"] > 0]
    cells = cells[
        cells[RAKING_TRAITS].isin(nonempty[RAKING_TRAITS].to_dict("list")).all(axis=1)
    ]
    targets = {
        name: cells.groupby(name)["persons"].transform("sum") for name in RAKING_TRAITS
    }
    weight = pd.Series(1.0, cells.index)
    for name in RAKING_TRAITS * sweeps:
        marginals = (weight * cells["members"]).groupby(cells[name]).transform("sum")
        weight *= targets[name] / marginals
    return cells[RAKING_TRAITS].assign(weight=weight)


def cohort_raking_weights(
    spark: SparkSession, source: Source, sweeps: int = 20
) -> DataFrame:
    """Compute weights that match the cohort's site, race and sex marginals to all patients.

    Members with the same site, race and sex share a weight, so Spark counts persons per cell and
    the fitted cell weights are broadcast back. There are at most two cells per race group for
    each site in the manifest.
    """
    study = Study.of(spark, source)
    members_df = study.index_dates.select("person_id", lit(True).alias("member"))
    persons_df = (
        dedupe_persons(study.table("person"), "data_partner_id", *SOURCE_LABELS)
        .transform(study.sites.keep, "data_partner_id")
        .withColumns(build_demographic_columns(study.config))
        .withColumn("male", is_male(col("sex")))
        .join(members_df, "person_id", "left")
    )
    persons_df = snapshot(
        persons_df.select("person_id", *RAKING_TRAITS, "member"), "traits"
    )
    cells = persons_df.groupBy(RAKING_TRAITS).agg(
        count("*").alias("persons"), count("member").alias("members")
    )
    schema = cells.select(*RAKING_TRAITS).schema.add("weight", "double")
    weights = pa.Table.from_pandas(
        _rake(cells.toArrow().to_pandas(), sweeps), preserve_index=False
    )
    weights_df = broadcast(spark.createDataFrame(weights, schema))
    return (
        persons_df.where("member")
        .join(weights_df, RAKING_TRAITS)
        .select("person_id", "weight")
    )
