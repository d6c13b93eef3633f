"""Models that predict outcomes and impute missing baseline values from baseline covariates."""

from __future__ import annotations

import logging
import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, lit

from cohortline.columns import RISK_FLAGS
from cohortline.functions.severity import MILD
from cohortline.functions.values import flag
from cohortline.models import fitting
from cohortline.operators.rows import create_literal_df
from cohortline.plans.study import Source, Study
from cohortline.sources.scratch import snapshot

log = logging.getLogger(__name__)

# Members with an index date before the cutoff form the training set; the rest are held out.
TRAINING_CUTOFF = date(2022, 1, 1)

AGE_IN_DECADES = "age / 10"
PATIENT_TERMS = (AGE_IN_DECADES, "male", *RISK_FLAGS)


def _impute_mean_age(df: DataFrame, is_train: Column) -> DataFrame:
    """Fill missing ages with the mean age of the training rows."""
    [(mean_age,)] = df.where(is_train).agg(avg("age")).collect()
    return df.withColumn("age", coalesce("age", lit(mean_age or 0.0)))


def severe_outcome_model(
    spark: SparkSession, source: Source, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the risk of a worse-than-mild outcome for held-out members.

    Trains a ridge logistic regression on members with an index date before ``cutoff``. The risk
    is null unless the training set contains both label classes.
    """
    study = Study.of(spark, source)
    severity_df = study.with_severity(study.covariates())
    labelled_df = severity_df.withColumn("label", flag(col("severity_level") != MILD))
    is_train = col("index_date") < cutoff
    terms = (*PATIENT_TERMS, "vaccinated")
    members_df = _impute_mean_age(snapshot(labelled_df, "labelled"), is_train)
    fit = fitting.fit_logistic(members_df.where(is_train), "label", terms, ridge=1.0)
    risk = fitting.probability(fit, terms)
    return members_df.where(~is_train).select("person_id", "label", risk.alias("risk"))


def death_hazard_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate death hazard ratios for age (per decade), male sex, vaccination and risk factors."""
    study = Study.of(spark, source)
    terms = {"age": AGE_IN_DECADES} | {
        name: name for name in ("male", "vaccinated", *RISK_FLAGS)
    }
    follow_up_df = study.with_follow_up(study.covariates()).where(isnotnull("age"))
    [coefficients], _ = fitting.fit_cox(follow_up_df, list(terms.values()), ridge=1.0)
    hazard_ratios = zip(terms, np.exp(coefficients))
    return create_literal_df(
        spark, hazard_ratios, "covariate string, hazard_ratio double"
    )


def bmi_imputation(
    spark: SparkSession, source: Source, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each member's maximum BMI on or before the index date, imputing it if missing.

    Trains a least-squares model on members with an index date before ``cutoff``. The held-out
    RMSE is logged and stored as ``held_out_rmse`` in the ``predicted_bmi`` column metadata.
    """
    study = Study.of(spark, source)
    observed_df = (
        study.bmi_days.join(study.indexed, "person_id")
        .where(col("date") <= col("index_date"))
        .groupBy("person_id")
        .agg(F.max("bmi_rounded").alias("observed_bmi"))
    )
    has_bmi = isnotnull("observed_bmi")
    is_held_out = col("index_date") >= cutoff
    df = snapshot(
        study.covariates().join(observed_df, "person_id", "left"), "baseline-bmi"
    )
    df = _impute_mean_age(df, has_bmi & ~is_held_out).withColumn(
        "held_out", flag(is_held_out)
    )

    terms = ["1", *PATIENT_TERMS, "observed_bmi"]
    sums = dict(zip(*fitting.cross_products(df.where(has_bmi), terms, "held_out")))
    train_sums, test_sums = sums.get(0), sums.get(1)
    predicted_bmi = lit(None).cast("double")
    metadata = {}
    if train_sums is not None:
        coefficients = np.linalg.lstsq(
            train_sums[:-1, :-1], train_sums[:-1, -1], rcond=1e-12
        )[0]
        predicted_bmi = fitting.linear_predictor(coefficients.round(10), PATIENT_TERMS)
        if test_sums is not None:
            residual_coefs = np.append(coefficients, -1)
            rmse = math.sqrt(
                max(residual_coefs @ test_sums @ residual_coefs, 0) / test_sums[0, 0]
            )
            log.info(
                "BMI is predicted to within %.3f for %d later members",
                rmse,
                test_sums[0, 0],
            )
            metadata["held_out_rmse"] = rmse
    return df.select(
        "person_id",
        "observed_bmi",
        predicted_bmi.alias("predicted_bmi", metadata=metadata),
        coalesce("observed_bmi", predicted_bmi).alias("bmi"),
    )
