"""Test multiple imputation on simulated patients with known ground-truth values and effects."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortline import Study
from cohortline.models.fitting import FitResult
from cohortline.models.imputation import (
    CategoricalVariable,
    NumericVariable,
    impute_chained,
    pool_estimates,
)
from cohortline.models.risk_factors import (
    multiple_imputation_effects,
    pooled_odds_ratios,
    build_risk_factor_table,
)
from tests.helpers import collect_by_key
from tests.records import CRP, Records

TRUE_EFFECTS = {"male": 0.4, "age": 0.8, "bmi": -0.5, "group_b": 0.7, "group_c": 0.0}
VARIABLES = [
    NumericVariable("age"),
    NumericVariable("bmi"),
    CategoricalVariable(("group_b", "group_c")),
]


@pytest.fixture(scope="module")
def truth() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    num_patients = 12_000
    group = rng.choice(3, num_patients, p=[0.6, 0.3, 0.1])
    age = rng.normal(0.5 * (group == 1), 1)
    patients = pd.DataFrame(
        {
            "person_id": range(num_patients),
            "male": rng.integers(0, 2, num_patients),
            "age": age,
            "bmi": rng.normal(0.6 * age, 0.8),
            "group_b": 1.0 * (group == 1),
            "group_c": 1.0 * (group == 2),
        }
    )
    log_odds = patients[list(TRUE_EFFECTS)] @ pd.Series(TRUE_EFFECTS) - 1
    return patients.assign(severe=rng.binomial(1, 1 / (1 + np.exp(-log_odds))))


@pytest.fixture(scope="module")
def with_gaps(truth) -> pd.DataFrame:
    """Return the simulated patients with some values masked as missing.

    BMI is mostly missing for non-severe male patients, which biases a complete-case analysis.
    """
    uniform_draws = np.random.default_rng(2).random((3, len(truth)))
    masked = truth.assign(never_known=np.nan)
    masked.loc[uniform_draws[0] < 0.15, "age"] = np.nan
    masked.loc[uniform_draws[1] < 0.1 + 0.7 * (truth.male > truth.severe), "bmi"] = (
        np.nan
    )
    masked.loc[uniform_draws[2] < 0.25, ["group_b", "group_c"]] = np.nan
    return masked


@pytest.fixture(scope="module")
def table(spark, with_gaps):
    return spark.createDataFrame(pa.Table.from_pandas(with_gaps))


def test_imputation_preserves_observed_values_and_recovers_distribution(
    truth, with_gaps, table
):
    imputed_df = impute_chained(
        table, ["severe", "male"], VARIABLES, 2, sweeps=3, seed=0
    )
    imputations = (
        imputed_df.toArrow()
        .to_pandas()
        .set_index(["completion", "person_id"])
        .sort_index()
    )
    first = imputations.loc[0]
    second = imputations.loc[1]
    for name in ("age", "bmi", "group_b", "group_c"):
        missing = with_gaps[name].isna()
        np.testing.assert_array_equal(first[name][~missing], truth[name][~missing])
        assert (first[name] != second[name]).any()
        assert first[name][missing].mean() == pytest.approx(
            truth[name][missing].mean(), abs=0.08
        )
        assert first[name][missing].std() == pytest.approx(
            truth[name][missing].std(), rel=0.12
        )
    assert (first.group_b + first.group_c).isin([0, 1]).all()


def test_pooled_estimates_recover_true_effects(with_gaps, table):
    variables = [*VARIABLES, NumericVariable("never_known")]
    effects = collect_by_key(
        pooled_odds_ratios(table, "severe", ["male"], variables, 5, 5, 0), "term"
    )
    all_missing_effect = effects.pop("never_known")
    assert (all_missing_effect.odds_ratio, all_missing_effect.missing_share) == (
        None,
        1,
    )
    assert effects.keys() == TRUE_EFFECTS.keys()
    for term, row in effects.items():
        assert row.standard_error < 0.12
        assert row.log_odds == pytest.approx(
            TRUE_EFFECTS[term], abs=3 * row.standard_error
        )
        assert row.missing_share == pytest.approx(with_gaps[term].isna().mean())


def test_pooling_adds_between_imputation_variance():
    pooled = pool_estimates(
        FitResult(np.arange(1.0, 6.0)[:, None], np.full((5, 1, 1), 3.0))
    )
    # Within- and between-imputation variance each add 3; 16 degrees of freedom give t = 2.120.
    assert np.ravel(pooled) == pytest.approx([3, 6**0.5, 2.120 * 6**0.5, 0.5], rel=1e-3)


def test_sample_cohort_effects_have_expected_direction(spark, sample_study):
    effects = collect_by_key(multiple_imputation_effects(spark, sample_study), "term")
    assert effects["age_per_10_years"].lower_95 > 1 > effects["vaccinated"].upper_95
    imputed_variables = {
        term.split("_")[0] for term, row in effects.items() if row.missing_share
    }
    assert imputed_variables == {"age", "bmi", "race", "creatinine", "crp"}


def test_mostly_missing_variable_is_retained_in_model(table):
    sparse_df = table.where("person_id < 400").selectExpr(
        "*", "if(person_id < 9, bmi, NULL) AS rare"
    )
    _, effect = pooled_odds_ratios(
        sparse_df, "severe", ["male"], [NumericVariable("rare")], 3, 2, 0
    ).collect()
    assert (
        effect.term == "rare"
        and effect.lower_95 < effect.odds_ratio < effect.upper_95 < 100
    )


def test_lab_values_are_normalized_to_common_scale_across_units(spark, tmp_path):
    records = Records()
    labs = [
        (10, "mg/L"),
        (20, "MG/L "),
        (4, "mg/dL"),
        (100, "nmol/L"),
        (400, "NMOL/L"),
        (0, None),
    ]
    for person_id, (value, unit) in enumerate(labs):
        records.member(person_id)
        records.lab(person_id, -1, CRP, None, float(value), unit)
    rows = sorted(
        build_risk_factor_table(Study.of(spark, records.write(tmp_path))).collect()
    )
    doublings = [row.crp_per_doubling for row in rows]
    assert doublings == pytest.approx([-1, 0, 1, -1, 1, None], abs=1e-6)
    assert [row.crp_per_doubling_unusable for row in rows] == [False] * 5 + [True]
