"""Validate the models against in-memory reference implementations and held-out patients."""

from __future__ import annotations

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from cohortline import Study
from cohortline.columns import RISK_FLAGS
from cohortline.definitions import load_definition
from cohortline.models import matching, patterns, prognosis, risk_factors, weighting
from tests.helpers import assert_same_rows, run_reference_sql, run_sql
from tests.records import Records

CUTOFF = date(2022, 1, 1)


def to_pandas_by_person(data) -> pd.DataFrame:
    table = data if hasattr(data, "to_pandas") else data.toArrow()
    return table.to_pandas().set_index("person_id", verify_integrity=True).sort_index()


def build_design_matrix(members: pd.DataFrame, *extra_columns: str) -> np.ndarray:
    flags = members[["male", *extra_columns, *RISK_FLAGS]]
    return np.column_stack([np.ones(len(members)), members["age"] / 10, flags])


def fit_logistic_regression(x: np.ndarray, y: pd.Series, ridge: float) -> np.ndarray:
    penalty = np.diag([0] + [ridge] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(
            x.T * p * (1 - p) @ x + penalty, x.T @ (y - p) - penalty @ beta
        )
    return beta


def area_under_curve(label: pd.Series, score) -> float:
    ranks = pd.Series(np.asarray(score), label.index).rank()[label == 1]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(label) - len(ranks))


def test_propensities_match_ridge_logistic_regression(spark, damaged, damaged_study):
    members = to_pandas_by_person(
        run_reference_sql(damaged, "baseline_covariates")
    ).dropna(subset="age")
    members = members[members.index_date >= date(2021, 1, 1)]
    x = build_design_matrix(members)
    propensity = 1 / (
        1 + np.exp(-x @ fit_logistic_regression(x, members.vaccinated, ridge=1))
    )
    actual = to_pandas_by_person(
        weighting.vaccination_propensity_weights(spark, damaged_study)
    )
    assert actual.vaccinated.equals(members.vaccinated)
    np.testing.assert_allclose(actual.propensity, propensity, rtol=1e-7)
    np.testing.assert_allclose(
        actual.weight, 1 / abs(1 - members.vaccinated - propensity), rtol=1e-7
    )


def test_hazard_ratios_solve_penalised_score_equations(spark, damaged, damaged_study):
    follow_up = to_pandas_by_person(
        run_reference_sql(damaged, "member_follow_up")
    ).drop(columns="index_date")
    members = follow_up.join(
        to_pandas_by_person(run_reference_sql(damaged, "baseline_covariates"))
    ).dropna()
    hazard_ratios = dict(prognosis.death_hazard_ratios(spark, damaged_study).collect())
    beta = np.log(
        [hazard_ratios[name] for name in ("age", "male", "vaccinated", *RISK_FLAGS)]
    )
    x = build_design_matrix(members, "vaccinated")[:, 1:]
    time = members.follow_up_days.to_numpy()
    score = sum(
        x[event_idx]
        - np.average(x, axis=0, weights=np.exp(x @ beta) * (time >= time[event_idx]))
        for event_idx in np.flatnonzero(members.died)
    )
    assert members.died.sum() > 20
    np.testing.assert_allclose(score, beta, atol=1e-6)


def test_risk_model_holdout_auc_is_comparable_to_logistic_baseline(spark, large):
    members = to_pandas_by_person(run_reference_sql(large, "baseline_covariates"))
    severity = to_pandas_by_person(
        run_reference_sql(large, "severity_classes")
    ).severity_level
    label = (severity != "Mild").astype("int32")
    is_train = members.index_date < CUTOFF
    x = build_design_matrix(
        members.fillna({"age": members.age[is_train].mean()}), "vaccinated"
    )
    baseline = x[~is_train] @ fit_logistic_regression(
        x[is_train], label[is_train], ridge=0
    )
    actual = to_pandas_by_person(prognosis.severe_outcome_model(spark, large))
    assert actual.label.equals(label[~is_train])
    assert (
        area_under_curve(actual.label, actual.risk)
        > area_under_curve(actual.label, baseline) - 0.002
    )
    assert area_under_curve(actual.label, actual.risk) > 0.65


def test_bmi_imputation_matches_least_squares_and_reports_holdout_rmse(
    spark, damaged, damaged_study
):
    members = to_pandas_by_person(run_reference_sql(damaged, "baseline_covariates"))
    daily_bmi = (
        run_reference_sql(damaged, "daily_bmi_obesity")
        .to_pandas()
        .join(members.index_date, "person_id")
    )
    baseline_bmi = daily_bmi[daily_bmi.date <= daily_bmi.index_date]
    observed = (
        baseline_bmi.groupby("person_id").bmi_rounded.max().reindex(members.index)
    )
    is_train = observed.notna() & (members.index_date < CUTOFF)
    x = build_design_matrix(members.fillna({"age": members.age[is_train].mean()}))
    predicted = pd.Series(
        x @ np.linalg.lstsq(x[is_train], observed[is_train])[0], members.index
    )

    result_df = prognosis.bmi_imputation(spark, damaged_study)
    expected = np.column_stack([observed, predicted, observed.fillna(predicted)])
    np.testing.assert_allclose(to_pandas_by_person(result_df), expected, rtol=1e-7)
    rmse = np.sqrt(((observed - predicted)[~is_train] ** 2).mean())
    assert result_df.schema["predicted_bmi"].metadata["held_out_rmse"] == pytest.approx(
        rmse
    )


def test_raking_weights_match_row_level_reference(spark, damaged, damaged_study):
    persons = to_pandas_by_person(run_reference_sql(damaged, "race_ethnicity_groups"))
    persons["site"] = to_pandas_by_person(
        run_reference_sql(damaged, "persons")
    ).data_partner_id
    persons["male"] = persons.sex == "MALE"
    members = persons.loc[
        to_pandas_by_person(run_reference_sql(damaged, "members")).index
    ]
    raking_columns = ["site", "race", "male"]
    for column in raking_columns:
        persons = persons[persons[column].isin(members[column])]
    weights = pd.Series(1.0, members.index)
    for column in raking_columns * 20:
        factors = (
            persons[column].value_counts() / weights.groupby(members[column]).sum()
        )
        weights *= members[column].map(factors)
    actual = to_pandas_by_person(
        weighting.cohort_raking_weights(spark, damaged_study)
    ).weight
    pd.testing.assert_series_equal(actual, weights, check_names=False, rtol=1e-9)
    assert actual.sum() == pytest.approx(len(persons))


def test_frequent_combinations_match_apriori_reference(spark, damaged, damaged_study):
    cohort_size = len(run_reference_sql(damaged, "members"))
    condition_persons = run_sql(
        damaged,
        f"""
        SELECT condition_concept_id AS concept, list(DISTINCT person_id) AS persons
        FROM condition_occurrence JOIN ({load_definition("members")}) USING (person_id)
        WHERE condition_start_date <= index_date AND concept IS NOT NULL
        GROUP BY concept
        """,
    )
    persons_by_concept = {
        row["concept"]: set(row["persons"]) for row in condition_persons.to_pylist()
    }
    expected, itemsets = {}, {
        (concept,): persons for concept, persons in persons_by_concept.items()
    }
    while itemsets := {
        items: ids
        for items, ids in itemsets.items()
        if len(ids) >= max(5, cohort_size / 100)
    }:
        for items, ids in itemsets.items():
            expected[",".join(map(str, items))] = (
                len(items),
                len(ids),
                len(ids) / cohort_size,
            )
        itemsets = {
            (*items, concept): ids & persons
            for items, ids in itemsets.items()
            for concept, persons in persons_by_concept.items()
            if concept > items[-1]
        }
    actual = patterns.frequent_condition_combinations(spark, damaged_study).collect()
    assert {row.concept_ids: tuple(row)[1:] for row in actual} == expected
    assert max(row.size for row in actual) > 1


def test_symptom_clusters_have_low_inertia_and_are_deterministic(
    spark, sample, sample_study
):
    bitstring_sql = " || ".join(
        f"max(if(concept_set_name = '{name}', '1', '0'))"
        for name in patterns.SYMPTOM_SETS
    )
    expected_symptoms = run_sql(
        sample,
        f"""
        SELECT person_id, {bitstring_sql} AS symptoms
        FROM condition_occurrence
        JOIN ({load_definition("members")}) USING (person_id)
        JOIN ({load_definition("current_concepts")}) ON concept_id = condition_concept_id
        WHERE condition_start_date - index_date BETWEEN 28 AND 180
        GROUP BY person_id
        HAVING contains(symptoms, '1')
        """,
    )
    result_df = patterns.post_covid_symptom_clusters(spark, sample_study)
    assert_same_rows(result_df.drop("cluster"), expected_symptoms)
    assert_same_rows(
        result_df, patterns.post_covid_symptom_clusters(spark, sample_study)
    )

    actual = to_pandas_by_person(result_df)
    points = pd.DataFrame(
        [list(map(float, bitstring)) for bitstring in actual.symptoms]
    )

    def compute_inertia(labels: np.ndarray) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    def run_kmeans(seed: int) -> np.ndarray:
        centroids = points.drop_duplicates().sample(3, random_state=seed)
        for _ in range(20):
            labels = (
                ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
                .sum(2)
                .argmin(1)
            )
            centroids = points.groupby(labels).mean()
        return labels

    assert set(actual.cluster) == {0, 1, 2}
    assert compute_inertia(actual.cluster.to_numpy()) <= 1.01 * min(
        compute_inertia(run_kmeans(n)) for n in range(20)
    )


def test_matching_respects_site_and_caliper_and_leaves_no_eligible_pairs(
    spark, damaged, damaged_study
):
    scored = to_pandas_by_person(
        weighting.vaccination_propensity_weights(spark, damaged_study)
    )
    scored["site"] = to_pandas_by_person(
        run_reference_sql(damaged, "members")
    ).data_partner_id
    result_df = matching.propensity_matched_pairs(spark, damaged_study)
    pairs = result_df.toArrow().to_pandas()
    for arm, arm_name in enumerate(["unvaccinated", "vaccinated"]):
        matched = scored.loc[pairs[f"{arm_name}_person_id"]]
        assert matched.index.is_unique and set(matched.vaccinated) == {arm}
        np.testing.assert_array_equal(matched.site, pairs.data_partner_id)
        np.testing.assert_allclose(matched.propensity, pairs[f"{arm_name}_propensity"])
    assert (
        pairs.vaccinated_propensity - pairs.unvaccinated_propensity
    ).abs().max() <= 0.02

    unmatched = scored.drop(
        [*pairs.vaccinated_person_id, *pairs.unvaccinated_person_id]
    )
    candidates = unmatched[unmatched.vaccinated == 1].merge(
        unmatched[unmatched.vaccinated == 0], on="site"
    )
    assert (candidates.propensity_x - candidates.propensity_y).abs().min() > 0.019
    assert_same_rows(result_df, matching.propensity_matched_pairs(spark, damaged_study))


def test_models_return_no_rows_for_empty_cohort(spark, empty_study):
    for model in (
        matching.propensity_matched_pairs,
        patterns.frequent_condition_combinations,
        patterns.post_covid_symptom_clusters,
        risk_factors.multiple_imputation_effects,
        weighting.cohort_raking_weights,
    ):
        assert model(spark, empty_study).isEmpty(), model.__name__


def test_models_handle_insufficient_training_data(spark, tmp_path):
    records = Records()
    records.member(1)
    records.member(2, index=CUTOFF, born=(None, None, None))
    study = Study.of(spark, records.write(tmp_path))
    assert weighting.vaccination_propensity_weights(spark, study).isEmpty()
    assert prognosis.severe_outcome_model(spark, study).collect() == [(2, 0, None)]
    assert [row.bmi for row in prognosis.bmi_imputation(spark, study).collect()] == [
        None,
        None,
    ]
    hazard_ratios = prognosis.death_hazard_ratios(spark, study).collect()
    assert Counter(row.hazard_ratio for row in hazard_ratios) == {1.0: 10}
