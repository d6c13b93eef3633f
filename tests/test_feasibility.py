"""Test approximate feasibility estimates against exact results."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from cohortline.definitions import load_definition
from cohortline.feasibility import concept_sets, concepts
from tests.helpers import collect_by_key, run_sql

CONCEPT_SETS_SQL = load_definition("current_concepts")
CONDITIONS_SQL = "SELECT person_id, condition_start_date, condition_concept_id FROM condition_occurrence"
MEASUREMENTS_SQL = (
    "SELECT person_id, measurement_date, measurement_concept_id FROM measurement"
)


def query_rows(input_dir: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(input_dir, query).to_pylist()]


def test_patient_counts_are_within_tolerance_for_every_set_and_year(spark, large):
    exact = query_rows(
        large,
        f"""
        SELECT concept_set_name, year(date) AS event_year, count(DISTINCT person_id)
        FROM ({CONDITIONS_SQL} UNION ALL {MEASUREMENTS_SQL}) events(person_id, date, concept_id)
        JOIN ({CONCEPT_SETS_SQL}) USING (concept_id)
        WHERE date IS NOT NULL
        GROUP BY concept_set_name, ROLLUP (event_year)
        """,
    )
    estimates = concept_sets.approx_set_patient_counts(spark, large).collect()
    assert len(estimates) == len(exact)
    expected = pytest.approx({row[:2]: row[2] for row in exact}, rel=0.04, abs=1)
    assert {row[:2]: row.persons for row in estimates} == expected


def test_overlaps_are_within_tolerance_for_every_pair_of_sets(spark, large):
    query = f"""
        SELECT concept_set_name, list(DISTINCT person_id)
        FROM ({CONDITIONS_SQL}) events(person_id, date, concept_id) JOIN ({CONCEPT_SETS_SQL}) USING (concept_id)
        WHERE date IS NOT NULL
        GROUP BY ALL
    """
    person_ids = {name: set(ids) for name, ids in query_rows(large, query)}
    estimates = collect_by_key(
        concept_sets.approx_set_overlaps(spark, large), "set_a", "set_b"
    )
    assert estimates.keys() == set(combinations(sorted(person_ids), 2))
    for a, b, union_size, intersection_size in estimates.values():
        exact = len(person_ids[a] | person_ids[b]), len(person_ids[a] & person_ids[b])
        assert 0 <= intersection_size <= union_size
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.04 * exact[0] + 1
        )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, large):
    exact = query_rows(
        large,
        """
        SELECT measurement_concept_id, unit_concept_name, list_sort(list(value_as_number))
        FROM measurement
        WHERE measurement_concept_id IS NOT NULL AND isfinite(value_as_number)
        GROUP BY ALL
        """,
    )
    result_df = concepts.approx_lab_quantiles(spark, large)
    estimates = collect_by_key(result_df, "measurement_concept_id", "unit_concept_name")
    assert len(estimates) == len(exact)
    for concept_id, unit, values in exact:
        row = estimates[concept_id, unit]
        values = np.array(values)
        assert row.result_rows == len(values)
        for percentile, estimate in zip(concepts.PERCENTILES, row[3:], strict=True):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                abs(ranks - percentile / 100 * len(values)).min()
                <= 0.001 * len(values) + 1
            )


def test_estimates_ignore_non_finite_values_and_handle_empty_tables(
    spark, damaged, empty
):
    percentiles = (
        concepts.approx_lab_quantiles(spark, damaged).select("p01", "p99").collect()
    )
    assert np.isfinite(percentiles).all()
    assert concept_sets.approx_set_overlaps(spark, empty).isEmpty()
    assert concept_sets.approx_set_patient_counts(spark, empty).isEmpty()
