"""Test case-control matching against strata computed in SQL."""

from __future__ import annotations

from collections import defaultdict

from cohortline.analyses.controls import match_controls
from cohortline.definitions import load_definition
from tests.helpers import assert_same_rows, run_sql, settings

STRATA_SQL = f"""
WITH sets AS ({load_definition("current_concepts")}),
negative AS (
    SELECT person_id
    FROM measurement
    JOIN sets tests ON tests.concept_id = measurement_concept_id
    JOIN sets results ON results.concept_id = value_as_concept_id
    WHERE (tests.concept_set_name, results.concept_set_name) = ('CovidPcrAg', 'ResultNeg')
      AND measurement_date IS NOT NULL
)
SELECT person.data_partner_id, gender_concept_name, year_of_birth,
       list(DISTINCT person_id) FILTER (index_date IS NOT NULL) AS cases,
       list(DISTINCT person_id) FILTER (index_date IS NULL AND person_id IN (FROM negative))
           AS controls
FROM person
LEFT JOIN ({load_definition("members")}) USING (person_id)
GROUP BY ALL
"""


def test_matching_maximizes_distinct_pairs_per_stratum(spark, damaged, damaged_study):
    rows = (list(row.values()) for row in run_sql(damaged, STRATA_SQL).to_pylist())
    strata = {tuple(row[:3]): row[3:] for row in rows if None not in row}
    result_df = match_controls(spark, damaged_study)
    pairs_by_stratum = defaultdict(list)
    for pair in result_df.collect():
        pairs_by_stratum[pair[:3]].append(pair)
    assert pairs_by_stratum.keys() == strata.keys() and strata

    for stratum, pairs in pairs_by_stratum.items():
        cases, controls = strata[stratum]
        expected_count = min(len(cases), len(controls))
        assert sorted(pair.pair_number for pair in pairs) == list(
            range(1, expected_count + 1)
        )
        assert (
            len({pair.case_person_id for pair in pairs} & set(cases)) == expected_count
        )
        assert (
            len({pair.control_person_id for pair in pairs} & set(controls))
            == expected_count
        )
        assert {pair[-2:] for pair in pairs} == {(len(cases), len(controls))}

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned = damaged_study.replacing(
            person=damaged_study.table("person").repartition(5)
        )
        assert_same_rows(match_controls(spark, repartitioned), result_df)
