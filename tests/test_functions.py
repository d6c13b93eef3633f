"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import array, avg, col, concat_ws, corr, stddev, unix_date

from cohortline import COVID_STUDY, StudyConfig
from cohortline.functions import demographics, draws
from cohortline.functions.values import normalize_text
from cohortline.operators.rows import create_literal_df


def evaluate(spark, schema: str, expression, cases: dict) -> dict:
    """Evaluate ``expression`` with each key of ``cases`` as an input row; return results by key."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    values = create_literal_df(spark, rows, schema).select(expression).collect()
    return {case: value for case, (value,) in zip(cases, values)}


def test_shift_days_are_cleaned_as_strings(spark):
    cases = {"": "0", "NA": "0", "NaN": "0n", "N/A": "n/a", "30": "30", None: None}
    assert (
        evaluate(spark, "s string", demographics.clean_shift_days(col("s")), cases)
        == cases
    )


def test_shift_parsing_accepts_only_integers(spark):
    cases = {
        " 30 ": 30,
        "90 days": None,
        "1.5": None,
        "1e3": None,
        "99999999999": 99999999999,
    }
    assert (
        evaluate(spark, "s string", demographics.parse_whole_number(col("s")), cases)
        == cases
    )


def test_birth_dates_are_imputed_and_bounded(spark):
    cases = {
        (1980, 0, None): date(1980, 7, 1),
        (1980, 2, 30): None,
        (1980, 99, 1): None,
        (1980, -1, 5): None,
        (None, 5, 5): None,
        (2**31 - 1, 1, 1): None,
        (1901, 12, 31): None,
        (1902, 1, 1): date(1902, 1, 1),
        (2025, 1, 31): date(2025, 1, 31),
        (2025, 2, 1): None,
    }
    imputed = demographics.impute_birth_date(*map(col, "ymd"))
    birth_date = demographics.bound_birth_date(imputed, 30, COVID_STUDY)
    assert evaluate(spark, "y int, m int, d int", birth_date, cases) == cases


def test_birth_date_from_parts_matches_string_to_date_cast(spark):
    years = (
        -(2**31),
        -2000,
        -999,
        0,
        85,
        999,
        1000,
        1900,
        2000,
        2023,
        2024,
        99999,
        2**31 - 1,
    )
    date_parts = product(years, (-1, *range(1, 14)), (-1, 1, *range(28, 33), 2**31 - 1))
    imputed = demographics.impute_birth_date(*map(col, "ymd"))
    parsed = concat_ws("-", *"ymd").try_cast("date")
    df = create_literal_df(spark, date_parts, "y int, m int, d int")
    rows = df.select(unix_date(imputed), unix_date(parsed)).collect()
    assert all(actual == expected for actual, expected in rows) and any(
        actual for actual, _ in rows
    )


def test_age_counts_completed_years(spark):
    cases = {
        (date(2000, 2, 29), date(2021, 2, 27)): 20,
        (date(2000, 2, 29), date(2021, 2, 28)): 21,
        (date(2000, 2, 29), date(2020, 2, 28)): 19,
        (date(2001, 2, 28), date(2020, 2, 28)): 19,
        (date(2000, 2, 1), date(2021, 1, 31)): 20,
        (date(2021, 3, 2), date(2021, 3, 1)): -1,
        (date(2022, 3, 1), date(2021, 3, 1)): -1,
        (None, date(2021, 3, 1)): None,
    }
    age = demographics.age_at_index(col("born"), col("index"))
    assert evaluate(spark, "born date, index date", age, cases) == cases


def test_race_labels_match_exactly_and_ethnicity_takes_precedence(spark):
    cases = {
        ("Korean", None): ["Asian", "Asian Non-Hispanic"],
        ("white", "Hispanic or Latino"): ["Unknown", "Hispanic or Latino Any Race"],
        ("Hispanic", None): ["Hispanic or Latino", "Hispanic or Latino Any Race"],
        ("White ", None): ["Unknown", "Unknown"],
        (None, None): ["Unknown", "Unknown"],
    }
    race = demographics.recode_race(col("label"), COVID_STUDY.race_groups)
    recoded = array(race, demographics.recode_race_ethnicity(race, col("ethnicity")))
    assert evaluate(spark, "label string, ethnicity string", recoded, cases) == cases


def test_result_text_is_normalized_without_truncation(spark):
    cases = {
        " NOT\t\r\n DÉTECTÉ ": "not détecté",
        " \n": None,
        "X" * 50_000: "x" * 50_000,
    }
    assert evaluate(spark, "text string", normalize_text("text"), cases) == cases


def test_random_draws_have_expected_moments_and_are_uncorrelated_across_seeds(spark):
    uniform = draws.uniform_draw(1, "id")
    normal = draws.normal_draw(1, "id")
    [moments] = (
        spark.range(200_000)
        .agg(
            avg(uniform),
            avg(normal),
            stddev(normal),
            corr(uniform, draws.uniform_draw(2, "id")),
        )
        .collect()
    )
    assert tuple(moments) == pytest.approx((0.5, 0, 1, 0), abs=0.01)


def test_config_is_parsed_from_toml_and_validated():
    config = StudyConfig.from_toml('as_of = 2024-06-01\nindex_definition = "lab_only"')
    assert (config.as_of, config.index_column) == (
        date(2024, 6, 1),
        "covid_first_pcr_or_ag_lab_positive",
    )
    assert StudyConfig.from_toml('rejected_value = "null"').rejected_value is None
    invalid_configs = (
        'index_definition = "latest"',
        "sample_share = 2",
        "death_window_days = -1",
        "x = 1",
    )
    for text in invalid_configs:
        with pytest.raises(ValueError, match=text.split()[0]):
            StudyConfig.from_toml(text)
