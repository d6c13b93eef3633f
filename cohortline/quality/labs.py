"""Data quality checks for lab values, units and test results."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
)

from cohortline.functions.values import is_finite, label_counts, normalize_text
from cohortline.operators.concepts import (
    SET_NAME_COLUMN,
    expand_concepts,
    find_sets_without_units,
)
from cohortline.operators.events import coded_events
from cohortline.operators.joins import (
    Lookup,
    find_hot_keys,
    inline_if_small,
    salted_join,
)
from cohortline.operators.measurements import (
    HARMONIZED_VALUE,
    PREFIX,
    RAW_VALUE,
    filter_numeric_results,
)
from cohortline.operators.ordering import quantile, add_running_totals
from cohortline.operators.rows import combine_summaries
from cohortline.plans.study import Source, Study
from cohortline.plans.vocabulary import UnharmonizedWarning
from cohortline.sources.schemas import MEASUREMENTS


def unharmonized_sets(spark: SparkSession, source: Source) -> DataFrame:
    """List the measures on either sheet that lack canonical units, with counts of affected data.

    Misspelled and unknown set names are included with zero counts. Warns if any are found.
    """
    study = Study.of(spark, source)
    sheets_df = study.table("concept_sheets")
    members_df = study.table("concept_set_members")
    unharmonized_df = inline_if_small(
        find_sets_without_units(
            sheets_df, members_df, study.table("canonical_units"), study.config
        )
    )
    if not unharmonized_df.isEmpty():
        message = "some measures on the concept sheets have no canonical units"
        warnings.warn(message, UnharmonizedWarning, stacklevel=2)

    concepts = Lookup.of(
        expand_concepts(unharmonized_df.select(SET_NAME_COLUMN), members_df)
    )
    results_df = coded_events(
        study.table("measurement"), MEASUREMENTS, "unit_concept_name"
    )
    metrics = {
        "measurement_rows": count("*"),
        "persons": count_distinct("person_id"),
        "raw_units": count_distinct("unit_concept_name"),
    }
    grouped = concepts.tag(results_df, "concept_id").groupBy(SET_NAME_COLUMN)
    counts_df = grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))
    return (
        unharmonized_df.join(counts_df, SET_NAME_COLUMN, "left")
        .select(*unharmonized_df.columns, *metrics)
        .fillna(0)
    )


def lab_range_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count the results that fail the range check by reason, per harmonized set and site."""
    study = Study.of(spark, source)
    harmonized_concepts = study.vocabulary.lab_concepts.having("harmonized_flag", 1)
    bounds = harmonized_concepts.carrying(SET_NAME_COLUMN, "lower_bound", "upper_bound")
    results_df = bounds.tag(
        filter_numeric_results(study.table("measurement")), "concept_id"
    )

    value = col(HARMONIZED_VALUE)
    lower = col("lower_bound")
    upper = col("upper_bound")
    reject_rules = {
        "unconverted": value.isNull(),
        "unbounded": lower.isNull() | upper.isNull(),
        "below_range": value < lower,
        "above_range": value > upper,
    }
    return (
        results_df.groupBy(SET_NAME_COLUMN, "person_id")
        .agg(count("*").alias("result_rows"), *label_counts(reject_rules, "in_range"))
        .join(study.person_sites, "person_id", "left")
        .groupBy(SET_NAME_COLUMN, "data_partner_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("result_rows", *reject_rules, "in_range")
            )
        )
        .withColumn("zeroed_share", expr("(result_rows - in_range) / result_rows"))
    )


def raw_unit_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each measure by its unnormalized raw units, with min, median and max values."""
    study = Study.of(spark, source)
    prefix_lookup = study.vocabulary.lab_concepts.carrying(PREFIX)
    events_df = coded_events(
        study.table("measurement"), MEASUREMENTS, RAW_VALUE, "unit_concept_name"
    )
    results_df = (
        prefix_lookup.tag(events_df.where(is_finite(RAW_VALUE)), "concept_id")
        .where(isnotnull(PREFIX))
        .withColumnRenamed("unit_concept_name", "unit")
    )
    keys = [PREFIX, "unit"]
    counts_df = results_df.groupBy(keys).agg(
        count("*").alias("result_rows"), count_distinct("person_id").alias("persons")
    )
    cumulative_df = add_running_totals(
        results_df.groupBy(*keys, RAW_VALUE).count(), keys, [RAW_VALUE], "count"
    )
    value_stats_df = cumulative_df.groupBy(keys).agg(
        F.min(RAW_VALUE).alias("min_value"),
        quantile(RAW_VALUE, 0.5).alias("median_value"),
        F.max(RAW_VALUE).alias("max_value"),
    )
    return combine_summaries(keys, counts_df, value_stats_df)


def unmapped_test_results(spark: SparkSession, source: Source) -> DataFrame:
    """Count COVID-19 test results coded as neither positive nor negative, by source text.

    ``non_members`` counts the persons who would join the cohort if that text mapped to positive.
    """
    study = Study.of(spark, source)
    config = study.config
    test_codes = study.vocabulary.concept_set(config.test_set, config.antibody_set)
    result_codes = study.vocabulary.concept_set(
        config.positive_set, config.negative_set
    )
    events_df = coded_events(
        study.table("measurement"),
        MEASUREMENTS,
        "value_as_concept_id",
        "value_source_value",
    )
    flagged_df = result_codes.mark(
        test_codes.tag(events_df, "concept_id"), "value_as_concept_id", "coded"
    )
    unmapped_df = flagged_df.where(col("coded") == 0)
    result_text = normalize_text("value_source_value").alias("result_text")
    counts_df = unmapped_df.groupBy(SET_NAME_COLUMN, result_text, "person_id").count()
    members_df = study.index_dates.select("person_id", lit(True).alias("member"))
    # A person can have any number of result texts, so the join key may be skewed after aggregation.
    return (
        salted_join(
            counts_df,
            members_df,
            "person_id",
            "left",
            find_hot_keys(unmapped_df, "person_id"),
        )
        .groupBy(SET_NAME_COLUMN, "result_text")
        .agg(
            F.sum("count").alias("result_rows"),
            count("*").alias("persons"),
            count_if(isnull("member")).alias("non_members"),
        )
    )
