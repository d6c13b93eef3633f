"""Profile the source data beyond the concepts already listed in the concept sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
)

from cohortline.functions.values import is_finite
from cohortline.operators.concepts import SET_NAME_COLUMN, current_concepts
from cohortline.operators.events import coded_events
from cohortline.operators.measurements import RAW_VALUE
from cohortline.operators.rows import union_by_name
from cohortline.plans.study import Source, Study
from cohortline.sources.schemas import CODED_TABLES, MEASUREMENTS

PERCENTILES = (1, 25, 50, 75, 99)


def approx_lab_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles per lab concept and raw unit, to help define acceptable ranges.

    Each estimate is an observed value with a relative rank error of at most 1 / ``accuracy``.
    """
    measurement = Study.of(spark, source).table("measurement")
    quantiles = percentile_approx(
        RAW_VALUE, [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    return (
        measurement.where(isnotnull(MEASUREMENTS.concept) & is_finite(RAW_VALUE))
        .groupBy(MEASUREMENTS.concept, "unit_concept_name")
        .agg(
            count("*").alias("result_rows"),
            *(
                quantiles[i].alias(f"p{percentile:02}")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def approx_uncatalogued_concepts(
    spark: SparkSession, source: Source, least_share: float = 0.005
) -> DataFrame:
    """Find frequent concepts missing from the concept sheets, as candidates for new features.

    A concept must account for at least ``least_share`` of its table's uncatalogued rows. Partial
    aggregation bounds each task's output by the vocabulary size, so exact counts are as cheap as
    a sketch.
    """
    study = Study.of(spark, source)
    sheets = study.table("concept_sheets")
    set_members = study.table("concept_set_members")
    catalogued_concepts = current_concepts(set_members).join(
        sheets, SET_NAME_COLUMN, "left_semi"
    )
    events = union_by_name(
        coded_events(study.table(table.name), table).withColumn(
            "table_name", lit(table.name)
        )
        for table in CODED_TABLES
    )
    counts = (
        events.where(isnotnull("concept_id"))
        .groupBy("table_name", "concept_id")
        .agg(count("*").alias("estimated_rows"))
        .join(catalogued_concepts, "concept_id", "left_anti")
    )
    # One row per table, so this is safe to broadcast.
    totals = counts.groupBy("table_name").agg(F.sum("estimated_rows").alias("total"))
    return (
        counts.join(broadcast(totals), "table_name")
        .where(col("estimated_rows") / col("total") >= least_share)
        .select("table_name", "concept_id", "estimated_rows")
    )
