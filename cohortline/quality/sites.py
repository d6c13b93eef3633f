"""Quality checks for the plausibility and timeliness of each site's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    min_by,
)

from cohortline.functions.dates import (
    is_before_study_period,
    is_after_extraction_cutoff,
)
from cohortline.functions.values import flag, label_counts
from cohortline.operators.ordering import add_local_running_totals, quantile
from cohortline.operators.rows import union_by_name
from cohortline.operators.visits import STAY_END, STAY_START, VISIT_DATE
from cohortline.plans.study import Source, Study
from cohortline.sources.schemas import DELIVERED_TABLES, EventTable


def site_visit_plausibility(spark: SparkSession, source: Source) -> DataFrame:
    """Count visit rows rejected by each date rule, and open or reversed stays, per reporting site."""
    study = Study.of(spark, source)
    rejection_rules = {
        "undated": isnull(VISIT_DATE),
        "no_run_date": isnull("run_date"),
        "too_early": is_before_study_period(VISIT_DATE, study.config),
        "too_late": is_after_extraction_cutoff(VISIT_DATE, "run_date", study.config),
    }
    visits = study.sites.describe(study.table("microvisits"), "data_partner_id")
    return visits.groupBy("data_partner_id").agg(
        count("*").alias("visit_rows"),
        *label_counts(rejection_rules, "plausible"),
        count_if(isnotnull(STAY_START) & isnull(STAY_END)).alias("open_stay_rows"),
        count_if(col(STAY_END) < col(STAY_START)).alias("reversed_stay_rows"),
    )


def _compute_first_delivery_lags(records: DataFrame, table: EventTable) -> DataFrame:
    """Return (table_name, person_id, lag) for each row ID's first delivery with an event date."""
    deliveries = records.where(isnotnull(table.date)).groupBy(table.row_id)
    first_deliveries = deliveries.agg(
        min_by("person_id", "load_date").alias("person_id"),
        min_by(datediff("load_date", table.date), "load_date").alias("lag"),
    )
    return first_deliveries.select(
        lit(table.name).alias("table_name"), "person_id", "lag"
    )


def site_delivery_lag(
    spark: SparkSession, source: Source, late_days: int = 30
) -> DataFrame:
    """Summarize the lag in days from event date to first delivery, per table and site.

    The lag indicates how far back the data should be considered incomplete.
    """
    study = Study.of(spark, source)
    lags = union_by_name(
        _compute_first_delivery_lags(study.table(table.name), table)
        for table in DELIVERED_TABLES
    )
    group_keys = ["table_name", "data_partner_id"]
    lag = col("lag")
    record_count = col("count")
    lag_histogram = (
        lags.groupBy(lags.columns)
        .count()
        .join(study.person_sites, "person_id", "left")
        .groupBy(*group_keys, "lag")
        .agg(F.sum(record_count).alias("count"))
    )
    return (
        add_local_running_totals(lag_histogram, group_keys, ["lag"], record_count)
        .groupBy(group_keys)
        .agg(
            F.sum(record_count).alias("records"),
            F.sum(record_count * flag(lag < 0)).alias("future_records"),
            F.sum(record_count * flag(lag > late_days)).alias("late_records"),
            quantile("lag", 0.5).alias("median_lag"),
            quantile("lag", 0.99).alias("p99_lag"),
        )
    )
