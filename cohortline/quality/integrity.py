"""Schema and data integrity checks for the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from cohortline.functions.values import first_matching_label, number
from cohortline.operators.joins import Lookup
from cohortline.operators.measurements import HARMONIZED_VALUE, RAW_VALUE
from cohortline.operators.outcomes import get_first_event_date
from cohortline.operators.persons import build_person_key_set
from cohortline.operators.rows import explode_records, union_by_name
from cohortline.plans.study import Source, Study
from cohortline.session import run_concurrently
from cohortline.sources.schemas import (
    DELIVERED_TABLES,
    PREPARED_DAYS,
    SCHEMAS,
    get_extra_columns,
)
from cohortline.sources.scratch import snapshot
from cohortline.sources.store import TableStore

INPUT_PROFILE = "input_profile"
CLEAN_MEASUREMENT = "measurement_clean"
QUARANTINED_MEASUREMENT = "measurement_quarantine"
ACCEPTED = "accepted"

# Each entry is (key column, parent table, child tables that reference it).
FOREIGN_KEYS = (
    (
        "person_id",
        "person",
        (
            "measurement",
            "condition_occurrence",
            "microvisits",
            "domain_days",
            "covid_deaths",
            "covid_episodes",
        ),
    ),
    ("location_id", "person_location", ("person",)),
    ("data_partner_id", "site_manifest", ("person", "microvisits")),
)


def _weighted_count_if(condition: Column, weight: str) -> Column:
    return zeroifnull(F.sum(when(condition, col(weight))))


def _profile_table(name: str, table: DataFrame) -> DataFrame:
    """Count rows, duplicates and nulls in one scan by weighting distinct rows by frequency."""
    table = table.drop(*get_extra_columns(table, name))
    distinct_df = table.groupBy(table.columns).agg(count("*").alias("_copies"))
    null_counts = (
        _weighted_count_if(isnull(column), "_copies") for column in table.columns
    )
    totals_df = distinct_df.agg(
        zeroifnull(F.sum("_copies")).alias("row_count"),
        count("*").alias("distinct_rows"),
        map_from_arrays(lit(table.columns), array(*null_counts)).alias("nulls"),
    )
    return totals_df.select(
        "*", explode("nulls").alias("column_name", "null_count")
    ).select(
        lit(name).alias("table_name"),
        "column_name",
        "row_count",
        (col("row_count") - col("distinct_rows")).alias("repeated_rows"),
        "null_count",
    )


def input_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate every input against its schema and write a profile of nulls and duplicate rows.

    Raises an ``InputError`` listing each missing table and each missing or mistyped column.
    """
    study = Study.of(spark, source)
    study.inputs.check()
    study.require_life_support_flags()
    profiles_df = union_by_name(
        _profile_table(name, study.inputs[name]) for name in SCHEMAS
    )
    return TableStore(spark, output).write(INPUT_PROFILE, profiles_df)


def _count_orphans(
    study: Study, key: str, parent: str, children: Sequence[str]
) -> DataFrame:
    """Count orphaned references to a parent table with one aggregation by key and no join."""
    keys_df = union_by_name(
        study.table(name).select(key, lit(name).alias("origin"))
        for name in (parent, *children)
    )
    key_counts_df = keys_df.groupBy(key).agg(
        *(count_if(col("origin") == name).alias(name) for name in (parent, *children))
    )
    is_orphan = isnotnull(key) & (col(parent) == 0)
    child_metrics = (
        {
            "table_name": lit(name),
            "column_name": lit(key),
            "row_count": zeroifnull(F.sum(name)),
            "null_rows": _weighted_count_if(isnull(key), name),
            "orphan_rows": _weighted_count_if(is_orphan, name),
            "orphan_ids": count_if(is_orphan & (col(name) > 0)),
        }
        for name in children
    )
    return key_counts_df.select(explode_records(child_metrics))


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that reference a missing person, address or site, per foreign key.

    The study's joins drop these rows or leave the joined columns null.
    """
    study = Study.of(spark, source)
    return union_by_name(
        _count_orphans(study, *foreign_key) for foreign_key in FOREIGN_KEYS
    )


def add_validation_verdict(measurement: DataFrame, person: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the reason the study would drop the row, or "accepted".

    Rows are matched against the small set of unknown ids instead of the full person table, which
    avoids shuffling the wide rows as long as those ids can be broadcast.
    """
    ids_df = measurement.select("person_id").distinct()
    unknown_ids_df = ids_df.join(
        person.select("person_id").distinct(), "person_id", "left_anti"
    )
    unknown_persons = Lookup.of(snapshot(unknown_ids_df, "unknown-persons"))
    numeric_value = coalesce(number(RAW_VALUE), number(HARMONIZED_VALUE))
    reject_rules = {
        "undated": isnull("measurement_date"),
        "unknown_person": col("stranger") == 1,
        "no_concept": isnull("measurement_concept_id"),
        "no_result": isnull("value_as_concept_id") & numeric_value.isNull(),
    }
    flagged_df = unknown_persons.mark(measurement, "person_id", "stranger")
    return flagged_df.withColumn(
        "verdict", first_matching_label(reject_rules, ACCEPTED)
    ).drop("stranger")


def measurement_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the valid measurements and quarantine those that the study would silently drop.

    Returns row and person counts per verdict and site, computed from the two stored tables.
    """
    study = Study.of(spark, source)
    store = TableStore(spark, output)
    validated_df = add_validation_verdict(
        study.table("measurement"), study.table("person")
    )
    is_accepted = col("verdict") == ACCEPTED
    tables = {
        CLEAN_MEASUREMENT: validated_df.where(is_accepted).drop("verdict"),
        QUARANTINED_MEASUREMENT: validated_df.where(~is_accepted),
    }
    clean_df, quarantined_df = run_concurrently(
        spark, lambda item: store.write(*item), tables.items()
    )
    return (
        union_by_name([clean_df.withColumn("verdict", lit(ACCEPTED)), quarantined_df])
        .groupBy("verdict", "person_id")
        .count()
        .join(study.person_sites, "person_id", "left")
        .groupBy("verdict", "data_partner_id")
        .agg(F.sum("count").alias("row_count"), count("*").alias("persons"))
    )


def events_after_death(spark: SparkSession, source: Source) -> DataFrame:
    """Count the days with records after the date of death, per person and table.

    These indicate an incorrect death date or two people sharing one id.
    """
    study = Study.of(spark, source)
    deaths_df = snapshot(get_first_event_date(study.death_days, "death_date"), "deaths")
    event_days_df = union_by_name(
        study.table(table.name).select(
            "person_id",
            lit(table.name).alias("table_name"),
            col(table.date).alias("date"),
        )
        for table in (*DELIVERED_TABLES, PREPARED_DAYS)
    )
    return (
        build_person_key_set(deaths_df)
        .narrow(event_days_df)
        .distinct()
        .join(deaths_df, "person_id")
        .where(col("date") > col("death_date"))
        .groupBy("person_id", "table_name", "death_date")
        .agg(
            count("*").alias("event_days"),
            F.min("date").alias("first_event_date"),
            F.max("date").alias("last_event_date"),
        )
    )
