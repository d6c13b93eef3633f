"""Feasibility counts: the number of patients each concept set in the vocabulary would capture."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    year,
)

from cohortline.operators.concepts import SET_NAME_COLUMN, current_concepts
from cohortline.operators.events import coded_events, dated
from cohortline.operators.joins import Lookup
from cohortline.operators.ordering import add_row_numbers
from cohortline.operators.partitions import repartition_by_key
from cohortline.operators.rows import union_by_name
from cohortline.plans.study import Source, Study
from cohortline.sources.schemas import CODED_TABLES, CONDITIONS, EventTable

# HyperLogLog sketches of 2^14 registers take 8 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _dated_events(study: Study, *tables: EventTable) -> DataFrame:
    return dated(
        union_by_name(coded_events(study.table(table.name), table) for table in tables)
    )


def cohorts_for_all_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Build each concept set's diagnosis cohort: index date, diagnosis days, first recurrence."""
    study = Study.of(spark, source)
    set_lookup = Lookup.of(current_concepts(study.table("concept_set_members")))
    is_recurrence = datediff("date", "index_date") > study.config.reinfection_wait_days
    events = _dated_events(study, CONDITIONS)
    num_partitions = set_lookup.tasks_to_tag(events, "concept_id")
    cohorts = (
        set_lookup.tag_by(events, "concept_id", "person_id", num_partitions)
        .drop("concept_id")
        .distinct()
        .withColumn(
            "index_date",
            F.min("date").over(Window.partitionBy("person_id", SET_NAME_COLUMN)),
        )
        .groupBy(SET_NAME_COLUMN, "person_id", "index_date")
        .agg(
            count("*").alias("diagnosis_days"),
            F.min(when(is_recurrence, col("date"))).alias("first_recurrence_date"),
        )
    )
    site_persons = study.sites.keep(study.person_sites, "data_partner_id")
    persons = repartition_by_key(
        site_persons.select("person_id"), "person_id", num_partitions
    )
    return cohorts.join(persons, "person_id").select(cohorts.columns)


def _build_person_sketches(
    study: Study, events: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build an HLL ``sketch`` of person IDs, grouped by concept set and ``group_cols``.

    Events are pre-aggregated into per-concept sketches, so the join to the concept sets never
    processes raw events.
    """
    concept_sketches = events.groupBy("concept_id", *group_cols).agg(
        hll_sketch_agg("person_id", HLL_LG_CONFIG_K).alias("sketch")
    )
    set_members = current_concepts(study.table("concept_set_members"))
    grouped_by_set = concept_sketches.join(set_members, "concept_id").groupBy(
        SET_NAME_COLUMN, *group_cols
    )
    return grouped_by_set.agg(hll_union_agg("sketch").alias("sketch"))


def approx_set_patient_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate persons with a lab or diagnosis in each set, per year and overall (null year)."""
    study = Study.of(spark, source)
    events = _dated_events(study, *CODED_TABLES).withColumn("event_year", year("date"))
    yearly = _build_person_sketches(study, events, ["event_year"])
    grouped = yearly.groupingSets(
        [[SET_NAME_COLUMN, "event_year"], [SET_NAME_COLUMN]],
        SET_NAME_COLUMN,
        "event_year",
    )
    return grouped.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("persons"))


def approx_set_overlaps(
    spark: SparkSession, source: Source, block_sets: int = 256
) -> DataFrame:
    """Estimate person counts for the union and intersection of each pair of diagnosis sets.

    Returns one row per pair of sets, regardless of the number of patients. To avoid a per-person
    self-join, each set is aggregated into one sketch and each row unions two sketches. Sketches
    are shuffled in blocks of ``block_sets`` and only exploded into pairs after the shuffle.
    """
    study = Study.of(spark, source)
    sketches = _build_person_sketches(study, _dated_events(study, CONDITIONS))
    numbered_sets = add_row_numbers(
        sketches.withColumn("everyone", lit(True)), ["everyone"], [SET_NAME_COLUMN]
    )
    set_struct = struct(SET_NAME_COLUMN, "sketch", hll_sketch_estimate("sketch"))
    blocks = numbered_sets.groupBy(
        ceil(col("position") / block_sets).alias("block")
    ).agg(collect_list(set_struct).alias("earlier"))
    paired_block = explode(sequence(lit(1), "block")).alias("block")
    replicated_blocks = blocks.select(
        paired_block, col("block").alias("own"), col("earlier").alias("later")
    )

    size_a = col("in_a")
    size_b = col("in_b")
    union_size = col("either")
    intersection_size = greatest(
        lit(0), least(size_a + size_b - union_size, size_a, size_b, union_size)
    )
    return (
        replicated_blocks.join(blocks, "block")
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "block", "own"
        )
        .select(inline("earlier").alias("set_a", "a", "in_a"), "later")
        .select("set_a", "a", "in_a", inline("later").alias("set_b", "b", "in_b"))
        .where("set_a < set_b")
        .withColumn("either", hll_sketch_estimate(hll_union("a", "b")))
        .select(
            "set_a",
            "set_b",
            union_size.alias("persons_either"),
            intersection_size.alias("persons_both"),
        )
    )
