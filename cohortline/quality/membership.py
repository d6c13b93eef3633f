"""Quality checks for cohort membership and its sensitivity to vocabulary changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    trunc,
)

from cohortline.columns import FIRST_DIAGNOSIS, FIRST_EVIDENCE, FIRST_POSITIVE
from cohortline.functions.values import label_counts
from cohortline.operators.concepts import SET_NAME_COLUMN, current_concepts
from cohortline.operators.events import coded_events
from cohortline.operators.joins import Lookup
from cohortline.operators.rows import explode_records, combine_summaries, union_by_name
from cohortline.plans.study import Source, Study
from cohortline.sources.schemas import CODED_TABLES

_ATTRITION_RULES = ("evidence", "dated_evidence", "known_person", "known_site")
_VERSION_COLUMNS = [SET_NAME_COLUMN, "codeset_id"]


def cohort_attrition(spark: SparkSession, source: Source) -> DataFrame:
    """Count the persons retained and excluded by each cohort rule, for a study flow diagram."""
    study = Study.of(spark, source)
    measurement = study.table("measurement")
    conditions = study.table("condition_occurrence")
    vocabulary = study.vocabulary
    evidence = union_by_name(
        [vocabulary.positive_tests(measurement), vocabulary.diagnoses(conditions)]
    )
    known_persons = study.sites.mark(study.table("person"), "data_partner_id", "listed")
    facts = [
        measurement.select("person_id"),
        conditions.select("person_id"),
        evidence.withColumns(
            {"evidence": lit(True), "dated_evidence": isnotnull("date")}
        ),
        known_persons.withColumns(
            {"known_person": lit(True), "known_site": col("listed") == 1}
        ),
    ]
    by_person = union_by_name(facts).groupBy("person_id")
    rule_flags = by_person.agg(
        *(bool_or(rule).alias(rule) for rule in _ATTRITION_RULES)
    )

    is_eligible = lit(True)
    step_counts = {"any_record": F.count("*")}
    for rule in _ATTRITION_RULES:
        is_eligible &= col(rule)
        step_counts[rule] = count_if(is_eligible)
    counts = list(step_counts.values())
    steps = (
        {
            "step": lit(step),
            "label": lit(label),
            "persons": count,
            "lost": prev_count - count,
        }
        for step, (label, count, prev_count) in enumerate(
            zip(step_counts, counts, counts[:1] + counts), 1
        )
    )
    return rule_flags.select(explode_records(steps))


def lab_diagnosis_concordance(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize cohort entry by test or diagnosis, and the gap between them, per site and quarter."""
    gap_days = datediff(FIRST_DIAGNOSIS, FIRST_POSITIVE)
    entry_conditions = {
        "lab_only": isnull(FIRST_DIAGNOSIS),
        "diagnosis_only": isnull(FIRST_POSITIVE),
        "same_day": gap_days == 0,
        "lab_first": gap_days > 0,
    }
    quarter = trunc(FIRST_EVIDENCE, "quarter").alias("index_quarter")
    members = Study.of(spark, source).index_dates
    return members.groupBy("data_partner_id", quarter).agg(
        F.count("*").alias("members"),
        *label_counts(entry_conditions, "diagnosis_first"),
        avg(F.abs(gap_days)).alias("mean_gap_days"),
    )


def find_superseded_versions(members: DataFrame) -> DataFrame:
    """Return (concept_set_name, codeset_id) for old versions of sets with a current version."""
    current = (
        members.where("is_most_recent_version").select(_VERSION_COLUMNS).distinct()
    )
    versions = (
        members.select(_VERSION_COLUMNS)
        .distinct()
        .join(current, SET_NAME_COLUMN, "left_semi")
    )
    return versions.join(current, _VERSION_COLUMNS, "left_anti")


def _diff_versions(
    df: DataFrame, item_column: str, gained: str, lost: str
) -> DataFrame:
    """Count the distinct items gained and lost between each old version and the current one."""
    item_flags = df.groupBy(*_VERSION_COLUMNS, item_column).agg(
        bool_and("is_current").alias("only_current"),
        bool_or("is_current").alias("is_current"),
    )
    return item_flags.groupBy(_VERSION_COLUMNS).agg(
        count_if("only_current").alias(gained), count_if(~col("is_current")).alias(lost)
    )


def concept_version_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Count the concepts and persons gained and lost since each superseded concept set version."""
    study = Study.of(spark, source)
    members = study.table("concept_set_members")
    versions = find_superseded_versions(members)
    members_by_status = {
        False: members.where(isnotnull("concept_id")).join(versions, _VERSION_COLUMNS),
        True: current_concepts(members).join(versions, SET_NAME_COLUMN),
    }
    version_concepts = union_by_name(
        df.select("concept_id", *_VERSION_COLUMNS, lit(is_current).alias("is_current"))
        for is_current, df in members_by_status.items()
    )
    events = union_by_name(
        coded_events(study.table(table.name), table) for table in CODED_TABLES
    )
    concept_lookup = Lookup.of(version_concepts)
    # Defer the fan-out of each person's concepts across versions until after the last large shuffle.
    person_concepts = concept_lookup.keep(events, "concept_id").drop("date").distinct()
    num_tasks = concept_lookup.tasks_to_tag(events, "concept_id")
    matches = concept_lookup.tag_by(
        person_concepts, "concept_id", "person_id", num_tasks
    )
    return combine_summaries(
        _VERSION_COLUMNS,
        versions,
        _diff_versions(
            concept_lookup.frame, "concept_id", "concepts_added", "concepts_removed"
        ),
        _diff_versions(matches, "person_id", "persons_gained", "persons_lost"),
    ).fillna(0)
