"""Entry points for individual study tables and reusable intermediate results.

The six stage tables are written to ``output``, overwriting any previous version, and read back.
If ``output`` is omitted, they go to a scratch directory kept for the lifetime of the application.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortline.operators import events, persons, summary, timeline, visits
from cohortline.plans.output import apply_amendments, record_parameters
from cohortline.plans.stages import PERSON_STAGES, LineageResolver
from cohortline.plans.study import Source, Study
from cohortline.sources.store import Lineage, TableStore


def _materialize_stage(study: Study, name: str, output: str | None) -> DataFrame:
    store = TableStore(study.spark, output)
    if output is None:
        return store.write(name, getattr(study, name))
    stage = next((stage for stage in PERSON_STAGES if stage.name == name), None)
    if study.stored_at.get(name) == store.path(name):
        if stage:
            stage.table.publish(store)
            study.adopt(name, store.read(name), store.path(name))
        return store.read(name)
    study = apply_amendments(store, study.reopened())
    lineage = LineageResolver(study, stage)[stage] if stage else Lineage()
    stored_df = store.write(name, getattr(study, name), lineage)
    record_parameters(store, name, study)
    return stored_df


def _enable_config_flag(spark: SparkSession, source: Source, switch: str) -> Study:
    study = Study.of(spark, source)
    return Study(study.inputs, replace(study.config, **{switch: True}))


def concept_catalog(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Resolve the concept sheets into the feature catalog used by all downstream stages.

    Warns if a custom measure has no canonical units.
    """
    study = Study.of(spark, source)
    study.vocabulary.warn_of_unharmonized_sets()
    return _materialize_stage(study, "concept_catalog", output)


def confirmed_cohort(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the confirmed cohort with index date, demographics, address, site and visit history."""
    return _materialize_stage(Study.of(spark, source), "confirmed_cohort", output)


def qualitative_days(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build positive and negative flags for each test type, per cohort member and test day."""
    return _materialize_stage(Study.of(spark, source), "qualitative_days", output)


def quantitative_days(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build lab values, units, BMI and obesity per cohort member and day with a numeric result."""
    return _materialize_stage(Study.of(spark, source), "quantitative_days", output)


def day_facts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build member-day facts for all domains, relative to index, stays, reinfection and death."""
    return _materialize_stage(Study.of(spark, source), "day_facts", output)


def patient_summary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Summarize each member's outcomes, severity and features before, during and after COVID-19."""
    return _materialize_stage(Study.of(spark, source), "patient_summary", output)


def condition_days(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one flag per concept sheet condition prefix, for each member and day with a match.

    The result can be used as one of the study's prepared day tables.
    """
    return _materialize_stage(Study.of(spark, source), "condition_days", output)


def cohort_index_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's first positive test and diagnosis dates, and the earlier of the two.

    Membership requires either event, plus a person row whose site is in the manifest.
    """
    return Study.of(spark, source).index_dates


def positive_lab_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct person-days with a positive PCR or antigen test."""
    return Study.of(spark, source).positive_days.distinct()


def diagnosis_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct person-days with a recorded COVID-19 diagnosis."""
    study = Study.of(spark, source)
    diagnoses_df = study.vocabulary.diagnoses(study.table("condition_occurrence"))
    return events.dated(diagnoses_df).distinct()


def cohort_birth_and_age(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each member's plausible birth date from partial fields, and age at the index date."""
    demographics_df = Study.of(spark, source).demographics()
    return demographics_df.select(
        "person_id", "max_num_shift_days", "date_of_birth", "age_at_covid"
    )


def race_ethnicity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's sex and their race and race/ethnicity reporting groups."""
    study = Study.of(spark, source)
    demographic_cols = persons.build_demographic_columns(study.config)
    persons_df = persons.dedupe_persons(study.table("person"), *persons.SOURCE_LABELS)
    return persons_df.withColumns(demographic_cols).select(
        "person_id", *demographic_cols
    )


def distinct_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate addresses by location id, keeping the entire row that sorts first."""
    return persons.dedupe_locations(Study.of(spark, source).table("person_location"))


def countable_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return plausibly dated visits, deduplicated to one per hospital stay or outpatient day."""
    return Study.of(spark, source).countable_visits


def cohort_visit_offsets(spark: SparkSession, source: Source) -> DataFrame:
    """Return members' countable visits with offsets from the index date (negative before it)."""
    study = Study.of(spark, source)
    return visits.compute_visit_offsets(study.countable_visits, study.indexed)


def cohort_visit_history(spark: SparkSession, source: Source) -> DataFrame:
    """Count each member's visits and observed days before and after the index date."""
    study = Study.of(spark, source)
    history_df = visits.summarize_visit_history(cohort_visit_offsets(spark, study))
    return study.members.select("person_id").join(history_df, "person_id", "left")


def daily_lab_maxima(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum range-checked value and its unit per member, day and measure."""
    return Study.of(spark, source).lab_maxima()


def daily_bmi_obesity(spark: SparkSession, source: Source) -> DataFrame:
    """Return members' daily BMI (reported or from same-day height and weight) and obesity flag."""
    return Study.of(spark, source).bmi_days


def plausible_death_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return death records with plausible dates for the timeline, one per person and day."""
    study = Study.of(spark, source)
    deaths_df = timeline.plausible_deaths(study.table("covid_deaths"), study.config)
    return timeline.collapse_person_day(deaths_df)


def merged_person_days(spark: SparkSession, source: Source) -> DataFrame:
    """Merge visits, prepared flags, tests, labs and deaths into one row per person and day."""
    study = Study.of(spark, source)
    daily_dfs = [study.visit_days, *study.day_tables(members_only=False)]
    return timeline.merge_domain_facts(daily_dfs, study.timeline_tasks)


def severity_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify the severity of each member's first infection, from mild to fatal."""
    study = Study.of(spark, source)
    return study.with_severity(study.indexed.drop("data_partner_id"))


def phase_feature_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-zero features per member and phase in long format, for very wide studies."""
    study = Study.of(spark, source)
    return summary.phase_feature_values(study.day_facts, study.vocabulary.features)


def pinned_lab_maxima(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily lab maxima from the sheets' pinned codesets, ignoring vocabulary updates."""
    return daily_lab_maxima(spark, _enable_config_flag(spark, source, "pin_codesets"))


def qualitative_days_literal(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy test flags, where one result sets the flags for every test type."""
    return _enable_config_flag(spark, source, "shared_result_flags").qualitative_days


def quantitative_days_literal(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy lab table, where custom sets with multiple concepts are not harmonized."""
    return _enable_config_flag(
        spark, source, "single_member_harmonization"
    ).quantitative_days


def patient_summary_literal(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy patient summary, which has no test result columns."""
    return _enable_config_flag(
        spark, source, "omit_qualitative_features"
    ).patient_summary
