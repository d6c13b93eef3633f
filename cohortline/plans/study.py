"""Query plans that derive a study's tables from its inputs and from each other."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property, partial
from operator import call

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from cohortline.columns import COHORT_DATES, EPISODE_DATES, PERSON_DAY
from cohortline.config import COVID_STUDY, StudyConfig
from cohortline.functions.severity import severity_level
from cohortline.operators import (
    events,
    measurements,
    outcomes,
    persons,
    summary,
    timeline,
    visits,
)
from cohortline.operators.cohort import COHORT_COLUMNS, enrich_cohort, with_index_date
from cohortline.operators.features import BMI, HEIGHT, WEIGHT
from cohortline.operators.joins import KeySet, Lookup, find_hot_keys
from cohortline.operators.partitions import estimate_num_partitions
from cohortline.plans.vocabulary import VOCABULARY_TABLES, Vocabulary
from cohortline.session import run_concurrently
from cohortline.sources.inputs import Inputs
from cohortline.sources.schemas import PREPARED_DAYS, InputError, get_extra_columns
from cohortline.sources.scratch import snapshot

_MEMBER_INPUTS = (
    "person",
    "site_manifest",
    "measurement",
    "condition_occurrence",
    "concept_set_members",
)
_TIMELINE_INPUTS = ("measurement", "microvisits", "domain_days")


class Study:
    """A study's tables as DataFrames, each planned lazily on first access.

    The small vocabulary lookups and the cohort members table are computed once per instance and
    reused across queries. Otherwise, every use of the members table would require a full scan of
    the measurements.
    """

    def __init__(self, inputs: Inputs, config: StudyConfig = COVID_STUDY):
        self.inputs = inputs
        self.config = config
        self.spark = inputs.spark
        self.vocabulary = Vocabulary(inputs, config)
        self.stored_at: dict[str, str | None] = {}
        self._share = 1.0

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Study:
        """Return ``source`` if it is a study, or create the default study for that directory."""
        return (
            source
            if isinstance(source, Study)
            else cls(Inputs(spark, os.fspath(source)))
        )

    def replacing(self, **tables: DataFrame) -> Study:
        """Return a copy of the study with the given input tables replaced."""
        inputs = self.inputs.replacing(**tables)
        if tables.keys().isdisjoint(VOCABULARY_TABLES):
            return self.over(inputs)
        return Study(inputs, self.config)

    def over(self, inputs: Inputs) -> Study:
        """Return a copy of the study that reads ``inputs`` and reuses the vocabulary."""
        new_study = Study(inputs, self.config)
        new_study.vocabulary, new_study._share = self.vocabulary, self._share
        return new_study

    def reopened(self) -> Study:
        """Return a copy of the study that reads the current input files."""
        return Study(self.inputs.reopened(), self.config)

    def knowing(self, keys: KeySet) -> Study:
        """Return a copy with only the person and location tables filtered to the given persons."""
        person = snapshot(keys.keep(self.inputs["person"]), "persons")
        locations = KeySet.of(person.select("location_id")).narrow(
            self.inputs["person_location"]
        )
        return self.replacing(person=person, person_location=locations)

    def only(self, person_ids: DataFrame) -> Study:
        """Return the study restricted to the persons in a materialized table.

        Inputs are prefiltered, so very few rows for other persons reach a shuffle.
        """
        keys = persons.build_person_key_set(person_ids)
        subset = self.over(
            self.knowing(keys).inputs.filtered("chosen", keys.narrow)
        ).replacing(covid_episodes=keys.keep(self.inputs["covid_episodes"]))
        subset._share *= keys.size / max(self.inputs.size("person"), keys.size, 1)
        return subset

    def adopt(
        self, stage_name: str, stored: DataFrame, path: str | None = None
    ) -> None:
        """Register a stage's stored table so that later reads do not recompute it."""
        self.stored_at[stage_name] = path
        if stage_name == "concept_catalog":
            self.vocabulary.catalog = stored
        elif stage_name == "confirmed_cohort":
            self.confirmed_cohort = stored.select(*COHORT_COLUMNS)
        else:
            setattr(self, stage_name, stored)

    def _prepare(self, *names: str) -> None:
        """Compute the named cached properties of the study or its vocabulary concurrently."""
        requested = [
            (self if hasattr(Study, name) else self.vocabulary, name) for name in names
        ]
        pending = [
            (owner, name) for owner, name in requested if name not in vars(owner)
        ]
        run_concurrently(self.spark, lambda attribute: getattr(*attribute), pending)

    # Inputs

    def open_table(self, name: str) -> DataFrame:
        """Return an input table with its extra columns, applying any configured person sampling."""
        df = self.inputs[name]
        if "person_id" not in df.columns:
            return df
        return persons.sample_persons(
            df, self.config.sample_share, self.config.sample_seed
        )

    def table(self, name: str) -> DataFrame:
        """Like :meth:`open_table`, but drop all extra columns except the prepared flags."""
        df = self.open_table(name)
        extra_cols = get_extra_columns(df, name)
        if name == PREPARED_DAYS.name:
            extra_cols = [
                col for col, dtype in df.dtypes if col in extra_cols and dtype != "int"
            ]
        return df.drop(*extra_cols) if extra_cols else df

    def _tasks(self, *table_names: str) -> int | None:
        """Estimate the partition count for this study's fraction of the given input tables."""
        sizes = run_concurrently(self.spark, self.inputs.size, table_names)
        return estimate_num_partitions(self.spark, self._share * sum(sizes))

    def require_life_support_flags(self) -> None:
        """Raise if a configured life-support flag is missing from the prepared day tables.

        Without these flags, no patient would be classified as severe.
        """
        days = self.inputs[PREPARED_DAYS.name]
        numeric_cols = {
            name
            for name, dtype in days.dtypes
            if dtype in ("int", "bigint", "float", "double")
        }
        if missing := [
            name
            for name in self.config.life_support_flags
            if name.lower() not in numeric_cols
        ]:
            raise InputError(
                f"no prepared day table has the life-support flags {missing}"
            )

    @cached_property
    def sites(self) -> Lookup:
        """The site manifest."""
        return Lookup.of(self.table("site_manifest"))

    @cached_property
    def person_sites(self) -> DataFrame:
        """The site of each person in the person table."""
        return persons.person_sites(self.table("person"))

    @cached_property
    def prepared_days(self) -> DataFrame:
        """Daily flag rows prepared by upstream steps."""
        return timeline.prepared_days(self.table("domain_days"))

    @cached_property
    def positive_days(self) -> DataFrame:
        """(person_id, date) of dated positive tests for all persons, including duplicates."""
        return events.dated(self.vocabulary.positive_tests(self.table("measurement")))

    @cached_property
    def death_days(self) -> DataFrame:
        """(person_id, date) of confirmed deaths with a plausible date, for all persons."""
        return outcomes.death_days(self.table("covid_deaths"), self.config)

    @property
    def concept_catalog(self) -> DataFrame:
        """The catalog table."""
        return self.vocabulary.catalog

    # Cohort

    @cached_property
    def index_dates(self) -> DataFrame:
        """The unmaterialized query for cohort members, their three cohort dates and their site."""
        self.inputs.check(_MEMBER_INPUTS)
        self._prepare("sites", "defining_sets")
        source_dfs = self.table("measurement"), self.table("condition_occurrence")
        evidence = self.vocabulary.evidence(*source_dfs)
        return events.index_dates(evidence, self.table("person"), self.sites)

    @cached_property
    def members(self) -> DataFrame:
        """:attr:`index_dates`, materialized so that repeated reads are cheap."""
        if "confirmed_cohort" in self.stored_at:
            return self.confirmed_cohort.select(
                "person_id", *COHORT_DATES, "data_partner_id"
            )
        return snapshot(self.index_dates, "members")

    @cached_property
    def indexed(self) -> DataFrame:
        """The members' ``index_date`` and site."""
        return with_index_date(self.members, self.config)

    @cached_property
    def member_keys(self) -> KeySet:
        """The person ids of the cohort members."""
        return persons.build_person_key_set(self.members)

    def of_members(
        self, df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Filter to cohort members and apply ``agg_fn``, which must not aggregate across persons.

        A prefilter drops nearly all non-member rows at scan time. The exact filter runs after the
        aggregation, once the persons with the most rows have been reduced.
        """
        return self.member_keys.confirm(agg_fn(self.member_keys.narrow(df)))

    def _measured(
        self, df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like :meth:`of_members`, but repartitioned to group all measurements by person-day."""
        keys = self.member_keys
        num_partitions = self._tasks("measurement")
        return keys.confirm(
            agg_fn(timeline.repartition_by_person_day(keys.narrow(df), num_partitions)),
            num_partitions,
        )

    @cached_property
    def shift_days(self) -> float:
        """The maximum date shift across the members' sites."""
        return persons.get_max_date_shift(self.members, self.sites)

    def demographics(self, *person_cols: str) -> DataFrame:
        """Return the members with birth date, age and the requested person columns."""
        person = self.member_keys.narrow(self.table("person"))
        deduped = persons.dedupe_persons(person, *persons.BIRTH_PARTS, *person_cols)
        members = self.sites.tag(self.members, "data_partner_id").join(
            deduped, "person_id"
        )
        return persons.add_birth_date_and_age(members, self.shift_days, self.config)

    @cached_property
    def countable_visits(self) -> DataFrame:
        """Plausible visits for all persons, deduplicated to one per stay or outpatient day."""
        plausible = visits.filter_plausible_visits(
            self.table("microvisits"), self.sites, self.config
        )
        return visits.dedupe_visits(plausible)

    @cached_property
    def crowded_locations(self) -> pa.Table:
        """Skewed location ids. Much of the population can share a null or placeholder id."""
        return find_hot_keys(self.table("person"), "location_id")

    def cohort_rows(
        self, members: DataFrame, keys: KeySet, shift_days: float
    ) -> DataFrame:
        """Build cohort rows for the members in ``keys``, with their extra columns last."""
        visit_rows = keys.narrow(self.table("microvisits"))
        deduped_visits = visits.dedupe_visits(
            visits.filter_plausible_visits(visit_rows, self.sites, self.config)
        )
        offsets = visits.compute_visit_offsets(
            deduped_visits, with_index_date(members, self.config)
        )
        return enrich_cohort(
            members,
            history=visits.summarize_visit_history(offsets),
            person=keys.narrow(self.table("person")),
            location=self.table("person_location"),
            crowded=self.crowded_locations,
            sites=self.sites,
            shift_days=shift_days,
            config=self.config,
        )

    @cached_property
    def confirmed_cohort(self) -> DataFrame:
        """The cohort table."""
        self._prepare("members", "crowded_locations")
        self._prepare("member_keys", "shift_days")
        return self.cohort_rows(self.members, self.member_keys, self.shift_days)

    # Patient days

    @cached_property
    def qualitative_days(self) -> DataFrame:
        """The table of daily test flags."""
        self._prepare("member_keys", "measurement_concepts")
        flagged = self.vocabulary.result_flags(self.table("measurement"))
        return self._measured(flagged, timeline.collapse_person_day)

    @cached_property
    def condition_days(self) -> DataFrame:
        """The table of daily condition flags."""
        self._prepare("member_keys", "condition_concepts")
        flagged = self.vocabulary.condition_flags(self.table("condition_occurrence"))
        return self.of_members(flagged, timeline.collapse_person_day)

    def _lab_values(self, *prefixes: str) -> DataFrame:
        self._prepare("member_keys", "measurement_concepts", "unit_names")
        return self.vocabulary.lab_values(self.table("measurement"), *prefixes)

    def lab_maxima(self, *prefixes: str) -> DataFrame:
        """Return each member's daily maximum for the given measures (all by default)."""
        return self._measured(
            self._lab_values(*prefixes), measurements.daily_max_measurement
        )

    def _measured_days(
        self, values: DataFrame, measures: measurements.ColumnMapping
    ) -> DataFrame:
        wide = self._measured(
            values, partial(measurements.pivot_measurements, measures=measures)
        )
        bounds = self.vocabulary.features.bmi_bounds
        return measurements.add_bmi_and_obesity(wide, bounds, self.config.obesity_bmi)

    @cached_property
    def quantitative_days(self) -> DataFrame:
        """The table of daily lab values, units, BMI and obesity."""
        days = self._measured_days(
            self._lab_values(), self.vocabulary.features.measures
        )
        return days.drop("bmi", "bmi_source")

    @cached_property
    def bmi_days(self) -> DataFrame:
        """The members' days with a valid BMI."""
        prefixes = (BMI, WEIGHT, HEIGHT)
        measures = {prefix.lower(): prefix for prefix in prefixes}
        days = self._measured_days(self._lab_values(*prefixes), measures)
        valid_days = days.where(isnotnull("bmi_rounded"))
        return valid_days.select(
            *PERSON_DAY, "bmi", "bmi_source", "bmi_rounded", "obesity"
        )

    @cached_property
    def visit_days(self) -> DataFrame:
        """Distinct person-days with a visit."""
        days = timeline.visit_days(self.table("microvisits"))
        return timeline.repartition_by_person_day(
            days, self._tasks("microvisits")
        ).distinct()

    def day_tables(self, members_only: bool) -> list[DataFrame]:
        """Return the timeline's source tables other than visits, each at person-day grain.

        Tests and labs always cover only cohort members. With ``members_only``, the other tables are
        prefiltered to members too, though a few non-members may remain.
        """

        def aggregate_daily(
            name: str, transform: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            df = transform(self.open_table(name))
            df = self.member_keys.narrow(df) if members_only else df
            return timeline.collapse_person_day(
                timeline.repartition_by_person_day(df, self._tasks(name))
            )

        labs = self.quantitative_days
        return [
            aggregate_daily("domain_days", timeline.prepared_days),
            self.qualitative_days,
            labs,
            aggregate_daily(
                "covid_deaths", partial(timeline.plausible_deaths, config=self.config)
            ),
        ]

    @property
    def timeline_tasks(self) -> int | None:
        """The estimated partition count for merging all day tables."""
        return self._tasks(*_TIMELINE_INPUTS)

    @cached_property
    def day_facts(self) -> DataFrame:
        """The patient-day fact table."""
        days = self.day_tables(members_only=True)
        visit_rows = self.member_keys.narrow(self.table("microvisits"))
        visit_days = timeline.get_visit_days_and_stay_starts(
            visit_rows, self._tasks("microvisits")
        )
        episodes = self.open_table("covid_episodes")
        num_partitions = self.timeline_tasks
        return timeline.day_facts(
            self.members, episodes, visit_days, days, self.config, num_partitions
        )

    # Patient-level tables

    def _with_course(
        self, patients: DataFrame, episodes: DataFrame, index_col: str
    ) -> DataFrame:
        """Left-join the episodes and add ``severity_type``."""
        self.require_life_support_flags()
        joined = patients.join(episodes, "person_id", "left")
        days = timeline.prepared_days(self.open_table("domain_days"))
        return outcomes.add_severity_type(
            joined, index_col, days, self.death_days, self.config
        )

    @cached_property
    def patient_summary(self) -> DataFrame:
        """The patient summary table. The cohort is prepared while the day facts are written."""
        facts = self.day_facts
        reserved_cols = [*COHORT_COLUMNS, "severity_type"]
        episodes = timeline.prefix_conflicting_episode_columns(
            self.open_table("covid_episodes"), reserved_cols
        )

        def materialize_facts() -> DataFrame:
            return (
                facts if "day_facts" in self.stored_at else snapshot(facts, "day-facts")
            )

        def build_cohort_with_severity() -> DataFrame:
            return self._with_course(
                self.confirmed_cohort, episodes, self.config.index_column
            )

        return summary.patient_summary(
            *run_concurrently(
                self.spark, call, [materialize_facts, build_cohort_with_severity]
            ),
            self.table("covid_deaths"),
            self.vocabulary.features,
        )

    def covariates(self, *groups: str) -> DataFrame:
        """Return baseline covariates as of each member's index date, plus any reporting groups."""
        labelled = self.demographics(*persons.SOURCE_LABELS)
        with_groups = labelled.withColumns(
            persons.build_demographic_columns(self.config)
        )
        return outcomes.baseline_covariates(
            with_groups, self.prepared_days, self.config, groups
        )

    def with_severity(self, members: DataFrame) -> DataFrame:
        """Add the severity of the first infection to members with an ``index_date``."""
        episodes = self.table("covid_episodes")
        classified = self._with_course(members, episodes, "index_date").drop(
            *EPISODE_DATES
        )
        return classified.withColumn("severity_level", severity_level("severity_type"))

    def with_follow_up(self, members: DataFrame) -> DataFrame:
        """Add the time to death or censoring to members with an ``index_date`` and a site."""
        return outcomes.add_follow_up(members, self.sites, self.death_days, self.config)


# A query source: an input directory, or a study with its own inputs and parameters.
Source = str | os.PathLike | Study
