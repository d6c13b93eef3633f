"""Lookups and rules that apply a study's concept sets and sheets to any batch of records."""

from __future__ import annotations

import warnings
from functools import cached_property

from pyspark.sql import DataFrame

from cohortline.config import StudyConfig
from cohortline.operators import concepts, events, infections, measurements
from cohortline.operators.features import FeatureCatalog
from cohortline.operators.joins import Lookup, inline_if_small
from cohortline.sources.inputs import Inputs

VOCABULARY_TABLES = ("concept_sheets", "concept_set_members", "canonical_units")


class UnharmonizedWarning(UserWarning):
    """Some measures have no canonical units, so their values may be in mixed units."""


class Vocabulary:
    """The study's cached lookups and the row-level transformations that use them.

    The transformations accept a full table, an incremental batch or a streaming DataFrame.
    """

    def __init__(self, inputs: Inputs, config: StudyConfig):
        self._inputs = inputs
        self._config = config

    @cached_property
    def defining_sets(self) -> Lookup:
        """Lookup of the current concepts in the concept sets named in the study config."""
        set_names = (*self._config.qualitative_sets, self._config.diagnosis_set)
        return Lookup.of(
            concepts.current_concepts(self._inputs["concept_set_members"], set_names)
        )

    def concept_set(self, *set_names: str) -> Lookup:
        """Filter :attr:`defining_sets` to the named concept sets."""
        return self.defining_sets.having(concepts.SET_NAME_COLUMN, *set_names)

    @cached_property
    def catalog(self) -> DataFrame:
        """The concept catalog resolved from the concept sheets."""
        tables = (self._inputs[name] for name in VOCABULARY_TABLES)
        return inline_if_small(concepts.concept_catalog(*tables, self._config))

    @cached_property
    def features(self) -> FeatureCatalog:
        """The feature columns defined by the catalog."""
        return FeatureCatalog.of(self.catalog, self._config)

    @cached_property
    def measurement_concepts(self) -> Lookup:
        """Lookup of the concepts in the measurement sets, with their catalog rows."""
        return self._concepts_of(
            concepts.select_concept_sets(self.catalog, "measurement")
        )

    @cached_property
    def condition_concepts(self) -> Lookup:
        """Lookup of the concepts in condition sets that have a prefix, with their catalog rows."""
        condition_sets_df = concepts.select_concept_sets(self.catalog, "condition")
        return self._concepts_of(condition_sets_df.dropna(subset=measurements.PREFIX))

    def _concepts_of(self, catalog_df: DataFrame) -> Lookup:
        members_df = self._inputs["concept_set_members"]
        if self._config.pin_codesets:
            sheets_df = self._inputs["concept_sheets"]
            return Lookup.of(
                concepts.expand_concepts_pinned(catalog_df, members_df, sheets_df)
            )
        return Lookup.of(concepts.expand_concepts(catalog_df, members_df))

    @property
    def lab_concepts(self) -> Lookup:
        """:attr:`measurement_concepts` filtered to the quantitative sets."""
        return self.measurement_concepts.having("is_qual", 0)

    @cached_property
    def unit_names(self) -> Lookup:
        """Lookup from canonical unit id to unit name."""
        return Lookup.of(concepts.unit_names(self._inputs["canonical_units"]))

    def warn_of_unharmonized_sets(self) -> None:
        """Warn if any custom measure will report raw values in site-specific units."""
        if names := self.features.unharmonized:
            message = f"no canonical units for {names}: check their units before comparing values"
            warnings.warn(message, UnharmonizedWarning, stacklevel=2)

    def tests_with_result(self, df: DataFrame, result_set: str) -> DataFrame:
        """Return (person_id, date) of PCR/antigen tests with a given result, keeping null dates."""
        tests, results = map(self.concept_set, (self._config.test_set, result_set))
        return events.tests_with_result(df, tests, results)

    def positive_tests(self, df: DataFrame) -> DataFrame:
        """Return :meth:`tests_with_result` for the positive result set."""
        return self.tests_with_result(df, self._config.positive_set)

    def diagnoses(self, df: DataFrame) -> DataFrame:
        """Return (person_id, date) of diagnoses, keeping null dates."""
        return events.diagnoses(df, self.concept_set(self._config.diagnosis_set))

    def evidence(self, measurement_df: DataFrame, condition_df: DataFrame) -> DataFrame:
        """Return positive tests and diagnoses with non-null dates."""
        event_dfs = self.positive_tests(measurement_df), self.diagnoses(condition_df)
        return events.evidence(*map(events.dated, event_dfs))

    def outcomes_of_tests(self, df: DataFrame) -> DataFrame:
        """Return (person_id, date, positive) of PCR/antigen tests with non-null dates."""
        tests, positive = map(
            self.concept_set, (self._config.test_set, self._config.positive_set)
        )
        return infections.outcomes_of_tests(df, tests, positive)

    def result_flags(self, df: DataFrame) -> DataFrame:
        """Return qualitative tests with a positive and a negative flag per test type."""
        lookup = self.measurement_concepts.having("is_qual", 1)
        share_flags = self._config.shared_result_flags
        return measurements.flag_qualitative_results(
            df, lookup, self.features.tests, share_flags
        )

    def condition_flags(self, df: DataFrame) -> DataFrame:
        """Return dated conditions that match the catalog's sets, with one flag per prefix."""
        return events.flag_conditions(
            df, self.condition_concepts, self.features.conditions
        )

    def lab_values(self, df: DataFrame, *prefixes: str) -> DataFrame:
        """Return range-checked results for the given measures, or for all measures by default."""
        lookup = self.lab_concepts
        if prefixes:
            lookup = lookup.having(measurements.PREFIX, *prefixes)
        rejected_value = self._config.rejected_value
        return measurements.lab_values(df, lookup, self.unit_names, rejected_value)
