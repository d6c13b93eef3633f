"""Jobs to build, resume or extend a study, or run it on a sample."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64, zeroifnull

from cohortline.operators.rows import create_literal_df
from cohortline.plans.output import (
    Withdrawals,
    apply_amendments,
    record_parameters,
    record_sheet_rows,
)
from cohortline.plans.stages import (
    COHORT,
    STAGES,
    STAGE_GROUPS,
    SUMMARY,
    LineageResolver,
    Stage,
)
from cohortline.plans.study import Source, Study
from cohortline.session import compilable_methods, run_concurrently
from cohortline.sources.store import StoreError, TableStore

log = logging.getLogger(__name__)


class StageResult(NamedTuple):
    """The outcome of a stage ("built" or "reused") and the counts from its stored table."""

    stage: str
    action: str
    row_count: int
    person_count: int | None


class StudyBuild:
    """A single build of a study into an output directory. Inputs are validated before any write."""

    def __init__(self, study: Study, output: str | None = None):
        study = study.reopened()
        study.inputs.check()
        study.require_life_support_flags()
        self.store = TableStore(study.spark, output)
        self.study = apply_amendments(self.store, study)
        self._origins = LineageResolver(self.study)
        self._cohort_digest: int | None = None

    def run(
        self,
        reuse: bool = False,
        stage_groups: Sequence[Sequence[Stage]] = STAGE_GROUPS,
    ) -> DataFrame:
        """Materialize each stage from its stored upstream stages and return one row per stage.

        With ``reuse``, stages already completed with the same inputs and parameters are not
        rebuilt. ``stage_groups`` may be a prefix of the full build sequence.
        """
        spark = self.study.spark
        run_stage = partial(self._settle, reuse=reuse)
        with compilable_methods(spark):
            results = [
                result
                for group in stage_groups
                for result in run_concurrently(spark, run_stage, group)
            ]
        self.study.vocabulary.warn_of_unharmonized_sets()
        schema = "stage string, action string, row_count bigint, person_count bigint"
        return create_literal_df(spark, results, schema)

    def stored_study(self) -> Study:
        """Return a study for reports that reads up-to-date stages and computes the rest lazily."""
        for stage in filter(self._is_stored, STAGES):
            self._adopt(stage, stage.table.read(self.store))
        return self.study

    def _is_stored(self, stage: Stage) -> bool:
        record = self.store.whole_record(stage.name)
        is_current = (
            record is not None and record.origin.stamp == self._origins[stage].stamp
        )
        return is_current and Withdrawals.of(self.store).purged

    def _adopt(self, stage: Stage, stored_df: DataFrame) -> None:
        self.study.adopt(stage.name, stored_df, self.store.path(stage.name))

    def _settle(self, stage: Stage, reuse: bool) -> StageResult:
        if reuse and self._is_stored(stage):
            action = "reused"
            stored_df = stage.table.read(self.store)
        else:
            action = "built"
            stored_df = self.store.write(stage.name, getattr(self.study, stage.name))
        result = StageResult(stage.name, action, *self._read_back(stage, stored_df))
        record_parameters(self.store, stage.name, self.study)
        if action == "built":
            self.store.certify(stage.name, self._origins[stage])
        self._adopt(stage, stored_df)
        log.info("%s %s: %d rows", action, stage.name, result.row_count)
        return result

    def _read_back(self, stage: Stage, stored_df: DataFrame) -> tuple[int, int | None]:
        """Count rows and persons. Check that cohort and summary have the same unique person IDs."""
        if "person_id" not in stored_df.columns:
            return stored_df.count(), None
        per_person = stored_df.groupBy("person_id").count()
        [(row_count, person_count, digest)] = per_person.agg(
            zeroifnull(F.sum("count")), count("*"), bit_xor(xxhash64("person_id"))
        ).collect()
        if stage is COHORT:
            self._cohort_digest = digest
        if stage in (COHORT, SUMMARY) and (
            row_count != person_count or digest != self._cohort_digest
        ):
            raise StoreError(
                f"{stage.name} does not hold each member of the cohort exactly once"
            )
        return row_count, person_count


def study_build(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build all six study tables from scratch and return their stored row and person counts."""
    return StudyBuild(Study.of(spark, source), output).run().drop("action")


def resume_study(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Update a stored study, rebuilding only incomplete or stale stages.

    Returns each stage's action ("reused" or "built") and row count.
    """
    return (
        StudyBuild(Study.of(spark, source), output).run(reuse=True).drop("person_count")
    )


def add_sheet_rows(
    spark: SparkSession, source: Source, output: str, rows: DataFrame
) -> DataFrame:
    """Add custom concept sheet rows to a stored study and return the new summary columns.

    The input sheet is not modified. The rows are saved in the output directory for all later jobs.
    """
    study = Study.of(spark, source)
    store = TableStore(spark, output)
    existing_cols = SUMMARY.table.read(store).drop("person_id").columns
    record_sheet_rows(store, rows)
    resume_study(spark, study, output)
    return SUMMARY.table.read(store).drop(*existing_cols)


def study_trial_sample(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    share: float = 0.1,
    seed: int = 111,
) -> DataFrame:
    """Build the whole study on a deterministic sample of persons as a low-cost trial run.

    Returns each sampled member's index date, severity and number of fact days. Sampling preserves
    complete histories, so these values match those in the full study.
    """
    study = Study.of(spark, source)
    config = replace(study.config, sample_share=share, sample_seed=seed)
    sample_build = StudyBuild(Study(study.inputs, config), output)
    sample_build.run()
    day_counts = sample_build.study.day_facts.groupBy("person_id").agg(
        count("*").alias("fact_days")
    )
    members = sample_build.study.patient_summary.select(
        "person_id", col(config.index_column).alias("index_date"), "severity_type"
    )
    return members.join(day_counts, "person_id")
