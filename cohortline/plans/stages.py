"""The six materialized stages of a study and their dependencies."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from cohortline.plans.study import Study
from cohortline.sources.inputs import DELIVERED_TABLE_NAMES
from cohortline.sources.schemas import SCHEMAS
from cohortline.sources.store import Lineage
from cohortline.sources.upserts import KeyedTable, replace_by_key

# Bump this whenever a code change alters a stage's output, so that stored stages are rebuilt.
RULES_VERSION = 2


@dataclass(frozen=True)
class Stage:
    """A stored table with the tables it ``reads`` and the study ``parameters`` it uses.

    If ``is_qual`` is set, the stage depends only on the catalog's measurement sets of that type,
    so unrelated concept sheet changes do not trigger a scan of the measurements.
    """

    name: str
    reads: tuple[str, ...]
    parameters: tuple[str, ...]
    is_qual: int | None = None

    @property
    def table(self) -> KeyedTable:
        """The stored table. An upsert replaces all rows for each incoming ``person_id``."""
        return KeyedTable(self.name, replace_by_key("person_id"))

    def stamp(self, study: Study, fingerprints: Mapping[str, str]) -> str:
        """Hash everything that determines the stage's output, given its input fingerprints."""
        parts = [
            RULES_VERSION,
            {name: fingerprints[name] for name in self.reads},
            {name: getattr(study.config, name) for name in self.parameters},
        ]
        if self.is_qual is not None:
            measurement_sets = study.vocabulary.features.measurement_sets(self.is_qual)
            parts.append(sorted(map(json.dumps, measurement_sets)))
            parts.append(
                fingerprints["concept_sheets"] if study.config.pin_codesets else None
            )
        return hashlib.sha256(json.dumps(parts, default=str).encode()).hexdigest()


CATALOG = Stage(
    "concept_catalog",
    reads=("concept_sheets", "concept_set_members", "canonical_units"),
    parameters=(
        "test_set",
        "antibody_set",
        "positive_set",
        "negative_set",
        "single_member_harmonization",
    ),
)
COHORT = Stage(
    "confirmed_cohort",
    reads=(
        "person",
        "person_location",
        "site_manifest",
        "measurement",
        "condition_occurrence",
        "microvisits",
        "concept_set_members",
    ),
    parameters=(
        "test_set",
        "positive_set",
        "diagnosis_set",
        "earliest_event",
        "extraction_slack_days",
        "earliest_birth",
        "as_of",
        "index_definition",
        "sample_share",
        "sample_seed",
        "race_groups",
    ),
)
QUALITATIVE = Stage(
    "qualitative_days",
    reads=(COHORT.name, "measurement", "concept_set_members"),
    parameters=("standard_tests", "pin_codesets", "shared_result_flags"),
    is_qual=1,
)
QUANTITATIVE = Stage(
    "quantitative_days",
    reads=(COHORT.name, "measurement", "concept_set_members", "canonical_units"),
    parameters=("standard_measures", "pin_codesets", "rejected_value", "obesity_bmi"),
    is_qual=0,
)
DAY_FACTS = Stage(
    "day_facts",
    reads=(
        COHORT.name,
        QUALITATIVE.name,
        QUANTITATIVE.name,
        "microvisits",
        "domain_days",
        "covid_deaths",
        "covid_episodes",
    ),
    parameters=("reinfection_wait_days", "death_window_days"),
)
SUMMARY = Stage(
    "patient_summary",
    reads=(
        CATALOG.name,
        COHORT.name,
        DAY_FACTS.name,
        "domain_days",
        "covid_deaths",
        "covid_episodes",
    ),
    parameters=("omit_qualitative_features", "life_support_flags"),
)

# Stages in build order. Stages within a group do not depend on each other.
STAGE_GROUPS = (
    (CATALOG, COHORT),
    (QUALITATIVE, QUANTITATIVE),
    (DAY_FACTS,),
    (SUMMARY,),
)
STAGES = tuple(stage for group in STAGE_GROUPS for stage in group)
PERSON_STAGES = tuple(stage for stage in STAGES if stage is not CATALOG)


class LineageResolver:
    """Resolves lineage for ``last_stage`` and its upstream stages from a study's current inputs."""

    def __init__(self, study: Study, last_stage: Stage = SUMMARY):
        required = {last_stage.name}
        for stage in reversed(STAGES):
            required.update(stage.reads if stage.name in required else ())
        input_fingerprints = study.inputs.fingerprints(required & SCHEMAS.keys())
        self._loads = study.inputs.records_by_load_date()
        default_until = max(
            (day + timedelta(1) for day in self._loads if day < date.max), default=None
        )
        self.until = study.inputs.until or default_until

        record_count = self.records_before(self.until)
        self._stamps = input_fingerprints | {
            name: f"{input_fingerprints[name]}/{record_count}"
            for name in DELIVERED_TABLE_NAMES
        }
        self._bases = input_fingerprints | dict.fromkeys(DELIVERED_TABLE_NAMES, "")
        for stage in (stage for stage in STAGES if stage.name in required):
            for fingerprints in (self._stamps, self._bases):
                fingerprints[stage.name] = stage.stamp(study, fingerprints)

    def __getitem__(self, stage: Stage) -> Lineage:
        until = self.until and self.until.isoformat()
        fingerprint = self._stamps[stage.name]
        base_fingerprint = self._bases[stage.name]
        return Lineage(
            fingerprint, base_fingerprint, until, self.records_before(self.until)
        )

    def records_before(self, until: date | None) -> int:
        """Count the input records loaded before ``until``."""
        return sum(count for day, count in self._loads.items() if until and day < until)
