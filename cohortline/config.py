"""Study configuration. The defaults define a confirmed COVID-19 cohort."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import date

from cohortline.columns import INDEX_DEFINITIONS, LIFE_SUPPORT_FLAGS

# Maps each race reporting group to its source labels. Unmapped labels become "Unknown".
RACE_GROUPS = {
    "Hispanic or Latino": ("Hispanic",),
    "Asian": (
        "Asian",
        "Asian Indian",
        "Bangladeshi",
        "Bhutanese",
        "Burmese",
        "Cambodian",
        "Chinese",
        "Filipino",
        "Hmong",
        "Indonesian",
        "Japanese",
        "Korean",
        "Laotian",
        "Malaysian",
        "Maldivian",
        "Nepalese",
        "Okinawan",
        "Pakistani",
        "Singaporean",
        "Sri Lankan",
        "Taiwanese",
        "Thai",
        "Vietnamese",
    ),
    "Black or African American": (
        "African",
        "African American",
        "Barbadian",
        "Black",
        "Black or African American",
        "Dominica Islander",
        "Haitian",
        "Jamaican",
        "Madagascar",
        "Trinidadian",
        "West Indian",
    ),
    "White": ("White",),
    "Native Hawaiian or Other Pacific Islander": (
        "Melanesian",
        "Micronesian",
        "Native Hawaiian or Other Pacific Islander",
        "Other Pacific Islander",
        "Polynesian",
    ),
    "American Indian or Alaska Native": ("American Indian or Alaska Native",),
    "Other": (
        "More than one race",
        "Multiple race",
        "Multiple races",
        "Other",
        "Other Race",
    ),
}


@dataclass(frozen=True)
class StudyConfig:
    """Parameters that, together with the input tables, fully determine a study's results."""

    # Names of the concept sets that define tests, their results and the diagnosis.
    test_set: str = "CovidPcrAg"
    antibody_set: str = "CovidAntibody"
    positive_set: str = "ResultPos"
    negative_set: str = "ResultNeg"
    diagnosis_set: str = "CovidDiagnosis"

    # Plausible visit and death dates run from earliest_event to the extraction date plus slack.
    earliest_event: date = date(2018, 1, 1)
    extraction_slack_days: int = 730

    # Plausible birth dates run from earliest_birth through as_of plus the sites' date shift.
    earliest_birth: date = date(1902, 1, 1)
    as_of: date = date(2025, 1, 1)

    index_definition: str = "earliest"
    reinfection_wait_days: int = 60
    death_window_days: int = 60

    # Prepared day flags that classify a hospital stay as severe.
    life_support_flags: Sequence[str] = LIFE_SUPPORT_FLAGS

    # A fraction below 1 runs the study on a deterministic person-level sample.
    sample_share: float = 1.0
    sample_seed: int = 111

    # Replacement for out-of-range harmonized values; None leaves them null.
    rejected_value: float | None = 0.0
    obesity_bmi: float = 30.0
    race_groups: Mapping[str, Sequence[str]] = field(default_factory=RACE_GROUPS.copy)

    # Prefixes whose columns always exist and come first; the concept sheets add any others.
    standard_tests: Sequence[str] = ("PCR_AG", "Antibody")
    standard_measures: Sequence[str] = (
        "HEIGHT",
        "WEIGHT",
        "CREATININE",
        "CRP",
        "BASE_EXCESS",
        "RESP_RATE",
    )

    # Use the concept set version specified in each sheet row instead of the latest version.
    pin_codesets: bool = False

    # Compatibility flags for earlier releases: share result flags across all test types; treat
    # only single-concept sets as harmonized; omit the test flags from the summary.
    shared_result_flags: bool = False
    single_member_harmonization: bool = False
    omit_qualitative_features: bool = False

    def __post_init__(self) -> None:
        if self.index_definition not in INDEX_DEFINITIONS:
            raise ValueError(
                f"index_definition must be one of {sorted(INDEX_DEFINITIONS)}"
            )
        if not self.life_support_flags or isinstance(self.life_support_flags, str):
            raise ValueError(
                "life_support_flags must be a list of one or more column names"
            )
        if not 0 <= self.sample_share <= 1:
            raise ValueError("sample_share must lie between 0 and 1")
        for name in (
            "extraction_slack_days",
            "reinfection_wait_days",
            "death_window_days",
        ):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")

    @classmethod
    def from_toml(cls, text: str) -> StudyConfig:
        """Build a config from TOML overrides of the defaults. The string "null" maps to None."""
        overrides = tomllib.loads(text)
        if unknown := sorted(
            overrides.keys() - {parameter.name for parameter in fields(cls)}
        ):
            raise ValueError(f"unknown study parameters {unknown}")
        return cls(
            **{
                key: None if value == "null" else value
                for key, value in overrides.items()
            }
        )

    @property
    def index_column(self) -> str:
        """The cohort column that holds the index date."""
        return INDEX_DEFINITIONS[self.index_definition]

    @property
    def qualitative_sets(self) -> tuple[str, ...]:
        """The concept sets for coded (non-numeric) results."""
        return (self.test_set, self.antibody_set, self.positive_set, self.negative_set)


COVID_STUDY = StudyConfig()
