"""Column names shared across pipeline stages."""

from __future__ import annotations

from dataclasses import dataclass

PERSON_DAY = ("person_id", "date")

FIRST_POSITIVE = "covid_first_pcr_or_ag_lab_positive"
FIRST_DIAGNOSIS = "covid_first_diagnosis_date"
FIRST_EVIDENCE = "covid_first_poslab_or_diagnosis_date"
COHORT_DATES = (FIRST_POSITIVE, FIRST_DIAGNOSIS, FIRST_EVIDENCE)

# Maps each index definition to the cohort column used as the index date.
INDEX_DEFINITIONS = {
    "earliest": FIRST_EVIDENCE,
    "lab_only": FIRST_POSITIVE,
    "diagnosis_only": FIRST_DIAGNOSIS,
}

DEATH_FLAG = "covid_patient_death"
DEATH_IN_WINDOW = "death_within_specified_window_post_covid"
IN_ANY_STAY = "during_macrovisit_hospitalization"

# Default day flags for extracorporeal membrane oxygenation and invasive mechanical ventilation.
LIFE_SUPPORT_FLAGS = ("ecmo", "imv")

RISK_FLAGS = (
    "diabetes",
    "hypertension",
    "obesity",
    "kidney_disease",
    "lung_disease",
    "heart_failure",
    "smoker",
)


@dataclass(frozen=True)
class EvidenceGrade:
    """Strength of evidence linking a stay or ED visit to COVID-19, and its column names."""

    name: str

    @property
    def stay_start(self) -> str:
        return f"first_{self.name}_covid_hospitalization_start_date"

    @property
    def stay_end(self) -> str:
        return f"first_{self.name}_covid_hospitalization_end_date"

    @property
    def ed_date(self) -> str:
        return f"first_{self.name}_covid_ed_only_start_date"

    @property
    def in_stay(self) -> str:
        return f"during_first_{self.name}_covid_hospitalization"

    @property
    def in_ed(self) -> str:
        return f"during_first_{self.name}_covid_ed_visit"


STRONG = EvidenceGrade("strong")
WEAK = EvidenceGrade("weak")
EVIDENCE_GRADES = (STRONG, WEAK)
EPISODE_DATES = tuple(
    name
    for grade in EVIDENCE_GRADES
    for name in (grade.stay_start, grade.stay_end, grade.ed_date)
)


def quoted(name: str) -> str:
    """Backtick-quote a column name, since concept sheet names may contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def unit_column(measure: str) -> str:
    """Return the name of a measure's unit column."""
    return f"{measure}_unit"
