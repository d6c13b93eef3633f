"""Derive output feature columns from the concept catalog.

Schemas depend on the catalog and never on the data, so a small sample or an empty delivery
has the same columns as the full study.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row

from cohortline import columns
from cohortline.columns import EVIDENCE_GRADES, unit_column
from cohortline.config import StudyConfig
from cohortline.sources.schemas import DAY_FLAGS

# Reserved prefixes for the two test result types and the BMI inputs.
POSITIVE_RESULT = "Pos_Value"
NEGATIVE_RESULT = "Neg_Value"
BMI, WEIGHT, HEIGHT = "BMI", "WEIGHT", "HEIGHT"

# Flags always present in the daily conditions table; the concept sheets can add more.
STANDARD_CONDITIONS = (
    "cardiac",
    "covid_dx",
    "diabetes",
    "fatigue",
    "heart_failure",
    "hypertension",
    "kidney_disease",
    "long_covid",
    "lung_disease",
    "obesity",
)

MAX_CATALOG_ROWS = 50_000
_KEY_COLUMNS = {*columns.PERSON_DAY, "fact_date", "source_table"}
_FIXED_COLUMNS = {
    *_KEY_COLUMNS,
    *DAY_FLAGS,
    *columns.COHORT_DATES,
    *columns.EPISODE_DATES,
    *(name for grade in EVIDENCE_GRADES for name in (grade.in_stay, grade.in_ed)),
    *(columns.DEATH_FLAG, columns.DEATH_IN_WINDOW, columns.IN_ANY_STAY),
    *("is_first_reinfection", "pre_covid", "post_covid", "bmi_rounded", "bmi_source"),
}


def result_columns(test: str) -> tuple[str, str]:
    """Return the names of a test's positive and negative flag columns."""
    return f"{test}_pos", f"{test}_neg"


@dataclass(frozen=True)
class Phase:
    """A period of a patient's timeline that is aggregated in the summary.

    ``word`` is the keyword that selects features from the concept sheets, ``day_flag`` filters
    the daily rows, ``suffix`` is appended to summary column names, and ``always`` lists the
    features included even without a sheet row.
    """

    name: str
    word: str
    day_flag: str
    suffix: str
    always: tuple[str, ...]
    with_tests: bool = False


_INDEX_PHASE_FEATURES = ("bmi_rounded", "had_vaccine_administered")
PHASES = (
    Phase(
        "pre",
        "pre",
        "pre_covid",
        "before_or_day_of_covid",
        _INDEX_PHASE_FEATURES,
        with_tests=True,
    ),
    *(
        Phase(
            f"during_{grade.name}",
            "during",
            grade.in_stay,
            f"during_{grade.name}_covid_hospitalization",
            ("covid_patient_death",),
        )
        for grade in EVIDENCE_GRADES
    ),
    Phase(
        "post",
        "post",
        "post_covid",
        "post_covid",
        (*_INDEX_PHASE_FEATURES, "is_first_reinfection"),
        with_tests=True,
    ),
)


@dataclass(frozen=True)
class FeatureCatalog:
    """Catalog rows from the manually maintained concept sheets, and the columns they define.

    Column names are lowercased prefixes with special characters preserved. If a name collides
    with a key, a flag or another prefix's columns, ``_test``, ``_measure`` or ``_condition`` is
    appended.
    """

    rows: Sequence[Row]
    config: StudyConfig

    @classmethod
    def of(cls, catalog: DataFrame, config: StudyConfig) -> FeatureCatalog:
        """Collect a catalog, raising ``ValueError`` if it has too many rows to turn into columns."""
        rows = catalog.take(MAX_CATALOG_ROWS + 1)
        if len(rows) > MAX_CATALOG_ROWS:
            raise ValueError(
                f"the concept sheets have more than {MAX_CATALOG_ROWS} rows"
            )
        return cls(rows, config)

    def measurement_sets(self, is_qual: int) -> list[Row]:
        """Return the qualitative (1) or quantitative (0) rows of the measurement domain."""
        return [
            row
            for row in self.rows
            if row.is_qual == is_qual and "measurement" in (row.domain or "")
        ]

    @cached_property
    def tests(self) -> dict[str, str]:
        """Mapping from the base name of each pair of test flags to its source prefix."""
        prefixes = _collect_prefixes(
            self.config.standard_tests, self.measurement_sets(is_qual=1)
        )
        return _resolve_name_collisions(
            prefixes, "_test", result_columns, _FIXED_COLUMNS
        )

    @cached_property
    def measures(self) -> dict[str, str]:
        """Mapping from each value column to its source prefix."""
        standard_prefixes = (*self.config.standard_measures, HEIGHT, WEIGHT, BMI)
        prefixes = _collect_prefixes(
            standard_prefixes, self.measurement_sets(is_qual=0)
        )
        flags = map(str.lower, self.config.life_support_flags)
        reserved = _FIXED_COLUMNS.union(flags, *map(result_columns, self.tests))
        return _resolve_name_collisions(
            prefixes, "_measure", lambda name: (name, unit_column(name)), reserved
        )

    @cached_property
    def conditions(self) -> dict[str, list[str]]:
        """Mapping from each condition flag, in alphabetical order, to the variants of its prefix."""
        prefixes_by_flag: dict[str, list[str]] = {
            name: [] for name in STANDARD_CONDITIONS
        }
        for row in self.rows:
            if row.indicator_prefix and "condition" in (row.domain or ""):
                name = row.indicator_prefix.lower()
                name += "_condition" if name in _KEY_COLUMNS else ""
                prefixes_by_flag.setdefault(name, []).append(row.indicator_prefix)
        return dict(sorted(prefixes_by_flag.items()))

    @property
    def bmi_bounds(self) -> tuple[float | None, float | None]:
        """The widest acceptable range across the BMI concept sets."""
        bmi_sets = [
            row
            for row in self.measurement_sets(is_qual=0)
            if row.indicator_prefix == BMI
        ]
        lower_bounds = [
            row.lower_bound for row in bmi_sets if row.lower_bound is not None
        ]
        upper_bounds = [
            row.upper_bound for row in bmi_sets if row.upper_bound is not None
        ]
        return min(lower_bounds, default=None), max(upper_bounds, default=None)

    @property
    def unharmonized(self) -> list[str]:
        """Names of the concept sets whose raw values and units are used without validation."""
        return sorted(
            {row.concept_set_name for row in self.rows if not row.harmonized_flag}
        )

    def of_phase(
        self, phase: Phase, daily_df: DataFrame, with_renamed: bool = False
    ) -> list[str]:
        """Return the sorted int and double columns of ``daily_df`` to summarize for a phase.

        Columns are matched against the phase's lowercased prefixes. ``with_renamed`` also
        includes columns of those prefixes that were renamed to avoid a name collision.
        """

        def get_feature_names(
            rows: Iterable[Row], prefix_by_name: dict[str, str]
        ) -> set[str]:
            phase_rows = (
                row for row in rows if phase.word in (row.pre_during_post or "")
            )
            prefixes = {
                row.indicator_prefix for row in phase_rows if row.indicator_prefix
            }
            resolved_names = (
                name for name, prefix in prefix_by_name.items() if prefix in prefixes
            )
            return {prefix.lower() for prefix in prefixes}.union(
                resolved_names if with_renamed else ()
            )

        candidates = get_feature_names(self.rows, self.measures).union(phase.always)
        if phase.with_tests and not self.config.omit_qualitative_features:
            candidates.update(
                *map(
                    result_columns,
                    get_feature_names(self.measurement_sets(is_qual=1), self.tests),
                )
            )
        return sorted(
            candidates
            & {name for name, dtype in daily_df.dtypes if dtype in ("int", "double")}
        )


def _collect_prefixes(
    standard_prefixes: Sequence[str], rows: Iterable[Row]
) -> list[str]:
    catalog_prefixes = {
        row.indicator_prefix for row in rows if row.concept_set_name is not None
    }
    extra_prefixes = catalog_prefixes - {POSITIVE_RESULT, NEGATIVE_RESULT, None, ""}
    return list(dict.fromkeys((*standard_prefixes, *sorted(extra_prefixes))))


def _resolve_name_collisions(
    prefixes: Iterable[str],
    suffix: str,
    get_columns: Callable[[str], Iterable[str]],
    reserved: set[str],
) -> dict[str, str]:
    """Map a unique name to each prefix, appending ``suffix`` until none of its columns collide."""
    prefix_by_name, reserved = {}, set(reserved)
    for prefix in prefixes:
        name = prefix.lower()
        while reserved.intersection(get_columns(name)):
            name += suffix
        reserved.update(get_columns(name))
        prefix_by_name[name] = prefix
    return prefix_by_name
