"""Helpers for building small input tables for tests. All patients and values are synthetic."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortline.sources.schemas import SCHEMAS

INDEX_DATE = date(2021, 3, 1)
RUN_DATE = date(2023, 6, 30)
SITE_ID = 1

PCR = 100
RETIRED_PCR = 109
ANTIBODY = 102
POSITIVE = 900
NEGATIVE = 901
UNCLEAR = 999
HEIGHT, WEIGHT, OLD_WEIGHT, BMI, CREATININE, CRP, BASE_EXCESS, RESP_RATE = range(
    110, 118
)
FERRITIN, COVID = 120, 200

# (codeset_id, name, whether it is the latest version, concept IDs)
CONCEPT_SETS = (
    (1, "CovidPcrAg", True, [PCR]),
    (2, "CovidPcrAg", False, [PCR, RETIRED_PCR]),
    (3, "CovidAntibody", True, [ANTIBODY]),
    (4, "ResultPos", True, [POSITIVE]),
    (5, "ResultNeg", True, [NEGATIVE]),
    (6, "CovidDiagnosis", True, [COVID]),
    (7, "Height", True, [HEIGHT]),
    (8, "Weight", True, [WEIGHT]),
    (9, "Weight", False, [OLD_WEIGHT]),
    (10, "Bmi", True, [BMI]),
    (11, "Creatinine", True, [CREATININE, 119]),
    (12, "Crp", True, [CRP]),
    (13, "BaseExcess", True, [BASE_EXCESS]),
    (14, "RespRate", True, [RESP_RATE]),
    (15, "Ferritin", True, [FERRITIN]),
)
UNITS = (
    (7, HEIGHT, "m", 1.0, 2.5),
    (9, WEIGHT, "kg", 20.0, 300.0),
    (10, BMI, "kg/m2", 12.0, 60.0),
    (11, CREATININE, "mg/dL", 0.2, 15.0),
    (13, BASE_EXCESS, "mmol/L", -30.0, 30.0),
    (15, FERRITIN, "ng/mL", 1.0, 20000.0),
)
SHEETS = (
    ("CovidPcrAg", "PCR_AG", "measurement", "pre, post", None, "required"),
    ("CovidAntibody", "Antibody", "measurement", "pre, post", None, "required"),
    ("ResultPos", "Pos_Value", "measurement", "pre, post", None, "required"),
    ("ResultNeg", "Neg_Value", "measurement", "pre, post", None, "required"),
    ("Height", "HEIGHT", "measurement", "pre, post", None, "required"),
    ("Weight", "WEIGHT", "measurement", "pre, post", 9, "required"),
    ("Bmi", "BMI", "measurement", "pre, post", None, "required"),
    ("RespRate", "RESP_RATE", "measurement", "during", None, "required"),
    ("Ventilation", "IMV", "procedure, device", "during", None, "required"),
    ("Diabetes", "DIABETES", "condition", "pre, post", None, "required"),
    ("Diabetes", "DIABETES", "condition", "pre, post", None, "custom"),
    ("Creatinine", "CREATININE", "measurement", "pre, during, post", None, "custom"),
    ("Crp", "CRP", "measurement, observation", "during", None, "custom"),
    ("BaseExcess", "BASE_EXCESS", "measurement", "during", None, "custom"),
)

DateOrOffset = int | date | None


def day(when: DateOrOffset) -> date | None:
    """Convert a day offset from ``INDEX_DATE`` to a date. Dates and None are returned unchanged."""
    return INDEX_DATE + timedelta(when) if isinstance(when, int) else when


class Records:
    """Row-by-row builder for test input tables, seeded with a small vocabulary and one site."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = defaultdict(list)
        self.load_date = date(2021, 12, 1)
        self._ids = count(1)
        for codeset_id, name, latest, concepts in CONCEPT_SETS:
            self.concept_set(codeset_id, name, concepts, latest)
        for row in UNITS:
            self.add("canonical_units", *row)
        for row in SHEETS:
            self.add("concept_sheets", *row)
        self.site(SITE_ID)

    def add(self, table: str, *values, **fields) -> None:
        """Add a row, setting leading columns by position and others by name. Unset columns are null."""
        self.rows[table].append(dict(zip(SCHEMAS[table].names, values)) | fields)

    def _deliver(self, table: str, *values, **fields) -> None:
        self.add(
            table, next(self._ids), *values, **{"load_date": self.load_date} | fields
        )

    def concept_set(
        self, codeset_id: int, name: str, concepts, latest: bool = True
    ) -> None:
        for concept in concepts:
            self.add("concept_set_members", codeset_id, name, latest, concept)

    def site(
        self, site: int, run_date: date | None = RUN_DATE, shift: str | None = "0"
    ) -> None:
        self.add("site_manifest", site, run_date, max_num_shift_days=shift)

    def person(
        self, person: int, site: int | None = SITE_ID, born=(1980, 1, 1), **fields
    ) -> None:
        self.add("person", person, *born, data_partner_id=site, **fields)

    def member(self, person: int, index: DateOrOffset = 0, **fields) -> None:
        """Add a cohort member: a person with a COVID diagnosis on the index date."""
        self.person(person, **fields)
        self.diagnosis(person, index)

    def diagnosis(self, person: int, when: DateOrOffset, concept: int = COVID) -> None:
        self._deliver("condition_occurrence", person, day(when), concept)

    def result(
        self,
        person: int,
        when: DateOrOffset,
        result=POSITIVE,
        test: int = PCR,
        **fields,
    ) -> None:
        self._deliver("measurement", person, day(when), test, result, **fields)

    def lab(
        self, person: int, when: DateOrOffset, concept: int, value, raw=None, unit=None
    ) -> None:
        """Add a numeric measurement, reusing its concept ID as the harmonized unit ID."""
        unit_id = None if value is None else concept
        self._deliver(
            "measurement", person, day(when), concept, None, raw, unit, value, unit_id
        )

    def visit(
        self, person: int, when: DateOrOffset, stay=(None, None), site: int = SITE_ID
    ) -> None:
        self._deliver("microvisits", person, site, day(when), *map(day, stay))

    def fact(self, person: int, when: DateOrOffset, **flags: int) -> None:
        self.add("domain_days", person, day(when), "conditions", **flags)

    def death(self, person: int, when: DateOrOffset) -> None:
        self.add("covid_deaths", person, day(when), RUN_DATE, 1)

    def episodes(
        self, person: int, strong=(None, None, None), weak=(None, None, None)
    ) -> None:
        """Add COVID episodes. Each grade is (first stay start, first stay end, first emergency visit)."""
        self.add("covid_episodes", person, *map(day, (*strong, *weak)))

    def write(self, output_dir: Path, part_name: str = "part") -> str:
        """Append buffered rows to ``output_dir`` as one Parquet file per table and clear the buffer."""
        for table, schema in SCHEMAS.items():
            path = output_dir / f"{table}.parquet"
            if self.rows[table] or not path.exists():
                path.mkdir(parents=True, exist_ok=True)
                arrow_table = pa.Table.from_pylist(
                    self.rows.pop(table), to_arrow_schema(schema)
                )
                # Write to a temporary file and rename it so a running stream never reads a partial file.
                pq.write_table(arrow_table, path / "_draft")
                (path / "_draft").rename(path / f"{part_name}.parquet")
        return str(output_dir)
