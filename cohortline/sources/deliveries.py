"""Deliveries: batches of event rows that sites sent within a load date range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# The load dates on which the COVID-19 study's second and third deliveries begin.
DELIVERY_CUTOFFS = (date(2022, 1, 1), date(2023, 1, 1))


@dataclass(frozen=True)
class Delivery:
    """A batch of rows with load dates in ``[since, until)``. None leaves that end unbounded."""

    number: int
    since: date | None = None
    until: date | None = None

    def rows(self, records: DataFrame) -> DataFrame:
        """Return the records in this delivery."""
        cumulative = self.rows_so_far(records)
        return (
            cumulative
            if self.since is None
            else cumulative.where(col("load_date") >= self.since)
        )

    def rows_so_far(self, records: DataFrame) -> DataFrame:
        """Return the records in this delivery and all earlier ones."""
        return (
            records
            if self.until is None
            else records.where(col("load_date") < self.until)
        )


def split_into_deliveries(cutoffs: Sequence[date]) -> list[Delivery]:
    """Split the full load date range at the cutoffs into deliveries numbered from 1."""
    date_ranges = pairwise([None, *sorted(cutoffs), None])
    return [
        Delivery(number, *bounds) for number, bounds in enumerate(date_ranges, start=1)
    ]
