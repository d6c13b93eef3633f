"""Registry of the tables and reports that can be requested by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortline.analyses import (
    controls,
    courses,
    hospital,
    infections,
    population,
    risks,
)
from cohortline.feasibility import concept_sets, concepts
from cohortline.models import matching, patterns, prognosis, risk_factors, weighting
from cohortline.plans import tables
from cohortline.plans.refresh import release_differences
from cohortline.quality import drift, integrity, labs, membership, sites

_REPORT_MODULES = (
    tables,
    *(integrity, labs, membership, sites, drift),
    *(population, risks, hospital, courses, infections, controls),
    *(concept_sets, concepts),
    *(prognosis, weighting, matching, patterns, risk_factors),
)


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return report functions keyed by name.

    Includes ``release_differences`` and every public function in the report modules whose first
    two parameters are ``spark`` and ``source``.
    """
    reports = {
        name: function
        for module in _REPORT_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
    return reports | {release_differences.__name__: release_differences}
