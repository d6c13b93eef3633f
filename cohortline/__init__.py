"""Spark jobs for cohort studies on electronic health records."""

from cohortline.config import COVID_STUDY, StudyConfig
from cohortline.plans.study import Study
from cohortline.sources.inputs import Inputs
from cohortline.sources.store import TableStore

__all__ = ["COVID_STUDY", "Inputs", "Study", "StudyConfig", "TableStore"]
