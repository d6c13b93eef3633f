"""Shared test fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from cohortline import Study
from cohortline.session import build_session
from tests.damage import write_corrupted_copy
from tests.records import Records


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Jobs on small tables finish too quickly to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path to the default sample dataset."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_study(spark, sample) -> Study:
    return Study.of(spark, sample)


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    """Return the path to a dataset with enough patients to measure model and sketch accuracy."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def damaged(sample, tmp_path_factory) -> str:
    """Write a copy of the sample dataset with edge-case values, duplicates and hot keys."""
    return write_corrupted_copy(sample, tmp_path_factory.mktemp("damaged"))


@pytest.fixture(scope="session")
def damaged_study(spark, damaged) -> Study:
    return Study.of(spark, damaged)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a dataset with a vocabulary and one site, but no patients."""
    return Records().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def empty_study(spark, empty) -> Study:
    return Study.of(spark, empty)
