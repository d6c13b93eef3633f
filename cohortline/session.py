"""Spark session setup for the CLI and tests, and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing a Python call site for every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build generates about 260 classes, so the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, which the widest tables would otherwise generate.
    HUGE_METHOD_LIMIT_KEY: "8000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with library defaults. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("cohortline")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def compilable_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the library's codegen method size limit, if unset, for wide-table jobs."""
    was_unset = spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
    if was_unset:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, DEFAULT_SETTINGS[HUGE_METHOD_LIMIT_KEY])
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(HUGE_METHOD_LIMIT_KEY)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently and return the results in input order.

    The jobs inherit the caller's job group, so cancelling that group cancels them too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
