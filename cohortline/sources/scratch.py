"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from functools import cache
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cohortline.sources.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SNAPSHOT_FOLDERS: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It may be left unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, f"{parent}/cohortline-{uuid4().hex}")
    folder.remove_at_exit()
    return folder.location


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint folder that is cleaned up on application exit."""
    return f"{_get_application_folder(spark, get_checkpoint_folder(spark))}/{label}-{uuid4().hex}"


def snapshot(frame: DataFrame, label: str) -> DataFrame:
    """Materialize ``frame`` as a scratch table and return that table.

    Unlike a cache, the table survives executor loss and uses no executor memory. Its file
    size also lets Spark choose a broadcast join before any shuffle starts.
    """
    spark = frame.sparkSession
    folder = ManagedFolder(spark, new_scratch_path(spark, label))
    frame.write.parquet(f"{folder.location}/rows")
    snapshot_df = spark.read.schema(frame.schema).parquet(f"{folder.location}/rows")
    _SNAPSHOT_FOLDERS[snapshot_df] = folder
    return snapshot_df


def replace_snapshot(previous_df: DataFrame, frame: DataFrame, label: str) -> DataFrame:
    """Take a :func:`snapshot` of ``frame``, then delete ``previous_df`` if it is also a snapshot.

    This limits a loop to two scratch tables at a time. Do not read ``previous_df`` afterwards.
    """
    snapshot_df = snapshot(frame, label)
    if folder := _SNAPSHOT_FOLDERS.pop(previous_df, None):
        folder.remove()
    return snapshot_df
