"""Corpus table helpers and column expressions shared by all operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    struct,
    transform,
    translate,
    xxhash64,
)

from cohortline.sources.inputs import get_table_path

_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table at ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(get_table_path(base_dir, name, "parquet"))


def fill_null_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings, preserving the column name."""
    return coalesce(col(col_name), lit("")).alias(col_name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs.select(col("doc_id").cast("long"), fill_null_text())


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 4 MB unless already configured, and return ``df``.

    Every running task holds several off-heap copies of a batch, which is costly at Spark's
    default of 64 MB.
    """
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_CONF[0], conf.get(*_ARROW_BATCH_BYTES_CONF))
    return df


def row_key() -> Column:
    """Build a non-null document join key that distinguishes different texts with the same ID."""
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.alias("doc_id"), xxhash64(fill_null_text()).alias("text_hash"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Null IDs do not belong to any fold.
    """
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]
