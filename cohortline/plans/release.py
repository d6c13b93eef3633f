"""De-identify the two final tables: pseudonymize ids, shift dates, generalize address and age."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    date_add,
    datediff,
    lit,
    make_dt_interval,
    sha2,
    substring,
    unhex,
    when,
)

from cohortline.columns import quoted
from cohortline.operators.rows import create_literal_df, union_by_name
from cohortline.plans.build import StudyBuild
from cohortline.plans.stages import DAY_FACTS, SUMMARY
from cohortline.plans.study import Source, Study
from cohortline.session import compilable_methods, run_concurrently
from cohortline.sources.files import HadoopPath
from cohortline.sources.store import StoreError, TableStore

KEY_TABLE = "release_keys"
MAX_SHIFT_DAYS = 180
AGE_CAP = 90
SUPPRESSED_COLUMNS = ("date_of_birth", "data_extraction_date", "city", "county")

_DRY_RUN_SECRET = "not secret, for rehearsals only"
# SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


class Release(NamedTuple):
    """The stored de-identified tables and their re-identification key table."""

    day_facts: DataFrame
    patient_summary: DataFrame
    keys: DataFrame


def add_pseudonym_and_shift(df: DataFrame, secret: str) -> DataFrame:
    """Add ``pseudonym`` and non-zero ``shift_days`` from separate parts of the ``person_id`` HMAC.

    The secret is passed to tasks as a single-row DataFrame to keep it out of query plans and logs.
    """
    key = secret.encode()
    key = hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    key_block = key.ljust(_BLOCK_BYTES, b"\0")
    padded_keys = [
        bytes(byte ^ pad for byte in key_block) for pad in (_INNER_PAD, _OUTER_PAD)
    ]
    pads = create_literal_df(
        df.sparkSession, [padded_keys], "inner binary, outer binary"
    )

    def hash_with_pad(pad_col: str, message: Column) -> Column:
        return sha2(concat(pads.select(pad_col).scalar(), message), 256)

    def slice_digest(start: int, length: int) -> Column:
        """Slice the hex digest as binary, since a string substring scans all its characters."""
        return substring(col("pseudonym").cast("binary"), start, length).cast("string")

    message = col("person_id").cast("string").cast("binary")
    hashed = df.withColumn(
        "pseudonym", hash_with_pad("outer", unhex(hash_with_pad("inner", message)))
    )
    bucket = conv(slice_digest(33, 15), 16, 10).cast("long") % (2 * MAX_SHIFT_DAYS)
    shift = when(bucket < MAX_SHIFT_DAYS, bucket).otherwise(bucket + 1) - MAX_SHIFT_DAYS
    return hashed.withColumns(
        {"pseudonym": slice_digest(1, 32), "shift_days": shift.cast("int")}
    )


def deidentify(df: DataFrame, secret: str) -> DataFrame:
    """De-identify a table for sharing. Rows are transformed independently, without a join."""
    age = col("age_at_covid")
    replacements = {
        "person_id": col("pseudonym"),
        "postal_code": substring("postal_code", 1, 3),
        "age_at_covid": when(age > AGE_CAP, AGE_CAP).otherwise(age),
        "max_num_shift_days": concat("max_num_shift_days", lit(f" + {MAX_SHIFT_DAYS}")),
        "shift_date_yn": lit("Y"),
    }

    def deidentify_column(name: str, dtype: str) -> Column:
        value = replacements.get(name, col(quoted(name)))
        if dtype == "date":
            value = date_add(value, "shift_days")
        elif dtype.startswith("timestamp"):
            value = value + make_dt_interval("shift_days")
        return value.alias("pseudonym" if name == "person_id" else name)

    retained = df.drop(*SUPPRESSED_COLUMNS)
    return add_pseudonym_and_shift(retained, secret).select(
        *(deidentify_column(*column) for column in retained.dtypes)
    )


def release_study(
    study: Study, secret: str, release_store: TableStore, key_store: TableStore
) -> Release:
    """Write the de-identified day facts and summary, with the key table in a separate store.

    Extra input columns are also released, with dates shifted and text left unchanged.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    release_uri, key_uri = (
        HadoopPath(study.spark, store.root).uri() + "/"
        for store in (release_store, key_store)
    )
    if key_uri.startswith(release_uri):
        raise StoreError("the key table may not lie inside the release")
    if identified_tables := release_store.tables_with("person_id"):
        raise StoreError(
            f"{release_store.root} holds tables with person ids: {identified_tables}"
        )

    tables = {stage.name: getattr(study, stage.name) for stage in (DAY_FACTS, SUMMARY)}
    if any(
        {"pseudonym", "shift_days"}.intersection(df.columns) for df in tables.values()
    ):
        raise StoreError("a column named pseudonym or shift_days cannot be released")
    person_ids = union_by_name(
        df.select("person_id") for df in tables.values()
    ).distinct()
    key_table = key_store.write(KEY_TABLE, add_pseudonym_and_shift(person_ids, secret))

    def write_deidentified(name: str) -> DataFrame:
        return release_store.write(name, deidentify(tables[name], secret))

    with compilable_methods(study.spark):
        return Release(
            *run_concurrently(study.spark, write_deidentified, tables), key_table
        )


def deidentified_release(
    spark: SparkSession, source: Source, secret: str = _DRY_RUN_SECRET
) -> DataFrame:
    """Dry-run a release in scratch storage and return a per-member preview of the output.

    ``first_offset`` and ``last_offset`` give the released date range relative to the released index
    date, and are unaffected by date shifting. Use :func:`release_study` for a shareable release.
    """
    build = StudyBuild(Study.of(spark, source))
    build.run()
    release = release_study(build.study, secret, TableStore(spark), TableStore(spark))
    index_col = build.study.config.index_column
    day_stats = release.day_facts.groupBy("pseudonym").agg(
        count("*").alias("fact_days"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    preview_cols = (
        "postal_code",
        "age_at_covid",
        "shift_date_yn",
        "max_num_shift_days",
        "severity_type",
    )
    members = release.patient_summary.select("pseudonym", index_col, *preview_cols)
    return (
        members.join(release.keys, "pseudonym")
        .join(day_stats, "pseudonym")
        .select(
            *release.keys.columns,
            col(index_col).alias("released_index_date"),
            *preview_cols,
            "fact_days",
            *(
                datediff(bound, index_col).alias(f"{bound}_offset")
                for bound in ("first", "last")
            ),
        )
    )
