"""Build the concept catalog, which maps concept sets to output columns and valid value ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cohortline.config import StudyConfig
from cohortline.functions.values import flag, number
from cohortline.operators.rows import union_by_name

SET_NAME_COLUMN = "concept_set_name"
SHEET_COLUMNS = (SET_NAME_COLUMN, "indicator_prefix", "domain", "pre_during_post")


def current_concepts(
    members: DataFrame, set_names: Sequence[str] | None = None
) -> DataFrame:
    """Return (concept_id, concept_set_name) for the latest version of the given sets (default: all)."""
    name_filter = (
        col(SET_NAME_COLUMN).isNotNull()
        if set_names is None
        else col(SET_NAME_COLUMN).isin(list(set_names))
    )
    latest_df = members.where(
        col("is_most_recent_version") & name_filter & isnotnull("concept_id")
    )
    return latest_df.select("concept_id", SET_NAME_COLUMN)


def stack_concept_sheets(required_df: DataFrame, custom_df: DataFrame) -> DataFrame:
    """Union the required and custom sheets into the ``concept_sheets`` input."""
    sheets = {"required": required_df, "custom": custom_df}
    return union_by_name(
        sheet.withColumn("sheet", lit(name)) for name, sheet in sheets.items()
    )


def in_domain(domain: str) -> Column:
    """Return whether a sheet row's free-text domain list contains ``domain``."""
    return col("domain").contains(domain)


def select_concept_sets(
    catalog: DataFrame, domain: str, is_qual: int | None = None
) -> DataFrame:
    """Filter the catalog by domain and, optionally, to qualitative (1) or other (0) sets."""
    domain_df = catalog.where(in_domain(domain))
    return domain_df if is_qual is None else domain_df.where(col("is_qual") == is_qual)


def merge_concept_sheets(sheets: DataFrame) -> DataFrame:
    """Deduplicate rows across both sheets, keeping the latest pinned version of each.

    ``custom_measure`` is true if any row of the custom sheet lists the set as a measurement.
    """
    any_custom_measure = bool_or((col("sheet") == "custom") & in_domain("measurement"))
    is_custom_measure = col(SET_NAME_COLUMN).isNotNull() & any_custom_measure.over(
        Window.partitionBy(SET_NAME_COLUMN)
    )
    grouped = sheets.withColumn("custom_measure", is_custom_measure).groupBy(
        *SHEET_COLUMNS, "custom_measure"
    )
    return grouped.agg(F.max("codeset_id").alias("pinned_id"))


def build_concept_set_profiles(
    members: DataFrame, canonical_units: DataFrame, single_member: bool
) -> DataFrame:
    """Return the latest ``codeset_id``, widest bounds and harmonization status per set name.

    Canonical units on any version of a set apply to its name. With ``single_member``, a set is
    harmonized only if some version has exactly one member row and one canonical unit row.
    """
    ranges = canonical_units.withColumn("has_units", lit(True))
    if single_member:
        pair_counts = (
            members.join(canonical_units, "codeset_id").groupBy("codeset_id").count()
        )
        ranges = ranges.join(pair_counts, "codeset_id").withColumn(
            "has_units", col("count") == 1
        )
    return (
        members.join(ranges, "codeset_id", "left")
        .groupBy(SET_NAME_COLUMN)
        .agg(
            F.max(when(col("is_most_recent_version"), col("codeset_id"))).alias(
                "codeset_id"
            ),
            F.min(number("min_acceptable_value")).alias("lower_bound"),
            F.max(number("max_acceptable_value")).alias("upper_bound"),
            (count_if("has_units") > 0).alias("harmonized"),
        )
    )


def concept_catalog(
    sheets: DataFrame,
    members: DataFrame,
    canonical_units: DataFrame,
    config: StudyConfig,
) -> DataFrame:
    """Build the catalog: one row per distinct sheet row, with its set's version, bounds and type.

    Only custom measures can be unharmonized. A required measure without canonical units counts
    as harmonized and has no bounds, so all its values are rejected. Use
    :func:`find_sets_without_units` to detect such rows.
    """
    profiles = build_concept_set_profiles(
        members, canonical_units, config.single_member_harmonization
    )
    is_unharmonized = col("custom_measure") & ~col("harmonized").eqNullSafe(True)
    version = (
        coalesce("pinned_id", "codeset_id")
        if config.pin_codesets
        else col("codeset_id")
    )
    return (
        merge_concept_sheets(sheets)
        .join(profiles, SET_NAME_COLUMN, "left")
        .select(
            *SHEET_COLUMNS,
            version.alias("codeset_id"),
            (1 - flag(is_unharmonized)).alias("harmonized_flag"),
            "lower_bound",
            "upper_bound",
            flag(col(SET_NAME_COLUMN).isin(*config.qualitative_sets)).alias("is_qual"),
        )
    )


def find_sets_without_units(
    sheets: DataFrame,
    members: DataFrame,
    canonical_units: DataFrame,
    config: StudyConfig,
) -> DataFrame:
    """Return distinct (sheet, set, prefix) for numeric measures whose set has no canonical units."""
    is_numeric = flag(col(SET_NAME_COLUMN).isin(*config.qualitative_sets)) == 0
    measures = select_concept_sets(sheets, "measurement").where(is_numeric)
    members_with_units = members.join(canonical_units, "codeset_id", "left_semi")
    missing_units_df = measures.join(members_with_units, SET_NAME_COLUMN, "left_anti")
    return missing_units_df.select(
        "sheet", SET_NAME_COLUMN, "indicator_prefix"
    ).distinct()


def expand_concepts(catalog: DataFrame, members: DataFrame) -> DataFrame:
    """Join each catalog row to the concepts in its set's latest version, with ``concept_id`` first."""
    return (
        current_concepts(members)
        .join(catalog, SET_NAME_COLUMN)
        .select("concept_id", *catalog.columns)
    )


def expand_concepts_pinned(
    catalog: DataFrame, members: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Like :func:`expand_concepts`, but use the pinned version where a sheet row specifies one."""
    sheet_row = struct(*SHEET_COLUMNS).alias("sheet_row")
    pinned_versions = sheets.select(sheet_row, "codeset_id").distinct()
    pinned_catalog = (
        catalog.drop("codeset_id")
        .select("*", sheet_row)
        .join(pinned_versions, "sheet_row")
    )
    pinned_catalog = pinned_catalog.select(catalog.columns)
    pinned_concepts = members.select("concept_id", "codeset_id").join(
        pinned_catalog, "codeset_id"
    )
    return expand_concepts(
        pinned_catalog.where(isnull("codeset_id")), members
    ).unionByName(pinned_concepts)


def unit_names(canonical_units: DataFrame) -> DataFrame:
    """Return the lexicographically smallest name for each canonical unit ID."""
    unit_name = F.min("omop_unit_concept_name").alias("harmonized_unit")
    return canonical_units.groupBy("omop_unit_concept_id").agg(unit_name)
