"""Purge the patients of withdrawn sites from a stored study."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from cohortline.operators.rows import create_literal_df
from cohortline.plans.build import StudyBuild
from cohortline.plans.output import Withdrawals
from cohortline.plans.refresh import CURRENT_MEASUREMENT
from cohortline.plans.stages import COHORT, PERSON_STAGES
from cohortline.plans.study import Source, Study
from cohortline.session import run_concurrently
from cohortline.sources.store import StoreError, TableStore
from cohortline.sources.upserts import KeyedTable, replace_by_key
from cohortline.streaming.jobs import LIVE_TABLES

# Every table that can receive upserts.
KEYED_TABLES = {
    table.name: table
    for table in (
        *(stage.table for stage in PERSON_STAGES),
        CURRENT_MEASUREMENT,
        *LIVE_TABLES,
    )
}


def withdraw_sites(
    store: TableStore, person_df: DataFrame, site_ids: Sequence[int]
) -> DataFrame:
    """Delete the sites' persons from every stored table with a person id and return row counts.

    This covers stages, reports, live tables and their journals. All other rows are unchanged.
    The sites are recorded in the output directory so that later builds, reports, refreshes and
    streams exclude their persons. If this job is interrupted, no stored stage is reused or
    refreshed until the job has been rerun.
    """
    table_names = store.tables_with("person_id")
    if not table_names:
        raise StoreError(f"{store.root} holds no stage of a study")
    previous_withdrawals = Withdrawals.of(store)
    withdrawals = Withdrawals(sorted({*previous_withdrawals.sites, *site_ids}))
    withdrawals._replace(purged=False).keep(store)
    withdrawn_persons = withdrawals.persons(person_df)

    def purge_table(name: str) -> tuple[str, int, int, int]:
        table = KEYED_TABLES.get(name, KeyedTable(name, replace_by_key("person_id")))
        stored_df = table.read(store)
        rows_before = stored_df.count()
        rows_removed = withdrawn_persons.keep(stored_df).count()
        if (
            rows_removed
            or withdrawals != previous_withdrawals
            and store.has_spare(name)
        ):
            table.rewrite(store, withdrawn_persons.drop(stored_df))
            store.overwrite_old_rows(name)
        return name, rows_before, rows_removed, table.read(store).count()

    row_counts = run_concurrently(store.spark, purge_table, table_names)
    withdrawals.keep(store)
    schema = "stage string, rows_before bigint, rows_removed bigint, rows_after bigint"
    return create_literal_df(store.spark, row_counts, schema)


def get_largest_sites(store: TableStore, limit: int) -> list[int]:
    """Return the sites with the most members in the stored cohort, breaking ties by lowest id."""
    counts_df = COHORT.table.read(store).groupBy("data_partner_id").count()
    return [
        row[0]
        for row in counts_df.orderBy(desc("count"), "data_partner_id").take(limit)
    ]


def site_withdrawal(
    spark: SparkSession, source: Source, site: int | None = None
) -> DataFrame:
    """Simulate a site withdrawal on a fresh build in scratch storage and report the rows removed.

    ``site`` defaults to the worst case: the site with the most members, with ties broken by lowest
    id. Use :func:`withdraw_sites` to apply a withdrawal to an active study.
    """
    study = Study.of(spark, source)
    build = StudyBuild(study)
    build.run()
    site_ids = get_largest_sites(build.store, 1) if site is None else [site]
    return withdraw_sites(build.store, study.inputs["person"], site_ids)
