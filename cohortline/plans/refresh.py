"""Incremental refresh of stored tables from data deliveries.

Each ``refresh_`` function applies one delivery. They are idempotent and safe to rerun after an
interruption. The functions that take a source apply a sequence of deliveries.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from cohortline.columns import COHORT_DATES, FIRST_DIAGNOSIS, FIRST_POSITIVE, quoted
from cohortline.operators.events import index_dates
from cohortline.operators.partitions import repartition_by_key, estimate_num_partitions
from cohortline.operators.persons import (
    find_shift_sensitive_births,
    get_max_date_shift,
    build_person_key_set,
)
from cohortline.operators.rows import union_by_name
from cohortline.operators.summary import unit_inventory, add_unit_lists
from cohortline.plans.output import (
    Withdrawals,
    apply_amendments,
    record_parameters,
    require_same_parameters,
)
from cohortline.plans.stages import (
    COHORT,
    DAY_FACTS,
    PERSON_STAGES,
    STAGE_GROUPS,
    SUMMARY,
    LineageResolver,
    Stage,
)
from cohortline.plans.study import Source, Study
from cohortline.session import run_concurrently
from cohortline.sources.deliveries import (
    DELIVERY_CUTOFFS,
    Delivery,
    split_into_deliveries,
)
from cohortline.sources.inputs import DELIVERED_TABLE_NAMES
from cohortline.sources.schemas import CODED_TABLES
from cohortline.sources.scratch import snapshot
from cohortline.sources.store import Lineage, StoreError, TableStore
from cohortline.sources.upserts import KeyedTable, merge_with_reducer

log = logging.getLogger(__name__)

_BATCH_COLUMNS = ("first_batch", "index_batch")
_REGISTER_COLUMNS = ("person_id", *COHORT_DATES, "data_partner_id", *_BATCH_COLUMNS)


def _get_latest_measurements(rows: DataFrame) -> DataFrame:
    """Return the latest record for each measurement id, with its earliest ``first_load_date``.

    Repartition first: duplicates are rare, and partial aggregation would sort whole input files.
    """
    value_cols = rows.drop("measurement_id", "first_load_date").columns
    repartitioned = repartition_by_key(
        rows, "measurement_id", estimate_num_partitions(rows.sparkSession, rows.count())
    )
    latest = repartitioned.groupBy("measurement_id").agg(
        max_by(struct(*value_cols), "load_date").alias("latest"),
        F.min("first_load_date").alias("first_load_date"),
    )
    return latest.select("measurement_id", "latest.*", "first_load_date")


CURRENT_COHORT = COHORT.table
CURRENT_DAY_FACTS = DAY_FACTS.table
CURRENT_MEASUREMENT = KeyedTable(
    "current_measurement", merge_with_reducer(_get_latest_measurements)
)


def get_study_as_of(study: Study, delivery: Delivery) -> Study:
    """Return the study restricted to records loaded by the end of a delivery."""
    return study.over(study.inputs.loaded_before(delivery.until))


class _DeliveryMerge:
    """Merges one delivery into the stored stages up to and including ``last_stage``."""

    def __init__(
        self, store: TableStore, study: Study, delivery: Delivery, last_stage: Stage
    ):
        if not Withdrawals.of(store).purged:
            raise StoreError(
                f"a withdrawal from {store.root} was stopped midway; repeat it first"
            )
        self.store, self.delivery = store, delivery
        self.study = get_study_as_of(
            apply_amendments(store, study.reopened()), delivery
        )
        self._origins = LineageResolver(self.study, last_stage)

    def has(self, stage: Stage) -> bool:
        """Return whether the stage exists in the store."""
        return self.store.whole_record(stage.name) is not None

    def is_due(self, stage: Stage) -> bool:
        """Return whether the stage still needs the delivery. Raise if it is out of sequence."""
        metadata = self.store.whole_record(stage.name)
        delivery = self.delivery
        if metadata is None:
            return True
        require_same_parameters(self.store, stage.name, self.study)
        last_batch = metadata.origin.batch
        watermark = _parse_date(metadata.origin.until)
        if last_batch is not None and delivery.number <= last_batch:
            return False
        if last_batch is not None and delivery.number > last_batch + 1:
            raise StoreError(
                f"{stage.name} needs delivery {last_batch + 1} before {delivery.number}"
            )
        if watermark and delivery.since and delivery.since > watermark:
            gap = f"from {watermark} to {delivery.since}"
            raise StoreError(f"{stage.name} would lack the loads {gap}")
        if not watermark and self._origins.records_before(delivery.since):
            raise StoreError(
                f"{stage.name} would lack the loads before {delivery.since}"
            )
        if watermark and delivery.until and delivery.until <= watermark:
            if last_batch is None:
                return False
            raise StoreError(f"{stage.name} already has the loads before {watermark}")
        return True

    def rows(self, table: str) -> DataFrame:
        """Return the rows of an input table that belong to this delivery."""
        return self.delivery.rows(self.study.table(table))

    def persons_in(self, *dfs: DataFrame) -> DataFrame:
        """Return the person ids in ``dfs``, plus the few whose birth date a new site can affect."""
        study = self.study
        shift_sensitive = find_shift_sensitive_births(
            study.table("person"), study.sites, study.config
        )
        person_ids = union_by_name(
            df.select("person_id") for df in (*dfs, shift_sensitive)
        )
        return snapshot(person_ids.distinct(), "touched")

    def upsert(self, stage: Stage, rows: DataFrame) -> None:
        """Upsert rows into the stage's table."""
        stage.table.upsert(self.store, rows, self._announce(stage))

    def upserted(self, stage: Stage, rows: DataFrame) -> DataFrame:
        """Upsert rows into the stage's table and return them as written."""
        return stage.table.upserted(self.store, rows, self._announce(stage))

    def _announce(self, stage: Stage) -> Lineage:
        """Record the study parameters and return the stage's new lineage.

        The lineage is marked stale if the inputs have changed beyond this delivery.
        """
        lineage = replace(self._origins[stage], batch=self.delivery.number)
        if metadata := self.store.whole_record(stage.name):
            previous = metadata.origin
            lineage = replace(
                lineage, until=max(lineage.until or "", previous.until or "") or None
            )
            expected = lineage.basis, self._origins.records_before(
                _parse_date(previous.until)
            )
            if (previous.basis, previous.records) != expected:
                log.warning(
                    "%s: other inputs have changed too, so it needs a build", stage.name
                )
                lineage = replace(lineage, stamp=None, basis=None)
        record_parameters(self.store, stage.name, self.study)
        return lineage


def _parse_date(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def _update_members(study: Study, delivery: Delivery, previous: DataFrame) -> DataFrame:
    """Return all members after a delivery, with their ``previous`` row in the ``before`` struct.

    First-event dates can only move earlier, so the previous dates summarize all prior records.
    """
    delivered_dfs = (delivery.rows(study.table(table.name)) for table in CODED_TABLES)
    incoming = study.vocabulary.evidence(*delivered_dfs)
    evidence = union_by_name(
        [incoming, previous.select("person_id", FIRST_POSITIVE, FIRST_DIAGNOSIS)]
    )
    before = previous.select("person_id", struct("*").alias("before"))
    members = index_dates(evidence, study.table("person"), study.sites)
    previous_dates = struct(*(col("before")[name].alias(name) for name in COHORT_DATES))
    return members.join(before, "person_id", "left").withColumn(
        "dates_changed", struct(*COHORT_DATES) != previous_dates
    )


def _add_batch_number(members: DataFrame, number: int) -> DataFrame:
    if _BATCH_COLUMNS[0] in members.columns:
        return members
    return members.withColumns(dict.fromkeys(_BATCH_COLUMNS, lit(number)))


def _get_changed_cohort_rows(merge: _DeliveryMerge) -> DataFrame:
    """Recompute the cohort rows of members with evidence or visits in a delivery."""
    evidence = merge.study.vocabulary.evidence(
        *(merge.rows(table.name) for table in CODED_TABLES)
    )
    affected_keys = build_person_key_set(
        merge.persons_in(evidence, merge.rows("microvisits"))
    )
    study = merge.study.knowing(affected_keys)
    cohort = CURRENT_COHORT.read(merge.store)
    stored = _add_batch_number(cohort, 0).select(*_REGISTER_COLUMNS)

    index_col = study.config.index_column
    batch_number = lit(merge.delivery.number)
    index_unchanged = col(index_col).eqNullSafe(col("before")[index_col])
    batch_cols = {
        "first_batch": coalesce("before.first_batch", batch_number),
        "index_batch": coalesce(
            when(index_unchanged, col("before.index_batch")), batch_number
        ),
    }
    updated = _update_members(study, merge.delivery, affected_keys.keep(stored))
    changed = snapshot(
        updated.withColumns(batch_cols).select(*_REGISTER_COLUMNS), "changed-members"
    )
    max_shift = get_max_date_shift(union_by_name([stored, changed]), study.sites)
    return study.cohort_rows(changed, build_person_key_set(changed), max_shift).select(
        cohort.columns
    )


def refresh_cohort(store: TableStore, study: Study, delivery: Delivery) -> None:
    """Upsert the cohort members added or changed by a delivery.

    Tests and diagnoses from earlier deliveries are not rescanned. ``first_batch`` is the delivery
    that added the member, and ``index_batch`` the one that last changed their index date; a full
    build counts as delivery 0.
    """
    merge = _DeliveryMerge(store, study, delivery, COHORT)
    if not merge.has(COHORT):
        merge.upsert(
            COHORT, _add_batch_number(merge.study.confirmed_cohort, delivery.number)
        )
    elif merge.is_due(COHORT):
        if _BATCH_COLUMNS[0] not in store.whole_record(COHORT.name).fields.names:
            store.rewrite(COHORT.name, _add_batch_number(CURRENT_COHORT.read(store), 0))
        merge.upsert(COHORT, _get_changed_cohort_rows(merge))


def refresh_day_facts(store: TableStore, study: Study, delivery: Delivery) -> None:
    """Replace the day facts of every person with a record in a delivery.

    Their full timelines are rebuilt, because a late-arriving record can change the index date and
    therefore the flags on every day. Rows for all other persons are left unchanged.
    """
    merge = _DeliveryMerge(store, study, delivery, DAY_FACTS)
    if not merge.has(DAY_FACTS):
        merge.upsert(DAY_FACTS, merge.study.day_facts)
    elif merge.is_due(DAY_FACTS):
        affected_ids = (
            union_by_name(map(merge.rows, DELIVERED_TABLE_NAMES))
            .select("person_id")
            .distinct()
        )
        merge.upsert(
            DAY_FACTS, merge.study.only(snapshot(affected_ids, "touched")).day_facts
        )


def refresh_study(store: TableStore, study: Study, delivery: Delivery) -> None:
    """Merge a delivery into all five person-level tables of a built study.

    Only affected persons are recomputed, and the result matches a full rebuild.
    The rest of the summary is rewritten only if the study's unit lists have changed.
    """
    merge = _DeliveryMerge(store, study, delivery, SUMMARY)
    if missing := [stage.name for stage in PERSON_STAGES if not merge.has(stage)]:
        raise StoreError(f"{store.root} lacks {missing}; build the study first")
    pending = [stage for stage in PERSON_STAGES if merge.is_due(stage)]
    if not pending:
        return
    if COHORT in pending:
        merge.upsert(COHORT, _get_changed_cohort_rows(merge))

    affected_ids = merge.persons_in(*map(merge.rows, DELIVERED_TABLE_NAMES))
    subset = merge.study.only(affected_ids)
    subset.adopt(
        COHORT.name,
        snapshot(
            build_person_key_set(affected_ids).keep(COHORT.table.read(store)), "cohort"
        ),
    )

    def refresh_stage(stage: Stage) -> None:
        df = getattr(subset, stage.name)
        written = (
            merge.upserted(stage, df) if stage in pending else snapshot(df, stage.name)
        )
        subset.adopt(stage.name, written)

    for day_stages in STAGE_GROUPS[1:-1]:
        run_concurrently(store.spark, refresh_stage, day_stages)
    if SUMMARY in pending:
        inventory = unit_inventory(
            DAY_FACTS.table.read(store), subset.vocabulary.features
        )
        units = snapshot(inventory, "units")
        stored = SUMMARY.table.read(store)
        if stored.select(*map(quoted, units.columns)).first() not in (
            None,
            units.first(),
        ):
            store.rewrite(SUMMARY.name, add_unit_lists(stored, units))
        merge.upsert(SUMMARY, add_unit_lists(subset.patient_summary, units))


def refresh_measurements(store: TableStore, study: Study, delivery: Delivery) -> None:
    """Upsert measurements by id, keeping the latest load. Delivery order does not matter."""
    delivered = delivery.rows(apply_amendments(store, study).table("measurement"))
    changes = _get_latest_measurements(
        delivered.withColumn("first_load_date", col("load_date"))
    )
    CURRENT_MEASUREMENT.upsert(store, changes)


def _apply_deliveries(
    refresh_fn: Callable[[TableStore, Study, Delivery], None],
    table: KeyedTable,
    study: Study,
    output: str | None,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Apply deliveries in order. If ``output`` is set, publish the table for external readers."""
    store = TableStore(study.spark, output)
    for delivery in split_into_deliveries(cutoffs):
        refresh_fn(store, study, delivery)
    if output:
        table.publish(store)
    return table.read(store)


def cohort_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Merge the deliveries defined by ``cutoffs`` in order and return the stored cohort."""
    study = Study.of(spark, source)
    return _apply_deliveries(refresh_cohort, CURRENT_COHORT, study, output, cutoffs)


def day_facts_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS[-1:],
) -> DataFrame:
    """Merge the deliveries defined by ``cutoffs`` in order and return the stored day facts."""
    study = Study.of(spark, source)
    return _apply_deliveries(
        refresh_day_facts, CURRENT_DAY_FACTS, study, output, cutoffs
    )


def measurement_latest_delivery(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Upsert and return the current measurements. Re-sent or corrected rows replace older ones."""
    study = Study.of(spark, source)
    return _apply_deliveries(
        refresh_measurements, CURRENT_MEASUREMENT, study, output, cutoffs
    )


def release_differences(
    spark: SparkSession, source: Source, cutoff: date = DELIVERY_CUTOFFS[-1]
) -> DataFrame:
    """Return members added, or whose dates were changed, by records loaded since ``cutoff``.

    Each row has the index date and severity in the old and new releases. Delivered records affect
    severity only through the index date, so it cannot differ for any other member.
    """
    study = Study.of(spark, source)
    old_delivery, new_delivery = split_into_deliveries([cutoff])
    index_col = study.config.index_column
    changed = _update_members(
        study, new_delivery, get_study_as_of(study, old_delivery).members
    ).where("dates_changed")
    releases = array(
        when(isnotnull("before"), struct(lit("old"), col("before")[index_col])),
        struct(lit("new"), index_col),
    )
    with_severity = study.with_severity(
        changed.select("person_id", inline(releases).alias("release", "index_date"))
    )
    comparison_cols = (
        F.max(when(col("release") == release, col(name))).alias(f"{release}_{name}")
        for name in ("index_date", "severity_type")
        for release in ("old", "new")
    )
    change_type = when(count("release") == 1, "added").otherwise("changed")
    return with_severity.groupBy("person_id").agg(
        change_type.alias("change"), *comparison_cols
    )
