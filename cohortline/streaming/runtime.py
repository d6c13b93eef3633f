"""Read input tables as streams and upsert their micro-batches into a table store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortline.operators.joins import KeySet, Lookup
from cohortline.plans.output import Withdrawals
from cohortline.plans.study import Study
from cohortline.sources.schemas import SCHEMAS
from cohortline.sources.store import TableStore
from cohortline.sources.upserts import KeyedTable


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def lookup_batch_rows(sorted_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter a table sorted by an integer key to the keys present in a batch.

    A small key set is pushed down as a scan filter, which skips most of the Parquet pages.
    """
    batch_keys = batch_df.select(key).distinct()
    lookup = Lookup.of(batch_keys)
    return (
        KeySet.of(batch_keys).keep(sorted_df)
        if lookup.rows is None
        else lookup.keep(sorted_df, key)
    )


@dataclass(frozen=True)
class StreamSink:
    """A streaming sink whose output directory also stores the checkpoint and journal.

    If ``every`` is set to a trigger interval such as "5 minutes", the query runs until stopped.
    Otherwise, it processes the available data and exits; a restart resumes from the checkpoint.
    """

    store: TableStore
    every: str | None = None

    def start(
        self,
        study: Study,
        table: KeyedTable,
        stream_df: DataFrame,
        compute_updates: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Apply ``compute_updates`` to each micro-batch and upsert the result into ``table``.

        Persons from withdrawn sites are excluded, even if the site withdrew after the query began.
        """

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            withdrawals = Withdrawals.of(self.store)
            if withdrawals.sites:
                person_df = study.inputs.reopened().unfiltered("person")
                batch_df = withdrawals.persons(person_df).drop(batch_df)
            try:
                table.upsert(self.store, compute_updates(batch_df.persist()))
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.store.path(f"_checkpoints/{table.name}"))
            .trigger(**trigger)
            .start()
        )

    def recall(self, journal: KeyedTable, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch into a journal and return all rows matching it on the leading sort key.

        A journal stores the narrow history needed to recompute results when late data arrives.
        """
        journal.upsert(self.store, batch_df)
        return lookup_batch_rows(
            journal.read(self.store), batch_df, journal.sorted_by[0]
        )
