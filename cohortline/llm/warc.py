"""Indexed WARC archives with coalesced byte-range reads.

An archive is a folder with ``records/*.warc.gz`` and a Parquet table ``index``. Every task
attempt writes uniquely named files, and Spark commits the index rows of only one attempt. A lost
executor can therefore leave orphaned files, which are never read, but no incorrect or duplicate
records. Executors access the files through PyArrow, on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, make_valid_utf8, sha1, when
from pyspark.sql.pandas.types import from_arrow_schema

from cohortline.llm.corpus import with_small_arrow_batches, fill_null_text
from cohortline.llm.grouping import aggregate_by_key
from cohortline.llm.kernels import archives
from cohortline.llm.kernels.archives import RESPONSE, REVISIT
from cohortline.operators.joins import broadcast_if_small, find_hot_keys, salted_join
from cohortline.sources.files import HadoopPath
from cohortline.sources.scratch import snapshot

_INDEX = from_arrow_schema(archives.INDEX_SCHEMA)
_RECORDS = from_arrow_schema(archives.RECORD_SCHEMA)


@dataclass(frozen=True)
class Archive:
    """A WARC archive folder.

    Records at most ``gap_bytes`` apart are coalesced into reads of up to ``read_bytes``.
    """

    spark: SparkSession
    folder: str
    gap_bytes: int = 64 * 1024
    read_bytes: int = 4 * 1024 * 1024

    @property
    def index(self) -> DataFrame:
        """The index table: each record's page id, URL, type, digest, file, offset and length."""
        return self.spark.read.schema(_INDEX).parquet(f"{self.folder}/index")

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1000,
        file_bytes: int = 10**9,
        captured_at: datetime | None = None,
    ) -> None:
        """Write one record per row of ``pages``. Fails if the folder already has an index.

        The payload is ``html`` in UTF-8, with null treated as empty. Identical payloads of at
        least ``min_revisit_bytes`` are deduplicated: rows with the largest ``page_id`` are stored
        as responses, and the rest as revisits that refer to that id. A null id ranks lowest. URLs
        are percent-encoded in the records (null becomes ``about:blank``) and unchanged in the
        index.
        """
        warc_date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        writer = partial(archives.write_files, self._records_uri, warc_date, file_bytes)
        records = with_small_arrow_batches(_plan_records(pages, min_revisit_bytes))
        records.mapInArrow(writer, _INDEX).write.parquet(f"{self.folder}/index")

    def records(self, index_rows: DataFrame) -> DataFrame:
        """Read the raw records for ``index_rows``. Revisit records have no payload.

        The rows are range-partitioned and sorted by file and offset. The job fails if a
        response's payload does not match the digest in the index.
        """
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned = index_rows.select(_INDEX.names).repartitionByRange(
            n_partitions, "file", "offset"
        )
        reader = partial(
            archives.read_ranges, self._records_uri, self.gap_bytes, self.read_bytes
        )
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            reader, _RECORDS
        )

    def pages(self, where: Column | None = None) -> DataFrame:
        """Read the records whose index rows match ``where``, resolving revisit payloads.

        A response is fetched once for all its revisits, whether or not it is selected itself.
        The join is salted for hot payload digests: revisit rows are so small before the join that
        adaptive query execution would miss the skew and leave them all in one task.
        """
        selected = self.index if where is None else self.index.where(where)
        is_revisit = col("record_type") == REVISIT
        revisit_digests = selected.where(is_revisit).select("payload_digest").distinct()
        response_index = self.index.where(~is_revisit).join(
            revisit_digests, "payload_digest", "left_semi"
        )
        responses = self.records(response_index.dropDuplicates(["payload_digest"]))
        payloads = responses.select("payload_digest", "payload")
        revisits = self.records(selected.where(is_revisit)).drop("payload")
        hot_keys = find_hot_keys(selected.where(is_revisit), "payload_digest")
        resolved_revisits = salted_join(
            revisits, payloads, "payload_digest", "inner", hot_keys
        )
        return self.records(selected.where(~is_revisit)).unionByName(resolved_revisits)

    @property
    def _records_uri(self) -> str:
        return HadoopPath(self.spark, f"{self.folder}/records").uri()


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = fill_null_text("html").cast("binary")
    records = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        length(payload).alias("payload_bytes"),
        sha1(payload).alias("payload_digest"),
    )
    large_records = records.where(col("payload_bytes") >= min_revisit_bytes)
    owners = aggregate_by_key(
        large_records, "payload_digest", F.max("page_id").alias("owner")
    ).where("rows > 1")
    owners = snapshot(owners.drop("rows"), "payload_owners")
    if (broadcast_owners := broadcast_if_small(owners)) is owners:
        with_owner = salted_join(records, owners, "payload_digest", "left")
    else:
        with_owner = records.join(broadcast_owners, "payload_digest", "left")
    is_revisit = col("owner").isNotNull() & ~col("owner").eqNullSafe(col("page_id"))
    record_columns = {
        "record_type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "refers_to": when(is_revisit, col("owner")),
        "payload": when(~is_revisit, col("payload")),
    }
    return with_owner.withColumns(record_columns).drop("owner")
