"""Incremental, reversible removal of lines that are repeated across many documents.

The index tracks exactly which documents reference each line key, along with a document count per
key. Keys whose count has reached the threshold are also stored in sharded cuckoo filters, which
are updated as documents are inserted and deleted. Cleaning probes the filters with each line's
key and looks up exact counts only for the hits.

Lines are delimited by ``\\n``. A line's key is its 128-bit hash after trimming ASCII whitespace
and lowercasing ASCII letters.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from cohortline.llm.corpus import with_small_arrow_batches, let, row_key, fill_null_text
from cohortline.llm.grouping import join_lookup
from cohortline.llm.kernels import cuckoo, lines
from cohortline.operators.joins import KeySet
from cohortline.sources.scratch import snapshot

_KEY_COLUMNS = ["high", "low"]
_TABLES = ("references", "counts", "filters")
_SETTINGS = ("shards", "min_documents", "min_chars")
# A shard has a fixed size and is half full when built; a larger index has more shards.
_KEYS_PER_SHARD = cuckoo.BUCKETS * cuckoo.SLOTS // 2
_KEYS_PER_PROBE = 1 << 19


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the repeated lines in a set of documents. Updates return a new index.

    ``references`` has one row per document and key. ``counts`` stores signed deltas of the
    ``documents`` count per key, so an update writes only the keys it affects.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int
    min_chars: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_documents: int = 10, min_chars: int = 1
    ) -> LineIndex:
        """Build an index of ``docs``.

        A line is repeated if it has at least ``min_chars`` characters after normalization and
        occurs in at least ``min_documents`` documents. Rows with the same id count as one
        document. Rows with a null id are ignored, since they could never be deleted.
        """
        references = snapshot(_build_references(docs, min_chars), "line_references")
        counts = snapshot(_count_references(references, 1), "line_counts")
        filters, shards = _build_filters(
            counts.where(col("documents") >= min_documents)
        )
        return cls(references, counts, filters, shards, min_documents, min_chars)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load a saved index from ``folder``."""
        settings = spark.read.parquet(f"{folder}/settings").first()
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in _TABLES), *settings
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder for use by later jobs, compacting the count deltas."""
        tables = (
            self.references,
            _sum_counts(self.counts).where("documents > 0"),
            self.filters,
        )
        for name, table in zip(_TABLES, tables):
            table.write.parquet(f"{folder}/{name}")
        settings = (lit(getattr(self, name)).alias(name) for name in _SETTINGS)
        self.counts.sparkSession.range(1).select(*settings).write.parquet(
            f"{folder}/settings"
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return a new index with ``docs`` added. For an existing id, only new lines are added."""
        incoming = snapshot(_build_references(docs, self.min_chars), "offered_lines")
        existing = KeySet.of(incoming.select("doc_id").distinct()).narrow(
            self.references
        )
        inserted = snapshot(
            incoming.join(existing, incoming.columns, "left_anti"), "line_references"
        )
        return self._changed(
            self.references.unionByName(inserted), _count_references(inserted, 1)
        )

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Return a new index as if the documents listed in ``doc_id`` had never been inserted."""
        ids = snapshot(
            doc_ids.select(col("doc_id").cast("long")).distinct(), "deleted_ids"
        )
        deleted = KeySet.of(ids).keep(self.references)
        return self._changed(
            self.references.join(ids, "doc_id", "left_anti"),
            _count_references(deleted, -1),
        )

    def clean(self, docs: DataFrame, broadcast_shards: int = 1024) -> DataFrame:
        """Remove every repeated line from ``text``. ``docs`` need not be in the index.

        Adds ``n_lines``, the original line count, and ``dropped``, the ``number`` and ``line`` of
        each removed line, which :func:`restore_original_text` uses to rebuild the text. Null text
        counts as one empty line and stays null. The filters (32 KB each) are broadcast to every
        task if there are at most ``broadcast_shards`` of them. Otherwise the distinct keys are
        shuffled by shard, with the same result.
        """
        keys = _line_keys(docs, self.min_chars).select("*", _shard_id(self.shards))
        keys = snapshot(keys, "line_keys")
        if self.shards <= broadcast_shards:
            keys = hits = self._probe_in_place(keys)
        else:
            hits = self._probe_by_shard(keys)
        repeated = self._counts_of(hits).where(col("documents") >= self.min_documents)
        confirmed_hits = keys.join(
            snapshot(repeated, "repeated_lines"), _KEY_COLUMNS, "left_semi"
        )
        lines_to_drop = confirmed_hits.groupBy("document").agg(collect_set("number"))

        dropped_numbers = array_sort(coalesce("dropped", array().cast("array<int>")))
        all_lines = split(fill_null_text(), "\n")

        def build_cleaned_text(doc_lines: Column) -> Column:
            retained_numbers = array_except(
                sequence(lit(0), size(doc_lines) - 1), dropped_numbers
            )
            return array_join(
                transform(retained_numbers, lambda number: doc_lines[number]), "\n"
            )

        def get_dropped_lines(doc_lines: Column) -> Column:
            return transform(
                dropped_numbers,
                lambda number: _numbered_line(number, doc_lines[number]),
            )

        text = when(col("dropped").isNull(), col("text")).otherwise(
            let(all_lines, build_cleaned_text)
        )
        return join_lookup(docs, row_key(), lines_to_drop, "dropped").withColumns(
            {
                "text": text,
                "n_lines": size(all_lines).cast("long"),
                "dropped": let(all_lines, get_dropped_lines),
            }
        )

    def _probe_in_place(self, keys: DataFrame) -> DataFrame:
        """Return the rows of ``keys`` that hit a filter, sending all filters to every task."""
        filters = cuckoo.empty_filter(self.shards)
        for shard, slots in self.filters.collect():
            filters[shard] = cuckoo.from_bytes(slots)
        return snapshot(
            keys.mapInArrow(partial(lines.probe, filters), keys.schema), "line_hits"
        )

    def _probe_by_shard(self, keys: DataFrame) -> DataFrame:
        """Return the distinct keys that hit a filter, salting each shard to bound group size."""
        n_salts = lit(keys.count() // (self.shards * _KEYS_PER_PROBE) + 1).cast("long")
        salted_keys = (
            keys.select("shard", *_KEY_COLUMNS)
            .distinct()
            .withColumn("part", pmod("low", n_salts))
        )
        replicated_filters = self.filters.withColumn(
            "part", explode(sequence(lit(0), n_salts - 1))
        )
        cogrouped = salted_keys.groupBy("shard", "part").cogroup(
            replicated_filters.groupBy("shard", "part")
        )
        return snapshot(
            cogrouped.applyInArrow(lines.probe_shard, "high long, low long"),
            "line_hits",
        )

    def _counts_of(self, keys: DataFrame) -> DataFrame:
        """Return exact document counts for ``keys``. The result may include a few extra keys."""
        return _sum_counts(
            KeySet.of(keys.select("high").distinct()).narrow(self.counts)
        )

    def _changed(self, references: DataFrame, deltas: DataFrame) -> LineIndex:
        deltas = snapshot(deltas, "line_counts")
        counts = self.counts.unionByName(deltas)
        previous_counts = self._counts_of(deltas).withColumnRenamed(
            "documents", "before"
        )
        was_repeated = zeroifnull("before") >= self.min_documents
        is_repeated = zeroifnull("before") + col("documents") >= self.min_documents
        threshold_crossings = deltas.join(previous_counts, _KEY_COLUMNS, "left").where(
            was_repeated != is_repeated
        )
        filters = _update_filters(
            self.filters,
            self.shards,
            threshold_crossings.withColumn("added", is_repeated),
        )
        shards = self.shards
        if filters is None:
            repeated = _sum_counts(counts).where(col("documents") >= self.min_documents)
            filters, shards = _build_filters(snapshot(repeated, "repeated_lines"))
        return replace(
            self, references=references, counts=counts, filters=filters, shards=shards
        )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Index ``docs`` and clean them: see :meth:`LineIndex.build` and :meth:`LineIndex.clean`."""
    return LineIndex.build(docs, min_documents, min_chars).clean(docs)


def restore_original_text() -> Column:
    """Rebuild a cleaned row's original text from its ``text``, ``n_lines`` and ``dropped``."""
    all_numbers = sequence(lit(0), col("n_lines").cast("int") - 1)
    retained_numbers = array_except(all_numbers, "dropped.number")
    retained = F.slice(
        zip_with(retained_numbers, split("text", "\n"), _numbered_line),
        1,
        size(retained_numbers),
    )
    return array_join(array_sort(concat(retained, "dropped"))["line"], "\n")


def _numbered_line(number: Column, line: Column) -> Column:
    return struct(number.alias("number"), line.alias("line"))


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    schema = "document struct<doc_id: long, text_hash: long>, number int, high long, low long"
    texts = with_small_arrow_batches(docs).select(
        row_key().alias("document"), fill_null_text()
    )
    return texts.mapInArrow(partial(lines.line_keys, min_chars), schema)


def _shard_id(shards: int) -> Column:
    return pmod("high", lit(shards)).alias("shard")


def _build_references(docs: DataFrame, min_chars: int) -> DataFrame:
    keys = _line_keys(docs.where(col("doc_id").isNotNull()), min_chars)
    return keys.select("document.doc_id", *_KEY_COLUMNS).distinct()


def _count_references(references: DataFrame, sign: int) -> DataFrame:
    return references.groupBy(_KEY_COLUMNS).agg((count("*") * sign).alias("documents"))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_KEY_COLUMNS).agg(F.sum("documents").alias("documents"))


def _update_filters(
    filters: DataFrame, shards: int, changes: DataFrame
) -> DataFrame | None:
    """Return the filters with keys inserted or removed per ``added``, or None if any overflows."""
    sharded_changes = changes.select(_shard_id(shards), "low", "added")
    cogrouped = sharded_changes.groupBy("shard").cogroup(filters.groupBy("shard"))
    updated = snapshot(
        cogrouped.applyInArrow(lines.update_filter, filters.schema), "line_filters"
    )
    return updated if updated.where("slots IS NULL").count() == 0 else None


def _build_filters(keys: DataFrame) -> tuple[DataFrame, int]:
    empty_filters = keys.sparkSession.sql(
        "SELECT bigint(NULL) AS shard, binary(NULL) AS slots LIMIT 0"
    )
    shards = keys.count() // _KEYS_PER_SHARD + 1
    while (
        filters := _update_filters(
            empty_filters, shards, keys.withColumn("added", lit(True))
        )
    ) is None:
        shards *= 2
    return filters, shards
