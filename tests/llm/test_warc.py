"""Tests for WARC round trips and format compatibility with other readers."""

from __future__ import annotations

import gzip
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col, lit, spark_partition_id

from cohortline.llm.warc import Archive
from cohortline.operators.joins import BROADCAST_ROWS_CONF, HOT_KEY_ROWS_CONF
from tests.helpers import settings
from tests.llm.corpora import table, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
# The third URL and the last page's HTML are crafted to look like WARC record headers.
ROWS = [
    (1, "http://a.example/1", LARGE, "revisit", 9),
    (9, None, LARGE, "response", None),
    (4, "http://a.example/ü \r\nWARC-Type: revisit", LARGE, "revisit", 9),
    (4, "http://a.example/4", LARGE, "revisit", 9),
    (None, "http://a.example/", LARGE, "revisit", 9),
    (2, "http://b.example/", SMALL, "response", None),
    (3, "http://b.example/", SMALL, "response", None),
    (5, "", None, "response", None),
    (6, "http://c.example/", "<p>long</p>" * 300_000, "response", None),
    (6, "http://c.example/", "<p>long</p>" * 300_000, "response", None),
    (
        7,
        "http://d.example/",
        "\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n",
        "response",
        None,
    ),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Archive:
    warc_archive = Archive(
        spark, str(tmp_path_factory.mktemp("archive") / "with space")
    )
    pages = table(spark, [row[:3] for row in ROWS], PAGES_SCHEMA).coalesce(2)
    warc_archive.write(
        add_conflicting_columns(pages, "payload", "owner", "file"), file_bytes=1200
    )
    return warc_archive


def test_round_trip_preserves_pages(archive):
    actual = (
        archive.pages()
        .select("page_id", "url", "payload", "record_type", "refers_to")
        .collect()
    )
    expected = [
        (page_id, url, (html or "").encode(), *rest)
        for page_id, url, html, *rest in ROWS
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_revisit_resolves_payload_from_filtered_out_response(archive):
    actual = (
        archive.pages(col("page_id").isin(1, 2)).select("page_id", "payload").collect()
    )
    assert dict(actual) == {1: LARGE.encode(), 2: SMALL.encode()}


def test_each_index_row_points_at_one_well_formed_record(archive):
    entries = archive.index.collect()
    assert len(entries) == len(ROWS) and len({entry.file for entry in entries}) > 2
    record_ids, referenced_ids = set(), set()
    for entry in entries:
        content = Path(archive.folder, "records", entry.file).read_bytes()
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        record = gzip.decompress(content[entry.offset : entry.offset + entry.length])
        header, _, block = record.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
        assert fields["WARC-Type"] == entry.record_type
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        record_ids.add(fields["WARC-Record-ID"])
        referenced_ids.add(fields.get("WARC-Refers-To"))
    assert referenced_ids - record_ids == {None}


def test_skewed_payload_writes_and_reads_are_distributed_across_tasks(spark, tmp_path):
    rows = [
        (page_id, f"http://a.example/{page_id}", LARGE if page_id % 4 else None)
        for page_id in range(800)
    ]
    skew_join_conf = {
        BROADCAST_ROWS_CONF[0]: "0",
        HOT_KEY_ROWS_CONF[0]: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    archive = Archive(spark, str(tmp_path))
    with settings(spark, skew_join_conf):
        archive.write(table(spark, rows, PAGES_SCHEMA))
        actual = archive.pages().withColumn("task", spark_partition_id()).collect()
    expected = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert sorted((row.page_id, row.payload) for row in actual) == expected
    revisits_per_task = Counter(row.task for row in actual if row.refers_to == 799)
    records_per_file = Counter(entry.file for entry in archive.index.collect())
    assert revisits_per_task.total() == 599
    assert (
        max(revisits_per_task.values()) < 200 and max(records_per_file.values()) < 270
    )


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write(table(spark, [], PAGES_SCHEMA))


def test_read_fails_on_payload_digest_mismatch(archive):
    corrupt_index_df = archive.index.withColumn("payload_digest", lit("0" * 40))
    with pytest.raises(PythonException, match="does not hold the indexed payload"):
        archive.records(corrupt_index_df).collect()


def test_handles_empty_input(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(table(spark, [], PAGES_SCHEMA))
    assert archive.pages().collect() == []
