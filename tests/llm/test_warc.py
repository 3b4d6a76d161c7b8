"""Tests for reading and writing WARC files. The pages and corrupt archives defined here are synthetic."""

import gzip
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from starmill.llm.queries import archived_pages
from starmill.llm.warc_reader import read_warc
from starmill.llm.warc_writer import write_warc
from tests.support.compare import sort_rows, collect_sorted_rows

SCHEMA = "page_id long, url string, html string"
CRAWL_TIMESTAMP = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


def record(block, claimed=None):
    content_length = len(block) if claimed is None else claimed
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (content_length, block)
    )


def digest(html):
    return b32encode(sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("split_bytes", [700, 2**20])
def test_does_not_parse_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    # The second block embeds a record that ends at the same offset as the enclosing record.
    blocks = [
        record(b"inner") * 30,
        record(b"tail")[:-4],
        b"",
        b"WARC/1.0\r\n",
        record(b"", 10**15),
        record(b"", 300),
    ]
    blocks += [
        gzip.compress(record(b"zipped")) * 9,
        *(b"plain %d" % number for number in range(9)),
    ]
    (tmp_path / "a b%20.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "c.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in blocks)
    )
    (tmp_path / "empty.warc").touch()
    actual = collect_sorted_rows(
        read_warc(spark, str(tmp_path), split_bytes), "path", "offset", "payload"
    )
    assert [payload for _, _, payload in actual] == blocks * 2


def test_corrupt_record_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(b"cut", claimed=9) + record(b"beyond")
    )
    with pytest.raises(
        PythonException, match=f"no valid WARC record at offset {len(record(b'whole'))}"
    ):
        read_warc(spark, str(tmp_path)).collect()
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), strict=False), "payload"
    ) == [(b"whole",)]


@pytest.mark.parametrize("compress", [False, True])
def test_write_read_round_trip(spark, tmp_path, compress):
    long_url = "http://a.example/" + "p" * 100_000
    embedded_record = record(b"inner").decode()
    rows = [
        (1, "http://a.example/\r\n\r\nx", "é" * 150_000),
        (2, long_url, embedded_record),
        (3, None, embedded_record),
    ]
    rows += [(4, "u", "s"), (5, "u", "s")]
    pages = (
        spark.createDataFrame(rows, SCHEMA)
        .selectExpr("*", "1 AS payload", "2 AS sha1")
        .coalesce(1)
    )
    files = write_warc(
        pages, str(tmp_path), CRAWL_TIMESTAMP, min_revisit_bytes=2, compress=compress
    )
    assert collect_sorted_rows(files, "records") == [(5,)]
    records = {
        int(row.fields["warc-page-id"]): row
        for row in read_warc(spark, str(tmp_path), 2**16).collect()
    }
    assert [records[page_id].payload.decode() for page_id in range(1, 6)] == [
        "é" * 150_000,
        "",
        embedded_record,
        "s",
        "s",
    ]
    urls = [records[page_id].fields["warc-target-uri"] for page_id in (1, 2, 3)]
    assert urls == ["http://a.example/%0D%0A%0D%0Ax", long_url, "about:blank"]
    assert records[2].fields["warc-refers-to"] == records[3].fields["warc-record-id"]
    assert records[2].fields["warc-payload-digest"] == f"sha1:{digest(embedded_record)}"
    assert records[2].fields["warc-date"] == "2024-05-06T07:08:09Z" and records[
        2
    ].http_head.startswith("HTTP/1.1 200")
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path), CRAWL_TIMESTAMP)


def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, without_broadcasts
):
    pages = [
        (1, None, 2),
        (2, "", None),
        (3, "é", 5),
        (3, "é", 5),
        (5, "é", None),
        (5, "é", None),
        (None, "é", None),
    ]
    rows = [(page_id, None, html) for page_id, html, _ in pages]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_sorted_rows(archived_pages(spark, str(tmp_path))) == sort_rows(
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, html, original_id in pages
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_warc(
            spark.createDataFrame([], SCHEMA), str(tmp_path / "none"), CRAWL_TIMESTAMP
        ).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "none")).collect() == []


def test_round_trip_preserves_sample_payloads(spark, sample_dir, sample):
    expected = [
        (row["page_id"], len(row["html"].encode()), digest(row["html"]))
        for row in sample("pages")
    ]
    assert collect_sorted_rows(
        archived_pages(spark, sample_dir), "page_id", "payload_bytes", "payload_digest"
    ) == sorted(expected)
