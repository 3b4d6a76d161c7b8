"""Write web pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    replace,
    sha1,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from starmill.llm.arrays import Batches, flatten_bytes
from starmill.llm.tables import sparse_join, use_small_batches
from starmill.sources.scratch import materialize
from starmill.sources.storage import Folder

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = "\r\n\r\n"


def write_warc(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compress: bool = False,
) -> DataFrame:
    """Write one record per page (page_id, url, html) to a new folder; return each file's path and record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is stored as a
    response, and the others as revisits that refer to it. Only digests are shuffled to find duplicates.
    Each partition is written atomically to one file, even if its task is retried.
    With `compress`, each record is a separate gzip member.

    Null html is written as an empty payload and a null URL as about:blank. Line breaks in URLs are
    percent-encoded. A page with a null id is always a response. Duplicate rows produce duplicate records.
    Empty input produces no files. Other columns are ignored.
    """
    target = Folder(pages_df.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    target.file_system.mkdirs(target.path)
    use_small_batches(pages_df.sparkSession)

    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    captures_df = pages_df.select("page_id", "url", payload).withColumn(
        "payload_hash", xxhash64("payload")
    )
    revisits_df = _find_revisits(captures_df, min_revisit_bytes)
    join_condition = (captures_df["page_id"] == revisits_df["page_id"]) & (
        captures_df["payload_hash"] == revisits_df["payload_hash"]
    )
    joined_df = sparse_join(captures_df, revisits_df, "page_id", "left", join_condition)
    records_df = joined_df.withColumn("sha1", sha1("payload")).select(
        _encode_record(captured_at).alias("record")
    )
    write_partition = partial(
        _write_file,
        folder=target.file_system.makeQualified(target.path).toString(),
        compress=compress,
    )
    return materialize(
        records_df.mapInArrow(write_partition, "path string, records long")
    )


def base32(hex_digest: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to RFC 4648 Base32, 40 bits at a time."""
    groups = (
        lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def file_system_of(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI, such as file:, hdfs: or s3a:, to an Arrow file system and path."""
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _find_revisits(captures_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return (page_id, payload_hash, original_id) for pages whose payload is stored in another page's record."""
    eligible_df = captures_df.filter(
        col("page_id").isNotNull() & (length("payload") >= min_bytes)
    )
    digests_df = materialize(
        eligible_df.select(
            "page_id", "payload_hash", unhex(sha1("payload")).alias("digest")
        )
    )
    dedup_keys = ["payload_hash", "digest"]
    groups_df = digests_df.groupBy(dedup_keys).agg(
        F.max("page_id").alias("original_id"), count("*").alias("pages")
    )
    revisits_df = digests_df.join(
        materialize(groups_df.filter("pages > 1")), dedup_keys
    ).filter("page_id != original_id")
    return materialize(
        revisits_df.select("page_id", "payload_hash", "original_id").distinct()
    )


def _encode_record(captured_at: datetime) -> Column:
    is_revisit = col("original_id").isNotNull()
    http_head = concat(
        lit(_HTTP_HEAD), length("payload").cast("string"), lit(_BLANK_LINE)
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(
            coalesce(col("page_id").cast("string"), url, lit(""))
        ),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(col("original_id").cast("string")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_head) + length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    headers = concat(
        concat_ws("\r\n", lit("WARC/1.1"), *lines), lit(_BLANK_LINE), http_head
    )
    return concat(headers.cast("binary"), body, lit(_BLANK_LINE.encode()))


def _record_id(page_key: Column) -> Column:
    """Build a name-based UUID from a page and its payload, so a revisit can reference its response without a lookup."""
    digest = md5(concat(page_key, lit(" "), col("sha1")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_file(
    batches: Batches, folder: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    if (first_batch := next(batches, None)) is None:
        return
    file_name = (
        f"part-{TaskContext.get().partitionId():06}.warc{'.gz' if compress else ''}"
    )
    file_system, path = file_system_of(folder)
    temp_path = f"{path}/.{uuid4().hex}.unfinished"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        for batch in chain([first_batch], batches):
            record_count += len(batch)
            if compress:
                file.writelines(
                    gzip.compress(record.as_py(), 6, mtime=0)
                    for record in batch["record"]
                )
            else:
                file.write(flatten_bytes(batch["record"])[0])
    file_system.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch(
        {"path": [f"{folder}/{file_name}"], "records": [record_count]}
    )
