"""Read and write indexed WARC 1.1 archives, so any subset of records can be read without a full scan.

Each record is a separate gzip member. The index stores its file, offset, length, URL and digest.
Payloads are deduplicated: a duplicate is written as a revisit record that refers to the original response.
"""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsieve.llm import shared_files
from starsieve.llm.batches import offsets, run_slices
from starsieve.llm.tables import shuffle_partitions
from starsieve.operators.skew import join_summary
from starsieve.sources.filesystem import get_qualified_uri
from starsieve.workspace import store

GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN_PREFIX = "urn:x-page:"

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory and return the index.

    Among pages with an identical payload of at least ``min_revisit_bytes``, the one with the largest ID is
    written as the response and the rest as revisits. Null ``html`` becomes an empty payload, and payloads are
    never truncated. In headers, a missing URL becomes ``about:blank`` and unsafe characters are percent-encoded.
    Duplicate rows each get a record, and empty input produces an empty index.

    The index has the columns ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``refers_to``, ``file``,
    ``offset`` and ``length``. It is committed last and only references files written by successful tasks.
    """
    root_uri = get_qualified_uri(pages_df.sparkSession, archive_dir)
    warc_date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures_df = (
        pages_df.where("page_id IS NOT NULL")
        .selectExpr(
            "bigint(page_id)",
            "string(url)",
            "binary(coalesce(string(html), '')) AS payload",
        )
        .toDF("page_id", "url", "payload")
        .withColumn("payload_digest", F.sha1("payload"))
    )
    originals_df = (
        captures_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(F.col("payload_digest").alias("shared"))
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
        )
        .where("n > 1")
    )
    # Small payloads never match an original. Key them by page ID so a very common one does not skew the join.
    join_key = F.expr(
        f"IF(length(payload) >= {min_revisit_bytes}, payload_digest, string(page_id))"
    )
    records_df = join_summary(
        captures_df.withColumn("shared", join_key),
        originals_df,
        ["shared"],
        "n",
        "left",
    ).selectExpr(
        "page_id",
        "url",
        "IF(original.page_id > page_id, 'revisit', 'response') AS record_type",
        "payload_digest",
        "IF(original.page_id > page_id, original.page_id, NULL) AS refers_to",
        "original.url AS original_url",
        "payload",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (batch := next(batches, None)) is None:
            return
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        with shared_files.create(f"{root_uri}/archives/{file_name}") as archive:
            archive.write(_build_warcinfo_record(file_name, warc_date))
            while batch is not None:
                base_offset = archive.tell()
                rows = (
                    row
                    for start in range(0, len(batch), 256)
                    for row in batch.slice(start, 256).to_pylist()
                )
                lengths = [
                    archive.write(_build_page_record(warc_date, **row)) for row in rows
                ]
                index_batch = batch.drop_columns(["original_url", "payload"])
                index_batch = index_batch.append_column(
                    "file", pa.repeat(file_name, len(batch))
                )
                index_batch = index_batch.append_column(
                    "offset", pa.array(base_offset + offsets(lengths)[:-1])
                )
                yield index_batch.append_column("length", pa.array(lengths, pa.int64()))
                batch = next(batches, None)

    index_template_df = records_df.drop("original_url", "payload").selectExpr(
        "*", "'' AS file", "0L AS offset", "0L AS length"
    )
    return store(
        records_df.mapInArrow(write_partition, index_template_df.schema),
        f"{archive_dir}/index",
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.parquet(f"{archive_dir}/index")


def read_records(
    index_df: DataFrame,
    archive_dir: str,
    max_gap: int = 64 << 10,
    max_read: int = 4 << 20,
) -> DataFrame:
    """Read the records referenced by the given index rows, using as few byte-range reads as the limits allow.

    Returns ``page_id``, ``record_type``, ``target_uri``, ``payload_digest``, ``refers_to`` and ``payload``,
    all parsed from the records themselves. Revisits have a null payload. A corrupt record fails the job.
    """
    root_uri = get_qualified_uri(index_df.sparkSession, archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_rows in run_slices(batch["file"].to_numpy(zero_copy_only=False)):
                file_names, starts, ends = batch[file_rows].to_pydict().values()
                with shared_files.open_random_access(
                    f"{root_uri}/archives/{file_names[0]}"
                ) as archive:
                    for ranges in coalesce_ranges(zip(starts, ends), max_gap, max_read):
                        read_start, read_end = ranges[0][0], ranges[-1][1]
                        data = archive.read_at(read_end - read_start, read_start)
                        records = [
                            _parse_record(data[start - read_start : end - read_start])
                            for start, end in ranges
                        ]
                        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    return (
        index_df.selectExpr("file", "offset AS start", "offset + length AS end")
        .repartitionByRange(shuffle_partitions(index_df), "file", "start")
        .sortWithinPartitions("file", "start")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def resolve_revisits(records_df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill ``columns`` of each revisit, such as the payload or a derived metric, from the referenced response.

    The columns stay null if that response is not in ``records_df``.
    """
    records_df = store(records_df)
    revisits_df = records_df.where("refers_to IS NOT NULL")
    responses_df = records_df.where("refers_to IS NULL")
    originals_df = responses_df.select(
        F.col("page_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    referenced_df = (
        revisits_df.groupBy("refers_to")
        .count()
        .join(originals_df, "refers_to")
        .dropDuplicates(["refers_to"])
    )
    unresolved_df = revisits_df.drop(*columns).select(
        "refers_to", F.struct("*").alias("own")
    )
    resolved_df = join_summary(
        unresolved_df, referenced_df, ["refers_to"], "count", "left"
    )
    return responses_df.unionByName(resolved_df.select("own.*", "original.*"))


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges into reads of at most ``max_read`` bytes, with no gap larger than ``max_gap``.

    A single range longer than ``max_read`` gets its own read.
    """
    group = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _build_warcinfo_record(file_name: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": warc_date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: starsieve\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    warc_date: str,
    page_id: int,
    url: str | None,
    record_type: str,
    payload_digest: str,
    refers_to: int | None,
    original_url: str | None,
    payload: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{PAGE_URN_PREFIX}{page_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return _build_gzip_member(
            headers, HTTP_HEADER_TEMPLATE % len(payload) + payload
        )
    headers["WARC-Profile"] = REVISIT_PROFILE
    headers["WARC-Refers-To"] = f"<{PAGE_URN_PREFIX}{refers_to}>"
    headers["WARC-Refers-To-Target-URI"] = _encode_target_uri(original_url)
    headers["WARC-Refers-To-Date"] = warc_date
    return _build_gzip_member(headers, HTTP_HEADER_TEMPLATE % len(payload))


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _build_gzip_member(headers: dict[str, str], content: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(content)}",
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + BLANK_LINE + content + BLANK_LINE,
        wbits=GZIP_WBITS,
    )


def _parse_record(gzip_member: bytes) -> dict:
    raw_headers, _, body = zlib.decompress(gzip_member, GZIP_WBITS).partition(
        BLANK_LINE
    )
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    record = {
        "page_id": _parse_page_id(headers["WARC-Record-ID"]),
        "record_type": headers["WARC-Type"],
        "target_uri": headers["WARC-Target-URI"],
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
    }
    if record["record_type"] == "revisit":
        return record | {"refers_to": _parse_page_id(headers["WARC-Refers-To"])}
    payload = body[: int(headers["Content-Length"])].partition(BLANK_LINE)[2]
    if hashlib.sha1(payload).hexdigest() != record["payload_digest"]:
        raise ValueError(
            f"The payload of page {record['page_id']} does not match its digest."
        )
    return record | {"payload": payload}


def _parse_page_id(record_id: str) -> int:
    return int(record_id.strip("<>").removeprefix(PAGE_URN_PREFIX))
