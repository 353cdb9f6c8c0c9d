"""Write pages to WARC 1.1 archives with a capture index, and fetch records using range reads.

Each record is a separate gzip member. Payloads are deduplicated: among pages with the same payload, the one with the
smallest id is written as a ``response`` and the others as ``revisit`` records that reference it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    min_by,
    monotonically_increasing_id,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namebridge.llm.capture_index import CAPTURES_SCHEMA, write_index
from namebridge.llm.files import create_file, generate_file_name, open_random_access
from namebridge.llm.frames import stored, text_or_empty
from namebridge.operators.skew import join_skewed, with_row_numbers
from namebridge.scratch import lookup_table
from namebridge.session import register_pickle_by_value
from namebridge.sources.folders import qualify_path

register_pickle_by_value(__name__)

RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
    "payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 4
_BYTES_PER_BATCH = 8 << 20
_BYTES_PER_ROW = 1 << 10
_BYTES_PER_EXTENT = 1 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    least_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    block_lines: int = 3000,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and a capture index to a new directory.

    Payloads under ``least_revisit_bytes`` are always written as responses. Files roll over at ``file_bytes``.
    Null HTML and URLs are treated as empty. Rows tied for a payload's smallest id are all responses, as are rows with
    a null id. Duplicate rows each get a record with a unique record id. Page length is unlimited, empty input
    produces an empty index, and extra columns are ignored.
    """
    output_dir = qualify_path(pages.sparkSession, output_dir)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = to_arrow_schema(StructType.fromDDL(CAPTURES_SCHEMA))

    def write_records(rows: Iterator[dict]) -> Iterator[dict]:
        page = next(rows, None)
        while page:
            file_name = generate_file_name("archives", ".warc.gz")
            with create_file(output_dir, file_name) as file:
                while page and (offset := file.tell()) < file_bytes:
                    length = file.write(
                        gzip.compress(
                            _serialize_record(page, date), _COMPRESSION_LEVEL, mtime=0
                        )
                    )
                    record_type = "revisit" if page["original"] else "response"
                    location = {"file": file_name, "offset": offset, "length": length}
                    yield {
                        "page_id": page["page_id"],
                        "url": page["url"],
                        "record_type": record_type,
                        **location,
                    }
                    page = next(rows, None)

    payloads = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha1("payload")))
    originals, stats = lookup_table(
        payloads.where(
            col("page_id").isNotNull() & (F.length("payload") >= least_revisit_bytes)
        )
        .groupBy("digest", struct("page_id", "url").alias("page"))
        .count()
        .groupBy("digest")
        .agg(
            F.min("page").alias("original"),
            min_by("count", "page").alias("twins"),
            F.sum("count").alias("copies"),
        )
        .where("copies > twins")
        .drop("copies"),
        twinned=count_if(col("twins") > 1),
    )
    is_original = struct("page_id", "url").eqNullSafe(col("original"))
    flagged = join_skewed(payloads, originals, "digest", "left").withColumn(
        "is_referred_to", is_original
    )
    if stats["twinned"]:
        # An original may have duplicate rows. Pick one arbitrarily as the target of the revisit records.
        duplicates = flagged.where("is_referred_to AND twins > 1").withColumn(
            "twin", monotonically_increasing_id()
        )
        ranked = with_row_numbers(duplicates, ["digest"], ["twin"]).withColumn(
            "is_referred_to", col("place") == 1
        )
        flagged = flagged.where("NOT (is_referred_to AND twins > 1)").union(
            ranked.select(flagged.columns)
        )
    flagged = flagged.withColumn(
        "original", when(col("page_id") > col("original.page_id"), col("original"))
    )
    captures = flagged.mapInArrow(
        lambda batches: _batches(write_records(_rows(batches)), schema), CAPTURES_SCHEMA
    )
    write_index(stored(captures, "captures"), output_dir, block_lines)


def read_records(captures: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records for capture index search results as ``RECORDS_SCHEMA`` rows, using one range read each.

    Size and digest describe the full payload. A revisit has a null ``payload``, and its ``refers_to`` identifies the
    page that stores it. The job fails if a response's payload does not match its digest.
    """
    archive_dir, schema = qualify_path(
        captures.sparkSession, archive_dir
    ), to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def fetch_records(locations: Iterator[dict]) -> Iterator[dict]:
        for file_name, file_locations in groupby(locations, itemgetter("file")):
            with open_random_access(archive_dir, file_name) as file:
                for location in file_locations:
                    yield _parse_record(
                        gzip.decompress(
                            file.read_at(location["length"], location["offset"])
                        )
                    )

    extent = floor(col("offset") / _BYTES_PER_EXTENT)
    num_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    locations = captures.select("file", "offset", "length").repartition(
        num_partitions, "file", extent
    )
    sorted_locations = locations.sortWithinPartitions("file", "offset")
    return sorted_locations.mapInArrow(
        lambda batches: _batches(fetch_records(_rows(batches)), schema), RECORDS_SCHEMA
    )


def _serialize_record(page: dict, date: str) -> bytes:
    original = page["original"]
    digest = base64.b32encode(page["digest"]).decode()
    block = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode() + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": (
            _record_id(page, digest, date)
            if page["is_referred_to"]
            else f"<{uuid.uuid4().urn}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join((header.encode(), _BLANK_LINE, block, _BLANK_LINE))


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = _fields(header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and hashlib.sha1(payload).digest() != base64.b32decode(digest):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            int(_fields(http_header)["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic response record id, so revisits can reference it without a lookup."""
    record_key = f"{page['page_id']} {page['url']} {digest} {date}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_key)}>"


def _escape_header_url(url: str) -> str:
    return quote(url, safe=string.punctuation)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _BYTES_PER_ROW + len(row.get("payload") or b"")
        if buffer_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
