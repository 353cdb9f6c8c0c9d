"""Test WARC output with a simple sequential parser, and index lookups against a full scan of the captures."""

import base64
import gzip
import hashlib
import re
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from namebridge.llm import queries_sql
from namebridge.llm.capture_index import (
    IndexRangeReader,
    lookup_domains,
    lookup_urls,
    url_key,
)
from namebridge.llm.queries import web_archive_round_trip
from namebridge.llm.warc import read_records, write_archives
from tests.llm.samples import read_column_by_id, table
from tests.support import assert_matches_sql, rows_of

PAGE_SCHEMA = "page_id bigint, url string, html string"
DATE = datetime(2024, 1, 2, tzinfo=timezone.utc)
HOSTS = [
    "example.org",
    "blog.example.org",
    "example.org:8080",
    "example-shop.org",
    "example.com",
]
# A third of these synthetic captures share one URL, so its entries span many index blocks.
ROWS = [
    (
        n,
        "http://example.com/" if n % 3 == 0 else f"https://{HOSTS[n % 5]}/p/{n}",
        f"<p>{n % 200}\r\n\r\nWARC/1.1 é</p>",
    )
    for n in range(600)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_archives(
            table(spark, ROWS, PAGE_SCHEMA),
            str(archive_dir),
            DATE,
            file_bytes=20_000,
            block_lines=7,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return archive_dir


def test_url_key_reverses_host_labels(spark):
    expected_keys = {
        "https://WWW.Example.org/A?b=C#d": "org,example)/A?b=C",
        "http://user:pw@a.b.example.org:8080": "org,example,b,a:8080)/",
        "http://example.org:80?x y": "org,example)/?x%20y",
        "no scheme": ")/",
    }
    urls = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected_keys


def test_files_are_standard_warc_and_revisits_reference_their_response(archive):
    records = []
    paths = list(archive.glob("archives/*.warc.gz"))
    for path in paths:
        with gzip.open(path) as file:
            while version := file.readline():
                assert version == b"WARC/1.1\r\n"
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(file.readline, b"\r\n")
                )
                records.append(
                    headers
                    | {
                        "payload": file.read(int(headers["Content-Length"])).split(
                            b"\r\n\r\n", 1
                        )[1]
                    }
                )
                assert file.read(4) == b"\r\n\r\n"
    responses = {
        record["WARC-Record-ID"]: record
        for record in records
        if record["WARC-Type"] == "response"
    }
    assert len(paths) > 4 and len(responses) == 200

    def to_page_row(record: dict) -> tuple:
        payload = responses[record.get("WARC-Refers-To", record["WARC-Record-ID"])][
            "payload"
        ]
        return int(record["WARC-Page-ID"]), record["WARC-Target-URI"], payload.decode()

    assert sorted(map(to_page_row, records)) == ROWS


def test_url_lookup_returns_each_matching_capture_once(spark, archive):
    requested_urls = [
        "https://www.example.com",
        "http://example.com/",
        ROWS[1][1],
        ROWS[599][1],
        "http://a.a/",
        "http://z.zz/",
        None,
    ]
    records = read_records(
        lookup_urls(
            table(spark, [(url,) for url in requested_urls], "url string"), str(archive)
        ),
        str(archive),
    )
    expected = [row for row in ROWS if row[1] in requested_urls]
    assert rows_of(records, "page_id", "url", "payload") == [
        (n, url, html.encode() if n < 200 else None) for n, url, html in expected
    ]


def test_domain_lookup_matches_only_domain_and_subdomains(spark, archive):
    domains = table(
        spark, [("Example.org",), ("blog.example.org",), (None,)], "domain string"
    )
    expected = [(n,) for n, url, _ in ROWS if re.search(r"[/.]example\.org", url)]
    assert rows_of(lookup_domains(domains, str(archive)), "page_id") == expected


def test_point_lookup_reads_one_index_block(archive):
    class RecordingReader(pa.BufferReader):
        def read_at(self, length, offset):
            read_sizes.append(length)
            return super().read_at(length, offset)

    read_sizes = []
    matches = []
    key = "org,example,blog)/p/301"
    for index_path in archive.glob("index/*.idx"):
        matches += IndexRangeReader(
            index_path.read_bytes(),
            RecordingReader(index_path.with_suffix(".cdxj.gz").read_bytes()),
        ).between(key, key)
    assert len(matches) == len(read_sizes) == 1


def test_duplicate_rows_null_ids_and_small_payloads_are_written_as_responses(
    spark, tmp_path
):
    rows = [
        (0, "u", "long"),
        (0, "u", "long"),
        (None, None, "long"),
        (5, "v", "long"),
        (6, "w", None),
        (7, "w", ""),
    ]
    pages = table(spark, rows, PAGE_SCHEMA)
    write_archives(pages, str(tmp_path), DATE, least_revisit_bytes=1)
    records = read_records(lookup_urls(pages, str(tmp_path)), str(tmp_path))
    assert rows_of(records, "page_id", "refers_to") == [
        (None, None),
        (0, None),
        (0, None),
        (5, 0),
        (6, None),
        (7, None),
    ]


def test_corrupt_payload_fails_digest_check(spark, archive, tmp_path):
    # Deliberately corrupt the payloads in a copy of the archive.
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive.glob("archives/*")
    )
    record = gzip.compress(
        content[content.index(b"WARC/1.1\r\nWARC-Type: response") :].replace(
            b"<p>", b"<b>"
        )
    )
    (tmp_path / "damaged").write_bytes(record)
    locations = spark.createDataFrame(
        [("damaged", 0, len(record))], "file string, offset bigint, length bigint"
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_records(locations, str(tmp_path)).collect()


def test_empty_table_produces_empty_index(spark, tmp_path):
    write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path), DATE)
    assert (
        read_records(
            lookup_urls(table(spark, ROWS[:2], PAGE_SCHEMA), str(tmp_path)),
            str(tmp_path),
        ).count()
        == 0
    )


def test_corpus_pages_round_trip(spark, corpus):
    records = web_archive_round_trip(spark, str(corpus))
    assert_matches_sql(
        records.drop("payload_digest"), corpus, queries_sql.ARCHIVE_RECORDS_SQL
    )
    assert dict(rows_of(records, "page_id", "payload_digest")) == {
        page_id: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        for page_id, html in read_column_by_id(corpus, "pages", "html").items()
    }


def test_duplicate_rows_get_unique_record_ids_and_valid_revisit_references(
    spark, tmp_path
):
    rows = (
        [(1, "u", "same")] * 3
        + [(2, "u", "same")] * 2
        + [(3, "v", "other")] * 2
        + [(None, "u", "same")] * 2
    )
    write_archives(
        table(spark, [*rows, (4, "u", "third"), (5, "u", "third")], PAGE_SCHEMA),
        str(tmp_path),
        DATE,
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("archives/*.gz")
    )
    record_ids, referenced_ids = (
        re.findall(rb"WARC-%b: (\S+)" % name, content)
        for name in (b"Record-ID", b"Refers-To")
    )
    assert (
        len(set(record_ids)) == len(record_ids) == 11
        and len(referenced_ids) == 3
        and set(referenced_ids) <= set(record_ids)
    )


def test_tasks_resolve_relative_paths_against_hadoop_working_directory(spark, tmp_path):
    file_system = spark._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark._jsc.hadoopConfiguration()
    )
    original_working_dir = file_system.getWorkingDirectory()
    file_system.setWorkingDirectory(spark._jvm.org.apache.hadoop.fs.Path(str(tmp_path)))
    try:
        write_archives(table(spark, ROWS[:3], PAGE_SCHEMA), "relative", DATE)
        assert (
            read_records(
                lookup_urls(table(spark, ROWS[:3], PAGE_SCHEMA), "relative"), "relative"
            ).count()
            == 3
        )
    finally:
        file_system.setWorkingDirectory(original_working_dir)
    assert list(tmp_path.glob("relative/archives/*.warc.gz"))
