"""A two-level index from URLs to web archive records.

Captures are sorted by a reversed-host SURT key (``org,example)/path``), so a site and its subdomains are adjacent.
Each key range is one CDXJ file of independently compressed blocks of ``key {json}`` lines, with a sparse sidecar
index that has one line per block. Lookups binary-search the block index and read only the blocks they need.
"""

from __future__ import annotations

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    explode,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    to_json,
)

from namebridge.llm.files import create_file, generate_file_name, open_random_access
from namebridge.llm.frames import parse_host_and_path, text_or_empty
from namebridge.session import register_pickle_by_value
from namebridge.sources.folders import qualify_path

register_pickle_by_value(__name__)

CAPTURES_SCHEMA = "page_id bigint, url string, record_type string, file string, offset bigint, length bigint"

_RANGES_SCHEMA = "name string, first_key string, last_key string"
_MAX_UNICODE_CHAR = "\U0010ffff"
_LINES_PER_BATCH = 10_000


def url_key(url: Column) -> Column:
    """Build a URL's sort key: reversed host labels, any port other than 80 or 443, ``)``, then path and query.

    The scheme, user info, fragment and a leading ``www`` are dropped, and whitespace is encoded as ``%20``.
    """
    authority, _ = parse_host_and_path(url)
    host = regexp_replace(authority, r"(?s)^(.*@)?(www\.)?|:[0-9]*\z", "")
    path_and_query = regexp_extract(url, "://[^/?#]*/?([^#]*)", 1)
    port = regexp_extract(authority, r":(?!80\z|443\z)[0-9]+\z", 0)
    return regexp_replace(
        concat(_reverse_host(host), port, lit(")/"), path_and_query), r"\s", "%20"
    )


def write_index(
    captures: DataFrame, index_dir: str, lines_per_block: int = 3000
) -> None:
    """Index ``CAPTURES_SCHEMA`` rows under ``index_dir``. A URL with very many captures spans several ranges."""
    index_dir = qualify_path(captures.sparkSession, index_dir)

    def write_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = batched(
            (line for batch in batches for line in batch["line"].to_pylist()),
            lines_per_block,
        )
        if not (block := next(blocks, None)):
            return
        name = generate_file_name("index", "")
        block_index = []
        with create_file(index_dir, f"{name}.cdxj.gz") as file:
            while block:
                compressed = gzip.compress(
                    "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
                )
                block_index.append(
                    (
                        _parse_line_key(block[0]),
                        _parse_line_key(block[-1]),
                        file.tell(),
                        len(compressed),
                    )
                )
                file.write(compressed)
                block = next(blocks, None)
        with create_file(index_dir, f"{name}.idx") as file:
            file.write(
                "".join(f"{json.dumps(entry)}\n" for entry in block_index).encode()
            )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "name": name,
                    "first_key": block_index[0][0],
                    "last_key": block_index[-1][1],
                }
            ]
        )

    keyed_df = captures.select(
        url_key(text_or_empty("url")).alias("key"),
        to_json(struct("*")).alias("capture"),
    )
    sorted_df = keyed_df.repartitionByRange("key", "capture").sortWithinPartitions(
        "key", "capture"
    )
    ranges = sorted_df.select(
        concat_ws(" ", "key", "capture").alias("line")
    ).mapInArrow(write_range, _RANGES_SCHEMA)
    ranges.write.parquet(f"{index_dir}/ranges")


def lookup_urls(urls: DataFrame, index_dir: str) -> DataFrame:
    """Return each capture matching the key of any ``url``, once. Null URLs and those without ``://`` share one key."""
    key = url_key(text_or_empty("url"))
    return _scan_key_ranges(urls.select(key.alias("low"), key.alias("high")), index_dir)


def lookup_domains(domains: DataFrame, index_dir: str) -> DataFrame:
    """Return the distinct captures of each ``domain`` and its subdomains."""
    host = _reverse_host(regexp_replace(lower("domain"), r"^www\.", ""))
    prefixes = domains.select(
        explode(array(*[concat(host, lit(sep)) for sep in "),:"])).alias("low")
    ).dropna()
    return _scan_key_ranges(
        prefixes.withColumn("high", concat("low", lit(_MAX_UNICODE_CHAR))), index_dir
    ).distinct()


class IndexRangeReader:
    """Reads one index file using its block index. The most recently read block is cached for the next lookup."""

    def __init__(self, block_index: bytes, data_file: pa.NativeFile) -> None:
        self._directory = [json.loads(line) for line in block_index.splitlines()]
        self._blocks = data_file
        self._held_offset = None
        self._held_lines = []

    def between(self, low: str, high: str) -> Iterator[str]:
        """Yield the lines with keys between ``low`` and ``high``, inclusive."""
        for _, _, offset, length in _find_overlapping_entries(
            self._directory, low, high
        ):
            if offset != self._held_offset:
                content = gzip.decompress(self._blocks.read_at(length, offset))
                self._held_offset, self._held_lines = (
                    offset,
                    content.decode().split("\n")[:-1],
                )
            lines = self._held_lines
            yield from lines[
                bisect_left(lines, low, key=_parse_line_key) : bisect_right(
                    lines, high, key=_parse_line_key
                )
            ]


def _scan_key_ranges(lookups: DataFrame, index_dir: str) -> DataFrame:
    """Return captures with keys from ``low`` to ``high``. Lookups are sorted so adjacent ones reuse cached blocks."""
    spark, index_dir = lookups.sparkSession, qualify_path(
        lookups.sparkSession, index_dir
    )
    # Collects only one row per writer task; the block indexes themselves are read on the executors.
    range_rows = (
        spark.read.schema(_RANGES_SCHEMA)
        .parquet(f"{index_dir}/ranges")
        .select("first_key", "last_key", "name")
        .collect()
    )
    ranges = spark.sparkContext.broadcast(sorted(map(tuple, range_rows)))

    def route_to_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            routed_rows = [
                row | {"name": entry[2]}
                for row in batch.to_pylist()
                for entry in _find_overlapping_entries(ranges.value, **row)
            ]
            if routed_rows:
                yield pa.RecordBatch.from_pylist(routed_rows)

    def scan_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("name")
        ):
            with open_random_access(index_dir, f"{name}.idx") as index_file:
                block_index = index_file.read()
            with open_random_access(index_dir, f"{name}.cdxj.gz") as data_file:
                reader = IndexRangeReader(block_index, data_file)
                matches = (
                    line.partition(" ")[2]
                    for row in rows
                    for line in reader.between(row["low"], row["high"])
                )
                for captures in batched(matches, _LINES_PER_BATCH):
                    yield pa.record_batch({"capture": list(captures)})

    routed_df = lookups.distinct().mapInArrow(
        route_to_files, "low string, high string, name string"
    )
    matched_df = (
        routed_df.repartition("name")
        .sortWithinPartitions("name", "low")
        .mapInArrow(scan_files, "capture string")
    )
    return matched_df.select(inline(array(from_json("capture", CAPTURES_SCHEMA))))


def _find_overlapping_entries(entries: list, low: str, high: str) -> list:
    """Return the sorted ``(first_key, last_key, ...)`` entries whose key range overlaps ``[low, high]``."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_right(
            entries, high, key=itemgetter(0)
        )
    ]


def _reverse_host(host: Column) -> Column:
    return array_join(reverse(split(host, r"\.")), ",")


def _parse_line_key(line: str) -> str:
    return line[: line.index(" ")]
