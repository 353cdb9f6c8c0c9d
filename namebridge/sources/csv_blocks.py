"""Splittable CSV reader for files of any size, with multiline quoted fields and per-file column order.

Spark's reader can split a file or allow line breaks in fields, but not both, because a task that starts in the middle
of a file cannot tell whether it is inside quotes. This reader resolves the quote state with a prefix scan. First,
each block is scanned to find whether it ends inside quotes for both possible start states. A window over these two
flags then gives each block's actual start state. Finally, each task parses the records that start in its blocks.

Quoting follows Python's ``csv`` module: a quote only opens a quoted field at the start of that field.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    last,
    lit,
    pmod,
    sequence,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from namebridge.scratch import checkpointed
from namebridge.session import register_pickle_by_value
from namebridge.sources.listing import (
    FileSystemCache,
    FileListing,
    executors_can_access,
    walk,
)
from namebridge.sources.raw_files import binary_files

register_pickle_by_value(__name__)

BLOCK_BYTES = 32 << 20
# The block size is reduced, down to this minimum, if cores would otherwise be idle.
_MIN_BLOCK_BYTES = 1 << 20
# Longer records are assumed to contain an unterminated quote.
MAX_RECORD_BYTES = 256 << 20
_MAX_HEADER_BYTES = 1 << 16
# Files with these extensions are decompressed on read and are not splittable, so each is a single block.
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

_QUOTED_FIELD = rb'"(?:[^"]++|"")*+"'
_LITERAL_QUOTE = rb'(?<=[^,\r\n])"'
_UP_TO_OPEN_QUOTE = re.compile(rb'(?:[^"]++|%b|%b)*+' % (_LITERAL_QUOTE, _QUOTED_FIELD))
_FIRST_RECORD = re.compile(
    rb'[\r\n]*+((?:[^"\r\n]++|%b|%b)*+)' % (_LITERAL_QUOTE, _QUOTED_FIELD)
)

_QUOTE_STATE_SCHEMA = "file_path string, start bigint, stop bigint, from_outside boolean, from_inside boolean"


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    headers: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Recursively read the UTF-8 CSV files under ``paths``. The result is independent of file and block boundaries.

    Columns are matched against each file's header by their name in ``headers``, falling back to their schema name.
    Extra columns are ignored. A missing column is an error unless it is ``optional``, in which case it is null.
    Unquoted empty fields are null and quoted ones are empty strings. Blank lines are skipped, and short records are
    padded with nulls.

    On file systems that only Spark can access, each file is read as a single block and must be under 2 GB.
    """
    target_schema = StructType.fromDDL(schema)
    if not paths:
        return spark.read.schema(target_schema).csv([])
    wanted = {name: (headers or {}).get(name, name) for name in target_schema.names}
    required = [header for name, header in wanted.items() if name not in optional]
    if executors_can_access(spark, paths):
        listing = walk(spark, paths, recursive=True)
        if listing.size:
            # Each task validates its own files. Check one header here to fail fast before anything is written.
            with FileSystemCache().open(listing.largest[1]) as stream:
                CsvFile(listing.largest[1], stream, required)
        parse = _parse_blocks
        blocks = _blocks(listing, block_bytes)
    else:
        parse = _parse_file_contents
        blocks = binary_files(spark, paths, recursive=True)
    string_schema = ", ".join(f"`{name}` string" for name in wanted)
    raw_df = blocks.mapInArrow(
        partial(parse, wanted, required, block_bytes), string_schema
    )
    return raw_df.select(
        [
            raw_df[field.name].try_cast(field.dataType).alias(field.name)
            for field in target_schema
        ]
    )


class CsvFile:
    """An open CSV file with a parsed ``header``. Blocks are half-open byte ranges ``[start, stop)``."""

    def __init__(
        self, path: str, stream: BinaryIO, required: Sequence[str] = ()
    ) -> None:
        if codec := _CODECS.get(path.rpartition(".")[2]):
            stream = pa.CompressedInputStream(stream, codec)
        self._path = path
        self._stream = io.BufferedReader(stream, _MAX_HEADER_BYTES)
        self._place = 0
        prefix = self._stream.peek()
        without_bom = prefix.removeprefix(codecs.BOM_UTF8)
        header_match = _FIRST_RECORD.match(without_bom)
        self._read(len(prefix) - len(without_bom) + header_match.end())
        if self._place >= _MAX_HEADER_BYTES:
            raise ValueError(f"{path} does not begin with a header")
        self.header = next(csv.reader([header_match[1].decode(errors="replace")]))
        if self.header and (
            missing := [name for name in required if name not in self.header]
        ):
            raise ValueError(f"the header of {path} lacks {', '.join(missing)}")

    def survey(self, start: int, stop: int) -> tuple[bool, bool]:
        """Return whether the lines starting in a block end inside quotes, as ``(from_outside, from_inside)``."""
        self._go_to_line(start)
        lines = self._lines_before(stop)
        return _ends_inside_quotes(lines), _ends_inside_quotes(b'"' + lines)

    def records(
        self, start: int, stop: int | None, in_quotes: bool, chunk_bytes: int
    ) -> Iterator[bytes]:
        """Yield the complete records that start in a block, in chunks of about ``chunk_bytes``.

        ``stop`` is None for the last block.
        """
        self._go_to_line(start)
        if in_quotes:
            self._rest_of_record()
        while lines := self._lines_before(
            self._place + chunk_bytes if stop is None else stop
        ):
            yield (
                lines + self._rest_of_record() if _ends_inside_quotes(lines) else lines
            )

    def _go_to_line(self, start: int) -> None:
        if start > self._place:
            self._place = self._stream.seek(start - 1)
            self._line()

    def _lines_before(self, stop: int) -> bytes:
        return (
            self._read(stop - 1 - self._place) + self._line()
            if self._place < stop
            else b""
        )

    def _rest_of_record(self) -> bytes:
        """Read from inside a quoted field to the end of the record, closing an unterminated quote at EOF."""
        remainder = bytearray()
        while line := self._line(len(remainder)):
            remainder += line
            if not _ends_inside_quotes(b'"' + line):
                return bytes(remainder)
        return bytes(remainder) + b'"'

    def _line(self, bytes_read: int = 0) -> bytes:
        line = self._stream.readline(MAX_RECORD_BYTES)
        self._place += len(line)
        if bytes_read + len(line) >= MAX_RECORD_BYTES:
            raise ValueError(
                f"a record of {self._path} that begins before byte {self._place} does not end"
            )
        return line

    def _read(self, size: int) -> bytes:
        content = self._stream.read(size)
        self._place += len(content)
        return content


def parse_records(
    records: bytes, header: Sequence[str | None], wanted: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Parse complete CSV records into Arrow batches. ``wanted`` maps output columns to header names."""
    column_names = [str(index) for index in range(len(header))]
    selected_columns = [
        str(header.index(name)) if name in header else "absent"
        for name in wanted.values()
    ]
    ragged_rows_by_width = defaultdict(list)

    def collect_ragged_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows_by_width[row.actual_columns].append(row.text)
        return "skip"

    # Prepend a blank line so the parser does not treat the first character as a byte-order mark.
    content = b"\n" + (
        records if records.isascii() else records.decode(errors="replace").encode()
    )
    table = arrow_csv.read_csv(
        pa.py_buffer(content),
        arrow_csv.ReadOptions(
            column_names=column_names, block_size=len(content) + 1, use_threads=False
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=collect_ragged_row
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(selected_columns, pa.string()),
            include_columns=selected_columns,
            include_missing_columns=True,
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )
    yield from table.rename_columns(list(wanted)).to_batches()
    for width, ragged_rows in ragged_rows_by_width.items():
        yield from parse_records(
            "\n".join(ragged_rows).encode(), [*header, *[None] * width][:width], wanted
        )


def _blocks(listing: FileListing, block_bytes: int) -> DataFrame:
    """Split files into blocks and distribute them across tasks. ``inside`` flags blocks that start inside quotes."""
    cores = listing.files.sparkSession.sparkContext.defaultParallelism
    start = col("start")
    size = col("size")
    block_bytes = min(block_bytes, max(listing.size // cores, _MIN_BLOCK_BYTES))
    step = when(substring_index("file_path", ".", -1).isin(*_CODECS), size).otherwise(
        block_bytes
    )
    offsets = listing.files.filter(size > 0).withColumn(
        "start", explode(sequence(lit(0), size - 1, step))
    )
    blocks = offsets.select(
        "file_path", start, when(start + step < size, start + step).alias("stop")
    )
    quote_states = blocks.filter(start == 0).withColumn("inside", lit(False))
    if listing.largest[0] > block_bytes:
        blocks_to_scan = listing.dealt(
            blocks.filter("start > 0 OR stop IS NOT NULL"), block_bytes
        )
        scanned = checkpointed(
            _resolve_quote_states(
                blocks_to_scan.mapInArrow(_scan_quote_states, _QUOTE_STATE_SCHEMA)
            )
        )
        quote_states = quote_states.union(
            scanned.filter(start > 0).select(quote_states.columns)
        )
    return listing.dealt(quote_states, block_bytes)


def _resolve_quote_states(transitions: DataFrame) -> DataFrame:
    """Determine whether each block starts inside quotes.

    A block preserves the quote state, flips it, or resets it to a fixed value. The state therefore follows from the
    last reset and the parity of the flips since then.
    """
    file_window = Window.partitionBy("file_path").orderBy("start")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flip_count = F.sum(expr("int(from_outside AND NOT from_inside)")).over(
        running_window
    )
    last_reset = last(
        expr("if(from_outside = from_inside, int(from_inside) - flips, NULL)"), True
    ).over(running_window)
    return (
        transitions.withColumn("flips", flip_count)
        .withColumn("ends_inside", pmod(zeroifnull(last_reset) + col("flips"), 2) == 1)
        .withColumn("inside", lag("ends_inside", 1, False).over(file_window))
    )


def _scan_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()

    def scan_block(file_path: str, start: int, stop: int | None) -> tuple[bool, bool]:
        if stop is None:
            return False, False
        with fs_cache.open(file_path) as stream:
            return CsvFile(file_path, stream).survey(start, stop)

    for batch in filter(len, batches):
        from_outside, from_inside = zip(
            *[scan_block(**block) for block in batch.to_pylist()]
        )
        yield batch.append_column("from_outside", pa.array(from_outside)).append_column(
            "from_inside", pa.array(from_inside)
        )


def _parse_blocks(
    wanted: Mapping[str, str],
    required: Sequence[str],
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()
    for file_path, *block in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with fs_cache.open(file_path) as stream:
            csv_file = CsvFile(file_path, stream, required)
            for records in csv_file.records(*block, block_bytes):
                yield from parse_records(records, csv_file.header, wanted)


def _parse_file_contents(
    wanted: Mapping[str, str],
    required: Sequence[str],
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for path, content in (
        row for batch in batches for row in zip(batch["path"], batch["content"])
    ):
        csv_file = CsvFile(path.as_py(), io.BytesIO(content.as_py()), required)
        for records in csv_file.records(0, None, False, block_bytes):
            yield from parse_records(records, csv_file.header, wanted)


def _ends_inside_quotes(lines: bytes) -> bool:
    return b'"' in lines and _UP_TO_OPEN_QUOTE.match(lines).end() < len(lines)
