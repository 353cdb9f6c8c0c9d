"""Tests for file ingestion and output writers. The malformed files are synthetic test data."""

import csv
import io
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from namebridge.plans import ingest_jobs
from namebridge.queries.files import kb_csv_ingest
from namebridge.sources.collections import SourceLayout, union_sources
from namebridge.sources.csv_files import parse_kb_files, read_list_files
from namebridge.sources.raw_files import read_files, read_lines
from namebridge.sources.sinks import append, write_csv, write_table
from namebridge.sources.tables import read_csv, read_edges, read_relation_files
from tests.support import assert_same_rows, files, rows_of, table

csv.field_size_limit(1 << 20)


def parse_with_csv_module(file_name: str, content: bytes) -> list[tuple]:
    try:
        text, encoding = content.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        text, encoding = content.decode("latin-1"), "latin-1"
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    rows = []
    for record in records:
        if len(record) <= len(header):
            fields = {column: value for column, value in zip(header, record) if value}
            sitelinks_match = re.fullmatch(
                r"([0-9]{1,9})(\.0)?", fields.get("sitelinks", "")
            )
            text_values = map(fields.get, ("WikidataID", "itemLabel", "en_description"))
            rows.append(
                (
                    file_name,
                    encoding,
                    *text_values,
                    int(sitelinks_match[1]) if sitelinks_match else None,
                )
            )
    return rows


def test_kb_csv_ingest_matches_csv_module(spark, data_root):
    file_records = pq.read_table(data_root / "sf0.01" / "raw_files.parquet").to_pylist()
    kb_files = [file for file in file_records if file["folder"] == "kb_csv"]
    expected = [
        row
        for file in kb_files
        for row in parse_with_csv_module(file["file_name"], file["content"])
    ]
    assert assert_same_rows(
        kb_csv_ingest(spark, str(data_root / "sf0.01")).collect(), expected
    )


def test_parse_kb_files_matches_csv_module_on_fuzzed_input(spark):
    rng = random.Random(1)
    headers = [
        "WikidataID,itemLabel\n",
        '\r\n,"sitelinks",en_description,WikidataID\r\n',
        "itemLabel",
    ]
    tokens = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "é",
        " ",
        "Q1",
        "59",
        "59.0",
        "59.5",
        "\\",
    ]
    contents = {"empty": b"", "long": b'itemLabel\n"' + b'a""\n' * 50_000 + b'"'}
    for i in range(300):
        text = rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(25)))
        contents[str(i)] = text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]))
    expected = [
        row
        for name, content in contents.items()
        for row in parse_with_csv_module(name, content)
    ]
    assert_same_rows(parse_kb_files(files(spark, contents)).rows.collect(), expected)


def test_read_list_files_assigns_row_ids_in_input_path_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text("WikidataID\nQ1\nQ2\n")
    (tmp_path / "a.csv").write_text("itemLabel,WikidataID\nx,Q3\n")
    (tmp_path / "c.csv").write_text("wiki\nQ4\n")
    valid_df, rejected_df = read_list_files(
        spark, [f"{tmp_path}/{name}.csv" for name in "bac"]
    )
    assert rows_of(rejected_df) == [("c.csv", 1, "Q4")]
    assert [item for _, item in rows_of(valid_df, "row_id", "item")] == [
        "Q1",
        "Q2",
        "Q3",
    ]


@pytest.mark.parametrize(
    ("job", "contents", "quarantined"),
    [
        (
            ingest_jobs.ingest_kb_files,
            {"a": "WikidataID\nQ1\nQ2,x\n"},
            [("a", 2, "Q2,x")],
        ),
        (
            ingest_jobs.ingest_annotation_files,
            {"a": "[{}]", "b": '[{"content": "a'},
            [("b",)],
        ),
        (
            ingest_jobs.ingest_lookup_results,
            {"a": '{"results": {"bindings": [{}]}}', "b": "{}"},
            [("b",)],
        ),
    ],
)
def test_malformed_input_is_quarantined(spark, tmp_path, job, contents, quarantined):
    assert job(files(spark, contents), str(tmp_path)) == {"rows": 1, "quarantined": 1}
    assert rows_of(spark.read.parquet(f"{tmp_path}/quarantine")) == quarantined


def test_aggregate_mention_files_quarantines_malformed_lines_and_skips_blanks(
    spark, tmp_path
):
    entities_df = table(spark, "kb_entities", "qid label", [("Q1", "Ana")])
    files_df = files(spark, {"p.tsv": "A\t0\t1\tORG\tQ1\n\r\nbroken\n"})
    ingest_jobs.aggregate_mention_files(files_df, "csv", entities_df, str(tmp_path))
    assert rows_of(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        ("p.tsv", 3, "broken")
    ]
    with pytest.raises(ValueError, match="file type"):
        ingest_jobs.aggregate_mention_files(files_df, "xml", entities_df, str(tmp_path))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        None,
        "",
        " a ",
        "a\rb",
        "a\r\nb",
        "\n",
        '"',
        'a\\"',
        "#x",
        ",",
        "\\N",
        "😀",
        "\uffff",
        '\0"',
        "x" * 30_000,
    ]
    df = spark.createDataFrame(
        [(a, b, 1) for a in values for b in values], "a string, b string, n int"
    )
    write_csv(df, str(tmp_path))
    assert rows_of(
        read_csv(spark, str(tmp_path), "a string, b string, n int")
    ) == rows_of(df)


def test_csv_readers_resolve_columns_by_name_and_reject_mismatched_headers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(",head,tail,type\n0,Q1,Q2,P27\n")
    assert (
        rows_of(read_edges(spark, str(tmp_path)))
        == rows_of(read_edges(spark, f"{tmp_path}/a.csv"))
        == [("Q1", "P27", "Q2")]
    )
    (tmp_path / "b.csv").write_text(",type,head,tail\n0,P27,Q1,Q2\n")
    assert rows_of(read_edges(spark, str(tmp_path))) == [("Q1", "P27", "Q2")] * 2
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark, str(tmp_path), "head string, type string, tail string"
        ).collect()
    with pytest.raises(ValueError, match="lacks WikidataID"):
        read_relation_files(spark, f"{tmp_path}/a.csv")


def test_large_edge_or_adjacency_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "edges.csv").write_text(
        "head,type,tail\n" + "".join(f"Q{n},P27,Q{n + 1}\n" for n in range(500_000))
    )
    edges_df = read_edges(spark, f"{tmp_path}/edges.csv")
    assert (
        edges_df.select(spark_partition_id()).distinct().count() > 1
        and edges_df.count() == 500_000
    )

    (tmp_path / "links.tsv").write_text(
        "broken\n" + "".join(f"{n % 400_000}\t[{n}]\t1\n" for n in range(800_000))
    )
    lines_df = read_lines(spark, f"{tmp_path}/links.tsv")
    entities_df = table(spark, "kb_entities", "qid", [("Q7",), ("Q399999",)])
    assert lines_df.select(spark_partition_id()).distinct().count() > 1
    ingest_jobs.fetch_link_lists(lines_df, entities_df, f"{tmp_path}/out")
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/rows")) == [
        ("Q399999", [399_999]),
        ("Q7", [7]),
    ]
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        ("links.tsv", (0, 0), "broken")
    ]


def test_read_files_includes_empty_files(spark, tmp_path):
    contents = {"a b+%41.json": b"", "c d+%41.json": b"[]", "e.json": b""}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert rows_of(read_files(spark, str(tmp_path)), "file_name", "content") == list(
        contents.items()
    )


def test_write_table_overwrites_only_previous_output(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path))
    assert (
        write_table(spark.range(2), str(tmp_path))
        == spark.read.parquet(str(tmp_path)).count()
        == 2
    )
    with pytest.raises(FileExistsError, match="input"):
        write_table(spark.read.parquet(str(tmp_path)), str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_failed_append_leaves_no_partial_output(spark, tmp_path):
    append(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        append(
            spark.range(80).selectExpr("if(id = 79, raise_error('stopped'), id) AS id"),
            str(tmp_path),
        )
    append(spark.range(2, 3), str(tmp_path))
    assert rows_of(spark.read.parquet(str(tmp_path))) == [(0,), (1,), (2,)]


def test_union_sources_applies_custom_layouts_and_rejects_unknown_sources(spark):
    cables_df = spark.createDataFrame([(7, "text")], "doc_no int, raw_body string")
    layouts = {"cables": SourceLayout(doc_id="doc_no", body="raw_body")}
    pages_df = union_sources(lambda _: cables_df, ["cables"], layouts)
    assert rows_of(pages_df) == [("cables", "cables", "7", None, "7_None", "text")]
    with pytest.raises(ValueError, match="letters"):
        union_sources(lambda _: cables_df, ["letters"], layouts)
