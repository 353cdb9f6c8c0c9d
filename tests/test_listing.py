"""Tests for distributed file listing and reading."""

import pytest
from pyspark.sql.functions import spark_partition_id

from namebridge.sources import listing, raw_files
from namebridge.sources.raw_files import (
    list_empty_files,
    list_files,
    read_files,
    read_files_in_order,
)
from tests.support import rows_of


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)


def test_wide_directory_tree_is_listed_in_parallel_without_spark_file_source(
    spark, tmp_path, monkeypatch
):
    contents = {
        f"{n % 7}/{n % 30}/{n}.json": "" if n % 10 == 0 else str(n) for n in range(900)
    }
    write_files(tmp_path, contents)
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", 3)
    monkeypatch.delattr(raw_files, "binary_files")
    file_listing = listing.walk(spark, [str(tmp_path)], recursive=True)
    assert (file_listing.count, file_listing.size) == (
        900,
        sum(map(len, contents.values())),
    )
    assert (
        max(
            count
            for _, count in rows_of(
                file_listing.files.groupBy(spark_partition_id()).count()
            )
        )
        <= 450
    )
    files = rows_of(read_files(spark, f"{tmp_path}/*/*"), "file_path", "content")
    assert files == sorted(
        (f"file:{tmp_path}/{name}", content.encode())
        for name, content in contents.items()
    )


def test_distributed_listing_matches_spark_path_resolution(spark, tmp_path, address):
    names = [
        "a/1 é+%41.json",
        "a/2.tsv",
        "a/_SUCCESS",
        "a/.hidden",
        "a/sub/3.json",
        "b/4.json",
        "c/day=1/5.json",
    ]
    write_files(tmp_path, dict.fromkeys(names, "[]") | {"a/6.json": ""})

    def list_file_prefixes(path):
        return "".join(
            name[0]
            for (name,) in rows_of(
                list_files(spark, address(tmp_path / path)), "file_name"
            )
        )

    expected = {
        "a": "126",
        "a/2.tsv": "2",
        "c": "5",
        "{a,b}/*.json": "146",
        "?/[!1-2].json": "46",
        "[b]": "4",
    }
    assert {path: list_file_prefixes(path) for path in expected} == expected
    assert rows_of(
        list_empty_files(spark, address(tmp_path / "a")), "folder", "file_name"
    ) == [("a", "6.json")]
    ordered_df = read_files_in_order(
        spark, [address(tmp_path / name) for name in ("b", "a", "b")]
    )
    assert [
        (name[0], content)
        for _, name, content in rows_of(ordered_df, "file_no", "file_name", "content")
    ] == [(name, b"" if name == "6" else b"[]") for name in "41264"]
    for missing_path in ("nowhere", "a/*.csv", "nowhere/*"):
        with pytest.raises(Exception, match="nothing is at|does not exist"):
            list_file_prefixes(missing_path)


def test_empty_directory_returns_no_files(spark, tmp_path):
    assert (
        rows_of(read_files(spark, str(tmp_path)))
        == rows_of(list_files(spark, f"{tmp_path}/"))
        == []
    )
