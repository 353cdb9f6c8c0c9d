"""Test shuffled sharding against a reference Feistel network and by reading back the written files."""

import math
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import array, col, create_map, lit, rand

from namebridge import scratch
from namebridge.llm.queries import shuffled_shards
from namebridge.llm.sharding import (
    ShufflePermutation,
    assign_shards,
    read_shards,
    write_shards,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    numbered,
    get_physical_plan,
    table,
)
from tests.support import rows_of, collect_scan_metrics, settings, shuffled_columns


def reference_position(index: int, n_rows: int, seed: int) -> tuple[int, int]:
    """Return the shuffled position of a row index and the number of cycle-walking steps taken."""
    height = math.isqrt(n_rows - 1) + 1
    moduli, steps = (height, -(-n_rows // height)), 0
    while not steps or index >= n_rows:
        halves = list(divmod(index, moduli[1]))
        for round_no in range(6):
            digest = 42
            for fmt, value in (
                ("<q", seed),
                ("<i", round_no),
                ("<q", halves[1 - round_no % 2]),
            ):
                digest = xxhash.xxh64_intdigest(struct.pack(fmt, value), digest)
            halves[round_no % 2] = (
                halves[round_no % 2] + digest - (digest >> 63 << 64)
            ) % moduli[round_no % 2]
        index = halves[0] * moduli[1] + halves[1]
        steps = steps + 1
    return index, steps


def test_permutation_matches_reference_and_is_invertible(spark):
    max_steps = 0
    for n_rows, seed in (
        (1, 0),
        (2, 0),
        (3, 1),
        (7, 2),
        (13, 5),
        (13, -9),
        (64, 0),
        (993, 1 << 40),
    ):
        permutation = ShufflePermutation(n_rows, 5, seed)
        positions_df = spark.range(n_rows).withColumn(
            "position", permutation.position(col("id"))
        )
        actual = rows_of(
            positions_df.withColumn(
                "back", permutation.row_no(*permutation.shard_and_slot(col("position")))
            )
        )
        positions, step_counts = zip(
            *[reference_position(row_no, n_rows, seed) for row_no in range(n_rows)]
        )
        assert actual == [
            (row_no, position, row_no) for row_no, position in enumerate(positions)
        ]
        assert sorted(positions) == list(range(n_rows))
        max_steps = max(max_steps, *step_counts)
    assert max_steps >= 3


def test_permutation_scales_to_a_trillion_rows_without_lookup_table(spark):
    permutation = ShufflePermutation(10**12 + 1, 24)
    ids_df = spark.range(0, 10**12 + 1, 10**10)
    sharded_df = ids_df.select(
        "id", *permutation.shard_and_slot(permutation.position(col("id")))
    ).toDF("id", "shard", "slot")
    for row_no, shard, slot, inverse in rows_of(
        sharded_df.withColumn("back", permutation.row_no(col("shard"), col("slot")))
    ):
        assert (slot, shard) == divmod(
            reference_position(row_no, permutation.rows, 0)[0], 24
        ) and inverse == row_no
    out_of_range = [
        permutation.row_no(lit(shard), lit(slot))
        for shard, slot in ((24, 0), (0, -1), (0, 10**11))
    ]
    assert rows_of(spark.range(1).select(array(*out_of_range))) == [([None] * 3,)]


def test_order_is_random_seed_dependent_and_independent_of_partitioning(spark):
    documents_df = numbered(spark, ["text"] * 2000)

    def get_positions(df, seed):
        return [
            slot for _, slot in rows_of(assign_shards(df, 1, seed)[0], "doc_id", "slot")
        ]

    baseline = get_positions(documents_df, 0)
    assert baseline == get_positions(documents_df.repartition(7).orderBy(rand(1)), 0)
    correlations = np.corrcoef(
        [baseline, range(2000), np.roll(baseline, 1), get_positions(documents_df, 1)]
    )[0, 1:]
    assert np.abs(correlations).max() < 0.08


@pytest.mark.parametrize(
    "most_bytes", [scratch.MOST_BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
def test_assigns_slots_to_edge_case_rows_and_preserves_columns(
    spark, monkeypatch, most_bytes
):
    monkeypatch.setattr(scratch, "MOST_BROADCAST_BYTES", most_bytes)
    unique_rows = list(
        zip(
            [-(1 << 63), -65, -64, -1, 0, 1, 63, 64, 127, 1 << 40, (1 << 63) - 1],
            EDGE_CASE_TEXTS,
            strict=True,
        )
    )
    rows = [*unique_rows, (None, None), (None, "a"), (5, "b"), *[(5, "a")] * 20]
    conflicting_columns = dict.fromkeys(
        "word bits before position slot row_no place content copy".split(), lit("extra")
    )
    documents_df = table(spark, rows[::-1]).withColumns(
        conflicting_columns | {"tags": create_map(lit("a"), lit(1))}
    )
    sharded_df, permutation = assign_shards(documents_df, 4)
    assert set(sharded_df.columns) == set(
        documents_df.columns
    ) and permutation == ShufflePermutation(len(rows), 4)
    actual = rows_of(
        sharded_df, "row_no", "slot", "shard", "doc_id", "text", "position"
    )
    assert [row[:3] for row in actual] == [
        (n, *divmod(reference_position(n, len(rows), 0)[0], 4))
        for n in range(len(rows))
    ]
    assert [row[3:5] for row in actual[: len(unique_rows)]] == unique_rows
    assert Counter(row[3:] for row in actual) == Counter(
        (*row, "extra") for row in rows
    )
    repartitioned_df, _ = assign_shards(documents_df.repartition(5), 4)
    assert actual == rows_of(
        repartitioned_df, "row_no", "slot", "shard", "doc_id", "text", "position"
    )
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)


def test_shard_files_contain_consecutive_slots_in_order(spark, tmp_path):
    write_shards(numbered(spark, ["text"] * 50), f"{tmp_path}/shards", 3, file_rows=7)
    for shard, size in enumerate((17, 17, 16)):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
        assert slots == [
            list(range(start, min(start + 7, size))) for start in (0, 7, 14)
        ]
    with pytest.raises(FileExistsError):
        write_shards(numbered(spark, []), f"{tmp_path}/shards", 3)
    assert (
        rows_of(
            write_shards(numbered(spark, []), f"{tmp_path}/none", 3), "shard", "slot"
        )
        == []
    )
    assert rows_of(read_shards(spark, f"{tmp_path}/none")[0]) == []


def test_position_range_read_scans_only_overlapping_files(spark, tmp_path):
    write_shards(
        numbered(spark, ["text"] * 200), f"{tmp_path}/shards", 3, seed=4, file_rows=10
    )
    range_df, permutation = read_shards(spark, f"{tmp_path}/shards", 64, 83)
    assert (
        permutation == ShufflePermutation(200, 3, 4)
        and collect_scan_metrics(range_df, "text")[1] == 30
    )
    assert rows_of(range_df, "row_no") == [
        (row,) for row in range(200) if 64 <= reference_position(row, 200, 4)[0] < 83
    ]
    ranges = (0, None), (199, 500), (200, None), (7, 7)
    assert [
        read_shards(spark, f"{tmp_path}/shards", *bounds)[0].count()
        for bounds in ranges
    ] == [200, 1, 0, 0]


def test_stored_order_requires_no_ids_and_avoids_shuffling_text(spark, tmp_path):
    rows = [(None if i % 5 == 0 else i % 3 << 40, f"text {i}") for i in range(300)]
    for name, batch in {"b": rows[100:], "a": rows[:100], "ab": []}.items():
        columns = [
            pa.array([row[i] for row in batch], dtype)
            for i, dtype in enumerate((pa.int64(), pa.string()))
        ]
        pq.write_table(
            pa.table(columns, ["doc_id", "text"]),
            tmp_path / f"{name}.parquet",
            row_group_size=20,
        )
    conflicting_columns = dict.fromkeys(
        "file path place before row_no".split(), lit("extra")
    )
    documents_df = spark.read.parquet(str(tmp_path)).withColumns(conflicting_columns)
    expected = [
        (n, *divmod(reference_position(n, 300, 1)[0], 4), *row, "extra")
        for n, row in enumerate(rows)
    ]
    for split_bytes in ("128m", "1k"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            sharded_df, _ = assign_shards(documents_df, 4, seed=1, order="stored")
            assert (
                rows_of(sharded_df, "row_no", "slot", "shard", "doc_id", "text", "file")
                == expected
            )
    assert not shuffled_columns(sharded_df)
    assert assign_shards(
        spark.read.parquet(f"{tmp_path}/ab.parquet"), 4, order="stored"
    )[0].isEmpty()
    for unsupported_df in (documents_df.filter("doc_id > 0"), documents_df.distinct()):
        with pytest.raises(ValueError, match="stored order"):
            assign_shards(unsupported_df, 4, order="stored")


def test_shuffled_shards_round_trips_all_documents(spark, corpus):
    texts = sorted(read_column_by_id(corpus, "documents", "text").items())
    expected = []
    for row_no, (doc_id, text) in enumerate(texts):
        content, (slot, shard) = (text or "").encode(), divmod(
            reference_position(row_no, len(texts), 0)[0], 24
        )
        expected.append(
            (
                doc_id,
                len(content) + 8,
                zlib.crc32(content),
                "rows",
                shard,
                slot,
                None,
                row_no,
            )
        )
    assert rows_of(shuffled_shards(spark, str(corpus))) == expected
