"""Test token stores against the tokenizers library, and check that token IDs round-trip through shard encoding."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from namebridge.llm import token_store, tokenizer
from namebridge.llm.direct_codes import ShardReader, write_shard
from namebridge.llm.queries import token_store_round_trip, get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    numbered,
    random_text,
    table,
)
from tests.support import rows_of


class CountingReader(pa.BufferReader):
    bytes_read = 0

    def read_at(self, length, offset):
        self.bytes_read += length
        return super().read_at(length, offset)


def written(ids: np.ndarray) -> CountingReader:
    sink = pa.BufferOutputStream()
    write_shard(sink, np.array_split(ids, 3))
    return CountingReader(sink.getvalue())


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encoder():
    return tokenizer.Encoder(Path(get_tokenizer_path()).read_text())


@pytest.mark.parametrize("vocabulary", [1, 256, 257, 70_000])
def test_shard_range_reads_return_written_ids(vocabulary):
    rng = np.random.default_rng(vocabulary)
    ids = (
        rng.permutation(
            np.append(np.arange(vocabulary), rng.zipf(1.3, 5000) % vocabulary)
        ).astype(np.uint32)
        * 3
    )
    shard = ShardReader(written(ids))
    for start, stop in [
        (0, len(ids)),
        (0, 0),
        (511, 513),
        (512, 1024),
        *np.sort(rng.integers(0, len(ids), (50, 2))),
    ]:
        assert np.array_equal(shard.ids(int(start), int(stop)), ids[start:stop])
    with pytest.raises(IndexError):
        shard.ids(len(ids), len(ids) + 1)


def test_point_lookups_read_few_bytes_and_skewed_ids_average_under_two_bytes():
    ids = (np.random.default_rng(0).zipf(1.3, 500_000) * 7919 % 50_000).astype(
        np.uint32
    )
    reader = written(ids)
    shard = ShardReader(reader)
    assert reader.size() < 1.7 * len(ids)
    for position in range(0, len(ids), 4999):
        reader.bytes_read = 0
        assert shard.ids(position, position + 1)[0] == ids[position]
        assert reader.bytes_read <= 70


def test_shard_reader_rejects_other_file_formats():
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(b"PAR1" * 10))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n\t'sAΣ,.́ ")),
        max_size=5,
    )
)
def test_word_cache_does_not_change_token_ids(encoder, ids_of, texts):
    assert pa.concat_arrays(
        list(encoder(pa.array(texts, pa.string())))
    ).to_pylist() == list(map(ids_of, texts))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_handles_full_cache_and_whitespace_preserving_tokenizer(
    monkeypatch, name
):
    monkeypatch.setattr(tokenizer, "_MOST_MEMO_BYTES", 200)
    tokenizer_json = Path(get_tokenizer_path()).with_name(name).read_text()
    encode = tokenizer.Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in EDGE_CASE_TEXTS[1:-1] * 2:
        assert next(encode(pa.array([text]))).to_pylist() == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
        ]


def test_corpus_round_trips_in_doc_id_order(spark, corpus, ids_of):
    encoded = {
        doc_id: [*ids_of(text), 1]
        for doc_id, text in sorted(
            read_column_by_id(corpus, "documents", "text").items()
        )
    }
    starts = accumulate(map(len, encoded.values()), initial=0)
    assert rows_of(token_store_round_trip(spark, str(corpus))) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]


def test_random_access_across_shards_with_edge_case_doc_ids(spark, tmp_path, ids_of):
    rows = [
        (-5, random_text(1, 400)),
        (3, "twice"),
        (3, "twice"),
        (4, None),
        (1 << 60, random_text(2, 700)),
        (None, "no id"),
    ]
    token_store.write_tokens(
        table(spark, random.Random(0).sample(rows, 6)),
        str(tmp_path),
        get_tokenizer_path(),
        9,
        1,
    )
    # Simulate an orphan file left by a failed task attempt.
    (tmp_path / "shards" / "000000-lost.dac").write_bytes(b"NBDAC")
    documents = (
        token_store.read_documents(spark, str(tmp_path)).orderBy("start").collect()
    )
    expected = [(doc_id, [*ids_of(text), 9]) for doc_id, text in rows]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in documents
    ] == expected
    all_tokens = [token for _, ids in expected for token in ids]
    positions = table(
        spark,
        [(position,) for position in [None, *range(-2, len(all_tokens) + 2)]],
        "position bigint",
    )
    assert rows_of(token_store.lookup_tokens(positions, str(tmp_path))) == list(
        enumerate(all_tokens)
    )


def test_empty_table_produces_empty_store(spark, tmp_path):
    token_store.write_tokens(
        numbered(spark, []), str(tmp_path), get_tokenizer_path(), 1
    )
    assert token_store.read_documents(spark, str(tmp_path)).count() == 0
