"""Corpus fixture shared by the tests in this package."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from namebridge.llm.queries import TABLE_SCHEMAS
from tests.llm.samples import NEAR_DUPLICATES, EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus(data_root, tmp_path_factory) -> Path:
    """Copy the medium-sized corpus tables, adding edge-case texts and near-duplicates as documents and pages."""
    extra_texts = list(enumerate(EDGE_CASE_TEXTS * 2 + NEAR_DUPLICATES, 1 << 40))
    urls = [
        None,
        "",
        "no scheme",
        "https://Example.ORG/a b\r\nWARC-Type: forged",
        "http://example.org/é?q=1#top",
    ]
    extra_rows = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in extra_texts],
        "pages": [
            {"page_id": page_id, "url": urls[page_id % len(urls)], "html": text}
            for page_id, text in extra_texts
        ],
    }
    folder = tmp_path_factory.mktemp("corpus")
    for name in TABLE_SCHEMAS:
        source_table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        extended_table = pa.concat_tables(
            [
                source_table,
                pa.Table.from_pylist(extra_rows.get(name, []), source_table.schema),
            ]
        )
        pq.write_table(extended_table, folder / f"{name}.parquet")
    return folder
