"""End-to-end tests of the corpus CLI commands, chained through Parquet directories as a user would run them."""

import json

import pytest

from namebridge.llm.cli import main
from namebridge.llm.queries import get_tokenizer_path
from tests.llm.samples import random_text
from tests.support import rows_of


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a helper that writes (schema, rows) tables to tmp_path and runs a command with @ expanded to that path."""

    def run_command(command, **tables):
        for name, (schema, rows) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}")
        main(command.replace("@", f"{tmp_path}/").split())
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def saved(spark, tmp_path):
    """Return a helper that reads the given columns of a Parquet table under tmp_path."""
    return lambda name, *columns: rows_of(
        spark.read.parquet(f"{tmp_path}/{name}"), *columns
    )


def test_raw_documents_to_token_store_end_to_end(run, saved):
    # The password is synthetic test data.
    texts = [
        random_text(1, 60),
        random_text(1, 60).upper(),
        random_text(2, 60),
        "password = made-up-for-this-test",
    ]
    raw = "doc_id long, text string, source string", [
        (doc_id, text, None) for doc_id, text in enumerate(texts)
    ]
    assert run("drop-near-copies --documents @raw --output @single", raw=raw) == {
        "kept": 3
    }
    items = "item_id long, text string", [(1, texts[2])]
    assert run(
        "decontaminate --documents @single --benchmark @items --output @clean",
        items=items,
    ) == {"kept": 2}
    assert run("find-secrets --versions @clean --ledger @ledger --output @found") == {
        "with_secrets": 1
    }
    run("redact-secrets --documents @clean --ledger @ledger --output @masked")
    assert saved("masked", "doc_id", "text") == [
        (0, texts[0]),
        (3, "password = [REDACTED]"),
    ]
    run("judge-quality --documents @masked --output @quality")
    assert saved("quality", "doc_id", "base_failed") == [(0, False), (3, True)]

    summary = run(
        f"write-tokens --documents @masked --tokenizer {get_tokenizer_path()} --store @store --end-id 7"
    )
    last_position = "position long", [(summary["tokens"] - 1,)]
    run(
        "read-tokens --store @store --positions @last --output @tokens",
        last=last_position,
    )
    assert summary["documents"] == 2 and saved("tokens", "token_id") == [(7,)]

    run("group-near-copies --documents @raw --output @groups")
    run(
        f"pack --documents @raw --groups @groups --tokenizer {get_tokenizer_path()} --output @packed"
    )
    sequence_ids = dict(saved("packed", "doc_id", "sequence_id"))
    assert (
        len(sequence_ids) == 4
        and len(set(sequence_ids.values())) == 2
        and sequence_ids[0] != sequence_ids[1]
    )


def test_drops_toxic_documents(run, saved):
    # The insult is synthetic test data.
    rows = [
        (doc_id, random_text(doc_id, 20) + " you glorbish snark" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    labels = "doc_id long, insult boolean", [
        (doc_id, doc_id % 4 == 0) for doc_id in range(160)
    ]
    command = "drop-toxic --documents @raw --labels @labels --categories insult --output @kept"
    run(command, raw=("doc_id long, text string", rows), labels=labels)
    assert saved("kept", "doc_id") == [(doc_id,) for doc_id in range(200) if doc_id % 4]


def test_filters_archives_and_fetches_pages(run, saved):
    urls = [
        "https://a.example.org/ads/1",
        "https://example.org/docs/2",
        "https://example.net/",
    ]
    pages = "page_id long, url string, html string", [
        (page_id, url, url) for page_id, url in enumerate(urls)
    ]
    labelled = "url string, blocked boolean", [(urls[1], False), (urls[2], True)]
    command = "filter-urls --pages @pages --labelled-urls @labelled --allow org --block Example.org/ads/ --output @judged"
    run(command, pages=pages, labelled=labelled)
    expected = [
        (0, "example.org/ads/", "block"),
        (1, "org", "allow"),
        (2, None, "block"),
    ]
    assert saved("judged", "page_id", "rule", "verdict") == expected
    assert run(
        "write-archive --pages @pages --archive @archive --captured-at 2024-03-01T00:00Z"
    ) == {"records": 3}
    run("fetch-domains --archive @archive --domains example.org --output @site")
    assert saved("site", "page_id", "payload") == [
        (0, urls[0].encode()),
        (1, urls[1].encode()),
    ]


def test_formats_chat_events(run, saved):
    # The chat is synthetic test data.
    events = [(1, 2, 0, "delta", None, "lo"), (1, 1, 0, "message", "assistant", "Hel")]
    schema = "conv_id long, seq long, turn long, kind string, role string, text string"
    assert run("format-chats --events @log --output @chats", log=(schema, events)) == {
        "parts": 1
    }
    assert saved("chats", "formatted") == [("<|assistant|>\nHello</s>\n",)]


def test_shuffles_indexes_and_searches_documents(run, saved):
    raw = "doc_id long, text string", [
        (doc_id, random_text(doc_id, 40)) for doc_id in range(9)
    ]
    assert run(
        "shuffle --documents @raw --shards 2 --seed 3 --output @shards", raw=raw
    ) == {"documents": 9}
    assert run(
        "shuffle --documents @raw --shards 2 --order stored --output @by-file"
    ) == {"documents": 9}
    assert run(
        "take-shuffled --folder @by-file --start 3 --stop 8 --output @steps"
    ) == {"documents": 5}
    assert saved("shards", "doc_id", "text") == raw[1]
    run("index-texts --documents @shards --index @index")
    items = "item_id long, text string", [(1, random_text(4, 10))]
    assert run(
        "search --items @items --indexes @index --count 1 --output @hits", items=items
    ) == {"hits": 1}
    assert saved("hits", "item_id", "doc_id") == [(1, 4)]


def test_mines_negatives_for_selected_anchors(run, saved):
    vectors = [(1, [1.0], 0), (2, [1.0], 0), (3, [0.5], 1), (4, [1.0], 1)]
    embeddings = "vec_id long, embedding array<float>, label int", vectors
    assert run(
        "mine-negatives --embeddings @rows --anchors vec_id=1 --output @triples",
        rows=embeddings,
    ) == {"triples": 1}
    assert saved("triples", "anchor_id", "positive_id", "negative_id") == [(1, 2, 3)]
