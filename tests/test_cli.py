"""End-to-end tests that chain CLI commands through files, as a user would."""

import json
import shutil

import pytest

from namebridge.cli import main
from namebridge.plans.kb_jobs import build_index, save_kb
from namebridge.sources.stores import load_linked_pages
from tests.support import rows_of, table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its JSON report. ``@`` expands to ``tmp_path``."""

    def run_command(command):
        main(command.replace("@", f"{tmp_path}/").split())
        return json.loads(capsys.readouterr().out)

    return run_command


def test_pipeline_from_csv_lists_to_disambiguated_links(spark, tmp_path, run):
    items = [
        ("Q1", "Ana Bo", 1, [("en", "Bo")]),
        ("Q2", "Cy Bo", 1, [("en", "Bo")]),
        ("Q3", "Dale Party", 1, None),
    ]
    claims = [
        ("Q1", "P31", "Q5"),
        ("Q2", "P31", "Q5"),
        ("Q3", "P31", "Q6"),
        ("Q2", "P102", "Q3"),
        ("Q3", "P463", "Q9"),
    ]
    input_tables = {
        "source_items": ("qid label sitelinks aliases", items),
        "source_claims": (
            "qid prop claim_value truthy",
            [(*claim, True) for claim in claims],
        ),
        "doc_pages": (
            "collection doc_id body",
            [("cables", "d", "Bo left the Dale Party.")],
        ),
        "word_vectors": ("word vector", [("left", [1.0] * 300)]),
    }
    for name, (columns, rows) in input_tables.items():
        table(spark, name, columns, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    (tmp_path / "ids.csv").write_text("WikidataID,leader\nQ1,Ana\n")
    (tmp_path / "urls.csv").write_bytes(
        "item,itemLabel\nhttp://a.example/Q2,Bé\n".encode("latin-1")
    )
    (tmp_path / "checked.csv").write_text("wiki,name\nQ3,Dale\nQ2,Cy\n")

    list_args = (
        "--leaders @ids.csv --ministers @ids.csv --senate @urls.csv --house @urls.csv"
    )
    assert (
        run(f"build-base-kb {list_args} --snapshot @ --output @base")["entities"] == 2
    )
    run(
        "format-list --entity-list @checked.csv --columns wiki name --snapshot @ --entity-output @e --alias-output @a"
    )
    assert (
        run(
            "merge-kb --kb @base --entity-files @e --alias-files @a --snapshot @ --output @kb"
        )["entities"]
        == 3
    )
    run("build-index --kb @kb --word-vectors @word_vectors.parquet --output @index")
    assert (
        run(
            "link --pages @doc_pages.parquet --index @index --output @linked --sample 5"
        )["pages"]
        == 1
    )
    assert run("gather --linked-pages @linked --kb @kb --output @gathered") == {
        "rows": 2
    }
    assert run(
        "harvest --id-list @checked.csv --id-column wiki --snapshot @ --output @relations"
    ) == {"added": 2}
    assert run("build-edges --relations @relations --output @edges") == {"edges": 2}
    run(
        "disambiguate --linked-pages @linked --index @index --edges @edges --output @chosen"
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/chosen")) == [
        ("d_None", "Bo", "Q2", 1.0)
    ]


def test_ingests_pretrained_word_vectors(spark, tmp_path, run):
    entries = {
        "Sea": "1",
        "sea": "2",
        "LAW": "3e0",
        "Law": "4",
        ",": "5",
        "wide": "6 6",
        "lost": "nan",
        "odd": "x",
    }
    lines = [
        "8 300",
        *(word + f" {value}" * 300 + " \r" for word, value in entries.items()),
        "",
        "short 1",
    ]
    (tmp_path / "words.vec").write_text("\n".join(lines))
    assert run("ingest --kind vectors --folder @words.vec --output @vectors") == {
        "rows": 2,
        "quarantined": 4,
    }
    assert rows_of(spark.read.parquet(f"{tmp_path}/vectors/rows")) == [
        ("law", [3] * 300),
        ("sea", [2] * 300),
    ]


def test_full_pipeline_runs_on_tables_directory(tables, run):
    assert run(f"run-all --tables {tables} --work @work")["totals"]["rows"] > 0
