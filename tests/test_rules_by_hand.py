"""Edge cases for the built-in queries, using small synthetic tables and hand-computed expected results."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namebridge.operators.relinking import build_merged_index
from namebridge.queries import annotations, graph, knowledge_base, lookups, mentions
from namebridge.sources.schemas import TABLE_SCHEMAS
from tests.support import FIXED_TIMESTAMP, assert_same_rows, rows_of

CLAIM_COLUMNS = "qid prop claim_value truthy"
SPAN_COLUMNS = "page_key entity_name entity_type span_start span_end qid"


@pytest.fixture
def given(spark, tmp_path):
    """Return a function that writes Parquet tables from name=(columns, rows). A leading bigint column is auto-numbered."""

    def write_tables(**tables: tuple[str, list[tuple]]) -> tuple:
        for name, ddl in TABLE_SCHEMAS.items():
            schema, (columns, rows) = to_arrow_schema(
                StructType.fromDDL(ddl)
            ), tables.get(name, ("", []))
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            if schema.types[0] == pa.int64():
                records = [
                    {schema.names[0]: row_id} | record
                    for row_id, record in enumerate(records, 1)
                ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return spark, str(tmp_path)

    return write_tables


def test_name_lookup_excludes_names_with_more_than_ten_matches(given):
    items = [
        (f"Q{size}{n:02}", f"O'Name {size}", 1)
        for size in (10, 11)
        for n in range(size)
    ]
    tables = given(
        source_items=("qid label sitelinks", [*items, ("Q7", "O'Name 10", 1)]),
        source_claims=(
            CLAIM_COLUMNS,
            [
                *((qid, "P31", "Q5", True) for qid, *_ in items),
                ("Q7", "P31", "Q5", False),
            ],
        ),
        mentions=(
            "entity_name entity_type",
            [
                ("O'Name 10", "ORG"),
                ("O'Name 11", "ORG"),
                ("o'name 10", "ORG"),
                ("O'NAME 10", "PERSON"),
                ("O'NAME 11", "PERSON"),
            ],
        ),
    )
    expected_qids = [qid for qid, *_ in items[:10]]
    assert rows_of(lookups.lookup_by_name(*tables), "name", "qid") == [
        ("O'Name 10", qid) for qid in expected_qids
    ]
    assert rows_of(lookups.lookup_person_by_name(*tables), "name", "qid") == [
        ("O'NAME 10", qid) for qid in expected_qids
    ]


def test_id_lookup_requires_instance_of_claim_and_uses_label_fallback(given):
    tables = given(
        source_items=(
            "qid label sitelinks translations",
            [
                ("Q1", "Ann", 3, [("fr", "Anne")]),
                ("Q2", None, 0, None),
                ("Q3", "Cy", 1, None),
            ],
        ),
        source_claims=(
            CLAIM_COLUMNS,
            [
                ("Q1", "P31", "Q5", True),
                ("Q2", "P31", "Q6", True),
                ("Q3", "P31", "Q5", False),
            ],
        ),
        mentions=(
            "entity_name entity_type qid",
            [(name, "PERSON", f"Q{n}") for n, name in enumerate("ABCD", 1)] * 2,
        ),
    )
    assert rows_of(lookups.lookup_by_id(*tables)) == [
        ("A", "Q1", "Anne", "", 3, "w"),
        ("B", "Q2", "Q2", "", 0, "w"),
    ]
    assert rows_of(lookups.lookup_person_by_id(*tables)) == [
        ("A", "Q1", "Ann", "", 3, "w")
    ]


@pytest.mark.parametrize(
    "query", [lookups.unlinked_search, lookups.gather_to_worklists]
)
def test_searches_names_with_20_to_50_unlinked_mentions(given, query):
    counts = {
        ("a", "ORG"): 19,
        ("ANN", "PERSON"): 20,
        (' "NA",\\\n', "GPE"): 50,
        ("d", "ORG"): 51,
        ("May", "DATE"): 30,
    }
    rows = [
        (f"p{n}", *entity, 0, 1, [None, "", "NIL"][n % 3], FIXED_TIMESTAMP)
        for entity, count in counts.items()
        for n in range(count)
    ]
    tables = given(
        mentions=(
            f"{SPAN_COLUMNS} tagged_at",
            [*rows, ("p", "a", "ORG", 0, 1, "Q1", FIXED_TIMESTAMP)],
        ),
        source_items=("qid label sitelinks", [("Q1", "Ann", 2)]),
        source_claims=(CLAIM_COLUMNS, [("Q1", "P31", "Q5", True)]),
    )
    assert rows_of(query(*tables)) == [
        ("location", ' "NA",\\\n', "GPE", 50, 0, None, None, None, None),
        ("person", "ANN", "PERSON", 20, 1, "Q1", "Ann", "", 2),
    ]


def test_train_test_split_requires_three_examples_per_entity(given):
    examples = [
        ("link", "Ann", f"Q{count}", [("Ann", 0, 3, "PERSON")])
        for count in (2, 3, 10)
        for _ in range(count)
    ]
    split_df = annotations.linker_examples_split(
        *given(annotations=("purpose content wiki entities", examples))
    )
    assert rows_of(split_df, "example_id", "split") == [
        (n, "test" if n in (5, 15) else "train") for n in range(3, 16)
    ]


def test_disambiguation_doubles_later_reference_weight_and_falls_back_without_references(
    given,
):
    # Q1 shares two of its three tails with the first reference, and Q2 one of its two with the second.
    tails = {1: [91, 92, 93], 2: [94, 95], 3: [91, 92], 4: [94], 5: [2], 6: [99]}
    candidates = {
        "Bo": [1, 2],
        "First": [3],
        "Second": [4],
        "Cy": [6, 5],
        "Alone": [7],
        "Unrelated": [7, 8],
    }
    names_by_page = {
        "p": ["First", "Bo", "Second"],
        "q": ["Bo", "Cy", "Alone", "Unrelated"],
    }
    tables = given(
        kb_entities=("qid", [(f"Q{n}",) for n in range(1, 9)]),
        kb_aliases=(
            "label qid",
            [(name, f"Q{n}") for name in candidates for n in candidates[name]],
        ),
        relation_rows=(
            "qid reln_type reln_id",
            [(f"Q{head}", "P1", f"Q{n}") for head in tails for n in tails[head]],
        ),
        mentions=(
            "page_key span_start entity_name",
            [
                (page, *mention)
                for page in names_by_page
                for mention in enumerate(names_by_page[page])
            ],
        ),
    )
    assert rows_of(
        graph.disambiguate_by_weighted_references(*tables).where("page_key = 'p'")
    ) == [("p", "Bo", "Q2", 1.0)]
    assert_same_rows(
        graph.disambiguate_with_fallback(*tables).collect(),
        [
            ("p", "Bo", "Q1", "references", 2 / 3),
            ("q", "Bo", "Q1", "targets", 0.0),
            ("q", "Cy", "Q5", "targets", 1.0),
            ("q", "Unrelated", "NIL", "targets", None),
        ],
    )


def test_title_fallback_links_only_nil_person_mentions(given):
    spans = [
        ("Annie", "PERSON", "NIL"),
        ("Annie", "PERSON", "Q9"),
        ("Annie", "ORG", "NIL"),
        ("Loop", "PERSON", "NIL"),
    ]
    tables = given(
        page_titles=(
            "title redirect_to qid",
            [("Annie", "Ann", "Q8"), ("Ann", None, "Q1"), ("Loop", "Loop", None)],
        ),
        mentions=(
            SPAN_COLUMNS,
            [
                ("p", name, entity_type, i, i + 1, qid)
                for i, (name, entity_type, qid) in enumerate([*spans, spans[0]])
            ],
        ),
    )
    linked = rows_of(
        lookups.person_fallback_link(*tables), "span_start", "qid", "by_title"
    )
    assert linked == [
        (0, "Q1", True),
        (1, "Q9", False),
        (2, "NIL", False),
        (3, "NIL", False),
        (4, "Q1", True),
    ]


def test_pagerank_on_single_edge_graph(given):
    # The head gets only the uniformly redistributed rank s, the tail gets s + 0.85 * s, and the ranks sum to 1.
    ranks = dict(
        graph.kg_entity_rank(
            *given(relation_rows=("qid reln_type reln_id", [("Q1", "P1", "Q2")] * 2))
        ).collect()
    )
    assert ranks == pytest.approx({1: 1 / 2.85, 2: 1.85 / 2.85})


def test_export_keeps_latest_run_per_page(given):
    next_day = FIXED_TIMESTAMP + timedelta(days=1)
    spans = [
        ("p", "Old", "ORG", 0, 3, "Q1", FIXED_TIMESTAMP),
        *[("p", "Bo", "ORG", 4, 6, "", next_day)] * 2,
    ]
    spans += [
        ("p", "Ann", "PERSON", 0, 3, "Q2", next_day),
        ("q", "May", "DATE", 0, 3, None, FIXED_TIMESTAMP),
    ]
    export_df = mentions.mention_json_export(
        *given(mentions=(f"{SPAN_COLUMNS} tagged_at", spans))
    )
    assert rows_of(export_df, "page_key", "mentions") == [
        ("p", [(0, 3, "PERSON", "Ann", "Q2"), (4, 6, "ORG", "Bo", "NIL")]),
        ("q", []),
    ]


def test_merge_keeps_last_curated_row(given):
    tables = given(
        kb_entities=(
            "qid label description",
            [("Q1", "Ann", "old"), ("X2", "Bo", "kept")],
        ),
        list_rows=(
            "kind item label description",
            [
                ("entity", "Q1", "Zed", "zz"),
                ("entity", "Q1", "Anna", None),
                ("entity", None, "Cy", ""),
            ],
        ),
    )
    assert rows_of(
        knowledge_base.kb_merge_files(*tables),
        "table_name",
        "qid",
        "label",
        "description",
    ) == [
        ("aliases", "Q1", "Anna", None),
        ("aliases", "Q1", "Zed", None),
        ("entities", "Q1", None, None),
        ("entities", "X2", None, "kept"),
        ("std_name", "Q1", "Anna", None),
    ]


def test_inverted_and_titled_names_require_unique_match(given):
    unlinked = [
        "Bo, Ana",
        "Bo, Cy",
        "Bo, Ana, Jr",
        "Du, Ed",
        "Dr. Bo",
        "Dr Bo",
        "Senator o",
    ]
    spans = [
        (page, name, "PERSON", "")
        for page in "pq"
        for name in unlinked
        if page == "p" or name == "Dr. Bo"
    ]
    linked = [
        ("p", "A", "PERSON", "Q1"),
        ("p", "C", "ORG", "Q2"),
        *(("q", "A", "PERSON", qid) for qid in ("Q1", "Q2")),
    ]
    tables = given(
        kb_entities=("qid label", [("Q1", "Ana Bo"), ("Q2", "Cy Bo")]),
        kb_aliases=(
            "qid label",
            [
                *[("Q1", "Ana Bo")] * 2,
                ("Q2", "Cy Bo"),
                (None, "Cy Bo"),
                ("Q9", "Ed Du"),
            ],
        ),
        mentions=(
            "page_key entity_name entity_type qid",
            [*spans, *linked, ("q", "Bo, Ana", "ORG", None)],
        ),
    )
    expected = [("p", "Bo, Ana", "Q1", "inverted"), ("p", "Dr. Bo", "Q1", "titled")]
    assert rows_of(mentions.link_person_name_forms(*tables)) == expected


def test_office_date_ranges_are_inclusive_and_require_valid_start_date(given):
    doc_date = date(1974, 3, 1)
    terms = [
        ("Q2", "1974-03-01T00:00:00Z", "1974-03-01"),
        ("Q2", "1970-01-01", None),
        ("Q3", "1970-01-01", "1973-02-30"),
        ("Q4", "1970-02-30", None),
        ("Q5", "1970-01-01", "1974-02-28"),
        ("Q6", "1974-03-02", None),
        (None, "1970-01-01", None),
    ]
    tables = given(
        doc_pages=(
            "doc_id body doc_date",
            [
                ("a", None, None),
                ("a", "", doc_date),
                ("a", "", date.min),
                ("b", "", None),
            ],
        ),
        mentions=(
            "page_key qid",
            [("a_None", "Q1"), ("a_None", "Q1"), ("b_None", "Q1")],
        ),
        relation_rows=(
            "qid reln_type reln_id start_date end_date",
            [("Q1", "P39", *term) for term in terms],
        ),
    )
    assert rows_of(mentions.office_at_mention_date(*tables)) == [
        ("a_None", "Q1", "Q2", doc_date, doc_date),
        ("a_None", "Q1", "Q3", doc_date, date(1970, 1, 1)),
    ]


def test_snapshot_drift_ignores_null_source_fields(given):
    aliases = [
        ("en", "b"),
        ("en", "B"),
        ("en", "b"),
        ("en", "held"),
        ("en-gb", "c"),
        ("en", None),
    ]
    kb_rows = [
        ("Q1", "a", "d"),
        ("Q2", None, "d"),
        ("Q3", "a", "d"),
        ("Q4", "a", None),
        ("X5", "a", None),
    ]
    tables = given(
        kb_entities=("qid label description", kb_rows),
        kb_aliases=("qid label", [("Q3", "held"), ("Q1", "b")]),
        source_items=(
            "qid label description aliases",
            [
                ("Q1", None, None, None),
                ("Q2", "a", "d ", []),
                ("Q3", "a", "d", aliases),
            ],
        ),
    )
    assert rows_of(knowledge_base.kb_snapshot_drift(*tables)) == [
        ("Q2", False, True, True, []),
        ("Q3", False, False, False, ["B", "b"]),
        ("Q4", True, False, False, []),
    ]


def test_local_ids_reconcile_by_sitelinks_with_at_most_ten_candidates(given):
    ambiguous_items = [(f"Q{100 + i}", "Bo", 1, None) for i in range(11)]
    items = [
        ("Q9", "Ana", 5, [("en", "Ana")]),
        ("Q10", None, 5, [("en", "Ana")]),
        ("Q1", "x", 9, [("fr", "Ana")]),
    ]
    tables = given(
        kb_entities=("qid label", [("X1", "Ana"), ("Q10", "Ana")]),
        kb_aliases=(
            "qid label",
            [
                ("X1", "Ana"),
                ("no id", "Bo"),
                ("Q1 ", "ana"),
                (None, "Ana"),
                ("X2", None),
            ],
        ),
        source_items=("qid label sitelinks aliases", items + ambiguous_items),
    )
    assert rows_of(knowledge_base.local_id_reconcile(*tables)) == [
        ("Q1 ", "ana", 0, None, False),
        ("X1", "Ana", 2, "Q10", True),
        ("no id", "Bo", 11, None, False),
    ]


def test_duplicate_mention_handling_per_report(given):
    spans = [
        *[("a_1", "mail", "Bo", "PERSON", 0, "Q1")] * 3,
        ("a_2", "mail", "Ana", "PERSON", 0, "Q1"),
        ("a_2", "mail", "Bo", "PERSON", 9, "Q7"),
        *[("a_2", "mail", "Cy", "ORG", 5, "")] * 2,
        ("b_1", "Wire", "Cy", "ORG", 0, None),
        ("b_1", "Wire", "May", "DATE", 5, "NIL"),
    ]
    pages = [
        ("a", 1, 1974),
        ("a", 2, 1974),
        ("b", 1, 1974),
        ("c", 1, 1974),
        ("a", 1, 1999),
    ]
    tables = given(
        kb_entities=("qid label", [("Q1", "Ana Bo"), ("Q2", None)]),
        kb_aliases=("qid label", [("Q1", "Bo"), ("Q2", "Bo"), ("Q9", "Cy")]),
        mentions=("page_key collection entity_name entity_type span_start qid", spans),
        doc_pages=(
            "doc_id pg doc_date body",
            [(doc_id, pg, date(year, 1, 1), "") for doc_id, pg, year in pages],
        ),
    )
    assert rows_of(mentions.entity_mention_profile(*tables)) == [
        ("Q1", "Ana Bo", 2, 2, 2, "Ana", "PERSON"),
        ("Q2", None, 0, 0, 0, None, None),
    ]
    assert rows_of(knowledge_base.alias_priors_observed(*tables)) == [
        ("Bo", "Q1", 1, 2 / 3),
        ("Bo", "Q2", 0, 1 / 3),
    ]
    assert rows_of(mentions.entity_timeline(*tables)) == [
        ("Q1", 1974, "Ana Bo", 2, 1, 2 / 3)
    ]
    assert rows_of(mentions.unlinked_report(*tables)) == [
        ("Cy", "ORG", 3, 2, ["Wire", "mail"], True)
    ]
    assert rows_of(mentions.link_coverage(*tables)) == [
        (None, None, 8, 5, 4, 3, 5 / 8),
        ("Wire", None, 1, 0, 0, 1, 0),
        ("Wire", "ORG", 1, 0, 0, 1, 0),
        ("mail", None, 7, 5, 4, 2, 5 / 7),
        ("mail", "ORG", 2, 0, 0, 1, 0),
        ("mail", "PERSON", 5, 5, 4, 2, 1),
    ]


def test_top_entities_breaks_ties_lexicographically_by_qid(given):
    qids = [f"Q{i}" for i in range(1, 13)]
    page_qids = [
        *(("p", qid) for qid in [*qids, "Q8", "Q8", "Q0"]),
        ("q", "Q9"),
        ("q", "Q0"),
    ]
    tables = given(
        kb_entities=("qid", list(zip(qids))),
        mentions=(
            "page_key qid collection entity_type",
            [(*pair, "mail", "ORG") for pair in page_qids],
        ),
    )
    expected = enumerate("Q9 Q1 Q10 Q11 Q12 Q2 Q3 Q4 Q5 Q6".split(), 1)
    assert rows_of(mentions.top_entities(*tables), "place", "qid") == list(expected)


def test_mention_roles_and_disambiguation_agreement(given):
    candidates = {
        "Bo": ["Q2", "Q3", "Q1"],
        "Cy": ["Q4"],
        "Di": ["Q3"],
        "Ed": ["Q3", "Q5"],
        "Flo": ["Q1", "Q99"],
    }
    mention_rows = [
        *(("p", name, None) for name in candidates),
        ("p", "Bo", "Q1"),
        ("q", "Bo", "Q2"),
        ("q", "Ed", "NIL"),
    ]
    edges = [
        ("Q1", "P1", "Q4"),
        ("Q2", "P1", "Q8"),
        ("Q4", "P1", "Q9"),
        ("Q3", "P1", "Q08"),
    ]
    tables = given(
        kb_entities=("qid", [(f"Q{i}",) for i in range(1, 6)]),
        kb_aliases=(
            "label qid",
            [(name, qid) for name, qids in candidates.items() for qid in qids],
        ),
        relation_rows=("qid reln_type reln_id", edges),
        mentions=(
            "page_key entity_name qid span_start",
            [(*mention, 0) for mention in mention_rows],
        ),
    )
    assert rows_of(
        graph.mention_roles(*tables).where("page_key = 'p'").drop("page_key")
    ) == [
        ("Bo", "target", 3, ["Q2", "Q1"]),
        ("Cy", "reference", 1, ["Q4"]),
        ("Di", "isolated", 1, []),
        ("Ed", "target", 2, []),
        ("Flo", "unknown", 0, []),
    ]
    # Target-based disambiguation resolves Bo to its first candidate, Q2, on both pages.
    # Reference-based disambiguation resolves it to Q1 on page p; page q has no reference.
    assert rows_of(graph.disambiguation_agreement(*tables)) == [
        ("Bo", 2, 1, 0, 1, 1),
        ("Ed", 2, 0, 0, 0, 0),
    ]


def test_label_counts_are_case_sensitive_and_recall_is_per_split(given):
    names = ["Ana", "Bo", "Cy", "Di", "Bo"]
    examples = [
        ("link", f"{name} {i}", "Q1", [(name, 0, len(name), "PERSON")])
        for i, name in enumerate(names)
    ]
    train_example = (
        "train",
        "x",
        None,
        [("x", 0, 1, "org"), ("x", 0, 1, "org"), ("y", 7, 3, "ORG"), ("x", 0, 1, None)],
    )
    tables = given(
        annotations=("purpose content wiki entities", [*examples, train_example]),
        kb_entities=("qid", [("Q1",), ("Q2",)]),
        kb_aliases=(
            "label qid",
            [
                ("Ana", "Q1"),
                ("Bo", "Q2"),
                ("Bo", "Q1"),
                ("Cy", "Q2"),
                ("Di", "Q1"),
                ("Di", None),
            ],
        ),
    )
    assert rows_of(annotations.annotation_label_census(*tables)) == [
        ("link", "PERSON", 5, 5, False),
        ("train", "ORG", 1, 1, False),
        ("train", "org", 2, 1, True),
    ]
    expected = [("test", 1, 1, 1, 1, 0, 1), ("train", 4, 3, 1, 2, 1, 0.5)]
    assert rows_of(annotations.linker_candidate_recall(*tables)) == expected
