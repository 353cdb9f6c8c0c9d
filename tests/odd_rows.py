"""Edge-case rows for the standard tables, sampled from small value pools so that collisions are frequent.

All data, including the addresses and the deliberately corrupted files, is synthetic.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from namebridge.sources.schemas import TABLE_SCHEMAS
from tests.support import FIXED_TIMESTAMP

VALID_IDS = [f"Q90000000{i:02d}" for i in range(24)]
IDS = [
    *VALID_IDS,
    "Q09000000001",
    "Q" + "9" * 19,
    "X1",
    "xQ",
    "Q9000000001 ",
    "Q9000000002\n",
    "NIL",
    "",
]
NAMES = [
    "Ana",
    "Ana Bo",
    "Bo",
    "Bo Cy",
    "Ana Bo Cy",
    "Bo Bo",
    "ANA BO",
    "Bo, Ana",
    "Dr. Bo",
    "Dr. Bo Cy",
    "Senator Cy",
    "Café Noir",
    "Café Noir",
    "CAFE  NOIR",
    "Café Noire",
    "O'Kal-Dor",
    "O'KAL-DOR",
    "(Ana)",
    " Bo",
    "Cy ",
    "U.S.",
    "A. Bo",
    "😀 Cy",
    "x²",
    "東京",
    "--",
    "",
    'Ana "Bo"',
    "Ana\nBo",
    "Bo\r\nCy",
]
FILLER = [
    " ",
    " ",
    " ",
    ". ",
    "!\n",
    "?  ",
    ".",
    ", ",
    "\\n",
    "\\N",
    "\t",
    "\r\n",
    "_",
    "7",
    "😀",
    " ",
    "the",
    "diplomat",
    "known",
    "Envoy",
    "(www.a.example).",
    "HTTP://",
    "<a.b@c.example>,",
    "a@b",
    "www.",
    "hTTps://x",
    "a@b..c",
]
DESCRIPTIONS = [
    None,
    "",
    "diplomat",
    "envoy known",
    "known envoy zzz",
    "the diplomat " * 400,
    "Ana Bo",
    "zzz",
    " a\r\n",
]
CLASSES = [None, "human", "town", "holiday", "agency", "Human"]
TYPES = ["PERSON", "PERSON", "ORG", "GPE", "DATE", "person"]
PROPERTIES = ["P31", "P31", "P279", "P39", "P39", "P102", "P131", "P749", "P19"]
DATES = [
    None,
    "",
    "1970-01-01",
    "1980-02-29T00:00:00Z",
    "1981-02-29T00:00:00Z",
    "1990-1-1",
    "0000-01-01",
    "2000-01-01x",
]
PAGES = [(f"odd-{document}", pg) for document in range(12) for pg in (None, 1)]

FILES = {
    "ner_json": [
        "",
        "[]",
        " [ ] ",
        "{}",
        "null",
        "[null]",
        "[1]",
        "[{}]",
        "[{}] x",
        "[{}],[{}]",
        '[{"entity_name": "Ana"},',
        '{"entity_name": "Ana"}',
        '[{"entity_name": 5}]',
        '[{"span_start": "5"}]',
        '[{"span_start": 1.5}]',
        '[{"span_end": 99999999999}]',
        "[{'entity_name': 'Ana'}]",
        b'[{"entity_name": "\xe9"}]',
        '[{"entity_name": " A\\r\\n\\"", "span_start": -1, "wikipedia": "", "file": 7}, {"wikipedia": "Q9000000001"}]',
    ],
    "ner_tsv": [
        "",
        "\n\n",
        'A"\t1\t2\tORG\t\r\n\t0\t0\t\tQ9000000001',
        "A\t1\t2\tORG\nA\t1\t2\tORG\tQ1\tx\nA\t-1\t2\tORG\tQ1\n",
        " A \t000000001\t2\tORG\tNIL\r\r\nA\t1234567890\t2\tORG\tNIL\nA\rB\t1\t2\tORG\tX1\n",
    ],
    "annotation_json": [
        "",
        "[]",
        "[{}]",
        "[null]",
        '{"content": "a"}',
        '[{"content": "a", "entities": null}, {"entities": []}]',
        '[{"content": "a", "wiki": "Q1", "entities": [["a", 0, 1, null], ["a"], null]}]',
        '[{"content": "a", "entities": [["a", "0", 1, "ORG"]]}]',
        '[{"content": "a", "entities": ["a"]}]',
    ],
    "lookup_json": [
        "",
        "[]",
        "{}",
        '{"results": {"bindings": []}}',
        '{"results": {"bindings": [{}]}} {}',
        '{"results": {"bindings": [{}, {"item": {"type": "URI", "value": "a"}, "itemLabel": {"type": "literal"}}, '
        '{"sitelinks": {"type": "literal", "value": 5}, "item": {"type": "uri", "value": '
        '"http://kb.example.org/entity/Q1 http://kb.example.org/entity/Q2"}}]}}',
    ],
    "adjacency_tsv": [
        "9000000001\t[1,]\tx\n9000000001\t[1.5]\tx\n9000000001\t[null]\tx\n9000000001\t[1] 2\tx\n9000000001\t[1]\n",
        "09000000001\t [ 3, -1,3 ] \t\r\n9000000001\t[2]\tx\n9000000002\t[]\t\n"
        "9000000003\t[01]\tx\n 9000000004\t[1]\tx",
    ],
}


def copy_with_edge_case_rows(source: Path, target: Path, seed: int = 0) -> Path:
    """Copy the standard tables from ``source`` to ``target``, appending the edge-case rows."""
    edge_case_rows = generate_edge_case_rows(seed)
    for name in TABLE_SCHEMAS:
        source_table = pq.read_table(source / f"{name}.parquet")
        records = [
            dict(zip(source_table.column_names, row, strict=True))
            for row in edge_case_rows.get(name, [])
        ]
        edge_case_table = pa.Table.from_pylist(records, source_table.schema)
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target / f"{name}.parquet",
        )
    return target


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Return randomly generated edge-case rows, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def choice_or_none(values):
        return choice([None, *values])

    def make_timestamp():
        return FIXED_TIMESTAMP + timedelta(
            hours=choice([0, 23, 24]), microseconds=choice([0, 1])
        )

    def make_rows_with_ids(count, row_factory):
        return [
            (row_id, *row_factory())
            for row_id in rng.sample(range(10**10, 10**11), count)
        ]

    def make_nullable_array(element_factory):
        return choice_or_none(
            [[choice_or_none([element_factory()] * 6) for _ in range(rng.randrange(4))]]
            * 6
        )

    def make_localized_names():
        return make_nullable_array(
            lambda: (
                choice_or_none(["en", "en", "en-gb", "fr", "fr"]),
                choice_or_none(NAMES),
            )
        )

    def make_text(num_fragments):
        return "".join(
            choice(choice([NAMES, FILLER, FILLER, [" "]])) for _ in range(num_fragments)
        )

    def make_claim():
        qualifiers = make_nullable_array(
            lambda: (choice_or_none(["P580", "P582", "P1"]), choice(DATES))
        )
        value = choice_or_none(
            [
                *IDS,
                *choice([["Q5", "Q11", "Q3"] * 9, ["Q8000000001", "Q8000000002"] * 4]),
            ]
        )
        return (
            choice([*IDS, "Q8000000001"]),
            choice(PROPERTIES),
            value,
            rng.random() < 0.8,
            qualifiers,
        )

    def make_list_row():
        kind = choice(
            ["leaders", "senate", "entity", "alias", "review", "review_alias", "other"]
        )
        item = choice_or_none(
            [
                *IDS,
                "Q8000000001",
                "http://a.example/Q7/Q9000000003",
                "http://a.example/Q9000000004/",
            ]
        )
        return (
            choice(["a.csv", "b.csv"]),
            kind,
            item,
            choice_or_none(NAMES),
            choice(DESCRIPTIONS),
            make_timestamp(),
        )

    def make_relation():
        labels = choice_or_none(NAMES), choice_or_none(NAMES)
        return (
            choice(IDS),
            choice_or_none(NAMES),
            choice_or_none(IDS),
            *labels,
            choice(PROPERTIES),
            choice(DATES),
            choice(DATES),
        )

    def make_page():
        page_date = choice_or_none(
            [date(1970, 1, 1), date(1980, 2, 29), date(2001, 1, 1)]
        )
        return (
            choice(["emails", "cables"]),
            *choice(PAGES),
            choice_or_none([1000, 1]),
            page_date,
            choice_or_none(["", *[make_text(120)] * 8]),
            make_timestamp(),
        )

    def make_mention():
        (doc_id, pg), name, start = (
            choice(PAGES),
            choice([*NAMES, "Ana", "Ana", "ANA BO"]),
            choice([-1, 0, 1, 2, 5]),
        )
        link = choice_or_none(choice([IDS, ["NIL", "NIL", ""]]))
        collection = choice(["emails", "cables"])
        return (
            f"{doc_id}_{pg}",
            collection,
            name,
            choice(TYPES),
            start,
            start + len(name),
            link,
            make_timestamp(),
        )

    def make_annotation():
        content = make_text(14)

        def make_entity_span():
            name = choice([name for name in NAMES if name in content])
            start = choice(
                [content.find(name)] * 4 + [content.rfind(name), rng.randrange(-2, 60)]
            )
            end = start + len(name) + choice([0] * 8 + [1, -20])
            return (
                choice_or_none([name] * 20),
                choice_or_none([start] * 20),
                choice_or_none([end] * 20),
                choice_or_none(TYPES * 3),
            )

        return (
            "odd.json",
            choice(["train", "gold", "link"]),
            content,
            choice_or_none([*VALID_IDS[:3], ""]),
            make_nullable_array(make_entity_span),
        )

    def make_raw_file(folder, index, content):
        name = f"odd-{index}_1.{folder.rpartition('_')[2]}"
        return (
            f"{folder}/{name}",
            folder,
            name,
            content.encode() if isinstance(content, str) else content,
            make_timestamp(),
        )

    mentions = [make_mention() for _ in range(500)]
    relations = [make_relation() for _ in range(90)]
    return {
        "source_items": [
            (
                qid,
                choice_or_none(NAMES),
                choice(DESCRIPTIONS),
                choice([0, 5]),
                make_localized_names(),
                make_localized_names(),
            )
            for qid in IDS[3:]
        ],
        "source_claims": make_rows_with_ids(250, make_claim),
        "page_titles": [
            (
                name,
                choice_or_none(choice([NAMES, NAMES, ["absent"]])),
                choice_or_none(IDS[-5:]),
            )
            for name in NAMES
        ],
        "list_rows": [
            *make_rows_with_ids(160, make_list_row),
            (-1, "a.csv", "entity", None, "Ana", None, FIXED_TIMESTAMP),
        ],
        "kb_entities": [
            (qid, choice_or_none(NAMES), choice(DESCRIPTIONS), choice(CLASSES))
            for qid in IDS[1:]
        ],
        "kb_aliases": make_rows_with_ids(
            70,
            lambda: (choice_or_none(IDS), choice_or_none(NAMES), choice_or_none([1])),
        ),
        "relation_rows": relations + relations[:10],
        "doc_pages": make_rows_with_ids(50, make_page),
        "mentions": mentions + mentions[:50],
        "annotations": make_rows_with_ids(200, make_annotation),
        "raw_files": [
            make_raw_file(folder, *file)
            for folder, contents in FILES.items()
            for file in enumerate(contents)
        ],
    }
