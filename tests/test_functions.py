"""Tests for ID and text column expressions."""

import re
import unicodedata

from pyspark.sql.functions import lit

from namebridge.functions import ids, text


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(list(enumerate(values)), "at int, value string")
    return [row[1] for row in sorted(df.select("at", column_fn("value")).collect())]


def test_id_parsing_returns_null_for_malformed_ids(spark):
    values = [
        "Q7",
        "Q007",
        "Q7\n",
        "q7",
        "Q",
        "AQ7",
        "Q" + "9" * 18,
        "Q" + "9" * 19,
        "Q٣",
        None,
    ]
    assert evaluate(spark, ids.id_number, values) == [
        7,
        7,
        None,
        None,
        None,
        None,
        10**18 - 1,
        None,
        None,
        None,
    ]
    assert evaluate(spark, ids.node_number, values[:3]) == [7, None, None]


def test_id_from_url_extracts_only_trailing_id(spark):
    urls = [
        "http://a.example/Q1/entity/Q22",
        "http://a.example/Q1/",
        "Q3",
        "http://a.example/Q4\n",
        "",
        None,
    ]
    assert evaluate(spark, ids.id_from_url, urls) == [
        "Q22",
        None,
        "Q3",
        None,
        None,
        None,
    ]


def test_scrub_preserves_unescaped_newlines(spark):
    assert evaluate(spark, text.scrub, ["a\\nb\nc\\Nd\\\\n", None]) == [
        "a b\nc\\Nd\\ ",
        None,
    ]


def test_title_case_matches_str_title(spark):
    names = [
        "O'KAL-DOR",
        "éLAN  vital ",
        "a1b東c",
        "ΟΔΥΣΣΕΥΣ Σ",
        "ǆa ßa",
        "café́s",
        "İİ",
        "😀a",
        "",
    ]
    assert evaluate(spark, text.title_case, names) == [name.title() for name in names]


def test_case_and_accent_folding_matches_python_reference(spark):
    def reference_fold(value):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", value)
            if unicodedata.category(c) != "Mn"
        )
        return re.sub("[ \t\r\n]+", " ", unaccented.lower()).strip(" ")

    names = [" CAFÉ \t\nNoir ", "Café", "Ørsted ß", "한글", "İ", "ﬁ x", "́", "हिन्दी"]
    assert evaluate(spark, text.fold, names) == [reference_fold(name) for name in names]


def test_extract_span_uses_code_point_offsets(spark):
    assert evaluate(
        spark, lambda column: text.extract_span(column, lit(1), lit(3)), ["😀ab", "😀a"]
    ) == ["ab", None]
