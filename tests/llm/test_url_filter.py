"""Test URL rules on handwritten cases and the classifier on held-out hosts. All URLs are synthetic."""

import random
import string
from collections import Counter

import numpy as np
import pytest

from namebridge.llm.url_filter import UrlRule, classify_urls, train_url_model
from tests.llm.samples import get_physical_plan, table
from tests.support import rows_of

LABELLED = "url string, blocked boolean"
PAGES = "page_id bigint, url string"


def example(number: int) -> tuple[str, bool]:
    rng = random.Random(number)
    blocked = number % 3 == 0
    name, slug = ("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(2))
    topic = rng.choice(
        ["casino", "pills", "warez"] if blocked else ["library", "garden", ""]
    )
    return (
        f"https://{name}{topic}.example/{slug}"
        if number % 2
        else f"https://{name}.example/{topic}{slug}"
    ), blocked


@pytest.fixture(scope="module")
def weights(spark):
    return train_url_model(
        table(
            spark,
            [*map(example, range(600)), example(0), (None, True), ("u", None)],
            LABELLED,
        )
    )


def test_classifies_unseen_urls_by_host_and_path(spark, weights):
    urls, blocked = zip(*map(example, range(1000, 1400)))
    predictions = classify_urls(table(spark, list(enumerate(urls)), PAGES), weights)
    is_correct = [
        (verdict == "block") == blocked[page_id]
        for page_id, verdict in rows_of(predictions, "page_id", "verdict")
    ]
    assert sum(is_correct) >= 0.98 * len(urls) and "Exchange" not in get_physical_plan(
        predictions
    )


def plain_grams(url: str) -> Counter:
    host, _, path = url.partition("://")[2].partition("/")
    ngrams = Counter({"intercept": 1})
    for text in (f".{host}.", f"/{path}/"):
        for length in (3, 4, 5):
            for start in range(len(text) - length + 1):
                ngrams[text[0], text[start : start + length]] += (3 * len(text)) ** -0.5
    return ngrams


def test_probabilities_match_reference_gradient_descent_on_unhashed_ngrams(spark):
    urls, blocked = zip(*map(example, range(150)))
    ngrams = list(map(plain_grams, urls))
    vocabulary = list(sum(ngrams[:90], Counter()))
    features = np.array([[counts[ngram] for ngram in vocabulary] for counts in ngrams])
    reference_weights = np.zeros(len(vocabulary))
    penalties = np.array(
        [0.01 if ngram == "intercept" else 0.05 for ngram in vocabulary]
    )
    for _ in range(4000):
        errors = (
            1 / (1 + np.exp(-np.einsum("ij,j->i", features[:90], reference_weights)))
            - blocked[:90]
        )
        reference_weights -= 0.04 * (
            np.einsum("ij,i->j", features[:90], errors) + penalties * reference_weights
        )
    trained_weights = train_url_model(
        table(spark, list(zip(urls, blocked))[:90], LABELLED), hash_bits=22
    )
    predictions = rows_of(
        classify_urls(table(spark, list(enumerate(urls)), PAGES), trained_weights),
        "page_id",
        "p_block",
    )
    assert [p_block for _, p_block in predictions] == pytest.approx(
        1 / (1 + np.exp(-features @ reference_weights)), abs=0.02
    )


def test_longest_matching_rule_overrides_model(spark, weights):
    rules = [
        UrlRule("allow", "org", "/"),
        UrlRule("block", "example.org", "/es/"),
        UrlRule("allow", "org", "/es/0123456789"),
    ]
    expected = {
        "HTTP://A.Example.ORG/es/X?q=/a#b": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/es/0123456789": (
            "example.org",
            "/es/0123456789",
            "org/es/0123456789",
            "allow",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://casino.org/ES/casino": ("casino.org", "/ES/casino", "org/", "allow"),
        "http://casino.org?/es/": ("casino.org", "", None, "block"),
        "http://É.garden.org:80/a\nb://c": (
            "É.garden.org:80",
            "/a\nb://c",
            None,
            "allow",
        ),
        "http://garden.example/"
        + "y" * 300_000: ("garden.example", "/" + "y" * 300_000, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    predictions = classify_urls(
        table(spark, list(enumerate(expected)), PAGES), weights, rules
    )
    assert [row[1:5] for row in rows_of(predictions)] == list(expected.values())


def test_large_rule_table_lookup_matches_brute_force(spark, weights):
    rng = random.Random(0)

    def generate_host_and_path():
        labels = rng.choices(["a", "b", "ab", ""], k=rng.randint(1, 4))
        return ".".join(labels), "/".join(["", *rng.choices("xé", k=3)])

    host_path_pairs = [generate_host_and_path() for _ in range(60)]
    rules = [
        (rng.choice(["allow", "block"]), host, path[: rng.randrange(7)])
        for host, path in host_path_pairs * 2
    ]
    expected = []
    for page_id, (host, path) in enumerate(
        generate_host_and_path() for _ in range(500)
    ):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
        expected.append((page_id, host, path, rule, verdict))
    unrelated_rules_df = spark.range(100_000).selectExpr(
        "'block'", "if(id % 3 = 0, 'a', id || '.a')", "'/' || id"
    )
    rules_df = spark.createDataFrame(
        [*rules, ("block", None, "")], "verdict string, host string, path string"
    )
    pages = table(
        spark,
        [(page_id, f"http://{host}{path}") for page_id, host, path, *_ in expected],
        PAGES,
    )
    assert (
        rows_of(
            classify_urls(
                pages, weights, rules_df.union(unrelated_rules_df), threshold=1
            ).drop("p_block")
        )
        == expected
    )


def test_handles_empty_tables_and_null_or_duplicate_ids(spark, weights):
    assert classify_urls(table(spark, [], PAGES), weights).count() == 0
    pages = table(spark, [(None, "http://casino.example/"), (1, "u"), (1, "u")], PAGES)
    predictions = classify_urls(pages, train_url_model(table(spark, [], LABELLED)))
    assert rows_of(predictions, "page_id", "verdict") == [
        (None, "allow"),
        (1, "allow"),
        (1, "allow"),
    ]
