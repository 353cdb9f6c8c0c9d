"""URL filtering with hand-written allow/block rules, falling back to a trained classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it generalizes to
unlisted sites and requires no shuffle. Rules are joined as a table, so there is no limit on their number.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
)

from namebridge.llm import logistic
from namebridge.llm.frames import bounded_sample, parse_host_and_path, text_or_empty
from namebridge.llm.logistic import SparseMatrix
from namebridge.llm.words import mixed, iter_text_slices, rolling_hashes
from namebridge.operators.skew import join_skewed
from namebridge.scratch import lookup_table
from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block ``verdict`` for a ``host`` and its subdomains, applied to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, verdict: str, rule: str) -> Self:
        """The rule written like ``example.org/ads/``. One without a path fits every path."""
        host, slash, path = rule.partition("/")
        return cls(verdict, host.lower(), slash + path)


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 50_000,
    hash_bits: int = 18,
    l2_penalty: float = 0.05,
) -> np.ndarray:
    """Train on rows of ``url`` and a ``blocked`` label, returning ``2 ** hash_bits`` weights plus the intercept.

    Uses a deterministic sample of at most ``max_examples`` distinct rows. Rows containing a null are dropped.
    """
    examples = (
        labelled_urls.select(col("url").cast("string"), col("blocked").cast("boolean"))
        .dropna()
        .distinct()
    )
    host, path = parse_host_and_path(text_or_empty("url"))
    table = (
        bounded_sample(examples, max_examples)
        .select(concat(host, path).alias("address"), "blocked")
        .toArrow()
    )
    features = _extract_ngram_features(table["address"].combine_chunks(), hash_bits)
    return logistic.fit(
        features, 1 << hash_bits, table["blocked"].to_numpy().astype(float), l2_penalty
    )


def classify_urls(
    pages: DataFrame,
    weights: np.ndarray,
    rules: DataFrame | Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``p_block`` for each row of ``pages``.

    The longest matching rule takes precedence; ties go to the longer host, then to block. If no rule matches,
    ``rule`` is null and the URL is blocked when ``p_block`` exceeds the threshold, which never happens for a model
    trained on empty input. A null ``url``, or one without ``://``, has an empty host and path. URLs may have any
    length, duplicate rows are preserved, and empty input returns no rows. Other columns are ignored.

    If ``rules`` is a DataFrame, its columns are the fields of ``UrlRule``; rows containing a null are skipped.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(weights)
    hash_bits = len(weights).bit_length() - 1

    @arrow_udf("double")
    def predict_block_probability(urls: pa.Array) -> pa.Array:
        scores = [
            _extract_ngram_features(chunk, hash_bits).probabilities(
                broadcast_weights.value
            )
            for chunk in iter_text_slices(urls)
        ]
        return pa.array(np.concatenate(scores))

    parsed = pages.select("page_id", *parse_host_and_path(text_or_empty("url"))).toDF(
        "page_id", "host", "path"
    )
    rules_df = (
        rules
        if isinstance(rules, DataFrame)
        else _create_rules_df(pages.sparkSession, rules)
    )
    rule_matches, metrics = lookup_table(
        _match_rules(parsed.select("host", "path"), rules_df)
    )
    joined = join_skewed(
        parsed,
        rule_matches if metrics["rows"] else rule_matches.limit(0),
        ["host", "path"],
        "left",
    )
    joined = joined.withColumn(
        "p_block", predict_block_probability(concat("host", "path"))
    )
    model_verdict = when(col("p_block") > threshold, "block").otherwise("allow")
    return joined.select(
        *parsed.columns,
        "rule",
        coalesce("verdict", model_verdict).alias("verdict"),
        "p_block",
    )


def _create_rules_df(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    return spark.createDataFrame(
        list(map(astuple, rules)), "verdict string, host string, path string"
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each distinct ``host`` and ``path`` that matches a rule.

    Each URL is joined on its domain suffixes, then on its path truncated to each prefix length in that domain's rules.
    Both are equi-joins, so the cost per URL depends neither on the number of rules nor on how many share a domain.
    """
    rules_df = (
        rules.select("host", "path", "verdict")
        .toDF("domain", "prefix", "verdict")
        .dropna()
        .distinct()
    )
    rules_df, metrics = lookup_table(
        rules_df, labels=F.max(size(split("domain", r"\.")))
    )
    prefix_lengths, _ = lookup_table(
        rules_df.groupBy("domain").agg(collect_set(length("prefix")).alias("lengths"))
    )
    depths = sequence(
        lit(1), least(size(split("host", r"\.")), lit(metrics["labels"] or 1))
    )
    domain_suffix = expr("substring_index(host, '.', -depth)")
    candidates = urls.withColumn("depth", explode(depths)).withColumn(
        "domain", domain_suffix
    )
    with_lengths = join_skewed(candidates, prefix_lengths, "domain").withColumn(
        "length", explode("lengths")
    )
    prefixes = with_lengths.filter("length <= length(path)").withColumn(
        "prefix", left("path", "length")
    )
    rule = concat("domain", "prefix").alias("rule")
    best_match = F.max(struct(length(rule), length("domain"), "verdict", rule)).alias(
        "best"
    )
    matches = join_skewed(prefixes, rules_df, ["domain", "prefix"])
    return (
        matches.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "best.rule", "best.verdict")
    )


def _extract_ngram_features(urls: pa.Array, hash_bits: int) -> SparseMatrix:
    """Return character n-gram features. Host and path are hashed separately and weighted equally at any length."""
    parts = [url.partition("/") for url in pc.utf8_lower(urls).to_pylist()]
    entries = []
    for field, texts in enumerate(
        ([f".{host}." for host, _, _ in parts], [f"/{path}/" for _, _, path in parts])
    ):
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        lengths = np.array([len(text) for text in texts], np.int64)
        row_indices = np.repeat(np.arange(len(texts)), lengths)
        for ngram_length in _NGRAM_LENGTHS:
            hashes = rolling_hashes(code_points, ngram_length)
            valid_starts = np.flatnonzero(
                row_indices[: len(hashes)] == row_indices[ngram_length - 1 :]
            )
            columns = mixed(mixed(hashes[valid_starts]) + np.uint64(field)) >> (
                64 - hash_bits
            )
            values = (lengths[row_indices[valid_starts]] * len(_NGRAM_LENGTHS)) ** -0.5
            entries.append(
                (row_indices[valid_starts], columns.astype(np.int64), values)
            )
    return SparseMatrix(*map(np.concatenate, zip(*entries)), len(urls))
