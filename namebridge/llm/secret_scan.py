"""Incremental credential scanning backed by a scan ledger, implemented in pure Spark SQL.

Each document version is a *blob*, addressed by the SHA-256 of its content. Each rule's version is derived from its
definition. The ledger is an append-only Parquet directory that records which rule versions each blob was scanned with
and where they matched; it stores no text. A run scans only the (blob, rule version) pairs missing from the ledger,
then joins all findings back to every row that contains the blob.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from namebridge.llm.frames import bound, text_or_empty
from namebridge.operators.skew import join_skewed
from namebridge.scratch import lookup_table
from namebridge.sources import folders, sinks

# Code point offsets locate the finding; byte offsets locate the secret to redact.
_SPAN_TYPE = (
    "struct<start:bigint,end:bigint,byte_start:bigint,byte_end:bigint,rule:bigint>"
)
_LEDGER_SCHEMA = f"blob binary, rules array<bigint>, spans array<{_SPAN_TYPE}>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that matches ``lead`` followed by ``secret``, both regexes without capturing groups.

    Matches are leftmost and non-overlapping, and are dropped if the secret is shorter than ``least_chars`` characters.
    A finding spans the secret, or also the lead if ``whole_match`` is set. Redaction replaces only the secret.
    """

    kind: str
    secret: str
    lead: str = ""
    least_chars: int = 1
    whole_match: bool = False

    @property
    def version(self) -> int:
        """A hash that changes whenever the rule definition changes."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        least_chars=12,
        whole_match=True,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# Base64, allowing literal or JSON-escaped line breaks and the header lines of an encrypted key.
_KEY_BODY_PATTERN = r"(?:[A-Za-z0-9+/=\s\\:,.]++|-(?!--))*+"
# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        "-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
        + _KEY_BODY_PATTERN
        + "-----END [A-Z ]{0,40}-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("bearer", "[A-Za-z0-9._~+/-]{20,}=*", lead="Bearer "),
    SecretRule("url_password", r"[^\s/@]++(?=@)", lead=r"://[^\s/:@]++:"),
)


def update_ledger(
    documents: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES
) -> int:
    """Scan each distinct ``text`` with its pending rules, append to the ledger and return the number of blobs scanned.

    An interrupted run leaves no partial entries, and duplicate entries from concurrent runs are harmless.
    """
    unscanned = _find_unscanned_blobs(documents, ledger, rules).dropDuplicates(["blob"])
    matches = unscanned.select(
        "blob",
        "rules",
        posexplode_outer(flatten(array(*map(_find_rule_matches, rules)))).alias(
            "place", "match"
        ),
    )
    window = (
        Window.partitionBy("blob", "match.rule")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumns(
        {
            "end": F.sum("match.chars_on").over(window),
            "byte_end": F.sum("match.bytes_on").over(window),
        }
    )
    span = struct(
        col("end") - col("match.chars"),
        "end",
        col("byte_end") - col("match.bytes"),
        "byte_end",
        "match.rule",
    )
    spans = collect_list(when(col("match.counts"), span.cast(_SPAN_TYPE))).alias(
        "spans"
    )
    return sinks.append(with_offsets.groupBy("blob", "rules").agg(spans), ledger)


def find_secrets(
    documents: DataFrame,
    ledger: str,
    key_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Return each input row's ``key_cols``, such as path and revision, and the ``findings`` in its ``text``.

    A finding has a ``kind``, a ``start`` and an ``end`` (code point offsets, end exclusive). Findings are sorted by
    start, then by rule order, and findings from different rules may overlap. Null text is treated as empty, and rows
    without findings get an empty array. Keys may be null or duplicated, and other columns are ignored. Text is never
    truncated, and empty input returns no rows.
    """
    update_ledger(documents, ledger, rules)
    hashed = documents.select(
        struct(*key_cols).alias("place"), _content_hash(text_or_empty()).alias("blob")
    )
    kinds = array(*[lit(rule.kind) for rule in rules])

    def to_sort_key(span: Column) -> Column:
        rule_idx = array_position(_rule_versions(rules), span.rule).cast("int") - 1
        return struct(
            span.start.alias("start"), rule_idx.alias("rank"), span.end.alias("end")
        )

    def to_finding(span: Column) -> Column:
        return struct(
            kinds[span["rank"]].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    findings = transform(
        sort_array(transform(coalesce("spans", array()), to_sort_key)), to_finding
    )
    return _join_ledger_spans(hashed, ledger, rules).select(
        "place.*", findings.alias("findings")
    )


def redact_secrets(
    documents: DataFrame,
    ledger: str,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each contiguous span of secrets in ``text`` with ``mask``, preserving all rows and columns.

    Texts without findings, including nulls, are left unchanged.
    """
    update_ledger(documents, ledger, rules)
    hashed = documents.select(
        struct("*").alias("document"), _content_hash(text_or_empty()).alias("blob")
    )

    def apply_mask(text_bytes: Column) -> Column:
        # With starts and ends sorted independently, text is kept wherever an end precedes the next start.
        ends = concat(array(lit(0)), sort_array("spans.byte_end"))
        starts = concat(sort_array("spans.byte_start"), array(length(text_bytes) + 1))
        unmasked_segments = zip_with(
            ends,
            starts,
            lambda end, start: when(
                (end < start) | (end == 0), substring(text_bytes, end + 1, start - end)
            ),
        )
        return array_join(unmasked_segments.cast("array<string>"), mask)

    document = col("document")
    redacted = bound(text_or_empty("document.text").cast("binary"), apply_mask)
    text = when(col("spans").isNull(), document["text"]).otherwise(redacted)
    columns = [
        (text if name == "text" else document[name]).alias(name)
        for name in documents.columns
    ]
    return _join_ledger_spans(hashed, ledger, rules).select(*columns)


def _find_unscanned_blobs(
    documents: DataFrame, ledger: str, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return ``text``, ``blob`` and the pending ``rules`` for rows not yet scanned with every rule version.

    Previously scanned text is not shuffled if either the ledger or the set of pending blobs can be broadcast.
    """
    required_rules = _rule_versions(rules)
    blobs = documents.select(text_or_empty().alias("text")).withColumn(
        "blob", _content_hash(col("text"))
    )
    pending_rules = array_except(required_rules, flatten(collect_list("rules"))).alias(
        "rules"
    )
    scan_state, stats = lookup_table(
        _read_ledger(documents.sparkSession, ledger).groupBy("blob").agg(pending_rules)
    )

    def filter_pending(df: DataFrame) -> DataFrame:
        joined = join_skewed(df, scan_state, "blob", "left").withColumn(
            "rules", coalesce("rules", required_rules)
        )
        return joined.filter(size("rules") > 0)

    if stats["broadcast"]:
        return filter_pending(blobs)
    pending, _ = lookup_table(filter_pending(blobs.select("blob").distinct()))
    return join_skewed(blobs, pending, "blob")


def _join_ledger_spans(
    df: DataFrame, ledger: str, rules: Sequence[SecretRule]
) -> DataFrame:
    """Left join the ledger's ``spans`` for the given rules on ``blob``. Blobs without findings get null."""
    active_spans = F.filter(
        "spans", lambda span: array_contains(_rule_versions(rules), span.rule)
    )
    spans = _read_ledger(df.sparkSession, ledger).select(
        "blob", explode(active_spans).alias("span")
    )
    spans_by_blob, _ = lookup_table(
        spans.groupBy("blob").agg(collect_set("span").alias("spans"))
    )
    return join_skewed(df, spans_by_blob, "blob", "left")


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return each match's lengths and end offset relative to the previous match, if the rule is pending for the blob."""
    pattern = f"(?:{rule.lead})({rule.secret})"
    text = col("text")

    def measure_match(parts: Column) -> Column:
        return struct(
            lit(rule.version).cast("bigint").alias("rule"),
            (length(parts.gap) + length(parts.whole)).alias("chars_on"),
            (octet_length(parts.gap) + octet_length(parts.whole)).alias("bytes_on"),
            length(parts.whole if rule.whole_match else parts.secret).alias("chars"),
            octet_length(parts.secret).alias("bytes"),
            (length(parts.secret) >= rule.least_chars).alias("counts"),
        )

    def locate_matches(secrets: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(secrets))
        parts = arrays_zip(gaps, regexp_extract_all(text, lit(pattern), 0), secrets)
        named_parts = parts.cast("array<struct<gap:string,whole:string,secret:string>>")
        return when(size(secrets) > 0, transform(named_parts, measure_match)).otherwise(
            array()
        )

    matches = bound(regexp_extract_all(text, lit(pattern), 1), locate_matches)
    return when(array_contains("rules", rule.version), matches).otherwise(array())


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    paths = [ledger] if folders.exists(spark, ledger) else []
    return spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return array(*[lit(rule.version) for rule in rules]).cast("array<bigint>")


def _content_hash(text: Column) -> Column:
    return unhex(sha2(text, 256))
