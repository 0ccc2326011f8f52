"""Find and redact credentials using only DataFrame functions.

A trigram index selects the candidate documents for each rule, and only those are verified with the rule's
regular expression. A rule with no required trigrams is run on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    col,
    collect_set,
    concat,
    decode,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_like,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kinfold.llm.frames import temp_column_name, text_or_empty
from kinfold.llm.sieve import bloom_join
from kinfold.llm.spans import let, match_spans, records, prefix_scan
from kinfold.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    build_inverted_index,
    regex_to_query,
)

SPANS_SCHEMA = "array<struct<kind string, start int, end int, value_start int>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex for one kind of secret. Its value, the trailing capture ``group``, needs ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Patterns follow each service's documented token format.
RULES = (
    *BASE_RULES,
    SecretRule("aws_session", r"\bASIA[A-Z0-9]{16}\b"),
    SecretRule("azure_storage", r"AccountKey=([A-Za-z0-9+/]{86}==)", 1),
    SecretRule(
        "bearer", r"\bBearer ([A-Za-z0-9._~+/-]*[0-9][A-Za-z0-9._~+/=-]*)", 1, 20
    ),
    SecretRule(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{60,})"
    ),
    SecretRule("gitlab", r"\bglpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("hugging_face", r"\bhf_[A-Za-z0-9]{34,}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("npm", r"\bnpm_[A-Za-z0-9]{36}\b"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=\r\n]{39,}[A-Za-z0-9+/=])",
        1,
    ),
    SecretRule("pypi", r"\bpypi-AgE[A-Za-z0-9_-]{50,}"),
    SecretRule("sendgrid", r"\bSG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"),
    SecretRule("slack", r"\bxox[abprs]-[0-9][A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:([^\s:/@]{3,128})(?=@)", 1),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets`` (``SPANS_SCHEMA``): end-exclusive code point spans, sorted by start and then by rule order.

    A span is a whole match, such as ``token = abcdef``, and the secret itself begins at ``value_start``.
    Each rule yields its leftmost non-overlapping matches; spans of different rules may overlap. Each row is
    scanned independently, regardless of its id, and a null text has no secrets.
    """
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := regex_to_query(rule.pattern)) != MATCH_ALL
    }
    join_key = temp_column_name()
    rule_ids_col = temp_column_name()
    keyed = docs.withColumn(join_key, xxhash64("doc_id", text_or_empty()))
    candidates = _find_candidates(
        keyed.select(join_key, text_or_empty().alias("text")), join_key, queries
    )
    keyed = bloom_join(keyed, candidates.toDF(join_key, rule_ids_col), join_key, "left")

    rule_rows = [
        asdict(rule) | {"number": n, "is_indexed": n in queries}
        for n, rule in enumerate(rules)
    ]
    rule_table = records(
        rule_rows,
        "kind string, pattern string, group int, min_length int, number int, is_indexed boolean",
    )
    to_verify = F.filter(
        rule_table,
        lambda rule: ~rule["is_indexed"] | array_contains(rule_ids_col, rule["number"]),
    )
    matching_rules = F.filter(
        to_verify, lambda rule: regexp_like(text_or_empty(), rule["pattern"])
    )
    ordered = sort_array(flatten(transform(matching_rules, _find_rule_spans)))
    spans = transform(
        ordered, lambda span: struct(span.kind, span.start, span.end, span.value_start)
    ).cast(SPANS_SCHEMA)
    return keyed.withColumn("secrets", spans).drop(join_key, rule_ids_col)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, *, mask: str = "[REDACTED]"
) -> DataFrame:
    """Run ``find_secrets`` and replace each range of secret values in ``text`` with ``mask``. Null text stays null."""

    def redact(spans: Column) -> Column:
        return when(
            size(spans) > 0, _mask_secrets(text_or_empty(), spans, mask)
        ).otherwise(col("text").cast("string"))

    return find_secrets(docs, rules).withColumn("text", let(col("secrets"), redact))


def _find_candidates(
    texts: DataFrame, join_key: str, queries: dict[int, TrigramQuery]
) -> DataFrame:
    """Return the candidate rule ids of each text that matches any query. One groupBy intersects all posting lists."""
    index = build_inverted_index(
        texts, join_key, set().union(*(query.trigrams() for query in queries.values()))
    )
    doc_trigrams = index.groupBy(join_key).agg(collect_set("trigram").alias("trigrams"))
    matched_ids = (
        when(query.holds_for(col("trigrams")), rule_id)
        for rule_id, query in queries.items()
    )
    rules = array_compact(array(*matched_ids).cast("array<int>"))
    return doc_trigrams.select(join_key, rules.alias("rules")).filter(size("rules") > 0)


def _find_rule_spans(rule: Column) -> Column:
    spans = match_spans(text_or_empty(), rule["pattern"], group=rule["group"])
    return transform(
        F.filter(spans, lambda span: span.end - span.group_start >= rule["min_length"]),
        lambda span: struct(
            span.start, rule["number"], rule["kind"], span.end, span.group_start
        ),
    ).cast(
        "array<struct<start int, number int, kind string, end int, value_start int>>"
    )


def _mask_secrets(text: Column, spans: Column, mask: str) -> Column:
    """Join the segments between secret values with ``mask``. Fixed-width UTF-32 allows slicing without a scan."""
    ranges = sort_array(
        transform(
            spans, lambda span: struct(span.value_start.alias("a"), span.end.alias("b"))
        )
    )
    starts = array_append(ranges["a"], length(text))
    running_max_ends = array_prepend(prefix_scan(ranges["b"], greatest), 0)
    bom = lit("\ufeff".encode("utf-32-be"))

    def join_segments(utf32_text: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment_bytes = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return when(start <= end, decode(concat(bom, segment_bytes), "UTF-32"))

        return array_join(zip_with(running_max_ends, starts, extract_segment), mask)

    return let(encode(text, "UTF-32"), join_segments)
