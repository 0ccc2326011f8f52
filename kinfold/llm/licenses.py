"""Detect licenses named or quoted in documents, using only DataFrame functions.

Each rule's regex runs only on documents that contain its keyword, so most documents skip rule matching entirely.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from kinfold.llm.frames import text_or_empty, with_struct_fields
from kinfold.llm.license_rules import RULES, LicenseRule
from kinfold.llm.spans import let, match_spans, records, prefix_scan

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DETECTIONS_SCHEMA = "array<struct<start int, end int, rule int, label string, priority int, suppressed boolean>>"


def find_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add ``n_words``, all ``detections``, and the sorted ``licenses`` and ``score`` of unsuppressed detections.

    Detections follow ``DETECTIONS_SCHEMA``: spans are zero-based, end-exclusive word offsets, and ``rule`` is an
    index into ``rules``. A detection contained in a longer one is suppressed. Among the rest, a detection is
    suppressed if it overlaps one with higher priority, or has the same span and priority as one from an earlier
    rule. ``score`` is the highest remaining priority, scaled to [0, 1].

    Rows are processed independently. Null text yields no words, no detections and a score of 0.
    """
    indexed_rules = [
        rule._asdict() | {"rule": index} for index, rule in enumerate(rules)
    ]
    rule_array = records(
        indexed_rules,
        "label string, keyword string, pattern string, priority int, rule int",
    )
    keywords = split(lit(" ".join({rule.keyword: None for rule in rules})), " ")

    def scan_document(words: Column) -> Column:
        def detect(matched_keywords: Column) -> Column:
            candidate_rules = F.filter(
                rule_array,
                lambda rule: array_contains(matched_keywords, rule["keyword"]),
            )
            normalized_text = concat(array_join(words, " "), lit(" "))
            matches = let(
                normalized_text,
                lambda text: flatten(
                    transform(candidate_rules, lambda rule: _match_rule(text, rule))
                ),
            )
            return when(
                size(matched_keywords) > 0, let(sort_array(matches), _resolve_overlaps)
            ).otherwise(array())

        return let(
            let(array_intersect(words, keywords), detect).cast(DETECTIONS_SCHEMA),
            lambda detections: _summarize_detections(words, detections),
        )

    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return with_struct_fields(
        docs, let(regexp_extract_all(lowercase_text, lit(WORD), 0), scan_document)
    )


def _match_rule(normalized_text: Column, rule: Column) -> Column:
    """Return a rule's matches. Every word in ``normalized_text`` must be followed by exactly one space."""
    pattern = concat(lit("(?<![^ ])(?:"), rule["pattern"], lit(") "))
    spans = match_spans(
        normalized_text,
        pattern,
        measure=lambda part: length(part) - length(replace(part, lit(" "))),
    )
    rule_fields = [rule[name].alias(name) for name in ("rule", "label", "priority")]
    return transform(
        spans,
        lambda span: struct(
            span["start"].alias("start"), span["end"].alias("end"), *rule_fields
        ),
    )


def _resolve_overlaps(ordered: Column) -> Column:
    """Flag suppressed detections, comparing them only within each chain of overlapping spans."""

    def find_chain_starts(running_max_end: Column) -> Column:
        start_indices = transform(
            ordered,
            lambda span, i: when(
                (i == 0) | (span["start"] >= get(running_max_end, i - 1)), i
            ),
        )
        return array_compact(start_indices)

    def resolve_chains(starts: Column) -> Column:
        def resolve_chain(start: Column, chain_index: Column) -> Column:
            stop = coalesce(get(starts, chain_index + 1), size(ordered))
            return let(
                transform(sequence(start, stop - 1), lambda i: get(ordered, i)),
                _mark_suppressed,
            )

        return flatten(transform(starts, resolve_chain))

    return let(
        let(prefix_scan(ordered["end"], greatest), find_chain_starts), resolve_chains
    )


def _mark_suppressed(chain: Column) -> Column:
    def is_nested(detection: Column) -> Column:
        def contains_detection(other: Column) -> Column:
            return (
                (other["start"] <= detection["start"])
                & (detection["end"] <= other["end"])
                & ~_is_same_span(detection, other)
            )

        return exists(chain, contains_detection)

    def is_superseded(detection: Column, candidates: Column) -> Column:
        def takes_precedence(other: Column) -> Column:
            overlaps = (other["start"] < detection["end"]) & (
                detection["start"] < other["end"]
            )
            is_tie = _is_same_span(detection, other) & (
                other["priority"] == detection["priority"]
            )
            return overlaps & (other["priority"] > detection["priority"]) | is_tie & (
                other["rule"] < detection["rule"]
            )

        return exists(candidates, takes_precedence)

    return let(
        F.filter(chain, lambda detection: ~is_nested(detection)),
        lambda outermost: transform(
            chain,
            lambda detection: detection.withField(
                "suppressed", is_nested(detection) | is_superseded(detection, outermost)
            ),
        ),
    )


def _is_same_span(left: Column, right: Column) -> Column:
    return (left["start"] == right["start"]) & (left["end"] == right["end"])


def _summarize_detections(words: Column, detections: Column) -> Column:
    unsuppressed = F.filter(detections, lambda detection: ~detection["suppressed"])
    return struct(
        size(words).cast("bigint").alias("n_words"),
        detections.alias("detections"),
        sort_array(array_distinct(unsuppressed["label"])).alias("licenses"),
        (coalesce(array_max(unsuppressed["priority"]), lit(0)) / 100).alias("score"),
    )
