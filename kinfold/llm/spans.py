"""Column expressions that locate regex matches in near-linear time, regardless of the number of matches."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    from_json,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def records(rows: list[dict], fields: str) -> Column:
    """Build a constant array of structs.

    Passing rules as data adds a single node to the query plan instead of one branch per rule.
    """
    return from_json(lit(json.dumps(rows)), f"array<struct<{fields}>>")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan (e.g. running sum or max) in a logarithmic number of passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(x, get(acc, i - stride))
            ),
        )

    def scan(items: Column) -> Column:
        exponents = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(exponents, items, scan_step)

    return let(values, scan)


def match_spans(
    text: Column,
    pattern: Column,
    *,
    group: Column | int = 0,
    measure: Callable[[Column], Column] = length,
) -> Column:
    """Return ``(start, end, group_start)`` for each leftmost match, in the units of the length function ``measure``.

    The pattern must not match the empty string, and the capture group must end where the match ends.
    """

    def locate_matches(matches: Column) -> Column:
        deltas = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: measure(gap) + measure(match),
        )
        captures = zip_with(
            matches, regexp_extract_all(text, pattern, group), lambda a, b: array(a, b)
        )
        return zip_with(
            prefix_scan(array_compact(deltas), lambda a, b: a + b), captures, build_span
        )

    def build_span(end: Column, match_and_group: Column) -> Column:
        start, group_start = (end - measure(match_and_group[i]) for i in (0, 1))
        return struct(
            start.alias("start"), end.alias("end"), group_start.alias("group_start")
        )

    return let(regexp_extract_all(text, pattern, 0), locate_matches)
