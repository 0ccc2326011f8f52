"""Build a trigram index of texts and translate regular expressions into Boolean queries against it.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012): a text can only match ``api_?key``
if it contains ``api`` and ``key`` and either ``pik`` and ``ike`` or ``pi_``, ``i_k`` and ``_ke``. Queries have no
false negatives. Matching is case-insensitive, and queries use only ASCII trigrams.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    explode,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

# A subpattern is expanded into its exact matches only if there are at most this many.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean AND or OR of trigrams and subqueries."""

    needs_all: bool
    parts: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by this query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds_for(self, trigrams: Column) -> Column:
        """Return a predicate that tests whether an array of trigrams satisfies this query."""
        conditions = [
            array_contains(trigrams, p) if isinstance(p, str) else p.holds_for(trigrams)
            for p in self.parts
        ]
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions or [lit(self.needs_all)],
        )


MATCH_ALL = TrigramQuery(True, ())


def regex_to_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies. The pattern must use syntax common to Java and Python."""
    return _analyse(syntax.parse(pattern))[1]


def build_inverted_index(
    texts: DataFrame, key: str, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build a ``(trigram, key)`` inverted index of the ``text`` column, optionally restricted to ``vocabulary``."""
    trigram_pattern = (
        "..." if vocabulary is None else _build_trie_regex(sorted(vocabulary))
    )
    trigrams = array_distinct(
        regexp_extract_all("text", lit(f"(?is)(?=({trigram_pattern}))."), 1)
    )
    return texts.select(
        explode(array_distinct(transform(trigrams, lambda t: lower(t)))).alias(
            "trigram"
        ),
        key,
    )


def _build_trie_regex(strings: list[str]) -> str:
    """Build a regex that matches any of the sorted, equal-length strings, testing each shared prefix once."""
    if strings == [""]:
        return ""
    by_first_char = groupby(strings, operator.itemgetter(0))
    branches = [
        re.escape(char) + _build_trie_regex([string[1:] for string in group])
        for char, group in by_first_char
    ]
    return f"(?:{'|'.join(branches)})" if branches else "(?!)"


def _analyse(sequence: Iterable[tuple]) -> tuple[set[str] | None, TrigramQuery]:
    """Return the exact strings a node sequence matches (None if unknown or too many) and its trigram query."""
    clauses, run_strings, is_exact = [], {""}, True
    for node in sequence:
        exact_strings, query = _analyse_node(*node)
        if (
            exact_strings is not None
            and len(run_strings) * len(exact_strings) <= _MAX_EXACT_STRINGS
        ):
            run_strings = {
                prefix + suffix for prefix in run_strings for suffix in exact_strings
            }
        else:
            clauses += [_strings_to_query(run_strings), query]
            run_strings, is_exact = exact_strings or {""}, False
    return run_strings if is_exact else None, _all_of(
        [*clauses, _strings_to_query(run_strings)]
    )


def _analyse_node(
    opcode: object, argument: object
) -> tuple[set[str] | None, TrigramQuery]:
    match opcode, argument:
        case syntax.LITERAL, code if code < 0x80:
            return {chr(code).lower()}, MATCH_ALL
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}, MATCH_ALL
        case syntax.SUBPATTERN, (*_, inner):
            return _analyse(inner)
        case syntax.IN, members:
            return _merge_alternatives([[member] for member in members])
        case syntax.BRANCH, (_, options):
            return _merge_alternatives(options)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, inner):
            return _merge_alternatives([[], inner])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_repeats, _, inner):
            return None, _analyse(list(inner) * min(min_repeats, 3))[1]
    return None, MATCH_ALL


def _merge_alternatives(alternatives: list) -> tuple[set[str] | None, TrigramQuery]:
    exact_sets, queries = zip(*map(_analyse, alternatives), strict=True)
    merged = None if None in exact_sets else set().union(*exact_sets)
    return merged if merged and len(merged) <= _MAX_EXACT_STRINGS else None, _any_of(
        queries
    )


def _strings_to_query(strings: set[str]) -> TrigramQuery:
    return _any_of(
        [
            _all_of([string[i : i + 3] for i in range(len(string) - 2)])
            for string in sorted(strings)
        ]
    )


def _all_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Collection[TrigramQuery]) -> TrigramQuery:
    return (
        MATCH_ALL
        if MATCH_ALL in parts
        else TrigramQuery(False, tuple(dict.fromkeys(parts)))
    )
