"""Reject low-quality documents with a cascade of rules that short-circuits on the first failure.

Each rule's cost and selectivity are profiled on a sample. The rule with the most rejections per
second runs first, then the best on the remaining documents, and so on (Babu et al., "Adaptive Ordering of
Pipelined Stream Filters", 2004). The order affects runtime and the rejection reason, never which rows are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from kinfold.functions.arrays import run_starts
from kinfold.llm.frames import select_id_and_text
from kinfold.llm.tasks import with_text_columns
from kinfold.llm.words import (
    GOLDEN_GAMMA,
    Words,
    coverage_mask,
    is_whitespace,
    counts_to_run_ids,
    run_sums,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5


class TextMetrics:
    """Metrics for a batch of texts, each computed lazily and cached."""

    def __init__(
        self, texts: pa.Array, precomputed: Mapping[str, np.ndarray] | None = None
    ):
        self.texts = texts
        vars(self).update(precomputed or {})

    def of(self, mask: np.ndarray) -> TextMetrics:
        """Return the metrics of the texts selected by ``mask``, preserving values already computed."""
        if mask.all():
            return self
        precomputed = {
            name: counts[mask]
            for name, counts in vars(self).items()
            if isinstance(counts, np.ndarray)
        }
        return TextMetrics(self.texts.filter(mask), precomputed)

    @cached_property
    def n_words(self) -> np.ndarray:
        """Number of words, delimited by ASCII whitespace."""
        return self._words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        data = self._words.data
        return np.diff(self._words.offsets) - self._count_bytes(
            is_whitespace(data) | (data & 0xC0 == 0x80)
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of characters from ``SYMBOLS``."""
        return self._count_bytes(
            np.logical_or.reduce([self._words.data == symbol for symbol in SYMBOLS])
        )

    @cached_property
    def n_capitals(self) -> np.ndarray:
        """Number of uppercase ASCII letters."""
        return self._count_bytes(self._words.data - ord("A") < 26)

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        """Number of words containing a letter. Any non-ASCII character counts as a letter."""
        words = self._words
        is_letter = ((words.data | 0x20) - ord("a") < 26) | (words.data >= 0x80)
        return run_sums(np.logical_or.reduceat(is_letter, words.starts), words.bounds)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return np.bincount(self._lines[0], minlength=len(self.texts))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        row_ids, lines = self._lines
        keys = np.sort(row_ids << 32 | pc.dictionary_encode(lines).indices.to_numpy())
        return np.bincount(keys[~run_starts(keys)] >> 32, minlength=len(self.texts))

    @cached_property
    def n_cut_lines(self) -> np.ndarray:
        """Number of lines that end in an ellipsis."""
        row_ids, lines = self._lines
        trimmed = pc.ascii_rtrim_whitespace(lines)
        is_truncated = pc.or_(
            pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…")
        ).to_numpy(zero_copy_only=False)
        return np.bincount(row_ids[is_truncated], minlength=len(self.texts))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a repeated n-gram of ``REPEAT_WINDOW`` words, including its first occurrence."""
        row_ids, starts, fingerprints = self._words.windows(REPEAT_WINDOW)
        keys = fingerprints + row_ids.view(np.uint64) * GOLDEN_GAMMA
        order = np.argsort(keys)
        is_run_start = run_starts(keys[order])
        repeated = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
        return run_sums(
            coverage_mask(repeated, repeated + REPEAT_WINDOW, len(self._words.starts)),
            self._words.bounds,
        )

    @cached_property
    def _words(self) -> Words:
        return Words(self.texts)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, pa.Array]:
        lines = pc.split_pattern(self.texts, "\n")
        has_word = (
            pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())).to_numpy() > 0
        )
        return counts_to_run_ids(lines.value_lengths().to_numpy())[
            has_word
        ], lines.flatten().filter(has_word)

    def _count_bytes(self, mask: np.ndarray) -> np.ndarray:
        return run_sums(mask, self._words.offsets)


@dataclass(frozen=True)
class QualityRule:
    """A named quality check. ``rejects`` returns a boolean mask of the texts that fail it."""

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


# Mostly based on Rae et al., "Scaling Language Models" (2021), with looser thresholds to suit non-English text.
RULES = (
    QualityRule("too_short", lambda m: m.n_words < 10),
    QualityRule("repeated_phrases", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    QualityRule("repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    QualityRule("symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    QualityRule("shouting", lambda m: 100 * m.n_capitals > 50 * m.word_chars),
    QualityRule(
        "odd_word_length",
        lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words),
    ),
    QualityRule("few_letters", lambda m: 100 * m.n_letter_words < 60 * m.n_words),
    QualityRule(
        "cut_off_lines",
        lambda m: (m.n_cut_lines > 2) & (100 * m.n_cut_lines > 30 * m.n_lines),
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first failed rule, or null) and the ``TextMetrics`` named in ``report``.

    Rules are ordered by profiling about ``sample_rows`` documents; with 0 they run as listed, which makes
    ``rejected_by`` deterministic. Each row is evaluated independently. All metrics are 0 for an empty or null text.
    """
    ordered_rules = (
        order_rules(docs, rules, report, sample_rows) if sample_rows else list(rules)
    )
    schema = ", ".join(
        [*(f"{name} bigint" for name in report), "kept boolean", "rejected_by string"]
    )
    return with_text_columns(
        docs, lambda texts: run_cascade(texts, ordered_rules, report), schema
    )


def run_cascade(
    texts: pa.Array, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> dict:
    """Return the result columns for a batch. Each rule runs only on texts that passed all earlier rules."""
    metrics, remaining = TextMetrics(texts), np.arange(len(texts))
    reported = {name: getattr(metrics, name) for name in report}
    reasons = np.full(len(texts), None)
    for rule in rules:
        failed = rule.rejects(metrics)
        reasons[remaining[failed]] = rule.name
        metrics, remaining = metrics.of(~failed), remaining[~failed]
    return reported | {"kept": np.equal(reasons, None), "rejected_by": reasons}


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str],
    sample_rows: int,
) -> list[QualityRule]:
    """Order rules greedily by rejections per second. Metrics in ``report`` are always computed, so they add no cost."""
    sample = select_id_and_text(docs).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    profiled = with_text_columns(
        sample,
        lambda texts: _profile_rules(texts, rules, report),
        "failed array<boolean>, seconds array<double>",
    )
    total_seconds = array(
        *(F.sum(col("seconds")[index]) for index in range(len(rules)))
    )
    outcomes = profiled.groupBy("failed").agg(count("*"), total_seconds).collect()
    if not outcomes:
        return list(rules)
    failed, counts, seconds = map(np.array, zip(*outcomes, strict=True))
    costs = seconds.sum(axis=0) + 1e-9
    remaining = list(range(len(rules)))
    order = []
    while remaining:
        order.append(
            max(
                remaining,
                key=lambda index: (
                    counts @ failed[:, index] / costs[index],
                    -costs[index],
                ),
            )
        )
        remaining.remove(order[-1])
        counts = counts * ~failed[:, order[-1]]
    return [rules[index] for index in order]


def _profile_rules(
    texts: pa.Array, rules: Sequence[QualityRule], report: Sequence[str]
) -> dict:
    metrics = TextMetrics(texts)
    reported = {name: getattr(metrics, name) for name in report}
    failed = np.zeros((len(texts), len(rules)), dtype=bool)
    seconds = []
    for index, rule in enumerate(rules):
        start_time = time.thread_time()
        failed[:, index] = rule.rejects(TextMetrics(texts, reported))
        seconds.append((time.thread_time() - start_time) / len(texts))
    return {"failed": failed.tolist(), "seconds": [seconds] * len(texts)}
