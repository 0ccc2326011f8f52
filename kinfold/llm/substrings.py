"""Deduplicate passages across documents using relative Lempel-Ziv parsing.

Each text is parsed greedily into factors: substrings that can be copied from a reference (Kuruppu, Puglisi
and Zobel, 2010). Here the references are blocks of earlier documents, and a factor of at least
``min_words`` words is a duplicate.

Parsing every text against every block would be quadratic, and wasted on pairs that share no window of
``min_words`` words. An index of all windows therefore selects which passages to parse against which blocks.
The index only generates candidates: every factor is verified by comparing the actual words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from kinfold.functions.arrays import run_starts, values
from kinfold.llm.frames import (
    select_id_and_text,
    shard_count,
    temp_column_name,
    total_text_bytes,
)
from kinfold.llm.sieve import bloom_join
from kinfold.llm.tasks import ShardRouter, group_by_shard, with_text_columns
from kinfold.llm.window_index import WindowIndex, min_rank_by_fingerprint
from kinfold.llm.words import (
    Words,
    coverage_mask,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    rolling_fingerprints,
    from_utf8_buffers,
)
from kinfold.operators.joins import lookup
from kinfold.runtime import scratch_table

FACTORS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, source_id bigint, source_start bigint"
)

# These tuning parameters do not affect results: text bytes per index shard and reference block,
# windows per passage, and words parsed against each replica of a reference.
SHARD_TEXT_BYTES = 6 << 20
PASSAGE_WINDOWS = 256
WORDS_PER_COPY = 100_000

_PASSAGES_SCHEMA = "shard int, doc_id bigint, first bigint, text string"


def remove_repeated_passages(docs: DataFrame, *, min_words: int = 13) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words that also occurs in a document with a smaller id.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed``, the removed spans as zero-based,
    end-exclusive word offsets. Words are compared without normalization, against the original input rather
    than the deduplicated text. Whitespace between retained words is preserved, and a fully duplicated
    text becomes empty.

    A null text stays null and has no words. Passages repeated only within a single document are kept.
    """
    span = struct("start", (col("start") + col("length")).alias("end"))
    factors_col = temp_column_name()
    doc_spans = (
        find_repeated_factors(docs, min_words=min_words)
        .groupBy("doc_id")
        .agg(collect_set(span).alias(factors_col))
    )
    return with_text_columns(
        bloom_join(docs, doc_spans, "doc_id", "left"),
        _remove_repeated_spans,
        "text string, n_words bigint, n_removed bigint, removed array<struct<start bigint, end bigint>>",
        factors=col(factors_col),
        is_null=isnull("text"),
    ).drop(factors_col)


def find_repeated_factors(docs: DataFrame, *, min_words: int = 13) -> DataFrame:
    """Find word spans that also occur in an earlier document, as rows of ``FACTORS_SCHEMA``.

    The ``length`` words at ``start`` match those at ``source_start`` in document ``source_id``.
    Factors may overlap. Together they cover exactly the windows that occur in an earlier document.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_id_and_text(docs).dropna()
    n_shards = shard_count(docs, total_text_bytes(docs), SHARD_TEXT_BYTES)
    candidates = scratch_table(
        WindowIndex(min_words, PASSAGE_WINDOWS, ShardRouter.to(n_shards)).leads(texts)
    )
    assigned = bloom_join(
        texts, _plan_block_assignments(candidates, min_words, n_shards), "doc_id"
    )
    passages = assigned.mapInArrow(
        lambda batches: map(_extract_passages, batches), _PASSAGES_SCHEMA
    )
    return group_by_shard(passages, n_shards).applyInArrow(
        lambda block: _parse_block(block, min_words), FACTORS_SCHEMA
    )


def _plan_block_assignments(
    candidates: DataFrame, window_size: int, n_blocks: int
) -> DataFrame:
    """Assign each document's candidate passages, and its full text if it is a reference, to blocks.

    Heavily used references are replicated across several blocks to reduce skew.
    """
    candidates = candidates.withColumn(
        "length", col("last") - col("first") + window_size
    )
    replica_counts = candidates.groupBy("source_id").agg(
        ceil(F.sum("length") / WORDS_PER_COPY).alias("copies")
    )
    block_id = pmod(
        xxhash64("source_id", pmod(xxhash64("doc_id", "first"), "copies")),
        lit(n_blocks),
    )
    sharded = lookup(candidates, replica_counts, "source_id").withColumn(
        "shard", block_id.cast("int")
    )
    references = sharded.selectExpr("source_id AS doc_id", "shard").distinct()
    assignments = sharded.select("doc_id", "shard", "first", "length").unionByName(
        references, allowMissingColumns=True
    )
    return assignments.groupBy("doc_id").agg(
        collect_set(struct("shard", "first", "length")).alias("orders")
    )


def _extract_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one ``_PASSAGES_SCHEMA`` row per block assignment; ``first`` is null for references."""
    words = Words(batch["text"])
    assignments = batch["orders"].flatten()
    rows = counts_to_run_ids(batch["orders"].value_lengths().to_numpy())
    start = words.bounds[rows] + assignments.field("first").fill_null(0).to_numpy()
    stop = np.minimum(
        start + assignments.field("length").fill_null(len(words.starts)).to_numpy(),
        words.bounds[rows + 1],
    )
    # An assignment can only be out of range if its row shares an id with a longer document.
    in_range = start < stop
    texts = [
        words.data[a:b].tobytes()
        for a, b in zip(words.starts[start[in_range]], words.ends[stop[in_range] - 1])
    ]
    assignments = assignments.filter(in_range)
    columns = (
        assignments.field("shard"),
        batch["doc_id"].take(rows[in_range]),
        assignments.field("first"),
        pa.array(texts, pa.utf8()),
    )
    return pa.record_batch(list(columns), names=["shard", "doc_id", "first", "text"])


def _parse_block(block: pa.Table, window_size: int) -> pa.Table:
    """Factorize a block's passages against its references, vectorized across passages."""
    block = block.take(
        np.lexsort((values(block, "doc_id"), block["first"].is_valid().to_numpy()))
    )
    doc_ids = values(block, "doc_id")
    n_refs = block["first"].null_count
    words = Words(block["text"].combine_chunks())
    codes = pc.dictionary_encode(words.strings()).indices.to_numpy()
    rows = counts_to_run_ids(words.counts)
    words_left = words.bounds[rows + 1] - np.arange(len(codes))

    # References sort first, by id, so a window's first occurrence is in the earliest reference that contains it.
    starts = np.flatnonzero(words_left >= window_size)
    seeds = min_rank_by_fingerprint(
        rolling_fingerprints(
            mix64(codes.astype(np.uint64) + np.uint64(1)), window_size
        )[starts],
        starts,
    )
    is_candidate = (
        (rows[starts] >= n_refs)
        & (rows[seeds] < n_refs)
        & (doc_ids[rows[seeds]] < doc_ids[rows[starts]])
    )
    starts = starts[is_candidate]
    seeds = seeds[is_candidate]

    factors = [np.empty((3, 0), np.int64)]
    cursors = np.flatnonzero(run_starts(rows[starts]))
    while len(cursors):
        start, seed = starts[cursors], seeds[cursors]
        length = _match_lengths(
            codes, start, seed, np.minimum(words_left[start], words_left[seed])
        )
        factors.append(np.array([start, seed, length])[:, length >= window_size])
        # A window that crosses the end of a factor may match elsewhere, so resume at the first such window.
        cursors = np.searchsorted(
            starts, start + np.maximum(length - window_size + 1, 1)
        )
        cursors = cursors[cursors < np.searchsorted(starts, start + words_left[start])]

    start, seed, length = np.hstack(factors)
    passage_start = block["first"].fill_null(0).to_numpy()[rows[start]]
    return pa.table(
        {
            "doc_id": doc_ids[rows[start]],
            "start": passage_start + start - words.bounds[rows[start]],
            "length": length,
            "source_id": doc_ids[rows[seed]],
            "source_start": seed - words.bounds[rows[seed]],
        }
    )


def _match_lengths(
    codes: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in words for each pair of left and right positions, capped at ``limits``."""
    lengths = limits.copy()
    active = np.arange(len(left))
    offset = 0
    while len(active):
        mismatch = codes[left[active] + offset] != codes[right[active] + offset]
        lengths[active[mismatch]] = offset
        offset += 1
        active = active[~mismatch & (limits[active] > offset)]
    return lengths


def _remove_repeated_spans(
    texts: pa.Array, factors: pa.Array, is_null: pa.Array
) -> dict:
    words = Words(texts)
    factor_spans = factors.flatten()
    rows = counts_to_run_ids(factors.value_lengths().fill_null(0).to_numpy())
    endpoints = (
        words.bounds[rows] + np.minimum(pos.to_numpy(), words.counts[rows])
        for pos in factor_spans.flatten()
    )
    removed = np.flatnonzero(coverage_mask(*endpoints, len(words.starts)))
    rows = np.searchsorted(words.bounds, removed, side="right") - 1
    runs = np.flatnonzero(run_starts(rows, removed - np.arange(len(removed))))
    rows, start, stop = (
        rows[runs],
        removed[runs],
        removed[runs] + np.diff(runs, append=len(removed)),
    )

    # Remove each span with its trailing whitespace, or its leading whitespace if it ends the text.
    at_start = start == words.bounds[rows]
    at_end = stop == words.bounds[rows + 1]
    byte_starts = np.where(
        at_start,
        words.offsets[rows],
        np.where(at_end, words.ends[start - 1], words.starts[start]),
    )
    byte_ends = np.where(
        at_end, words.offsets[rows + 1], words.starts.take(stop, mode="clip")
    )
    retained = b"".join(
        words.data[a:b]
        for a, b in zip([0, *byte_ends], [*byte_starts, len(words.data)], strict=True)
    )
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    deduped = from_utf8_buffers(
        retained,
        words.offsets - counts_to_offsets(byte_ends - byte_starts)[span_offsets],
    ).cast(pa.utf8())
    spans = pa.StructArray.from_arrays(
        [start - words.bounds[rows], stop - words.bounds[rows]], ["start", "end"]
    )
    return {
        "text": pc.if_else(is_null, None, deduped),
        "n_words": words.counts,
        "n_removed": np.diff(np.searchsorted(removed, words.bounds)),
        "removed": pa.ListArray.from_arrays(span_offsets, spans),
    }
