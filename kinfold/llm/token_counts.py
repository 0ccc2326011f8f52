"""Count tokens without materializing any document's token ids.

Each chunk of documents is converted to postings: for every distinct pre-token, the rows that contain it and
its frequency in each. The postings are shuffled by pre-token, so a shard can tokenize each one once, join
the token counts to the postings and sum them by row. The partial sums are then aggregated by chunk.

Postings are shuffled as one compressed payload per chunk and shard, because as individual rows they would
be larger than the texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kinfold.llm.frames import shard_count, total_text_bytes
from kinfold.llm.tasks import (
    group_by_shard,
    deal,
    map_text_chunks,
    pack_integers,
    unpack_integers,
)
from kinfold.llm.tokenizing import TokenizerFile
from kinfold.llm.words import (
    hash_slices,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    from_utf8_buffers,
    to_utf8_buffers,
)

COUNTS_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint"

# Each shard processes the postings for about this much text.
SHARD_TEXT_BYTES = 24 << 20
# Keep payloads large enough to be worth packing. Above this count, chunks are spread over shard sets of this size.
SHARDS_PER_SET = 1024
# Pre-tokens in more than this fraction of a chunk's documents are salted per chunk to spread them across shards.
HOT_KEY_FRACTION = 0.01

_MANIFEST_TYPE = pa.list_(pa.struct([("doc_id", pa.int64()), ("n_bytes", pa.int64())]))
_MANIFEST_COLUMN = "roster array<struct<doc_id bigint, n_bytes bigint>>"
_PAYLOADS_SCHEMA = f"shard int, chunk bigint, letters binary, sizes binary, postings binary, {_MANIFEST_COLUMN}"
_PARTIAL_SUMS_SCHEMA = f"chunk bigint, sums binary, {_MANIFEST_COLUMN}"


def count_tokens(docs: DataFrame, tokenizer_path: str | os.PathLike) -> DataFrame:
    """Return each row's byte and token counts (``COUNTS_SCHEMA``), matching the tokenizer's own library.

    No special tokens are added. Both counts are 0 for an empty or null text. Rows are identified by position
    rather than ``doc_id``, so duplicate rows and rows with a null id each get their own count.
    """
    file = TokenizerFile.read(tokenizer_path)
    shards = shard_count(docs, total_text_bytes(docs), SHARD_TEXT_BYTES)
    payloads = map_text_chunks(
        docs, partial(_build_shard_payloads, file=file, shards=shards), _PAYLOADS_SCHEMA
    )
    partial_sums = group_by_shard(payloads, shards).applyInArrow(
        lambda shard: _count_shard_tokens(shard, file), _PARTIAL_SUMS_SCHEMA
    )
    return partial_sums.groupBy("chunk").applyInArrow(
        lambda chunk_sums: _sum_chunk_counts(chunk_sums), COUNTS_SCHEMA
    )


def _build_shard_payloads(
    chunks: Iterator[pa.RecordBatch], file: TokenizerFile, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's shard payloads. One per chunk also includes the manifest that maps rows to documents."""
    tokenizer = None
    fan_out = min(shards, SHARDS_PER_SET)
    for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
        tokenizer = tokenizer or file.load()
        pre_tokens, bounds = tokenizer.pre_tokens(chunk["text"])
        encoded = pc.dictionary_encode(pre_tokens)
        posting_keys = encoded.indices.to_numpy().astype(np.int64) * len(
            chunk
        ) + counts_to_run_ids(np.diff(bounds))
        posting_keys, term_freqs = np.unique(posting_keys, return_counts=True)
        codes, rows = np.divmod(posting_keys, len(chunk))
        doc_freqs = np.bincount(codes, minlength=len(encoded.dictionary))
        posting_offsets = counts_to_offsets(doc_freqs)

        data, offsets = to_utf8_buffers(encoded.dictionary)
        salt = mix64(np.array([chunk_id + 1], np.uint64))[0]
        hashes = hash_slices(data, offsets[:-1], offsets[1:])
        hashes[doc_freqs > max(HOT_KEY_FRACTION * len(chunk), 1)] ^= salt
        payloads = []
        base_shard = int(salt) % shards // fan_out * fan_out
        for shard, shard_codes in list(deal(hashes % fan_out)) or [
            (int(salt) % fan_out, codes)
        ]:
            data, offsets = to_utf8_buffers(encoded.dictionary.take(shard_codes))
            postings = concat_ranges(
                posting_offsets[shard_codes], doc_freqs[shard_codes]
            )
            payloads.append(
                {
                    "shard": np.int32(base_shard + shard),
                    "chunk": chunk_id,
                    "letters": zstandard.compress(data.tobytes(), 1),
                    "sizes": pack_integers(
                        offsets, counts_to_offsets(doc_freqs[shard_codes])
                    ),
                    "postings": pack_integers(
                        rows[postings], np.cumsum(term_freqs[postings])
                    ),
                }
            )
        manifest = list(
            zip(
                chunk["doc_id"].to_pylist(),
                pc.binary_length(chunk["text"]).to_pylist(),
                strict=True,
            )
        )
        manifests = [
            manifest if i == salt % len(payloads) else None
            for i in range(len(payloads))
        ]
        yield pa.RecordBatch.from_pylist(payloads).append_column(
            "roster", pa.array(manifests, _MANIFEST_TYPE)
        )


def _count_shard_tokens(payloads: pa.Table, file: TokenizerFile) -> pa.Table:
    """Compute the partial token counts that each payload contributes to the rows of its chunk."""
    offset_pairs = [unpack_integers(packed.as_py(), 2) for packed in payloads["sizes"]]
    pre_tokens = [
        from_utf8_buffers(zstandard.decompress(compressed.as_py()), offsets)
        for compressed, (offsets, _) in zip(
            payloads["letters"], offset_pairs, strict=True
        )
    ]
    encoded = pc.dictionary_encode(pa.concat_arrays(pre_tokens))
    token_counts = np.fromiter(
        map(len, file.load().encode(encoded.dictionary)), np.int64
    )[encoded.indices.to_numpy()]
    counts_by_payload = np.split(
        token_counts, np.cumsum([len(strings) for strings in pre_tokens])[:-1]
    )

    partial_sums = []
    for postings, (_, posting_offsets), counts in zip(
        payloads["postings"], offset_pairs, counts_by_payload, strict=True
    ):
        rows, cumulative_freqs = unpack_integers(postings.as_py(), 2)
        totals = np.bincount(
            rows,
            np.repeat(counts, np.diff(posting_offsets))
            * np.diff(cumulative_freqs, prepend=0),
        )
        rows = np.flatnonzero(totals)
        partial_sums.append(pack_integers(rows, np.cumsum(totals[rows])))
    return pa.table(
        {"chunk": payloads["chunk"], "sums": partial_sums, "roster": payloads["roster"]}
    )


def _sum_chunk_counts(partial_sums: pa.Table) -> pa.Table:
    manifest = pc.list_flatten(partial_sums["roster"]).combine_chunks()
    totals = np.zeros(len(manifest), np.int64)
    for packed in partial_sums["sums"]:
        rows, cumulative_counts = unpack_integers(packed.as_py(), 2)
        totals[rows] += np.diff(cumulative_counts, prepend=0)
    return pa.table(
        {
            "doc_id": manifest.field("doc_id"),
            "n_bytes": manifest.field("n_bytes"),
            "n_tokens": totals,
        }
    )
