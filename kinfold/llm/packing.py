"""Pack tokenized documents into fixed-length sequences using online sum-of-squares bin packing.

With ``N[h]`` open windows (bins) filled to level ``h``, each document is placed to minimize the sum of
``N[h] ** 2`` (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006). This keeps a gap of
nearly every size available, so most windows are closed by an exact fit and few documents are split.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from kinfold.llm.tasks import map_text_chunks
from kinfold.llm.tokenizing import TokenizerFile

SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary,"
    " pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>"
)

# Entry and byte limits on the pre-tokens whose ids each task caches. Neither affects results.
REMEMBERED_PRE_TOKENS = 1 << 20
MAX_CACHE_BYTES = 32 << 20

_TOKENS_PER_BATCH = 1 << 18


class Piece(NamedTuple):
    """A slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` ids and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer: str | os.PathLike,
    *,
    length: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each and pack them into one ``SEQUENCES_SCHEMA`` row per sequence.

    ``ids`` holds little-endian unsigned 32-bit ids, padded to ``length`` unless ``n_tokens`` is a power of
    two. ``pieces`` records the document and token range stored at each ``offset``.

    Each partition is packed independently, so there is no shuffle. At the end of a partition, or when ``max_open``
    windows are open, the emptiest are split to fill the others, which leaves at most one with padding.
    Sequence ids are unique but have gaps between partitions.

    An empty or null text yields only ``end_id``. A text longer than ``length`` first fills whole sequences.
    Duplicate rows are packed once per occurrence, and a null ``doc_id`` stays null.
    """
    if length < 1 or max_open < 1:
        raise ValueError("length and max_open must be positive")
    file = TokenizerFile.read(tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCES_SCHEMA))

    def pack_partition(chunks):
        windows = pack_windows(
            _tokenize_documents(chunks, file, end_id), length, max_open
        )
        indexed_windows = enumerate(windows, TaskContext.get().partitionId() << 32)
        while batch := list(
            islice(indexed_windows, max(_TOKENS_PER_BATCH // length, 1))
        ):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence_row(*entry, length, pad_id) for entry in batch], schema
            )

    return map_text_chunks(docs, pack_partition, SEQUENCES_SCHEMA)


def pack_windows(
    documents: Iterable[Piece], length: int, max_open: int
) -> Iterator[Window]:
    """Pack documents into windows, yielding each window as soon as it is closed."""
    levels = FillLevelIndex(length)
    for piece in documents:
        while len(piece.ids) > length:
            head, piece = piece.cut(length)
            yield [head]
        # Copy so that a long document's buffer can be freed while its tail is held in an open window.
        yield from levels.place(piece._replace(ids=piece.ids.copy()))
        if levels.open >= max_open:
            yield from levels.closed_by_cutting()
            levels = FillLevelIndex(length)
    yield from levels.closed_by_cutting()


class FillLevelIndex:
    """Open windows indexed by fill level, with the sum-of-squares delta of adding or removing one at each level."""

    def __init__(self, length: int):
        self.length = length
        self.open = 0
        self._windows: list[list[Window]] = [[] for _ in range(length)]
        self._one_more = np.append(np.ones(length), 0)
        self._one_fewer = np.append(0, np.full(length, np.inf))

    def best_level(self, size: int) -> int:
        """Return the fill level of the best window for ``size`` tokens, or 0 for a new one. Ties go to the fullest."""
        max_level = self.length - size
        return max_level - int(
            np.argmin((self._one_fewer[: max_level + 1] + self._one_more[size:])[::-1])
        )

    def place(self, piece: Piece) -> list[Window]:
        """Add a piece, and return its window if that is now full."""
        old_level = self.best_level(len(piece.ids))
        new_level = old_level + len(piece.ids)
        window = []
        if old_level:
            window = self._windows[old_level].pop()
            self._recount(old_level, -1)
        window.append(piece)
        if new_level == self.length:
            return [window]
        self._windows[new_level].append(window)
        self._recount(new_level, 1)
        return []

    def closed_by_cutting(self) -> Iterator[Window]:
        """Flush the open windows, filling the fullest with pieces split from the emptiest."""
        pending = deque(window for windows in self._windows for window in windows)
        while pending:
            window = pending.pop()
            free_space = self.length - sum(len(piece.ids) for piece in window)
            while free_space and pending:
                head, tail = pending[0].pop().cut(free_space)
                window.append(head)
                free_space -= len(head.ids)
                if len(tail.ids):
                    pending[0].append(tail)
                elif not pending[0]:
                    pending.popleft()
            yield window

    def _recount(self, level: int, delta: int) -> None:
        self.open += delta
        count = len(self._windows[level])
        self._one_more[level] = 2 * count + 1
        self._one_fewer[level] = 1 - 2 * count if count else np.inf


def _tokenize_documents(
    chunks: Iterator[pa.RecordBatch], file: TokenizerFile, end_id: int
) -> Iterator[Piece]:
    """Yield each document as one piece. Only pre-tokens missing from the task's cache are tokenized."""
    tokenizer = None
    end_token = np.array([end_id], np.uint32)
    cache_keys = pa.array([], pa.large_string())
    cached_ids = pa.array([], pa.large_list(pa.uint32()))
    for chunk in chunks:
        tokenizer = tokenizer or file.load()
        pre_tokens, bounds = tokenizer.pre_tokens(chunk["text"])
        # Dictionary encoding orders values by first occurrence, so cached pre-tokens keep their indices.
        encoded = pc.dictionary_encode(pa.concat_arrays([cache_keys, pre_tokens]))
        new_ids = pa.array(
            tokenizer.encode(encoded.dictionary[len(cache_keys) :]), cached_ids.type
        )
        cached_ids = pa.concat_arrays([cached_ids, new_ids])
        tokens = cached_ids.take(encoded.indices[len(cache_keys) :])
        ids = tokens.values.to_numpy()
        offsets = tokens.offsets.to_numpy()[bounds].tolist()
        for doc_id, start, stop in zip(
            chunk["doc_id"].to_pylist(), offsets, offsets[1:], strict=False
        ):
            yield Piece(
                doc_id,
                stop - start + 1,
                0,
                np.concatenate([ids[start:stop], end_token]),
            )
        cache_limit = (
            REMEMBERED_PRE_TOKENS if encoded.dictionary.nbytes <= MAX_CACHE_BYTES else 0
        )
        cache_keys = encoded.dictionary[:cache_limit]
        cached_ids = cached_ids[:cache_limit]


def _build_sequence_row(
    sequence_id: int, window: Window, length: int, pad_id: int
) -> dict:
    ids = np.full(length, pad_id, "<u4")
    pieces = []
    n_tokens = 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
        n_tokens += len(piece.ids)
    stored_length = n_tokens if n_tokens.bit_count() == 1 else length
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": ids[:stored_length].tobytes(),
        "pieces": pieces,
    }
