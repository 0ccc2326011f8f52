"""Encode texts into their n-best segmentations with a SentencePiece vocabulary, and decode ids back to text.

For a unigram model, the results match the ``sentencepiece`` library. The library has no n-best list for BPE
models, so their pieces are scored by rank. The best segmentation then decodes to the same text as the
library's greedy segmentation, but the pieces may differ.
"""

from __future__ import annotations

import os
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    unhex,
)

from kinfold.llm.lattice import Lattice, PieceTrie
from kinfold.llm.tasks import with_text_columns
from kinfold.llm.tokenizing import (
    SPACE_MARK,
    TokenizerFile,
    pieces_respect_word_boundaries,
)
from kinfold.llm.words import run_sums, from_utf8_buffers, to_utf8_buffers

SEGMENTATIONS_SCHEMA = (
    "ids array<int>, score double,"
    " alternatives array<struct<score double, edits array<struct<start int, end int, ids array<int>>>>>"
)

# A lattice uses about 100 bytes per character of a chunk's distinct words.
CHUNK_BYTES = 3 << 20


def encode_pieces(
    docs: DataFrame, model: str | os.PathLike, *, n_best: int = 4
) -> DataFrame:
    """Add the best segmentation's ``ids`` and ``score``, and up to ``n_best - 1`` ranked ``alternatives``.

    The columns follow ``SEGMENTATIONS_SCHEMA``. Each alternative is stored as ``edits`` that replace
    ``ids[start:end]``; use ``apply_edits`` to reconstruct its ids.
    Rows are encoded independently. An empty or null text has no ids, a score of 0 and no alternatives.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    processor = _load(model)
    if not pieces_respect_word_boundaries(processor):
        raise ValueError("the model has pieces that span words, which is not supported")
    trie = PieceTrie.of(processor)

    def encode(texts: pa.Array) -> dict:
        return _encode(
            pa.array(processor.normalize(texts.to_pylist()), pa.large_string()),
            trie,
            n_best,
        )

    return with_text_columns(
        docs, encode, SEGMENTATIONS_SCHEMA, chunk_bytes=CHUNK_BYTES
    )


def decode_pieces(ids: Column, model: str | os.PathLike) -> Column:
    """Decode an array of ids to text.

    Null input returns null, out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    processor = _load(model)
    hex_vocab = split(
        lit(
            ",".join(
                _piece_to_hex(processor, piece_id) for piece_id in range(len(processor))
            )
        ),
        ",",
    )
    hex_text = array_join(transform(ids, lambda piece_id: get(hex_vocab, piece_id)), "")
    if processor.normalize("a").startswith(SPACE_MARK):
        hex_text = regexp_replace(hex_text, r"\A_", "")
    return make_valid_utf8(
        unhex(replace(hex_text, lit("_"), lit(b" ".hex()))).cast("string")
    )


def apply_edits(ids: Column, edits: Column) -> Column:
    """Apply ``edits`` to ``ids`` to reconstruct an alternative segmentation."""

    def build_segment(edit: Column, index: Column) -> Column:
        prev_end = coalesce(get(edits, index - 1)["end"], lit(0))
        return concat(F.slice(ids, prev_end + 1, edit["start"] - prev_end), edit["ids"])

    suffix = F.slice(ids, coalesce(array_max(edits["end"]), lit(0)) + 1, size(ids))
    return concat(flatten(transform(edits, build_segment)), suffix)


def _load(model: str | os.PathLike) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_proto=TokenizerFile.read(model).content
    )


def _piece_to_hex(
    processor: sentencepiece.SentencePieceProcessor, piece_id: int
) -> str:
    """Hex-encode a piece's bytes, using ``_`` for each space marker."""
    if processor.is_byte(piece_id):
        return processor.id_to_piece(piece_id)[3:5]
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode().hex()
    return "_".join(
        part.encode().hex()
        for part in processor.id_to_piece(piece_id).split(SPACE_MARK)
    )


def _encode(normalized: pa.Array, trie: PieceTrie, n_best: int) -> dict:
    """Compute the n-best segmentations of normalized texts.

    Pieces never span words, so a text's lattice is a chain of word lattices, built once per distinct word.
    """
    words, bounds = _split_words(normalized)
    encoded = pc.dictionary_encode(words)
    lattice = Lattice(trie, encoded.dictionary)
    codes = encoded.indices.to_numpy()
    ids_by_word = lattice.best_ids().take(encoded.indices)
    ids = ids_by_word.values.to_numpy()
    offsets = ids_by_word.offsets.to_numpy()
    margins = lattice.margins[codes]
    scores = run_sums(lattice.scores[codes], bounds)

    alternatives = [[] for _ in scores]
    for row_alts, score, (start, stop) in zip(
        alternatives, scores, pairwise(bounds), strict=True
    ):
        if not (n_candidates := min(n_best - 1, stop - start)):
            continue
        # Only the words with the smallest margins matter: changing any other costs more than their second-best paths.
        candidates = start + np.sort(
            np.argpartition(margins[start:stop], n_candidates - 1)[:n_candidates]
        )
        spans = list(
            zip(
                offsets[candidates].tolist(),
                offsets[candidates + 1].tolist(),
                strict=True,
            )
        )
        for loss, path in islice(lattice.paths(codes[candidates]), 1, n_best):
            edits = [
                (a, b, new)
                for (a, b), new in zip(spans, path, strict=True)
                if new != ids[a:b].tolist()
            ]
            row_alts.append(
                (
                    score - loss,
                    [
                        (a - offsets[start], b - offsets[start], new)
                        for a, b, new in edits
                    ],
                )
            )
    return {
        "ids": pa.ListArray.from_arrays(offsets[bounds], ids),
        "score": scores,
        "alternatives": alternatives,
    }


def _split_words(normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each run of space markers, and return the flattened words and per-text offsets."""
    data, offsets = to_utf8_buffers(normalized)
    byte0, byte1, byte2 = SPACE_MARK.encode()
    is_marker = np.zeros(len(data) + 1, dtype=bool)
    is_marker[:-3] = (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
    is_split = is_marker.copy()
    is_split[3:] &= ~is_marker[:-3]
    is_split[offsets] = True
    split_points = np.flatnonzero(is_split)
    return from_utf8_buffers(data, split_points), np.searchsorted(split_points, offsets)
