"""Test pre-tokenization, token counts and packing against whole-text encoding by the tokenizer libraries."""

import json
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.llm import reports
from kinfold.llm.packing import FillLevelIndex, Piece, pack_windows, pack_documents
from kinfold.llm.token_counts import count_tokens
from kinfold.llm.tokenizing import TokenizerFile
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
)

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"  \n\r\t.,!|'*1aAsé▁Σ \u0085 　́\x00",
    "the",
    "'s",
    "<s>",
    "<|endoftext|>",
    "日本",
]
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(["the", *random_words(seed, 3 * seed)]) for seed in range(80)),
        ],
        -5,
    )
)


def piece(size, doc_id=0):
    return Piece(doc_id, size, 0, np.arange(size))


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pre_token_encoding_matches_whole_text_encoding(library_encoder, name):
    rng = np.random.default_rng(0)
    random_texts = (
        "".join(FRAGMENTS[i] for i in rng.integers(len(FRAGMENTS), size=n % 9))
        for n in range(20_000)
    )
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *random_texts,
        *(f"a{chr(c)}B {chr(c)}" for c in range(0x250)),
    ]
    tokenizer = TokenizerFile.read(name).load()
    pre_tokens, bounds = tokenizer.pre_tokens(pa.array(texts))
    ids = list(tokenizer.encode(pre_tokens))
    assert len(pre_tokens) > len(texts)
    assert [sum(ids[a:b], []) for a, b in zip(bounds, bounds[1:])] == list(
        map(library_encoder(name), texts)
    )


def test_unrecognized_tokenizer_falls_back_to_whole_texts():
    config = json.loads(TokenizerFile.read("byte_bpe_50k.json").content)
    config["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": True}
    tokenizer = TokenizerFile(".json", json.dumps(config).encode()).load()
    assert tokenizer.pre_tokens(pa.array(["a b c", "", "d e"]))[0].to_pylist() == [
        "a b c",
        "d e",
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts(spark, library_encoder, limits, name):
    encode = library_encoder(name)
    expected = {
        doc_id: (len((text or "").encode()), len(encode(text)))
        for doc_id, text in TEXTS.items()
    }
    assert (
        collect_by_id(
            count_tokens(make_documents(spark, TEXTS), name), "n_bytes", "n_tokens"
        )
        == expected
    )


def test_token_counts_on_sample(spark, sample, sample_texts, library_encoder):
    counts = dict(
        zip(
            sample_texts,
            map(
                len,
                map(library_encoder(reports.PIECE_TOKENIZER), sample_texts.values()),
            ),
        )
    )
    expected = {doc_id: (count, count > 4096) for doc_id, count in counts.items()}
    assert (
        collect_by_id(
            reports.token_counts(spark, sample.folder), "n_tokens", "over_limit"
        )
        == expected
    )


@given(st.lists(st.integers(1, 12), max_size=60))
@settings(deadline=None, derandomize=True)
def test_document_placement_minimizes_sum_of_squares(sizes):
    def simulate_placement(counts, level, size):
        return +Counter(
            {h: counts[h] - (h == level) + (h == level + size) for h in range(1, 12)}
        )

    levels, counts = FillLevelIndex(12), Counter()
    for size in sizes:
        candidates = [level for level in (0, *counts) if level + size <= 12]
        best = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(counts, level, size).values()),
                -level,
            ),
        )
        assert levels.best_level(size) == best
        assert len(levels.place(piece(size))) == (best + size == 12)
        counts = simulate_placement(counts, best, size)


@pytest.mark.parametrize("max_open", [5, 4096])
def test_splits_documents_that_cannot_share_a_window(max_open):
    windows = list(
        pack_windows((piece(70, doc_id) for doc_id in range(100)), 100, max_open)
    )
    fill_levels = [sum(len(part.ids) for part in window) for window in windows]
    assert sum(fill_levels) == 7000 and max(fill_levels) == 100
    assert sum(level < 100 for level in fill_levels) <= 100 // max_open


def test_rarely_splits_documents_that_fit_in_a_window():
    sizes = np.random.default_rng(0).geometric(1 / 60, size=5000).clip(max=256)
    assert sum(map(len, pack_windows(map(piece, sizes), 256, 4096))) < 1.03 * len(sizes)


def test_sequences_contain_every_token_exactly_once(spark, library_encoder, limits):
    encode = library_encoder(reports.WORD_TOKENIZER)
    pieces_by_doc = defaultdict(dict)
    sequences = pack_documents(
        make_documents(spark, TEXTS), reports.WORD_TOKENIZER, length=96, pad_id=7
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(row.n_tokens < 96 for row in sequences) <= 3
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        n_filled = 0
        for doc_id, start, length, _, offset in row.pieces:
            assert (
                offset == n_filled and length > 0 and start not in pieces_by_doc[doc_id]
            )
            pieces_by_doc[doc_id][start], n_filled = (
                ids[offset : offset + length],
                n_filled + length,
            )
        assert n_filled == row.n_tokens
        assert ids[n_filled:] == (
            [] if n_filled.bit_count() == 1 else [7] * (96 - n_filled)
        )
    rebuilt = {
        doc_id: sum((parts[start] for start in sorted(parts)), [])
        for doc_id, parts in pieces_by_doc.items()
    }
    assert rebuilt == {doc_id: [*encode(text), 1] for doc_id, text in TEXTS.items()}


def test_packed_pieces_on_sample(spark, sample, sample_texts, library_encoder):
    encode = library_encoder(reports.WORD_TOKENIZER)
    pieces = reports.packed_pieces(spark, sample.folder).collect()
    ids = {
        doc_id: np.array([*encode(text), 1], "<u4")
        for doc_id, text in sample_texts.items()
    }
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
        assert (
            row.doc_tokens == len(ids[row.doc_id]) and row.offset + row.length <= 2048
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in pieces) == total_tokens
    assert 2048 * len({row.sequence_id for row in pieces}) < 1.02 * total_tokens
