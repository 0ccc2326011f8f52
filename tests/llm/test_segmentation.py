"""Test n-best segmentation against exhaustive enumeration, against SentencePiece, and by round trip."""

import struct

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from kinfold.llm import reports
from kinfold.llm.lattice import PieceTrie
from kinfold.llm.segmentation import decode_pieces, encode_pieces, apply_edits
from kinfold.llm.tokenizing import TokenizerFile
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, make_documents

MODEL = reports.PIECE_TOKENIZER


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_proto=TokenizerFile.read(MODEL).content
    )


def n_best_segmentations(spark, texts, model, n):
    """Return each text's top ``n`` segmentations as ``(score, ids)``, best first."""
    encoded = encode_pieces(make_documents(spark, enumerate(texts)), model, n_best=n)
    alternatives = transform(
        "alternatives",
        lambda alt: F.struct(alt.score, apply_edits(col("ids"), alt.edits)),
    )
    results = collect_by_id(
        encoded.withColumn("others", alternatives), "score", "ids", "others"
    )
    return [
        [results[doc_id][:2], *map(tuple, results[doc_id][2])]
        for doc_id in range(len(texts))
    ]


def all_segmentations(text, vocab):
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        if text[:length] in vocab:
            yield from (
                [vocab[text[:length]], *rest]
                for rest in all_segmentations(text[length:], vocab)
            )


def build_unigram_model(scores):
    """Serialize a small unigram model field by field in the protocol buffer format."""

    def serialize_piece(piece, score, piece_type):
        body = (
            bytes([0x0A, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(body)]) + body

    special_tokens = (
        serialize_piece("<unk>", 0, 2)
        + serialize_piece("<s>", 0, 3)
        + serialize_piece("</s>", 0, 3)
    )
    return special_tokens + b"".join(
        serialize_piece(piece, score, 1) for piece, score in scores.items()
    )


def test_n_best_matches_exhaustive_search(spark, library, limits):
    texts = [
        "a",
        "hello",
        "in the end",
        "to to to",
        "aaaaaaa",
        "  x  y",
        "néé",
        "a b c d e f",
    ]
    scores = PieceTrie.of(library).scores
    vocab = {
        library.id_to_piece(int(piece_id)): int(piece_id)
        for piece_id in np.flatnonzero(np.isfinite(scores))
    }
    for text, actual in zip(
        texts, n_best_segmentations(spark, texts, MODEL, 5), strict=True
    ):
        path_scores = {
            tuple(path): scores[path].sum()
            for path in all_segmentations(library.normalize(text), vocab)
        }
        assert [score for score, _ in actual] == pytest.approx(
            sorted(path_scores.values(), reverse=True)[:5]
        )
        assert [path_scores.pop(tuple(path)) for _, path in actual] == pytest.approx(
            [score for score, _ in actual]
        )


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "▁b",
        "ab",
        "bc",
        "ca",
        "abc",
        "▁ab",
        "cab",
        "▁cab",
    ]
    scores = dict(
        zip(pieces, -np.random.default_rng(0).uniform(2, 6, len(pieces)), strict=True)
    )
    (tmp_path / "small.model").write_bytes(build_unigram_model(scores))
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "small.model")
    )
    texts = ["abc cab", " b  ca ", "abzc", "c"]
    for text, actual in zip(
        texts,
        n_best_segmentations(spark, texts, tmp_path / "small.model", 4),
        strict=True,
    ):
        assert [path for _, path in actual] == processor.nbest_encode(
            text, nbest_size=4
        )


def test_every_segmentation_decodes_to_input_text(spark, library):
    for text, actual in zip(
        EDGE_CASE_TEXTS,
        n_best_segmentations(spark, EDGE_CASE_TEXTS, MODEL, 3),
        strict=True,
    ):
        assert len({tuple(path) for _, path in actual}) == len(actual)
        assert {library.decode(path) for _, path in actual} == {
            (text or "").replace("▁", " ")
        }


def test_decoding_matches_sentencepiece(spark, library):
    rows = [
        library.encode(text or "", add_bos=True, add_eos=True)
        for text in EDGE_CASE_TEXTS
    ] + [[], [0], [272, 258, 272]]
    df = spark.createDataFrame(
        [*enumerate(rows), (-1, None), (-2, [272, 10**6, -1])],
        "number int, ids array<int>",
    )
    decoded = collect_by_id(
        df.withColumn("text", decode_pieces(col("ids"), MODEL)), "text"
    )
    assert decoded == dict(enumerate(map(library.decode, rows))) | {-1: None, -2: "the"}


def test_round_trip_on_sample(spark, sample, sample_texts):
    assert collect_by_id(
        reports.piece_segmentations(spark, sample.folder), "round_trip"
    ) == dict.fromkeys(sample_texts, True)
