"""Test every operator and pipeline stage on nulls, duplicate rows, conflicting column names and empty input."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import inline, lit

import corpus_pipeline
from kinfold.llm import reports
from kinfold.llm.embedding_duplicates import mark_similar_vectors
from kinfold.llm.licenses import find_licenses
from kinfold.llm.near_duplicates import mark_near_duplicates
from kinfold.llm.packing import pack_documents
from kinfold.llm.quality import apply_quality_rules
from kinfold.llm.secrets import redact_secrets
from kinfold.llm.segmentation import encode_pieces
from kinfold.llm.substrings import remove_repeated_passages
from kinfold.llm.token_counts import count_tokens
from kinfold.llm.toxicity import ToxicityModel
from kinfold.runtime import scratch_table
from tests.llm import brute_force
from tests.llm.made_up import collect_by_id, make_documents, random_words

TEXT = " ".join(random_words(0, 40))
OTHER = " ".join(random_words(1, 40))
ROWS = [(1, TEXT), (2, TEXT)] * 2 + [
    (None, TEXT),
    (None, None),
    (3, None),
    (4, ""),
    (5, OTHER),
    (5, "x"),
]
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "ids",
    "n_words",
    "secrets",
    "shard",
    "root",
    "id",
    "first",
    "fold",
    "toxic",
    "_salt",
)

OPERATORS = {
    "near_duplicates": mark_near_duplicates,
    "secrets": redact_secrets,
    "licenses": find_licenses,
    "passages": remove_repeated_passages,
    "segmentation": lambda docs: encode_pieces(docs, reports.PIECE_TOKENIZER),
    "quality": apply_quality_rules,
    "toxicity": lambda docs: ToxicityModel.fit(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    ).score(docs),
    "counts": lambda docs: count_tokens(docs, reports.PIECE_TOKENIZER),
    "packing": lambda docs: pack_documents(docs, reports.WORD_TOKENIZER)
    .select(inline("pieces"))
    .filter("start = 0"),
}


def with_extra_columns(df):
    return df.withColumns({name: lit("mine") for name in (*CONFLICTING_COLUMNS, "a.b")})


@pytest.mark.parametrize(
    "rows", [ROWS, [], [(1, None), (2, " ")]], ids=["odd", "empty", "wordless"]
)
@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_one_result_per_input_row(spark, name, rows):
    result = OPERATORS[name](with_extra_columns(make_documents(spark, rows)))
    actual = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    if name not in ("counts", "packing"):
        assert all(row.shard == row.root == row["a.b"] == "mine" for row in actual)
    if name == "near_duplicates":
        assert all(row.kept == (row.doc_id != 2 or row.text != TEXT) for row in actual)
    if name == "passages":
        assert [row.n_removed for row in actual if row.n_removed] == [40, 40] * (
            rows is ROWS
        )


@pytest.mark.parametrize("count", [6, 0])
def test_vector_similarity_handles_edge_case_rows(spark, count):
    rows = (
        [(1, [1.0, 2.0], 0)] * 2
        + [(2, [2.0, 4.0], 0)] * 2
        + [(None, [1.0, 2.0], 0), (3, None, None)]
    )
    expected = (
        [(1, 1, 1, True)] * 2
        + [(2, 1, 1, False)] * 2
        + [(None, 0, None, True), (3, 0, 3, True)]
    )
    df = with_extra_columns(
        spark.createDataFrame(
            rows[:count], "vec_id bigint, embedding array<float>, label int"
        )
    )
    actual = (
        mark_similar_vectors(df)
        .select("vec_id", "n_links", "component_id", "kept")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(expected[:count])


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_rows(spark, sample, rows):
    null_columns = (
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    )
    docs = make_documents(spark, rows).selectExpr("*", *null_columns)
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = scratch_table(stage(spark, with_extra_columns(docs), sample.folder))
    packed = docs.select(inline("pieces")).filter("start = 0").collect()
    assert Counter(row.doc_id for row in packed) == Counter(
        doc_id for doc_id, _ in rows if doc_id != 2
    )


def test_pipeline_output_matches_reference(
    spark, sample, sample_texts, library_encoder
):
    is_toxic = collect_by_id(reports.toxicity_scores(spark, sample.folder), "predicted")
    texts = {
        doc_id: text for doc_id, text in sample_texts.items() if not is_toxic[doc_id]
    }
    texts = {
        root: texts[root] for _, root in brute_force.near_duplicates(texts).values()
    }
    encode = library_encoder(reports.WORD_TOKENIZER)
    expected = {}
    for doc_id, words in brute_force.unrepeated_words(texts).items():
        text = " ".join(words)
        for end, start in sorted(
            {span[2:] for span in brute_force.find_base_secrets(text)}, reverse=True
        ):
            text = f"{text[:start]}[REDACTED]{text[end:]}"
        expected |= {doc_id: [*encode(text), 1]} if words else {}

    actual = {}
    for row in corpus_pipeline.run(spark, sample.folder).collect():
        for doc_id, start, length, doc_tokens, offset in row.pieces:
            ids = actual.setdefault(doc_id, [None] * doc_tokens)
            ids[start : start + length] = np.frombuffer(
                row.ids, "<u4", length, 4 * offset
            ).tolist()
    assert actual == expected
    assert len(actual) < len(sample_texts)
