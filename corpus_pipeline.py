"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous stage's output.

A stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except
the last return exactly the ``documents`` columns. Edge cases follow the ``kinfold.llm`` conventions: null and
empty texts pass every filter and are packed as a single end token, and empty input produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kinfold.llm.near_duplicates import remove_near_duplicates
from kinfold.llm.packing import pack_documents
from kinfold.llm.reports import WORD_TOKENIZER, fit_toxicity, read_table
from kinfold.llm.secrets import redact_secrets
from kinfold.llm.substrings import remove_repeated_passages
from kinfold.runtime import scratch_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return (
        fit_toxicity(spark, sf_dir).score(docs).filter("predicted = 0").select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return remove_near_duplicates(docs).select(*COLUMNS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that appear in an earlier document, and drop documents that become empty as a result."""
    return _recompute_n_chars(
        remove_repeated_passages(docs).filter("n_removed = 0 OR n_removed < n_words")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder."""
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2,048-token sequences, one per row."""
    return pack_documents(docs, WORD_TOKENIZER)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(*COLUMNS)
