"""Reports that run each operator on a table in a data directory and return compact, verifiable rows per input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_union,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from kinfold.llm import license_rules, secrets
from kinfold.llm.embedding_duplicates import mark_similar_vectors
from kinfold.llm.frames import text_or_empty
from kinfold.llm.licenses import find_licenses
from kinfold.llm.near_duplicates import mark_near_duplicates
from kinfold.llm.packing import pack_documents
from kinfold.llm.quality import apply_quality_rules
from kinfold.llm.segmentation import decode_pieces, encode_pieces
from kinfold.llm.substrings import remove_repeated_passages
from kinfold.llm.token_counts import count_tokens
from kinfold.llm.toxicity import ToxicityModel

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data: str, name: str = "documents") -> DataFrame:
    """Read ``<name>.parquet`` from the directory ``data``, on any file system that Spark supports."""
    return spark.read.parquet(f"{data}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_toxicity(spark: SparkSession, data: str) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``data``, excluding held-out labels."""
    return ToxicityModel.fit(
        read_table(spark, data),
        read_table(spark, data, "labels").filter(~is_held_out()),
    )


def packed_pieces(
    spark: SparkSession, data: str, *, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data), tokenizer).select(
        "sequence_id", "ids", inline("pieces")
    )
    checksum = expr(
        "crc32(substring(ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32"
    )
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.75 on 5-word shingles."""
    return mark_near_duplicates(read_table(spark, data)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def secret_spans(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest for the three base rules."""
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return secrets.find_secrets(read_table(spark, data)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def license_labels(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's licenses and match positions for the three base rules, including suppressed matches."""
    base_rule_ids = [
        license_rules.RULES.index(rule) for rule in license_rules.BASE_RULES
    ]
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return find_licenses(read_table(spark, data)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        concat_ws(",", sort_array(array_distinct(base_matches["label"]))).alias(
            "base_labels"
        ),
        concat_ws(
            ",", sort_array(array_union(base_matches["label"], "licenses"))
        ).alias("labels"),
        "score",
    )


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """Count the words removed per document for repeating an earlier document's 13-grams, with a digest of the rest."""
    single_spaced = trim(
        regexp_replace(text_or_empty(), r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " ")
    )
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return remove_repeated_passages(read_table(spark, data)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def piece_segmentations(
    spark: SparkSession, data: str, *, model: str = PIECE_TOKENIZER, n_best: int = 4
) -> DataFrame:
    """Return each document's n-best segmentations, and whether the best one decodes back to the original text."""
    round_trip = decode_pieces(col("ids"), model) == text_or_empty()
    return encode_pieces(read_table(spark, data), model, n_best=n_best).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        "score",
        "alternatives",
        round_trip.alias("round_trip"),
    )


def token_counts(
    spark: SparkSession,
    data: str,
    *,
    tokenizer: str = PIECE_TOKENIZER,
    limit: int = 4096,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    return count_tokens(read_table(spark, data), tokenizer).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def embedding_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each vector's link count and cluster, linking same-label vectors with cosine similarity >= 0.93."""
    marked = mark_similar_vectors(read_table(spark, data, "embeddings"))
    return marked.select("vec_id", "n_links", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's main quality metrics, a too-short-or-repetitive flag, and whether all rules passed."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = expr(
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed"
    )
    evaluated = apply_quality_rules(read_table(spark, data), report=metrics)
    return evaluated.select("doc_id", *metrics, base_failed, "kept")


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` documents."""
    scored = fit_toxicity(spark, data).score(read_table(spark, data))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
