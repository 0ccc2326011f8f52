"""Deduplicate vectors, so that a large group of duplicates costs no more than one vector."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, first

from kinfold.functions.vectors import fingerprint
from kinfold.operators.joins import is_broadcast, lookup
from kinfold.runtime import checkpoint, checkpoint_and_count, checkpoint_with_metrics


@dataclass(frozen=True)
class DeduplicatedVectors:
    """``originals`` ``(id, n, vec)`` holds the ``count`` distinct vectors, each keyed by its smallest id.

    ``members`` ``(id, original)`` maps every id to that smallest id.
    """

    originals: DataFrame
    members: DataFrame
    count: int


def deduplicate_vectors(points: DataFrame) -> DeduplicatedVectors:
    """Group points by vector. Duplicates are pre-aggregated in each partition before the shuffle."""
    hashed = _with_fingerprint(points)
    aggregates = (
        F.min("id").alias("original"),
        F.count("*").alias("n"),
        first("vec").alias("vec"),
    )
    groups, count = checkpoint_and_count(hashed.groupBy("high", "low").agg(*aggregates))
    members = lookup(
        hashed.drop("vec"),
        groups.select("high", "low", "original"),
        ["high", "low"],
        rows=count,
    )
    return DeduplicatedVectors(
        groups.selectExpr("original AS id", "n", "vec"),
        checkpoint(members.select("id", "original")),
        count,
    )


def deduplicate_vectors_low_shuffle(points: DataFrame) -> DeduplicatedVectors:
    """Like ``deduplicate_vectors``, for input that is cheap to re-read. Only duplicated vectors are shuffled and stored."""
    hashed = _with_fingerprint(points)
    keys = ["high", "low"]
    is_duplicate = col("count") > 1
    groups, metrics = checkpoint_with_metrics(
        hashed.groupBy(keys).count(), count=F.count("*"), copied=count_if(is_duplicate)
    )
    duplicate_keys = groups.filter(is_duplicate).select(keys)
    if not is_broadcast(duplicate_keys, metrics["copied"]):
        return deduplicate_vectors(points)
    duplicates, unique = (
        lookup(hashed, duplicate_keys, keys, how, rows=metrics["copied"])
        for how in ("semi", "anti")
    )
    deduped = deduplicate_vectors(duplicates)
    originals = unique.selectExpr("id", "1L AS n", "vec").union(deduped.originals)
    return DeduplicatedVectors(
        originals,
        unique.selectExpr("id", "id AS original").union(deduped.members),
        metrics["count"],
    )


def _with_fingerprint(points: DataFrame) -> DataFrame:
    return points.select("id", "vec", fingerprint("vec").alias("mark")).select(
        "id", "vec", "mark.*"
    )
