"""Test the Bloom filter join, which avoids shuffling unmatched documents, against a regular join."""

from collections import Counter

import pytest

from kinfold.llm.sieve import bloom_join, split_by_bloom_filter


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    ("broadcast_bytes", "filter_words"), [(1 << 20, 64), (0, 64), (0, 2), (0, 1)]
)
def test_every_join_strategy_matches_regular_join(
    spark, monkeypatch, how, broadcast_bytes, filter_words
):
    monkeypatch.setattr("kinfold.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("kinfold.llm.sieve.FILTER_WORDS", filter_words)
    docs = spark.range(-100, 300).selectExpr(
        "int(nullif(id % 250, 5)) AS doc_id", "string(id) AS `a.text`"
    )
    lookup_df = spark.range(-70, 260, 7).selectExpr(
        "nullif(id, 14) AS doc_id", "array(id) AS found"
    )
    actual = bloom_join(docs, lookup_df, "doc_id", how)
    expected = docs.join(lookup_df, "doc_id", how)
    assert actual.dtypes == expected.dtypes
    assert Counter(map(str, actual.collect())) == Counter(map(str, expected.collect()))


def test_bloom_filter_has_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 25), "id", words=1000
    )
    assert unmatched_df.filter("id % 25 = 0").isEmpty()
    assert 4000 <= candidates_df.count() < 5000
