"""Test near-duplicate, repeated-passage and similar-vector detection against brute-force comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinfold.llm import reports, setsketch, sql
from kinfold.llm.embedding_duplicates import SpillForest, mark_similar_vectors
from kinfold.llm.near_duplicates import mark_near_duplicates, remove_near_duplicates
from kinfold.llm.substrings import remove_repeated_passages, find_repeated_factors
from tests.compare import assert_matches_sql
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_random_words,
    random_words,
)


def with_shuffled_ids(texts):
    joined = [
        text if text is None or isinstance(text, str) else " ".join(text)
        for text in texts
    ]
    ids = (np.random.default_rng(1).permutation(len(texts)) - 20) << 33
    return dict(zip(ids.tolist(), joined, strict=True))


def make_overlapping_sets(n_pairs, n_common, n_left_only, n_right_only):
    elements = np.random.default_rng(0).integers(
        2**63, size=(n_pairs, n_left_only + n_common + n_right_only), dtype=np.uint64
    )
    return elements[:, : n_left_only + n_common], elements[:, n_left_only:], elements


def sketches(sets):
    return setsketch.sketch_sets(sets.ravel(), np.full(len(sets), sets.shape[1]))


def vectors_at_cosine(rng, vectors, cosine):
    """Return unit vectors, each with the given cosine similarity to the corresponding row of ``vectors``."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * normalized).sum(axis=1, keepdims=True) * normalized
    return cosine * normalized + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


@pytest.fixture(scope="module")
def vector_rows():
    """Return random vectors, pairs on both sides of the threshold, a large near-duplicate cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 16))
    cluster = vectors_at_cosine(
        rng, np.tile(base[0], (200, 1)), rng.uniform(0.93, 1, size=(200, 1))
    )
    pairs = [
        vectors_at_cosine(rng, base[start : start + 40], cosine)
        for start, cosine in ((1, 0.9301), (41, 0.9299))
    ]
    vectors = np.vstack(
        [base, cluster, *pairs, np.tile(cluster[0], (30, 1)), base[100:102] * 3]
    ).tolist()
    invalid = [
        None,
        [0.0] * 16,
        [None, *vectors[0][1:]],
        [np.nan] * 16,
        [np.inf] * 16,
    ] * 2
    rows = [(vector, 1) for vector in vectors + invalid] + [
        (vectors[0], label) for label in (2, 2, None, None)
    ]
    return [
        (int(index) - 9, *row)
        for index, row in zip(rng.permutation(len(rows)), rows, strict=True)
    ]


@pytest.mark.parametrize("sizes", [(3, 1, 0), (30, 4, 6), (1500, 400, 100)])
def test_sketch_merge_collision_rate_and_jaccard_estimate(sizes):
    left, right, union = make_overlapping_sets(300, *sizes)
    np.testing.assert_array_equal(
        setsketch.merge(sketches(left), sketches(right)), sketches(union)
    )
    assert (sketches(left) == sketches(right)).mean() == pytest.approx(0.75, abs=0.01)
    counts = (np.full(300, side.shape[1]) for side in (left, right))
    likelihood = setsketch.JointLikelihood(sketches(left), sketches(right), *counts)
    assert np.sqrt(np.mean((likelihood.estimate() - 0.75) ** 2)) < 0.03
    assert likelihood.may_reach(0.75, 1e-6).all()
    assert not likelihood.may_reach(0.95, 1e-6).any()


def test_near_duplicates(spark, limits):
    base = random_words(0, 200)
    chain = [random_words(1, 100)]
    for step in range(12):
        chain.append(chain[-1][10:] + random_words(100 + step, 10))
    texts = with_shuffled_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *[base] * 30,
            *(replace_random_words(base, seed, 1 + seed % 9) for seed in range(90)),
            *chain,
            *(random_words(2, 40) + random_words(200 + seed, 12) for seed in range(40)),
            *(random_words(3, 44)[:length] for length in (44, 34)),
            *(random_words(4, 44)[:length] for length in (44, 33)),
            *("Short TEXT", "short\ntext", "short text here", "Élan", "élan"),
        ]
    )
    expected = brute_force.near_duplicates(texts)
    actual = collect_by_id(
        mark_near_duplicates(make_documents(spark, texts)),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert actual == {
        doc_id: (*result, result[1] == doc_id) for doc_id, result in expected.items()
    }


def test_near_duplicate_removal_preserves_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr("kinfold.operators.joins.BROADCAST_BYTES", 0)
    text = " ".join(random_words(0, 60))
    other_text = " ".join(random_words(1, 60))
    expected = [
        (1, text),
        (1, text),
        (None, text),
        (4, other_text),
        (5, None),
        (6, None),
        (7, ""),
        (8, ""),
    ]
    docs = make_documents(spark, [*expected, (2, text), (2, text), (3, f"{text} more")])
    actual = remove_near_duplicates(docs)
    assert actual.dtypes == docs.dtypes
    assert Counter((row.doc_id, row.text) for row in actual.collect()) == Counter(
        expected
    )


def test_repeated_passages(spark, limits):
    first = random_words(0, 60)
    second = random_words(1, 60)
    shared = random_words(2, 55)
    texts = with_shuffled_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *(
                first,
                second,
                first[:30] + second[30:],
                first[24:30] + second[30:37],
                first[5:18],
                first[40:52],
                second * 3,
            ),
            *(
                random_words(10 + seed, seed) + shared + random_words(99 - seed, 20)
                for seed in range(40)
            ),
            *(
                replace_random_words(random_words(3, 300), seed, 4)
                for seed in range(10)
            ),
            *(random_words(seed, 400, vocabulary=2) for seed in range(6)),
            *(["x"] * length for length in (12, 13, 40, 700)),
            random_words(4, 20) * 2,
        ]
    )
    words = {key: brute_force.split_words(text) for key, text in texts.items()}
    expected = brute_force.unrepeated_words(texts)
    for row in remove_repeated_passages(make_documents(spark, texts)).collect():
        doc_words, removed = words[row.doc_id], {
            position for span in row.removed for position in range(*span)
        }
        assert (
            brute_force.split_words(row.text)
            == expected[row.doc_id]
            == [w for i, w in enumerate(doc_words) if i not in removed]
        )
        assert (row.n_words, row.n_removed) == (len(doc_words), len(removed))
        assert removed or row.text == texts[row.doc_id]
    for doc_id, start, length, source_id, source_start in find_repeated_factors(
        make_documents(spark, texts)
    ).collect():
        assert source_id < doc_id and length >= 13
        assert (
            words[doc_id][start : start + length]
            == words[source_id][source_start : source_start + length]
        )


def test_passage_removal_preserves_remaining_whitespace(spark):
    texts = {
        1: "a b c",
        2: "x\ty\na  b c\n\nz ",
        3: " a b c z\tz",
        4: "y\ty a b c\n",
        5: " a b c ",
    }
    actual = collect_by_id(
        remove_repeated_passages(make_documents(spark, texts), min_words=3), "text"
    )
    assert actual == {1: "a b c", 2: "x\ty\nz ", 3: "z", 4: "y", 5: ""}


def test_similar_vectors(spark, vector_rows, limits):
    rows = [
        *vector_rows,
        (5000, [1e300, 1e300], 1),
        (5001, [1e-300, 1.1e-300], 1),
        (5002, [], 1),
    ]
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    )
    actual = mark_similar_vectors(df, SpillForest(leaf_size=40))
    assert collect_by_id(
        actual, "n_links", "component_id"
    ) == brute_force.similar_vectors(rows)


@pytest.mark.parametrize("population", [1000, 10**6])
def test_spill_forest_meets_recall_target(population):
    rng = np.random.default_rng(0)
    forest = SpillForest(miss=0.05)
    left = rng.normal(size=(1000, 64))
    leaf_assignments = (
        set(
            zip(
                *forest.leaves(
                    side, np.zeros(1000, np.int64), np.full(1000, population)
                ),
                strict=True,
            )
        )
        for side in (left, vectors_at_cosine(rng, left, 0.93))
    )
    assert len({row for row, _ in set.intersection(*leaf_assignments)}) >= 930


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "repeated_passages", "embedding_groups"]
)
def test_reports_match_sql_on_sample(spark, sample, name):
    assert_matches_sql(
        getattr(reports, name)(spark, sample.folder),
        getattr(sql, name.upper()),
        sample.folder,
    )


def test_embedding_report_matches_sql_on_similar_vectors(spark, vector_rows, tmp_path):
    ids, vectors, labels = zip(*vector_rows, strict=True)
    table = pa.table(
        {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": labels,
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_matches_sql(
        reports.embedding_groups(spark, tmp_path), sql.EMBEDDING_GROUPS, tmp_path
    )
