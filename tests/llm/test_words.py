"""Tests for the helper functions that run inside Spark tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.llm.components import connected_components, merge_components
from kinfold.llm.tasks import (
    MAX_FAN_OUT,
    ShardRouter,
    pack_integers,
    text_chunks,
    unpack_integers,
)
from kinfold.llm.words import Words
from tests.llm import brute_force
from tests.llm.made_up import collect_by_id

texts = st.lists(
    st.lists(
        st.sampled_from([*"ab é\t\n\x00\x1c 🙂", "a" * 8, "a" * 31]), max_size=12
    ).map("".join)
)


@given(texts)
@settings(deadline=None, derandomize=True)
def test_ngram_hashes_match_iff_ngrams_match(documents):
    words = Words(pa.array(["skipped", *documents])[1:])
    expected = [brute_force.split_words(text) for text in documents]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == sum(expected, [])
    for size in (1, 2):
        ngrams = [
            ngram for tokens in expected for ngram in brute_force.windows(tokens, size)
        ]
        fingerprints = words.windows(size)[2].tolist()
        assert (
            len(set(ngrams))
            == len(set(fingerprints))
            == len(set(zip(ngrams, fingerprints, strict=True)))
        )


@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300))))
@settings(deadline=None, derandomize=True)
def test_pack_integers_round_trip(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    np.testing.assert_array_equal(unpack_integers(pack_integers(*columns), 2), columns)


def test_key_routes_to_same_shard_from_any_source():
    router = ShardRouter(fan_out=4, hops=3)

    def route_key(key, shard):
        for hop in range(router.hops):
            (shard,) = router.deal(np.array([key]), shard, hop)
        return shard

    destinations = [
        {route_key(key, source) for source in (0, 17, 63, 2**63 + 5)}
        for key in range(-300, 300)
    ]
    assert {len(shards) for shards in destinations} == {1}
    assert set().union(*destinations) == set(range(64))
    assert [
        ShardRouter.to(shards).hops for shards in (1, MAX_FAN_OUT, MAX_FAN_OUT + 1)
    ] == [1, 1, 2]


@given(texts, st.integers(1, 5))
@settings(deadline=None, derandomize=True)
def test_text_chunks_are_independent_of_batch_size(documents, batch_size):
    table = pa.table({"text": pa.array(documents, pa.utf8())})
    large_batch_chunks, small_batch_chunks = (
        [chunk["text"].to_pylist() for chunk in text_chunks(table.to_batches(size), 60)]
        for size in (1000, batch_size)
    )
    assert large_batch_chunks == small_batch_chunks
    assert sum(large_batch_chunks, []) == documents


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
@settings(deadline=None, derandomize=True)
def test_merge_components_matches_brute_force(edges):
    roots = merge_components(np.arange(20), *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == brute_force.connected_component_roots(
        range(20), edges
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = (np.random.default_rng(0).permutation(60) - 30).tolist()
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 200)),
        (7000, 7000),
    ]
    expected = brute_force.connected_component_roots(
        {endpoint for edge in edges for endpoint in edge}, edges
    )
    actual_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), len(expected)
    )
    assert collect_by_id(actual_df, "root") == {
        node: root for node, root in expected.items() if node != root
    }
