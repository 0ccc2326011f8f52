"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

Documents with identical sets are deduplicated first. The rest are hashed into one LSH bucket per band of their
SetSketch registers. Candidate pairs from a bucket are pruned using the sketch similarity estimate, then
verified on the full sets. Buckets are processed in two passes, so that a large cluster of near duplicates
does not generate a quadratic number of pairs:

1. every member is paired with the bucket's representative, its *leader*, which connects most of such a cluster;
2. only members that are still in different components are paired with each other, in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    xxhash64,
)

from kinfold.functions.arrays import (
    array_lengths,
    iter_index_pairs,
    run_starts,
    iter_slices,
    values,
)
from kinfold.llm.components import connected_components, merge_components
from kinfold.llm.frames import (
    compact,
    select_id_and_text,
    shard_count,
    temp_column_name,
)
from kinfold.llm.setsketch import REGISTERS, JointLikelihood, band_width, sketch_sets
from kinfold.llm.sieve import bloom_join
from kinfold.llm.tasks import group_by_shard, with_text_columns
from kinfold.llm.words import (
    Words,
    counts_to_offsets,
    concat_ranges,
    rolling_fingerprints,
    run_sums,
)
from kinfold.operators.joins import lookup
from kinfold.runtime import scratch_table, scratch_table_with_metrics

# Tuning constants that do not affect results. A tile pairs two blocks of one bucket's sketches.
BLOCK_SKETCHES = 512
SHARD_SKETCHES = 10_000
# Verification pairs two blocks of related documents. Each document adds at least MIN_SHINGLES to its block's size.
BLOCK_SHINGLES = 1 << 18
MIN_SHINGLES = 1 << 8
SHARD_SHINGLES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and the allowed false negative rate for a pair exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.75
    miss: float = 2e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss < 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def band_width(self) -> int:
        """Number of registers per LSH band."""
        return band_width(self.threshold, self.miss)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle is hashed whole."""
        words = Words(pc.ascii_lower(texts))
        shingle_size = self.shingle_words
        hashes = words.hashes()
        shingles = rolling_fingerprints(hashes, shingle_size)
        sets = []
        for start, count in zip(
            words.bounds.tolist(), words.counts.tolist(), strict=False
        ):
            if count >= shingle_size:
                sorted_shingles = np.sort(
                    shingles[start : start + count - shingle_size + 1]
                )
                sets.append(
                    sorted_shingles[
                        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                    ]
                )
            else:
                sets.append(
                    rolling_fingerprints(hashes[start : start + count], max(count, 1))
                )
        return sets


def mark_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept`` (true for that id).

    Texts are linked if the Jaccard similarity of their shingle sets, after ASCII lowercasing, is at least the
    threshold. A null text, or one without words, has an empty set and is never linked.
    """
    sketches, search = _prepare_search(docs, resemblance)
    result_col = temp_column_name()
    sizes = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    results = search.with_component(sizes, search.components())
    packed = results.select(
        "doc_id", struct("n_shingles", "component").alias(result_col)
    )
    component = col(result_col)["component"]
    columns = {"n_shingles": col(result_col)["n_shingles"], "component_id": component}
    marked = lookup(docs, packed, "doc_id", "left", unique=True)
    return marked.withColumns(
        columns | {"kept": col("doc_id").eqNullSafe(component)}
    ).drop(result_col)


def remove_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows ``mark_near_duplicates`` keeps, with no added columns. Only the ids to drop are joined back."""
    _, search = _prepare_search(docs, resemblance)
    return bloom_join(
        docs, search.components().selectExpr("id AS doc_id"), "doc_id", "anti"
    )


def _prepare_search(
    docs: DataFrame, resemblance: SimilarityConfig
) -> tuple[DataFrame, _NearDuplicateSearch]:
    """Materialize sketches for all documents with a non-null id, and return them with a search over them."""
    sketched = with_text_columns(
        select_id_and_text(docs).dropna(),
        lambda texts: _sketch_texts(texts, resemblance),
        "n_shingles bigint, digest binary, registers binary",
    )
    sketches, metrics = scratch_table_with_metrics(
        sketched.drop("text"), rows=F.count("*")
    )
    return sketches, _NearDuplicateSearch(
        select_id_and_text(docs),
        sketches.filter("n_shingles > 0"),
        metrics["rows"],
        resemblance,
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Near-duplicate search over at most ``count`` documents. ``sketches`` must exclude empty shingle sets."""

    texts: DataFrame
    sketches: DataFrame
    count: int
    resemblance: SimilarityConfig

    def components(self) -> DataFrame:
        """Return ``(id, root)`` for every document connected to one with a smaller id."""
        min_ids = self._save(
            self.sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        distinct_sketches = self._by_id(
            self.sketches, min_ids.select("doc_id"), "semi", unique=True
        )
        members = self._with_leaders(self._shared_buckets(distinct_sketches))
        blocks = self._blocks(members)
        texts = scratch_table(
            bloom_join(self.texts, blocks.select("doc_id"), "doc_id", "semi")
        )

        leader_edges = self._verify(self._leader_pairs(members, blocks), texts, blocks)
        initial_roots = connected_components(leader_edges, self.count)
        extra_edges = self._verify(
            self._open_pairs(self.with_component(members, initial_roots), blocks),
            texts,
            blocks,
        )
        roots = connected_components(
            initial_roots.toDF("a", "b").union(extra_edges), self.count
        )

        digest_roots = self.with_component(min_ids, roots).select("digest", "component")
        labelled = lookup(
            self.sketches.select("doc_id", "digest"), digest_roots, "digest"
        ).filter("component < doc_id")
        return labelled.groupBy(col("doc_id").alias("id")).agg(
            F.min("component").alias("root")
        )

    def with_component(self, df: DataFrame, roots: DataFrame) -> DataFrame:
        """Add the ``component`` of each ``doc_id``."""
        joined = self._by_id(df, roots.withColumnRenamed("id", "doc_id"), "left")
        return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")

    def _shared_buckets(self, distinct_sketches: DataFrame) -> DataFrame:
        """Return ``(bucket, band, doc_id, size)`` for LSH buckets with more than one member."""
        width = self.resemblance.band_width
        bands = distinct_sketches.withColumn(
            "band", explode(sequence(lit(0), lit(REGISTERS // width - 1)))
        )
        bucket = xxhash64(
            "band", substring("registers", 2 * width * col("band") + 1, 2 * width)
        )
        entries = bands.select(bucket.alias("bucket"), "band", "doc_id")
        shared = (
            entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        )
        return scratch_table(
            lookup(
                entries, compact(shared, self.count * (REGISTERS // width)), "bucket"
            )
        )

    def _with_leaders(self, members: DataFrame) -> DataFrame:
        """Add each bucket's ``leader``: the member with the largest total bucket size, likely near the original."""
        total_sizes = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
        leader = expr("min(struct(-company, doc_id)).doc_id AS leader")
        leaders = (
            self._by_id(members, compact(total_sizes, self.count))
            .groupBy("bucket")
            .agg(leader)
        )
        return scratch_table(
            lookup(members.drop("size"), compact(leaders, self.count), "bucket")
        )

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Assign each member's sketch to a size-bounded ``block`` that co-locates related documents.

        A text is shuffled once per block pair in which it is verified, rather than once per candidate pair.
        """
        min_leaders = members.groupBy("doc_id").agg(F.min("leader").alias("home"))
        member_sketches = self._by_id(
            self.sketches.drop("digest"), min_leaders, unique=True
        )
        weight = F.sum(greatest("n_shingles", lit(MIN_SHINGLES)))
        block_counts = member_sketches.groupBy("home").agg(
            ceil(weight / BLOCK_SHINGLES).alias("parts")
        )
        block = xxhash64("home", pmod(xxhash64("doc_id"), "parts")).alias("block")
        joined = lookup(member_sketches, block_counts, "home", rows=self.count)
        return scratch_table(joined.select("doc_id", "n_shingles", "registers", block))

    def _leader_pairs(self, members: DataFrame, blocks: DataFrame) -> DataFrame:
        """Generate member-leader candidate pairs, in tiles of one leader and a subset of its members."""
        pairs = members.filter("doc_id != leader").select("doc_id", "leader").distinct()
        tile_counts = pairs.groupBy("leader").agg(
            ceil(F.count("*") / BLOCK_SKETCHES).alias("parts")
        )
        tile = xxhash64("leader", pmod(xxhash64("doc_id"), "parts")).alias("tile")
        tiled = lookup(pairs, tile_counts, "leader", rows=self.count)
        tile_rows = tiled.select(
            tile, posexplode(array("leader", "doc_id")).alias("side", "doc_id")
        ).distinct()
        return self._plausible(
            tile_rows.withColumns({"component": col("side"), "band": lit(0)}), blocks
        )

    def _open_pairs(self, members: DataFrame, blocks: DataFrame) -> DataFrame:
        """Generate candidate pairs of non-leaders in a bucket that the first pass did not connect.

        The bucket's largest component gets non-negative block ids, which are never paired with each other. Other
        members get negative ids, and pairs within one of those blocks are compared in its tile with block 0.
        """
        non_leaders = members.filter("doc_id != leader")
        groups = non_leaders.groupBy("bucket", "component").count().groupBy("bucket")
        sizes = groups.agg(
            F.max(struct("count", "component")).alias("main"),
            F.sum("count").alias("total"),
        )
        layouts = sizes.filter("total > main.count").selectExpr(
            "bucket",
            "main.component AS main",
            f"ceil(main.count / {BLOCK_SKETCHES}) AS main_blocks",
            f"ceil((total - main.count) / {BLOCK_SKETCHES}) AS stray_blocks",
        )
        own_block = "if(component = main, pmod(xxhash64(doc_id), main_blocks), ~pmod(xxhash64(doc_id), stray_blocks))"
        other_blocks = "array_remove(sequence(-stray_blocks, if(own < 0, main_blocks, 0) - 1), own)"
        tile_rows = lookup(
            non_leaders, compact(layouts, self.count), "bucket"
        ).withColumn("own", expr(own_block))
        tile_rows = tile_rows.withColumn("other", explode(expr(other_blocks)))
        tile = xxhash64(
            "bucket", least("own", "other"), greatest("own", "other")
        ).alias("tile")
        side = expr("if(own = 0 OR other = 0, component, own) AS side")
        return self._plausible(
            tile_rows.select(tile, side, "doc_id", "component", "band"), blocks
        )

    def _plausible(self, tile_rows: DataFrame, blocks: DataFrame) -> DataFrame:
        """Return ``(cell, doc_id, partners)`` for the pairs in each tile that pass the sketch similarity filter."""
        tile_rows, metrics = scratch_table_with_metrics(
            compact(tile_rows, self.count), rows=F.count("*")
        )
        shards = shard_count(tile_rows, metrics["rows"], SHARD_SKETCHES)
        resemblance = self.resemblance
        tile_sketches = lookup(
            blocks, tile_rows, "doc_id", rows=metrics["rows"], unique=True
        )
        return group_by_shard(
            tile_sketches.withColumn("shard", _shard_id("tile", shards)), shards
        ).applyInArrow(
            lambda tiles: _find_candidate_pairs(tiles, resemblance),
            "cell bigint, doc_id bigint, partners array<bigint>",
        )

    def _verify(
        self, pairs: DataFrame, texts: DataFrame, blocks: DataFrame
    ) -> DataFrame:
        """Verify candidate pairs and return edges ``(a, b)`` with the same connectivity as the true matches."""
        candidates = pairs.groupBy("cell", "doc_id").agg(
            flatten(collect_list("partners")).alias("partners")
        )
        with_sizes = self._by_id(candidates, blocks.select("doc_id", "n_shingles"))
        candidates, metrics = scratch_table_with_metrics(
            compact(with_sizes, self.count), shingles=F.sum("n_shingles")
        )
        shards = shard_count(pairs, metrics["shingles"], SHARD_SHINGLES)
        resemblance = self.resemblance
        grouped = candidates.groupBy("doc_id", _shard_id("cell", shards).alias("shard"))
        joined = bloom_join(
            texts,
            grouped.agg(flatten(collect_list("partners")).alias("partners")),
            "doc_id",
        )
        return group_by_shard(joined, shards).applyInArrow(
            lambda rows: _verify_pairs(rows, resemblance), "a bigint, b bigint"
        )

    def _save(self, df: DataFrame) -> DataFrame:
        return scratch_table(compact(df, self.count))

    def _by_id(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        unique: bool = False,
    ) -> DataFrame:
        return lookup(df, lookup_df, "doc_id", how, rows=self.count, unique=unique)


def _shard_id(key: str, shards: int) -> Column:
    return pmod(xxhash64(key), lit(shards)).cast("int")


def _sketch_texts(texts: pa.Array, resemblance: SimilarityConfig) -> dict:
    sets = resemblance.shingle_sets(texts)
    sizes = np.array([len(shingles) for shingles in sets])
    registers = (
        sketch_sets(np.concatenate(sets[batch]), sizes[batch])
        for batch in iter_slices(len(sets), 128)
    )
    return {
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "registers": [row.tobytes() for rows in registers for row in rows],
    }


def _find_candidate_pairs(
    tile_rows: pa.Table, resemblance: SimilarityConfig
) -> pa.Table:
    """Pair the rows of a tile that differ in ``side`` and ``component``, unless they collided in an earlier band.

    A ``cell`` identifies a pair of blocks. Candidates are listed under the smaller id; the larger gets a row too.
    """
    tile_rows = tile_rows.sort_by([("tile", "ascending"), ("side", "ascending")])
    tile, side, component, band, doc_ids, sizes, block = (
        values(tile_rows, name)
        for name in (
            "tile",
            "side",
            "component",
            "band",
            "doc_id",
            "n_shingles",
            "block",
        )
    )
    registers = np.frombuffer(
        b"".join(tile_rows["registers"].to_pylist()), np.uint16
    ).reshape(-1, REGISTERS)
    width = resemblance.band_width
    bands = np.zeros((len(tile_rows), REGISTERS // width), np.uint64)
    for offset in range(width):
        bands = (
            bands * np.uint64(1_000_003)
            + registers[:, offset : bands.shape[1] * width : width]
        )

    candidates = [np.empty((2, 0), np.int64)]
    for left, right in iter_index_pairs(
        _run_ends(tile, side), _run_ends(tile), 1 << 13
    ):
        pairs = np.array([left, right])[:, component[left] != component[right]]
        left, right = pairs = pairs[
            :, (bands[pairs[0]] == bands[pairs[1]]).argmax(axis=1) >= band[pairs[0]]
        ]
        likelihood = JointLikelihood(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        candidates.append(
            pairs[:, likelihood.may_reach(resemblance.threshold, resemblance.miss)]
        )

    pairs = np.hstack(candidates)
    cell, (smaller, larger) = block[pairs].sum(axis=0), np.sort(doc_ids[pairs], axis=0)
    sources = pa.table({"cell": cell, "doc_id": smaller, "partners": larger}).group_by(
        ["cell", "doc_id"], False
    )
    targets = (
        pa.table({"cell": cell, "doc_id": larger})
        .group_by(["cell", "doc_id"], False)
        .aggregate([])
    )
    adjacency = sources.aggregate([("partners", "list")]).rename_columns(
        {"partners_list": "partners"}
    )
    return pa.concat_tables([adjacency, targets], promote_options="default")


def _run_ends(*keys: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's run of equal keys."""
    starts = run_starts(*keys)
    return np.append(np.flatnonzero(starts), len(starts))[np.cumsum(starts)]


def _verify_pairs(rows: pa.Table, resemblance: SimilarityConfig) -> pa.Table:
    """Check exact Jaccard similarity of pairs not yet connected; link each document to its component's minimum id."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    doc_ids = values(rows, "doc_id")
    sets = [
        shingles
        for batch in rows.to_batches(256)
        for shingles in resemblance.shingle_sets(batch["text"])
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    starts = counts_to_offsets(sizes)
    encoded = pc.dictionary_encode(np.concatenate(sets))
    codes = encoded.indices.to_numpy()
    in_set = np.zeros(len(encoded.dictionary), dtype=bool)
    numerator, denominator = (
        Fraction(resemblance.threshold).limit_denominator(10**6).as_integer_ratio()
    )

    roots = np.arange(len(rows))
    for source, targets in _iter_candidate_lists(rows, doc_ids):
        targets = targets[roots[targets] != roots[source]]
        if len(targets):
            source_codes = codes[starts[source] : starts[source + 1]]
            in_set[source_codes] = True
            overlap = run_sums(
                in_set[codes[concat_ranges(starts[targets], sizes[targets])]],
                counts_to_offsets(sizes[targets]),
            )
            in_set[source_codes] = False
            matches = targets[
                denominator * overlap
                >= numerator * (sizes[source] + sizes[targets] - overlap)
            ]
            roots = merge_components(roots, np.full(len(matches), source), matches)
    return pa.table({"a": doc_ids, "b": doc_ids[roots]})


def _iter_candidate_lists(
    rows: pa.Table, doc_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the row indices of its candidates, in small batches."""
    candidates = np.searchsorted(doc_ids, values(rows, "partners"))
    for source, targets in enumerate(
        np.split(candidates, np.cumsum(array_lengths(rows, "partners"))[:-1])
    ):
        yield from ((source, targets[batch]) for batch in iter_slices(len(targets), 64))
