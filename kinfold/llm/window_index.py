"""Index all word windows in a corpus to find the earlier documents that share windows with each passage.

Windows are sharded by fingerprint in packed payloads, at about nine bytes per window. Each hop deduplicates them:
the later document's copy becomes a *candidate* match (``leads``) and only the earlier is forwarded, avoiding hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kinfold.functions.arrays import run_starts, values
from kinfold.llm.tasks import (
    ShardRouter,
    group_by_shard,
    map_text_chunks,
    pack_integers,
    unpack_integers,
)
from kinfold.llm.words import Words, counts_to_offsets

# A candidate records the first and last window of a passage that were matched to an earlier source document.
_CANDIDATES_SCHEMA = pa.schema(
    (name, pa.int64()) for name in ("doc_id", "source_id", "first", "last")
)
_CANDIDATE_PAYLOADS_SCHEMA = pa.schema({"shard": pa.int32(), "leads": pa.binary()})
_WINDOW_PAYLOADS_SCHEMA = pa.schema(
    [
        *_CANDIDATE_PAYLOADS_SCHEMA,
        ("fingerprints", pa.binary()),
        ("places", pa.binary()),
    ]
)


@dataclass(frozen=True)
class WindowIndex:
    """Index of sliding windows of ``window`` words. A passage spans at most ``passage`` consecutive windows."""

    window: int
    passage: int
    routing: ShardRouter

    def leads(self, texts: DataFrame) -> DataFrame:
        """Return candidate matches as ``(doc_id, source_id, first, last)``.

        Every duplicate window is covered by a candidate whose source document contains it.
        """
        payloads_df = map_text_chunks(
            texts, self._index_chunks, from_arrow_schema(_WINDOW_PAYLOADS_SCHEMA)
        )
        for hop in range(1, self.routing.hops):
            payloads_df = self._at_shards(
                payloads_df, self._relay_windows, hop, _WINDOW_PAYLOADS_SCHEMA
            )
        # A passage's windows are spread across shards, so its partial candidates must be regrouped and merged.
        payloads_df = self._at_shards(
            payloads_df, self._search, 0, _CANDIDATE_PAYLOADS_SCHEMA
        )
        for hop in range(1, self.routing.hops):
            payloads_df = self._at_shards(
                payloads_df, self._relay_leads, hop, _CANDIDATE_PAYLOADS_SCHEMA
            )
        return self._at_shards(
            payloads_df,
            lambda payloads, *_: pa.table(
                [*self._gathered(payloads)], _CANDIDATES_SCHEMA.names
            ),
            0,
            _CANDIDATES_SCHEMA,
        )

    def _at_shards(
        self,
        payloads_df: DataFrame,
        process_shard: Callable[..., pa.Table],
        hop: int,
        schema: pa.Schema,
    ) -> DataFrame:
        return group_by_shard(payloads_df, self.routing.shards).applyInArrow(
            lambda key, payloads: process_shard(payloads, key[0].as_py(), hop),
            from_arrow_schema(schema),
        )

    def _index_chunks(
        self, chunks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            words = Words(chunk["text"])
            text_indices, window_starts, fingerprints = words.windows(self.window)
            windows = np.array(
                [
                    fingerprints.view(np.int64),
                    values(chunk, "doc_id")[text_indices],
                    window_starts - words.bounds[text_indices],
                ]
            )
            # The first-hop routing key also includes the window's byte length, which helps tell distinct windows apart.
            byte_offsets = counts_to_offsets(words.ends - words.starts)
            routing_keys = (
                windows[0]
                + byte_offsets[window_starts + self.window]
                - byte_offsets[window_starts]
            )
            empty_candidates = np.empty((4, 0), np.int64)
            yield from self._send_windows(
                windows, routing_keys, empty_candidates, int(fingerprints.sum()), 0
            ).to_batches()

    def _relay_windows(self, payloads: pa.Table, shard: int, hop: int) -> pa.Table:
        windows, candidates = _unpack_windows(payloads)
        return self._send_windows(windows, windows[0], candidates, shard, hop)

    def _search(self, payloads: pa.Table, shard: int, hop: int) -> pa.Table:
        return self._send_leads(self._settle(*_unpack_windows(payloads))[1], shard, hop)

    def _relay_leads(self, payloads: pa.Table, shard: int, hop: int) -> pa.Table:
        return self._send_leads(self._gathered(payloads), shard, hop)

    def _settle(
        self, windows: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate windows locally, keeping those of the earliest document for each fingerprint.

        Return the indices of the retained windows, and the candidates with the duplicates merged in.
        """
        fingerprints, doc_ids, positions = windows
        source_ids = min_rank_by_fingerprint(fingerprints, doc_ids)
        duplicate_indices = np.flatnonzero(source_ids < doc_ids)
        new_candidates = np.array(
            [
                column[duplicate_indices]
                for column in (doc_ids, source_ids, positions, positions)
            ]
        )
        return np.flatnonzero(source_ids == doc_ids), self._merged(
            np.hstack([candidates, new_candidates])
        )

    def _send_windows(
        self,
        windows: np.ndarray,
        routing_keys: np.ndarray,
        candidates: np.ndarray,
        sender: int,
        hop: int,
    ) -> pa.Table:
        retained_indices, candidates = self._settle(windows, candidates)
        windows_by_shard = self.routing.deal(
            routing_keys[retained_indices], sender, hop
        )
        candidates_by_shard = self.routing.deal(candidates[0], sender, hop)
        payloads = []
        for shard in sorted(windows_by_shard.keys() | candidates_by_shard.keys()):
            fingerprints, *locations = windows[
                :, retained_indices[windows_by_shard.get(shard, [])]
            ]
            candidate_bytes = candidates[
                :, candidates_by_shard.get(shard, [])
            ].T.tobytes()
            payloads.append(
                (
                    shard,
                    candidate_bytes,
                    fingerprints.tobytes(),
                    pack_integers(*locations),
                )
            )
        return _rows_to_table(payloads, _WINDOW_PAYLOADS_SCHEMA)

    def _send_leads(self, candidates: np.ndarray, sender: int, hop: int) -> pa.Table:
        candidates_by_shard = self.routing.deal(candidates[0], sender, hop)
        return _rows_to_table(
            [
                (shard, pack_integers(*candidates[:, indices]))
                for shard, indices in candidates_by_shard.items()
            ],
            _CANDIDATE_PAYLOADS_SCHEMA,
        )

    def _gathered(self, payloads: pa.Table) -> np.ndarray:
        return self._merged(
            np.hstack(
                [unpack_integers(packed.as_py(), 4) for packed in payloads["leads"]]
            )
        )

    def _merged(self, candidates: np.ndarray) -> np.ndarray:
        """Merge candidates into one per passage and source, sorted by document id."""
        doc_ids, source_ids, first, last = candidates[:, np.lexsort(candidates[2::-1])]
        starts = np.flatnonzero(run_starts(doc_ids, source_ids, first // self.passage))
        return np.array(
            [
                doc_ids[starts],
                source_ids[starts],
                first[starts],
                np.maximum.reduceat(last, starts),
            ]
        )


def min_rank_by_fingerprint(fingerprints: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return, for each entry, the minimum rank among entries with the same fingerprint."""
    order = np.argsort(fingerprints)
    starts = np.flatnonzero(run_starts(fingerprints[order]))
    min_ranks = np.empty_like(ranks)
    min_ranks[order] = np.repeat(
        np.minimum.reduceat(ranks[order], starts), np.diff(starts, append=len(order))
    )
    return min_ranks


def _unpack_windows(payloads: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    fingerprints, candidates = (
        np.frombuffer(b"".join(payloads[name].to_pylist()), np.int64)
        for name in ("fingerprints", "leads")
    )
    locations = np.hstack(
        [unpack_integers(packed.as_py(), 2) for packed in payloads["places"]]
    )
    return np.vstack([fingerprints, locations]), candidates.reshape(-1, 4).T


def _rows_to_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
