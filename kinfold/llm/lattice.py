"""Batched subword lattices, with forward Viterbi for the best path and backward A* for n-best paths.

A node's Viterbi score is the highest score of any path from the start to that node. This makes it an exact
heuristic for a backward search, which yields complete paths in score order (Nagata, 1994).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from kinfold.llm.words import counts_to_offsets, to_utf8_buffers

# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_CODE_BITS = 21
_NO_CHARACTER = (1 << _CODE_BITS) - 1


@dataclass(frozen=True)
class PieceTrie:
    """A vocabulary trie where ``steps[i]`` packs the parent node and code point that lead to node ``i + 1``.

    ``scores`` has one entry per piece id, plus a trailing ``-inf`` sentinel for a missing piece.
    """

    steps: np.ndarray
    piece_at: np.ndarray
    scores: np.ndarray
    unknown_id: int
    byte_ids: tuple[int, ...]

    @classmethod
    def of(cls, model: sentencepiece.SentencePieceProcessor) -> PieceTrie:
        """Build a trie from a model. BPE scores are ranks, so they are converted to log-probabilities by Zipf's law."""
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        piece_scores = np.array(model.get_score(ids))
        if not _is_unigram(model):
            ranks = np.argsort(np.argsort(-piece_scores, kind="stable")) + 1
            piece_scores = -np.log(ranks * np.sum(1 / ranks))
        scores = np.full(len(model) + 1, -np.inf)
        scores[ids], scores[model.unk_id()] = (
            piece_scores,
            piece_scores.min() - _UNKNOWN_PENALTY,
        )

        transitions, terminal_nodes = {}, []
        for piece in model.id_to_piece(ids):
            node = 0
            for character in piece:
                node = transitions.setdefault(
                    node << _CODE_BITS | ord(character), len(transitions) + 1
                )
            terminal_nodes.append(node)
        piece_at = np.full(
            len(transitions) + 1, len(model), np.min_scalar_type(len(model))
        )
        piece_at[terminal_nodes] = ids
        byte_ids = tuple(
            filter(
                model.is_byte,
                model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]),
            )
        )
        return cls(
            np.array(list(transitions)), piece_at, scores, model.unk_id(), byte_ids
        )

    @property
    def no_piece(self) -> int:
        """The sentinel id that marks a missing edge."""
        return len(self.scores) - 1

    def spell_unknown(self, code_point: int) -> list[int]:
        """Encode an out-of-vocabulary character using byte fallback if available, otherwise as the unknown id."""
        return (
            [self.byte_ids[byte] for byte in chr(code_point).encode()]
            if self.byte_ids
            else [self.unknown_id]
        )


class Lattice:
    """Concatenated lattices for a batch of non-empty words. Each has a start node and a node after every character."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        self._trie, self._no_piece = trie, trie.no_piece
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            to_utf8_buffers(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self._codes = np.insert(
            code_points, counts_to_offsets(lengths), _NO_CHARACTER
        ).astype(np.int64)
        self._starts = counts_to_offsets(lengths + 1)[:-1]
        self._ends = self._starts + lengths
        self._edges = self._find_edges()
        self._best, second_best, self._last_length = self._viterbi(lengths)
        self.scores = self._best[self._ends]
        self.margins = self.scores - second_best[self._ends]

    def best_ids(self) -> pa.Array:
        """Return the token ids on each word's best path.

        ``scores`` holds the score of that path and ``margins`` its margin over the second-best path.
        """
        on_path = np.zeros(len(self._codes), dtype=bool)
        nodes = self._ends
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._last_length[nodes]
            nodes = nodes[self._last_length[nodes] > 0]
        nodes = np.flatnonzero(on_path)
        pieces = self._edges[self._last_length[nodes] - 1, nodes].astype(np.int32)

        is_unknown = pieces == self._trie.unknown_id
        unknown_codes = pc.dictionary_encode(self._codes[nodes[is_unknown]])
        fallback_ids = pa.array(
            map(self._trie.spell_unknown, unknown_codes.dictionary.to_pylist()),
            pa.list_(pa.int32()),
        )
        fallback_ids = fallback_ids.take(unknown_codes.indices)
        token_counts = np.ones(len(pieces), np.int64)
        token_counts[is_unknown] = fallback_ids.value_lengths().to_numpy()
        ids = np.repeat(pieces, token_counts)
        ids[np.repeat(is_unknown, token_counts)] = fallback_ids.flatten().to_numpy()
        piece_offsets = np.append(np.searchsorted(nodes, self._starts), len(nodes))
        return pa.ListArray.from_arrays(
            counts_to_offsets(token_counts)[piece_offsets], ids
        )

    def paths(self, words: Sequence[int]) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield ``(loss, token ids per word)`` for every path through a sequence of words, best first.

        Hypotheses are ranked by their accumulated score plus their node's Viterbi score, expressed as a loss
        relative to the best path. Ties are broken in LIFO order, so after branching the search proceeds
        directly to the start node.
        """
        tie_breaker = count(-1, -1)
        heap = [(0.0, 0, len(words) - 1, int(self._ends[words[-1]]), None)]
        while heap:
            loss, _, word_index, node, path = heapq.heappop(heap)
            if not self._last_length[node]:
                if not word_index:
                    yield loss, self._spell(path, len(words))
                    continue
                word_index, node = word_index - 1, int(
                    self._ends[words[word_index - 1]]
                )
            best_score = self._best.item(node)
            best_length = self._last_length.item(node)
            pieces = self._edges[:, node].tolist()
            for length, piece in enumerate(pieces, 1):
                if piece != self._no_piece and length != best_length:
                    extra_loss = best_score - (
                        self._best.item(node - length) + self._trie.scores.item(piece)
                    )
                    extended_path = word_index, node, piece, path
                    heapq.heappush(
                        heap,
                        (
                            loss + extra_loss,
                            next(tie_breaker),
                            word_index,
                            node - length,
                            extended_path,
                        ),
                    )
            heapq.heappush(
                heap,
                (
                    loss,
                    next(tie_breaker),
                    word_index,
                    node - best_length,
                    (word_index, node, pieces[best_length - 1], path),
                ),
            )

    def _spell(self, path: tuple | None, words: int) -> list[list[int]]:
        ids = [[] for _ in range(words)]
        while path:
            word_index, node, piece, path = path
            ids[word_index] += (
                self._trie.spell_unknown(self._codes[node])
                if piece == self._trie.unknown_id
                else [piece]
            )
        return ids

    def _find_edges(self) -> np.ndarray:
        """Return piece ids indexed by ``[length - 1, end node]``, traversing the trie from all positions at once."""
        trie, rows = self._trie, []
        nodes = np.flatnonzero(self._codes != _NO_CHARACTER)
        states = np.zeros(len(nodes), np.int64)
        while len(nodes) or not rows:
            states = pc.index_in(
                states << _CODE_BITS | self._codes[nodes], pa.array(trie.steps)
            )
            states = states.fill_null(-1).to_numpy().astype(np.int64) + 1
            rows.append(np.full(len(self._codes), trie.no_piece, trie.piece_at.dtype))
            rows[-1][nodes] = trie.piece_at[states]
            nodes = nodes[states > 0] + 1
            states = states[states > 0]
        rows[0][
            (rows[0] == trie.no_piece) & (self._codes != _NO_CHARACTER)
        ] = trie.unknown_id
        return np.array(rows)

    def _viterbi(
        self, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best and second-best path scores and the length of the last piece on its best path."""
        best = np.zeros(len(self._codes))
        second_best = np.full(len(self._codes), -np.inf)
        last_length = np.zeros(len(self._codes), np.int16)
        starts = self._starts
        for position in range(1, lengths.max(initial=0) + 1):
            starts = starts[lengths >= position]
            lengths = lengths[lengths >= position]
            nodes = starts + position
            word_indices = np.arange(len(starts))
            edge_scores = self._trie.scores[self._edges[:position, nodes]]
            path_scores = (
                best[nodes - np.arange(1, len(edge_scores) + 1)[:, None]] + edge_scores
            )
            best_edge = path_scores.argmax(axis=0)
            best[nodes], last_length[nodes] = (
                path_scores[best_edge, word_indices],
                best_edge + 1,
            )
            path_scores[best_edge, word_indices] = (
                second_best[nodes - best_edge - 1]
                + edge_scores[best_edge, word_indices]
            )
            second_best[nodes] = path_scores.max(axis=0)
        return best, second_best, last_length


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which SentencePiece supports only for unigram models."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except (RuntimeError, NotImplementedError):
        return False
    return True
