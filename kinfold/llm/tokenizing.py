"""A common interface for public tokenizers: split texts into pre-tokens and encode each distinct one separately.

A pre-token is a substring whose tokens do not depend on its context, so a text's tokens are the
concatenated tokens of its pre-tokens. Skipping a split is always safe. If no safe split is known
for a tokenizer, each whole text is treated as a single pre-token.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from kinfold.functions.arrays import iter_slices
from kinfold.llm.words import Words, from_utf8_buffers, to_utf8_buffers

# The marker that SentencePiece uses to represent a space.
SPACE_MARK = "▁"

_STRINGS_PER_CALL = 256
_END_MARKS = ".,;:!?#$%&*"

# Normalizers in the tokenizers library that process each word independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Pre-tokenizers in that library that drop whitespace and separate letters from punctuation.
_WHITESPACE_DROPPING_STEPS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_SUPPORTED_TRAILING_STEPS = ([], [("ByteLevel", False)])

# Byte-level vocabularies map bytes that are not printable Latin-1 characters to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_UNPRINTABLE_TO_CODE_POINT = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE)}


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``.json`` or ``.model`` file, serialized with tasks so executors need no local copy."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | os.PathLike) -> TokenizerFile:
        """Read a local file, resolving a bare file name against ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if os.path.dirname(path)
            else Path(os.environ.get("TOKENIZER_DIR", ""), path)
        )
        if file.suffix not in (".json", ".model"):
            raise ValueError(
                f"expected a tokenizers .json or a SentencePiece .model file, not {file}"
            )
        return cls(file.suffix, file.read_bytes())

    def load(self) -> JsonTokenizer | SentencePieceTokenizer:
        """Load the tokenizer. It does not add special tokens, truncate or pad."""
        return (
            JsonTokenizer(self.content)
            if self.suffix == ".json"
            else SentencePieceTokenizer(self.content)
        )


class JsonTokenizer:
    """A tokenizer backed by the ``tokenizers`` library."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        normalizers = _get_step_configs(self._library.normalizer, "normalizers")
        first, *trailing = _get_step_configs(
            self._library.pre_tokenizer, "pretokenizers"
        ) or [{"type": None}]
        added_tokens = self._library.get_added_tokens_decoder().values()
        can_split = [
            (step["type"], step.get("add_prefix_space")) for step in trailing
        ] in _SUPPORTED_TRAILING_STEPS and not any(
            token.rstrip
            or token.content.isalpha()
            or re.search(rf"[\s{_END_MARKS}]", token.content)
            for token in added_tokens
        )
        self._lowers = {"type": "Lowercase"} in normalizers
        self._spells_bytes = bool(trailing)
        self._drops_blanks = (
            can_split
            and first in _WHITESPACE_DROPPING_STEPS
            and all(s in _WORDWISE_NORMALIZERS for s in normalizers)
        )
        self._starts_at_spaces = (
            can_split
            and not normalizers
            and first["type"] == "ByteLevel"
            and first["use_regex"]
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all texts and the per-text offsets."""
        if self._drops_blanks:
            words = Words(texts)
            data, offsets = to_utf8_buffers(words.strings())
            is_split = np.zeros(len(data) + 1, dtype=bool)
            is_split[1:-1] = ((data[:-1] | 0x20) - ord("a") < 26) & np.isin(
                range(256), [*_END_MARKS.encode()]
            )[data[1:]]
            is_split[offsets] = True
            split_points = np.flatnonzero(is_split)
            return from_utf8_buffers(data, split_points), np.searchsorted(
                split_points, offsets[words.bounds]
            )
        data, offsets = to_utf8_buffers(texts)
        spaces = (
            _spaces_after_words(data, offsets)
            if self._starts_at_spaces
            else offsets[:0]
        )
        split_points = np.sort(np.concatenate([np.unique(offsets), spaces]))
        return from_utf8_buffers(data, split_points), np.searchsorted(
            split_points, offsets
        )

    def encode(self, pre_tokens: pa.Array) -> Iterator[list[int]]:
        """Yield the token ids of each pre-token."""
        tokenize_word = self._library.model.tokenize
        # Normalization and pre-tokenization dominate the runtime but barely affect words made of Latin-1 letters.
        is_word = pc.match_substring_regex(pre_tokens, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$").to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & self._drops_blanks
        for batch in iter_slices(len(pre_tokens), _STRINGS_PER_CALL):
            fallback_strings = pre_tokens[batch].filter(~is_word[batch]).to_pylist()
            encodings = iter(
                self._library.encode_batch_fast(
                    fallback_strings, add_special_tokens=False
                )
            )
            for string, fast_path in zip(
                pre_tokens[batch].to_pylist(), is_word[batch].tolist(), strict=True
            ):
                yield (
                    [token.id for token in tokenize_word(self._prepared(string))]
                    if fast_path
                    else next(encodings).ids
                )

    def _prepared(self, word: str) -> str:
        word = word.lower() if self._lowers else word
        if word.isascii() or not self._spells_bytes:
            return word
        return word.encode().decode("latin-1").translate(_UNPRINTABLE_TO_CODE_POINT)


class SentencePieceTokenizer:
    """A tokenizer backed by the ``sentencepiece`` library."""

    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        adds_prefix_space = self._library.normalize("a") == f"{SPACE_MARK}a"
        self._starts_at_spaces = adds_prefix_space and pieces_respect_word_boundaries(
            self._library
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all texts and the per-text offsets.

        The space at each split point is dropped because the library prepends one to every input.
        """
        data, offsets = to_utf8_buffers(texts)
        spaces = (
            _spaces_after_words(data, offsets)
            if self._starts_at_spaces
            else offsets[:0]
        )
        split_points = np.sort(np.concatenate([np.unique(offsets), spaces]))
        strings = from_utf8_buffers(
            np.delete(data, spaces),
            split_points - np.searchsorted(spaces, split_points),
        )
        return strings, np.searchsorted(split_points, offsets)

    def encode(self, pre_tokens: pa.Array) -> Iterator[list[int]]:
        """Yield the token ids of each pre-token."""
        for batch in iter_slices(len(pre_tokens), _STRINGS_PER_CALL):
            yield from self._library.encode(
                pre_tokens[batch].to_pylist(), num_threads=1
            )


def pieces_respect_word_boundaries(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Return True if no piece in the model has a space marker after a non-space character."""
    return not any(
        SPACE_MARK in piece.lstrip(SPACE_MARK)
        for piece in model.id_to_piece(list(range(len(model))))
    )


def _spaces_after_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of interior spaces that follow a character known not to be whitespace or a space marker."""
    mask = data == 0x20
    mask[1:] &= data[:-1] > 0x20
    # Non-ASCII whitespace and the space marker have UTF-8 lead byte C2 (two-byte) or E1 to E3 (three-byte).
    mask[2:] &= data[:-2] != 0xC2
    mask[3:] &= data[:-3] - np.uint8(0xE1) > 0xE3 - 0xE1
    mask[offsets[offsets < len(data)]] = False
    mask[offsets[offsets > 0] - 1] = False
    return np.flatnonzero(mask)


def _get_step_configs(component: object, key: str) -> list[dict]:
    """Return the config of each step in a normalizer or pre-tokenizer."""
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get(key, [config])
