"""Pre-tokenisation with the byte-level BPE split pattern, vectorised over the bytes of an Arrow batch."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from forecourt.llm import buffers

# Each match of this pattern is a word. BPE merges never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SPACE = 1
_CLASSES = {_SPACE: r"\s+", 2: r"\p{L}", 3: r"\p{N}"}


class WordSplitter(NamedTuple):
    """Matcher for ``SPLIT_PATTERN``. ``code_points`` holds range starts, and ``kinds`` their character classes."""

    code_points: np.ndarray
    kinds: np.ndarray

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of words and the offsets delimiting each text's words.

        A word is a run of one character class. The last whitespace character before a word is split from its run,
        and prefixed to that word if it is a plain space. A contraction that starts a word becomes a separate word.
        """
        data, offsets = buffers.to_utf8_buffer(texts)
        char_classes = self._kinds_of(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[offsets] = True
        is_word_start = is_text_boundary | np.append(
            buffers.changes(char_classes), True
        )

        precedes_word = (
            (char_classes[:-1] == _SPACE)
            & is_word_start[1:-1]
            & ~is_text_boundary[1:-1]
        )
        is_prefix_space = precedes_word & (data[:-1] == ord(" "))
        is_word_start[1:-1] &= ~is_prefix_space
        is_word_start[:-2] |= is_prefix_space
        whitespace_starts = np.flatnonzero(precedes_word & ~is_prefix_space)
        while (is_continuation_byte := data[whitespace_starts] & 0xC0 == 0x80).any():
            whitespace_starts -= is_continuation_byte
        is_word_start[whitespace_starts] = True

        apostrophes = np.flatnonzero(data == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes[is_word_start[apostrophes]]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        word_offsets = np.flatnonzero(is_word_start)
        return buffers.between(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Map each UTF-8 byte to the class of the character it belongs to."""

        def classify(codes: np.ndarray) -> np.ndarray:
            return self.kinds[np.searchsorted(self.code_points, codes, "right") - 1]

        char_classes = buffers.translate(data, classify(np.arange(256))).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        codes = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = np.repeat(
            classify(codes), 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
        return char_classes


@cache
def tiktoken_splitter() -> WordSplitter:
    """Build a splitter from tiktoken's character classes, since these vary with each library's Unicode version."""
    char_classes = np.zeros(0x110000, np.uint8)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    characters = (
        np.arange(len(char_classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    for char_class, pattern in _CLASSES.items():
        encoding = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[
            np.frombuffer(
                bytes(encoding.encode_ordinary(characters))
                .decode()
                .encode("utf-32-le"),
                "<u4",
            )
        ] = char_class
    code_points = np.flatnonzero(buffers.changes(char_classes))
    return WordSplitter(code_points, char_classes[code_points])
