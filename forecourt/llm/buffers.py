"""Vectorised operations on Arrow byte buffers, so that tasks avoid per-word Python loops."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
READ_AHEAD_BYTES = 48 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
LETTERS_AND_DIGITS = bytes(byte for byte in range(128) if chr(byte).isalnum())
# Odd constant with well-mixed bits (2**64 divided by the golden ratio), used to combine hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Two-byte UTF-8 letters as integers: accented Latin, Greek, Cyrillic, Hebrew, Arabic and others.
_TWO_BYTE_LETTERS = np.array(
    [
        int.from_bytes(chr(code).encode())
        for code in range(0x80, 0x800)
        if chr(code).isalpha()
    ]
)


def prefetch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the batches unchanged, prefetching up to ``READ_AHEAD_BYTES`` from Spark.

    Unread input can overflow the worker's socket buffer. If output is pending at the same time,
    the connection may deadlock.
    """
    queue: deque[pa.RecordBatch] = deque()
    buffered_bytes = 0
    for batch in batches:
        queue.append(batch)
        buffered_bytes += batch.nbytes
        while buffered_bytes > READ_AHEAD_BYTES:
            buffered_bytes -= queue[0].nbytes
            yield queue.popleft()
    while queue:
        yield queue.popleft()


def with_text_column(
    packed_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``row.text`` as a zero-copy ``text`` column to batches from :func:`~forecourt.llm.frames.pack_columns`."""
    return (
        batch.append_column("text", batch["row"].field("text"))
        for batch in packed_batches
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices whose ``text`` exceeds ``max_bytes`` by at most the last row."""
    for batch in prefetch_batches(batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // max_bytes))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
    # The worker is reused across tasks and would otherwise retain this task's peak memory.
    pa.default_memory_pool().release_unused()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the per-text offsets. Nulls are treated as empty."""
    large_binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_table(members: Iterable[int]) -> np.ndarray:
    """Build a lookup table for :func:`translate` that maps the given bytes to 1 and all others to 0."""
    table = np.zeros(256, np.uint8)
    table[list(members)] = 1
    return table


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` without upcasting every byte to an index."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), np.uint8)


def tokens(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts and return the flattened tokens with per-text offsets.

    A token is a maximal run of bytes of the same non-zero class.
    """
    data, offsets = to_utf8_buffer(texts)
    byte_classes = translate(data, classes)
    bounds = _segment_boundaries(changes(byte_classes), offsets)
    is_token = byte_classes[bounds[:-1]] != 0
    runs = between(data, bounds).filter(is_token)
    return runs.dictionary_encode(), np.searchsorted(bounds[:-1][is_token], offsets)


def hashes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def fragments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into word-like fragments that a byte-level BPE tokenizer encodes independently.

    Splits occur before a space followed by a visible character, and between a one- or two-byte letter or digit
    and a non-alphanumeric ASCII character. The byte-level split pattern starts a new match at both positions,
    and its matches on one side do not depend on the other. Also returns the per-text offsets.
    """
    data, offsets = to_utf8_buffer(texts)
    is_alphanumeric = translate(data, byte_table(LETTERS_AND_DIGITS)).view(bool)
    is_visible = (
        translate(
            data, byte_table(set(range(0x21, 256)) - set(_UNICODE_SPACE_LEAD_BYTES))
        )
        .view(bool)
        .copy()
    )
    is_visible[offsets[offsets < len(data)]] = False
    is_start = np.zeros(len(data), bool)
    is_start[:-1] = (data[:-1] == 0x20) & is_visible[1:]
    is_delimiter = ~is_alphanumeric & (data < 0x80)
    is_start[1:] |= is_delimiter[1:] & is_alphanumeric[:-1]
    pair_starts = np.flatnonzero(is_delimiter[2:] & (data[1:-1] >= 0x80))
    is_start[pair_starts + 2] |= np.isin(
        data[pair_starts].astype(np.int64) << 8 | data[pair_starts + 1],
        _TWO_BYTE_LETTERS,
    )
    bounds = _segment_boundaries(is_start, offsets)
    return between(data, bounds).view(
        pa.large_string()
    ).dictionary_encode(), np.searchsorted(bounds, offsets)


def _segment_boundaries(is_start: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.append(is_start, True)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def between(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the byte slices between consecutive bounds as a zero-copy binary array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from the previous one. The first is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into its values and per-list offsets."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
