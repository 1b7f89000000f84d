"""Vectorised word splitting and hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process text in chunks of this size to bound memory use and improve CPU cache locality.
SLICE_BYTES = 1 << 20

SPACE = ord(" ")
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """Ragged array with one row per text: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_sizes(values: np.ndarray, sizes: np.ndarray) -> Ragged:
        return Ragged(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @staticmethod
    def from_arrow(lists: pa.Array | pa.ChunkedArray) -> Ragged:
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return Ragged.of_sizes(pc.list_flatten(lists).to_numpy(), sizes)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.offsets[text] : self.offsets[text + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> Ragged:
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[indices], sizes)], sizes
        )

    def as_sets(self) -> Ragged:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for i in range(len(self)):
            sorted_rows[i].sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        unique_idx = np.flatnonzero(is_first[:-1])
        return Ragged(
            sorted_rows.values[unique_idx], np.searchsorted(unique_idx, self.offsets)
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch of texts, with offsets grouping them by text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> Ragged:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        return Ragged(_hash_spans(self.data, self.starts, lengths), self.offsets)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = np.cumsum(sizes) - sizes
    return np.repeat(starts - offsets, sizes) + np.arange(sizes.sum())


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the hash of the next word."""
    return mix64(prefix_hashes * _GOLDEN_GAMMA + next_hashes)


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or -1 if not found."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice a batch into chunks of about ``max_bytes`` without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text. Null is treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def split_on_space(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    return _split(texts, string.whitespace, wide_punctuation=False)


def split_on_punctuation(texts: pa.Array) -> Words:
    """Lowercase texts in any script and split them on whitespace and punctuation."""
    return _split(pc.utf8_lower(texts), string.whitespace + string.punctuation, True)


def _split(texts: pa.Array, separators: str, wide_punctuation: bool) -> Words:
    terminated = utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data = np.frombuffer(
        (bytearray(terminated.values) + b" " * 8).translate(table), np.uint8
    )
    if wide_punctuation:
        # In UTF-8, Latin-1 symbols start with C2, and general punctuation with E2 80 or E2 81.
        symbols = np.flatnonzero(data == 0xC2)
        punct = np.flatnonzero(data == 0xE2)
        punct = punct[data[punct + 1] <= 0x81]
        data[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = (
            SPACE
        )
    bounds = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = bounds[::2].copy()
    return Words(
        data, starts, bounds[1::2] - starts, np.searchsorted(starts, terminated.offsets)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte blocks. ``data`` needs 8 bytes of padding after the last span."""
    blocks = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_tail = (lengths[long_spans] - 1) >> 3
        idx = np.repeat(long_spans, n_tail)
        offsets = 8 * concat_ranges(np.ones_like(n_tail), n_tail)
        tail = (
            blocks[starts[idx] + offsets]
            & _LOW_BYTES[np.minimum(lengths[idx] - offsets, 8)]
        )
        tail_hashes = combine_hashes(offsets.astype(np.uint64), tail)
        hashes[long_spans] += np.add.reduceat(tail_hashes, np.cumsum(n_tail) - n_tail)
    return hashes + lengths.astype(np.uint64) * _GOLDEN_GAMMA
