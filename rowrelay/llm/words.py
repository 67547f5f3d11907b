"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowrelay.llm.batches import sizes_to_offsets

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
# The multipliers of the SplitMix64 generator.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Words(NamedTuple):
    """The flattened words of a batch of texts. All starts and ends are byte offsets into ``data``, the joined texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray
    text_starts: np.ndarray
    data: np.ndarray


def split_words(texts: pa.Array) -> Words:
    buffer = b"\n".join([*texts.cast(pa.binary()).to_pylist(), b" " * 8])
    data = np.frombuffer(buffer, np.uint8)
    starts, ends = find_word_bounds(data)
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    word_counts = np.diff(np.searchsorted(starts, text_starts))
    return Words(
        _hash_words(buffer, starts, ends - starts),
        starts,
        ends,
        word_counts,
        text_starts[:-1],
        data,
    )


def find_word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the whitespace-delimited words in a byte array."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def _hash_words(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all words in vectorized 8-byte chunks. The rare long words are hashed individually."""
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _MULTIPLIERS[0]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[lengths[pending] > offset + 8]
    for i in pending.tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(buffer[starts[i] : starts[i] + lengths[i]])
    return hashes
